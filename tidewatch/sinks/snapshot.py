"""Table snapshots for updates on Parquet.

Parquet has no in-place update, and overwriting a path that the same plan
reads destroys its own input. An update therefore writes a complete new
snapshot folder beside the old ones and only then publishes it by appending
one row to a small version log. Both writes are ordinary Spark file commits,
so each is atomic: readers resolve the latest logged version and see either
the old or the new state, never a half-written one, and the input stays
readable until the new snapshot has been committed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_LOG = "_versions"
LOG_SCHEMA = "version string, path string, cause string"


def publish_snapshot(df: DataFrame, table_root: str, cause: str | None = None) -> str:
    """Write ``df`` as a new snapshot under ``table_root`` and make it current.

    ``cause`` names the update in the same log row that publishes it, so a
    restarted job can tell whether its update is in (``snapshot_caused_by``).
    """
    spark = df.sparkSession
    root = table_root.rstrip("/")
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/snapshot-{version}"
    df.write.mode("errorifexists").parquet(path)
    (spark.createDataFrame([(version, path, cause)], LOG_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root}/{VERSION_LOG}"))
    return path


def _versions(spark: SparkSession, table_root: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_root.rstrip('/')}/{VERSION_LOG}")
    except Exception as exc:  # the log does not exist before the first publish
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def current_snapshot(spark: SparkSession, table_root: str) -> str | None:
    row = _versions(spark, table_root).orderBy(F.col("version").desc()).select("path").first()
    return row[0] if row else None


def snapshot_caused_by(spark: SparkSession, table_root: str, cause: str) -> str | None:
    """The snapshot that the update named ``cause`` published, if it did."""
    row = _versions(spark, table_root).where(F.col("cause") == F.lit(cause)).select("path").first()
    return row[0] if row else None


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    path = current_snapshot(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no published snapshot under {table_root}")
    return spark.read.parquet(path)
