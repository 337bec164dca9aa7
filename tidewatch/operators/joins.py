"""Lineage cuts for stages that feed several joins.

Expensive small sides (an aggregate over a large scan) are materialised first
as a Parquet table in the shared checkpoint folder: computed once, read back
by every join, and never recomputed when an executor is lost. Their size on
disk is exact, so Spark itself decides by ``spark.sql.autoBroadcastJoinThreshold``
whether a side is broadcast or shuffled; no code path depends on a row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that runs inside as soon as it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a new Parquet folder under the shared checkpoint root; read it back.

    The table replaces the shuffles that made it, so their files go at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    with shuffle_cleanup(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
