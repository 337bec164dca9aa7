"""Run manifests: one JSON record of a run's parameters, totals and outputs.

The manifest is built as a one-row DataFrame from totals that were computed by
reading back committed output, so it always agrees with the files beside it.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, LongType, MapType, StringType, StructField, StructType, TimestampType,
)


def manifest_frame(spark: SparkSession, command: str, *, window_start: datetime | None = None,
                   window_end: datetime | None = None, scope: str | None = None,
                   totals: dict[str, int] | None = None, outputs: dict[str, int] | None = None,
                   parameters: dict | None = None, dry_run: bool | None = None,
                   scope_ids: DataFrame | None = None) -> DataFrame:
    """A one-row manifest DataFrame.

    ``scope`` is the scope as it was asked for; ``scope_ids`` holds the scopes that it
    stood for, whose ids are recorded: names repeat in the tree and can change.
    """
    schema = StructType([
        StructField("command", StringType(), False),
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("scope", StringType(), True),
        StructField("totals", MapType(StringType(), LongType()), True),
        StructField("outputs", MapType(StringType(), LongType()), True),
        StructField("parameters", StringType(), True),
        StructField("dry_run", BooleanType(), True),
        StructField("scope_ids", ArrayType(LongType()), True),
    ])
    ids = None if scope_ids is None else sorted({r[0] for r in scope_ids.select("scope_id").collect()})
    row = (command, window_start, window_end, scope,
           {k: int(v) for k, v in (totals or {}).items()},
           {k: int(v) for k, v in (outputs or {}).items()},
           json.dumps(parameters or {}, sort_keys=True, default=str), dry_run, ids)
    return spark.createDataFrame([row], schema)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write the manifest as a single JSON document folder beside the outputs."""
    manifest.coalesce(1).write.mode("errorifexists").json(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    schema = manifest_frame(spark, "x").schema
    return spark.read.schema(schema).json(path)


def tally_map(df: DataFrame, label_col: str) -> dict[str, int]:
    """Rows per label as a small dict; the label set is a short enumeration."""
    return {r[0]: int(r[1]) for r in df.groupBy(label_col).count().collect()}

