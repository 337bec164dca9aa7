"""Saved key/count lookups.

A lookup saved by one run (for example per-node process counts) is reloaded
by a later run. The reader trusts nothing: the header must match exactly,
counts must be integers and keys must be unique, otherwise the read fails
rather than silently producing a different join.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewatch.sinks.csv_report import CSV_READ_OPTIONS


class InvalidLookup(ValueError):
    """A saved lookup is missing, malformed or ambiguous."""


def read_lookup(spark: SparkSession, path: str, key_header: str = "agent.uuid",
                count_header: str = "eventCount", key_col: str = "agent_uuid",
                count_col: str = "event_count") -> DataFrame:
    """Reload a two-column lookup CSV as (key, count), validated.

    The blank key comes back as '' (an empty cell), never null.
    """
    return read_lookup_checked(spark, path, key_header, count_header, key_col, count_col)[0]


def read_lookup_checked(spark: SparkSession, path: str, key_header: str = "agent.uuid",
                        count_header: str = "eventCount", key_col: str = "agent_uuid",
                        count_col: str = "event_count") -> tuple[DataFrame, int]:
    """(validated lookup, number of keys).

    All checks run in one aggregate over the file: every part file starts with
    the expected header, every count is an integer, and no key repeats.
    """
    header_schema = StructType([StructField("c0", StringType()), StructField("c1", StringType())])
    try:
        raw = (spark.read.options(**{**CSV_READ_OPTIONS, "header": "false"})
               .schema(header_schema).csv(path))
    except AnalysisException as exc:
        raise InvalidLookup(f"lookup {path} is missing") from exc
    is_header = (F.col("c0") == F.lit(key_header)) & (F.col("c1") == F.lit(count_header))
    is_integer = F.col("c1").isNotNull() & F.col("c1").rlike(r"^-?[0-9]+$")
    key = F.coalesce(F.col("c0"), F.lit(""))
    checks = raw.agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
        F.count_if(is_header).alias("headers"),
        F.count_if(~is_header & ~is_integer).alias("bad_rows"),
        F.count_if(~is_header).alias("rows"),
        F.count_distinct(F.when(~is_header, key)).alias("keys"),
    ).first()
    if not checks["files"]:
        raise InvalidLookup(f"lookup {path} has no files")
    if checks["headers"] != checks["files"]:
        raise InvalidLookup(f"lookup {path}: header is not {key_header},{count_header}")
    if checks["bad_rows"]:
        raise InvalidLookup(f"lookup {path}: counts must be integers")
    if checks["keys"] != checks["rows"]:
        raise InvalidLookup(f"lookup {path}: duplicate keys")
    out = raw.where(~is_header).select(key.alias(key_col), F.col("c1").cast("long").alias(count_col))
    return out, int(checks["rows"])
