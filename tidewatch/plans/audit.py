"""Feed and run audits over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import audit as au
from tidewatch.session import pin_utc
from tidewatch.sources.tables import read_table


LATE_COLUMNS = ["event_id", "ts", "ingested_at", "agent_uuid"]


def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report run: slices kept after replacement, rows, truncated slices, omitted events."""
    pin_utc(spark)
    return au.completeness_audit(read_table(spark, data_dir, "slice_log"))


def dedupe_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each telemetry event once, as first delivered."""
    pin_utc(spark)
    return au.dedupe_telemetry(read_table(spark, data_dir, "telemetry"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events first delivered more than an hour after they happened."""
    pin_utc(spark)
    telemetry = read_table(spark, data_dir, "telemetry")
    return au.late_arrivals(au.dedupe_telemetry(telemetry.select(*LATE_COLUMNS)))
