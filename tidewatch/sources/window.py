"""Windowed telemetry scan.

The window predicate is a plain range on the stored ``ts`` column with literal
bounds, so Spark pushes it into the Parquet reader (row-group skipping). When
the table is laid out by UTC event date (``tidewatch.sinks.layout``), a
matching predicate on the date partition column prunes whole folders, so a
one-day window reads one day of data however long the retention is.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.time import TimeWindow

# Partition column of the event-date layout.
DATE_PARTITION = "event_date"


def scan_window(telemetry: DataFrame, window: TimeWindow, ts_col: str = "ts",
                date_col: str = DATE_PARTITION) -> DataFrame:
    """Every event with ``window.start <= ts < window.end``; repeated rows are kept.

    A ``date_col`` partition column, when present, is restricted to the UTC
    dates the window touches.
    """
    cond = window.contains(ts_col)
    if date_col in telemetry.columns:
        last = window.end - timedelta(microseconds=1)
        cond = cond & F.col(date_col).between(F.lit(window.start.date()), F.lit(last.date()))
    return telemetry.where(cond)
