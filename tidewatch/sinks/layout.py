"""Storage layout for large event tables.

Events are written partitioned by their UTC event date and, inside each task,
sorted by event type, endpoint type and agent, so that:

* windowed scans prune whole date folders (see ``sources.window.scan_window``);
* the Parquet row groups of a file cover narrow ranges of event type and
  endpoint type, and the pushed equality filters of the node counts skip most
  of them;
* files are capped in rows, so a busy day is split across many files and tasks.

No repartition by date is done before writing: that would send a whole day to
one task. Each task writes its rows to the date folders they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.window import DATE_PARTITION

CLUSTER_COLUMNS = ["event_type", "endpoint_type", "agent_uuid"]
MAX_RECORDS_PER_FILE = 5_000_000


def write_events_by_date(events: DataFrame, path: str, ts_col: str = "ts",
                         date_col: str = DATE_PARTITION, mode: str = "errorifexists",
                         max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write ``events`` under ``path`` partitioned by UTC date of ``ts_col``."""
    cluster = [c for c in CLUSTER_COLUMNS if c in events.columns]
    # Days are counted from the instant itself: the session's time zone must not move an event to another date.
    utc_day = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int")
    laid_out = (events.withColumn(date_col, F.date_from_unix_date(utc_day))
                .sortWithinPartitions(date_col, *cluster))
    (laid_out.write.mode(mode).partitionBy(date_col)
     .option("maxRecordsPerFile", max_records_per_file).parquet(path))
