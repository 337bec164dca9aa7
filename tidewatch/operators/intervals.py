"""Window-anchored slices and output intervals.

Slices and intervals are numbered from the window start. The list of buckets
is generated with ``spark.range`` (it has one row per bucket, not per event),
and per-bucket counts are joined onto it so empty buckets show 0.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import blank_key, present
from tidewatch.functions.time import TimeWindow, bucket_end, bucket_index, bucket_start, stamp
from tidewatch.operators.telemetry import is_node_process, is_standalone_container

SLICE = timedelta(minutes=60)
SPLIT = timedelta(hours=6)
DAY = timedelta(hours=24)


def bucket_frame(spark: SparkSession, window: TimeWindow, width: timedelta,
                 prefix: str = "slice") -> DataFrame:
    """(``prefix``_no, ``prefix``_start, ``prefix``_end) for every bucket, the last one clipped."""
    n = window.bucket_count(width)
    idx = F.col("id").cast("int")
    return spark.range(n).select(
        idx.alias(f"{prefix}_no"),
        bucket_start(idx, window, width).alias(f"{prefix}_start"),
        bucket_end(idx, window, width).alias(f"{prefix}_end"))


def with_interval(rows: DataFrame, window: TimeWindow, width: timedelta = SPLIT,
                  ts_col: str = "ts") -> DataFrame:
    """Add interval_no, interval_start and interval_stamp (YYYYMMDDTHHMMSSZ) from the window start."""
    idx = bucket_index(ts_col, window, width)
    return (rows.withColumn("interval_no", idx)
            .withColumn("interval_start", bucket_start(F.col("interval_no"), window, width))
            .withColumn("interval_stamp", stamp(F.col("interval_start"))))


def time_slices(report_rows: DataFrame, window: TimeWindow, width: timedelta = SLICE,
                ts_col: str = "ts") -> DataFrame:
    """(slice_no, slice_start, slice_end, report_rows) for every slice, zeros included."""
    spark = report_rows.sparkSession
    counts = (report_rows.groupBy(bucket_index(ts_col, window, width).alias("slice_no"))
              .agg(F.count(F.lit(1)).alias("report_rows")))
    return (bucket_frame(spark, window, width, "slice").join(counts, "slice_no", "left")
            .select("slice_no", "slice_start", "slice_end",
                    F.coalesce("report_rows", F.lit(0)).cast("long").alias("report_rows")))


def assign_interval(report_rows: DataFrame, window: TimeWindow, width: timedelta = SPLIT,
                    ts_col: str = "ts") -> DataFrame:
    """(interval_no, interval_start, interval_stamp, report_rows) for non-empty intervals."""
    return (with_interval(report_rows.select(ts_col), window, width, ts_col)
            .groupBy("interval_no", "interval_start", "interval_stamp")
            .agg(F.count(F.lit(1)).alias("report_rows")))


def node_counts_by_interval(events: DataFrame, window: TimeWindow, width: timedelta = DAY) -> DataFrame:
    """(agent_uuid, interval_start, event_count) of node process creations per day bucket."""
    idx = bucket_index("ts", window, width)
    return (events.where(is_node_process())
            .groupBy(blank_key("agent_uuid").alias("agent_uuid"), idx.alias("i"))
            .agg(F.count(F.lit(1)).alias("event_count"))
            .select("agent_uuid", bucket_start(F.col("i"), window, width).alias("interval_start"),
                    "event_count"))


def coverage_by_interval(events: DataFrame, window: TimeWindow, width: timedelta = DAY) -> DataFrame:
    """Per day bucket (empty ones included): Kubernetes, ECS, image and standalone event counts."""
    spark = events.sparkSession
    counts = (events.groupBy(bucket_index("ts", window, width).alias("interval_no"))
              .agg(F.count_if(present("cluster_name")).alias("k8s_events"),
                   F.count_if(present("task_cluster")).alias("ecs_events"),
                   F.count_if(present("container_image")).alias("image_events"),
                   F.count_if(is_standalone_container()).alias("standalone_events")))
    names = ["k8s_events", "ecs_events", "image_events", "standalone_events"]
    return (bucket_frame(spark, window, width, "interval").join(counts, "interval_no", "left")
            .select("interval_start", "interval_end",
                    *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names]))
