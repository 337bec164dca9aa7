"""Streaming jobs over arriving telemetry and indicator files.

Sources are folders where files land (Parquet here; any file source works the
same way). Every query keeps its progress and state in a checkpoint folder,
so a stopped query restarts where it left off without losing or counting a
row twice. Results go to sinks with exactly-once commits.

* ``node_counts_query``: per-agent process-creation counts over a window,
  maintained with a stateful streaming aggregation and written in full after
  each micro-batch (``foreachBatch`` keyed by batch id).
* ``interval_counts_query``: hourly event counts per cluster, closed after a
  two-hour lateness allowance (watermark), appended to a file sink.
* ``arrival_counts_query``: the same counts, with each hour closed by the arrival
  time of the row itself, so the result doesn't depend on how arrivals are batched.
* ``indicator_check_query``: each distinct submitted hash checked once against
  the static blocklist, feed and reputation tables; hashes already reported
  are kept as streaming state. ``rejected_lines_query`` keeps the other lines.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewatch.functions.columns import blank_key, present
from tidewatch.functions.time import TimeWindow, width_micros
from tidewatch.operators import indicators as ind
from tidewatch.operators.joins import materialize
from tidewatch.operators.telemetry import is_node_process
from tidewatch.sources.indicators import clean_lines


def read_landing(spark: SparkSession, path: str, schema: StructType,
                 max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Rows of the files that land under ``path``.

    A micro-batch takes waiting files up to ``max_bytes_per_trigger``. Each one
    reads state and fixed tables anew, so their number must not follow that of the files.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path)


def node_counts_query(events: DataFrame, window: TimeWindow, out_dir: str, checkpoint: str,
                      trigger_available_now: bool = True) -> StreamingQuery:
    """Start the streaming node-count query; each batch commits the full counts under ``out_dir``."""
    counts = (events.where(window.contains("ts") & is_node_process())
              .groupBy(blank_key("agent_uuid").alias("agent_uuid"))
              .agg(F.count(F.lit(1)).alias("event_count")))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        # The full, current counts after this batch, committed once per batch id.
        commit_batch(df, out_dir, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts written by the latest committed batch of ``node_counts_query``."""
    log = _log(spark, out_dir)
    last = log.agg(F.max("batch_id")).first()[0] if log is not None else None
    if last is None:
        raise FileNotFoundError(f"no committed batch under {out_dir}")
    return read_batches(spark, out_dir, last)


def interval_counts_query(events: DataFrame, out_dir: str, checkpoint: str,
                          width: str = "1 hour", lateness: str = "2 hours",
                          trigger_available_now: bool = True) -> StreamingQuery:
    """Start the hourly per-cluster count query; an hour is final once the watermark passes it."""
    counts = (events.withWatermark("ts", lateness)
              .where(present("cluster_name"))
              .groupBy(F.window("ts", width).alias("w"), F.col("cluster_name"))
              .agg(F.count(F.lit(1)).alias("event_count"))
              .select("cluster_name", F.col("w.start").alias("interval_start"),
                      F.col("w.end").alias("interval_end"), "event_count"))
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def arrival_counts_query(events: DataFrame, out_dir: str, checkpoint: str, lateness: timedelta = timedelta(hours=2),
                         trigger_available_now: bool = True) -> StreamingQuery:
    """Start the hourly per-cluster counts of events that arrive until ``lateness`` after the end of their hour.

    A row is judged by its own ``ingested_at``, so no watermark or other row decides
    whether it counts. Each micro-batch commits its own counts once; ``arrival_counts``
    adds them up, hours still open included. Nothing is kept as streaming state.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        commit_batch(count_arrivals(batch, lateness), out_dir, batch_id)

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def count_arrivals(events: DataFrame, lateness: timedelta) -> DataFrame:
    """(hour_start, cluster_name, events) of the rows that arrived before their hour closed."""
    hour = width_micros(timedelta(hours=1))
    ts = F.unix_micros("ts")
    start = ts - F.pmod(ts, F.lit(hour))
    return (events.where(present("cluster_name") & (F.unix_micros("ingested_at") < start + hour + width_micros(lateness)))
            .groupBy(F.timestamp_micros(start).alias("hour_start"), "cluster_name")
            .agg(F.count(F.lit(1)).alias("events")))


def arrival_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(hour_start, cluster_name, events) over everything that ``arrival_counts_query`` has committed."""
    return read_batches(spark, out_dir).groupBy("hour_start", "cluster_name").agg(F.sum("events").alias("events"))


def indicator_check_query(lines: DataFrame, blocklist: DataFrame, iocs: DataFrame, reputation: DataFrame, out_dir: str,
                          checkpoint: str, trigger_available_now: bool = True) -> StreamingQuery:
    """Start the streaming check: one report row per distinct hash.

    Hashes already reported are streaming state, partitioned by hash and saved with
    the checkpoint, so no micro-batch reads earlier reports. Each micro-batch checks
    its new hashes as a small batch job and commits the rows once per batch id. The hashes are
    stored first: being small, they are broadcast, so the blocklist and feeds are
    probed rather than re-aggregated whole for every batch.
    """
    new = ind.classify_indicators(clean_lines(lines)).where(F.col("hash").isNotNull()).dropDuplicates(["hash"])

    def check_batch(batch: DataFrame, batch_id: int) -> None:
        hashes = materialize(ind.dedupe_indicators(batch), "stream-hashes")
        layers = ind.check_layers(hashes, ind.index_entries(blocklist), iocs, reputation)
        commit_batch(ind.check_report(layers).select(*ind.CHECK_COLUMNS), out_dir, batch_id)

    writer = new.writeStream.foreachBatch(check_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def rejected_lines_query(lines: DataFrame, out_dir: str, checkpoint: str,
                         trigger_available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps every submitted line that is no hash, with the reason."""
    writer = (ind.rejects(ind.classify_indicators(clean_lines(lines))).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


LOG_SCHEMA = "batch_id long, attempt string"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/_log")
    except AnalysisException as exc:  # no batch has been committed yet
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def commit_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Add one micro-batch's rows to the table under ``root`` and log them, exactly once per batch id.

    A batch replayed after a restart finds its id in the log and writes
    nothing; rows of an attempt that died before logging are never read.
    Nothing is overwritten or deleted.
    """
    spark = df.sparkSession
    log = _log(spark, root)
    if log is not None and not log.where(F.col("batch_id") == F.lit(batch_id)).isEmpty():
        return
    attempt = f"{batch_id}-{uuid.uuid4().hex[:8]}"
    df.withColumn("_attempt", F.lit(attempt)).write.mode("append").parquet(f"{root}/rows")
    (spark.createDataFrame([(batch_id, attempt)], LOG_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root}/_log"))


def read_batches(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Everything committed by a ``foreachBatch`` query under ``root``, or the rows of one batch.

    The log is joined, not collected: it has a row for every micro-batch ever run.
    """
    log = _log(spark, root)
    if log is None:
        raise FileNotFoundError(f"no committed batch under {root}")
    if batch_id is not None:
        log = log.where(F.col("batch_id") == F.lit(batch_id))
    attempts = log.groupBy("batch_id").agg(F.min("attempt").alias("_attempt"))
    return spark.read.parquet(f"{root}/rows").join(attempts, "_attempt", "left_semi").drop("_attempt")
