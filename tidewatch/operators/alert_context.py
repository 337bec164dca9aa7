"""What ran on an alert's host in the hours before it was raised.

A busy host can have many alerts whose 24-hour spans overlap, so joining alerts to
events would read its events once for each of them. Events are therefore
summarised first, per agent and block of ``BLOCKS`` minutes. The span of an alert
is covered by the largest blocks that fit, smaller ones towards both ends, and the
events of the two minutes that it cuts; each part is an equi-join with one row per
agent and time, and only the last one looks at single events.

A span has dozens of blocks, and stored events take many times their file's size in
memory. Spark's size estimates see neither, so these joins are told to shuffle
both sides: otherwise it would collect one of them on the driver to broadcast it.

Events delivered repeatedly count once. Nearly all deliveries of an event have the
same time, so the event is counted in that minute. Events whose deliveries differ in
time are left out of the summaries' counts and looked up by themselves.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import present
from tidewatch.functions.time import width_micros
from tidewatch.operators.joins import materialize

CONTEXT_SPAN = timedelta(hours=24)
MINUTE = 60_000_000
BLOCKS = (1, 8, 64)  # minutes; each divides the next


def _bucket(of: str, width: int) -> Column:
    """Number of the bucket of ``width`` units that holds a whole number, also a negative one."""
    return F.expr(f"({of} - pmod({of}, {width})) div {width}")


def _starts(first: Column, end: Column, width: int) -> Column:
    """The blocks of ``width`` minutes from ``first`` up to ``end``, both borders of such blocks."""
    starts = F.when(end > first, F.sequence(first, end - width, F.lit(width).cast("long"))).otherwise(
        F.array().cast("array<long>"))
    return F.transform(starts, lambda at: F.struct(F.lit(width).alias("width"), at.alias("at")))


def _covered(spans: DataFrame) -> DataFrame:
    """``spans`` with one row for each block (width, at) of the whole minutes between ``first`` and ``last``."""
    parts, low, high = [], F.col("first") + 1, F.greatest(F.col("last"), F.col("first") + 1)
    for width, larger in zip(BLOCKS, BLOCKS[1:]):
        up, down = f"up_{larger}", f"down_{larger}"
        spans = spans.withColumn(up, F.least(low + F.pmod(-low, F.lit(larger)), high))
        spans = spans.withColumn(down, F.greatest(high - F.pmod(high, F.lit(larger)), up))
        parts += [_starts(low, F.col(up), width), _starts(F.col(down), high, width)]
        low, high = F.col(up), F.col(down)
    parts.append(_starts(low, high, BLOCKS[-1]))
    return spans.select("agent_uuid", "end", F.inline(F.concat(*parts)))


def _merged(sets: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(sets)))


def alert_container_context(alerts: DataFrame, telemetry: DataFrame, span: timedelta = CONTEXT_SPAN) -> DataFrame:
    """(id, agent_uuid, events, images, clusters, last_seen) for every alert.

    The context of an alert are the events of its host (``asset.agent_uuid``) with a
    container image, later than ``span`` before detection and not later than
    detection. Alerts without a host or without such events have 0 events, empty
    lists and no ``last_seen``. ``events`` are distinct event ids; images and
    clusters are sorted.
    """
    alerts = alerts.select("id", F.col("asset.agent_uuid").alias("agent_uuid"), "detected_at")
    end = F.unix_micros("detected_at")
    spans = alerts.where(present("agent_uuid")).select("agent_uuid", end.alias("end")).distinct().withColumn(
        "start", F.col("end") - width_micros(span))
    spans = materialize(spans, "alert-spans")

    # One row per event of an agent that has alerts, with its different deliveries.
    events = (telemetry.where(present("agent_uuid") & present("container_image"))
              .join(spans.select("agent_uuid").distinct(), "agent_uuid", "left_semi")
              .groupBy("agent_uuid", "event_id").agg(F.collect_set(F.struct(
                  F.unix_micros("ts").alias("us"), "container_image",
                  F.when(present("cluster_name"), F.col("cluster_name")).alias("cluster"))).alias("deliveries")))
    times = F.array_distinct(F.transform("deliveries", lambda d: d["us"]))
    deliveries = events.select("agent_uuid", "event_id", (F.size(times) > 1).alias("moved"), F.posexplode("deliveries").alias(
        "no", "d")).select("agent_uuid", "event_id", "moved", "d.*", ((F.col("no") == 0) & ~F.col("moved")).cast("long").alias("n"))
    deliveries = materialize(deliveries.withColumn("minute", _bucket("us", MINUTE)), "alert-events")

    summary = [F.sum("n").alias("n"), F.max("us").alias("us")]
    minutes = materialize(deliveries.groupBy("agent_uuid", "minute").agg(
        *summary, F.collect_set("container_image").alias("images"), F.collect_set("cluster").alias("clusters")),
        "alert-minutes")
    summaries = minutes.select("agent_uuid", F.lit(1).alias("width"), F.col("minute").alias("at"), "n", "us", "images", "clusters")
    for width in BLOCKS[1:]:
        summaries = summaries.unionByName(minutes.groupBy(
            "agent_uuid", (F.col("minute") - F.pmod("minute", F.lit(width))).alias("at")).agg(
            *summary, _merged("images").alias("images"), _merged("clusters").alias("clusters")).withColumn("width", F.lit(width)))

    # Minutes cut by the span's ends, and blocks of whole minutes between them.
    cut = spans.withColumn("first", _bucket("start", MINUTE)).withColumn("last", _bucket("end", MINUTE))
    found = _covered(cut).hint("merge").join(summaries, ["agent_uuid", "width", "at"]).select(
        "agent_uuid", "end", "n", "us", "images", "clusters")

    within = (F.col("us") > F.col("start")) & (F.col("us") <= F.col("end"))
    edges = cut.select("agent_uuid", "start", "end", F.explode(F.array_distinct(F.array("first", "last"))).alias("minute"))
    single = edges.hint("merge").join(deliveries, ["agent_uuid", "minute"]).where(within).groupBy("agent_uuid", "end").agg(
        *summary, F.collect_set("container_image").alias("images"), F.collect_set("cluster").alias("clusters"))

    # Each delivery of a moved event counts where no earlier one lies in the span.
    # Periods as long as the span: it reaches into two of them at most.
    period = width_micros(span)
    moved = deliveries.where("moved").select("agent_uuid", "event_id", "us", _bucket("us", period).alias("period"))
    periods = cut.select("agent_uuid", "start", "end", F.explode(F.array_distinct(F.array(
        _bucket("start", period), _bucket("end", period)))).alias("period"))
    moved = periods.hint("merge").join(moved, ["agent_uuid", "period"]).where(within).groupBy("agent_uuid", "end").agg(
        F.count_distinct("event_id").alias("moved"))

    context = found.unionByName(single).groupBy("agent_uuid", "end").agg(
        *summary, _merged("images").alias("images"), _merged("clusters").alias("clusters")).join(
        moved, ["agent_uuid", "end"], "left")
    none = F.array().cast("array<string>")
    return alerts.withColumn("end", end).join(context, ["agent_uuid", "end"], "left").select(
        "id", "agent_uuid", (F.coalesce("n", F.lit(0)) + F.coalesce("moved", F.lit(0))).cast("long").alias("events"),
        F.array_sort(F.coalesce("images", none)).alias("images"),
        F.array_sort(F.coalesce("clusters", none)).alias("clusters"), F.timestamp_micros("us").alias("last_seen"))
