"""Alerts that belong together: incidents and floods."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import present
from tidewatch.functions.time import width_micros
from tidewatch.operators.components import connected_components
from tidewatch.operators.joins import materialize

LINK_GAP = timedelta(hours=1)
FLOOD_SPAN = timedelta(hours=24)


def alert_incidents(alerts: DataFrame, gap: timedelta = LINK_GAP) -> DataFrame:
    """(id, incident_id, alerts, started_at, ended_at) for every alert.

    Alerts of one host, and alerts of one name within one group, are linked while no
    more than ``gap`` lies between one and the next. Such a stretch is found from the
    first and last alert of each time bucket, so a key with very many alerts is small
    before it is sorted. An alert joins the stretches of its host and of its name;
    connected stretches are one incident, named after its smallest alert id. Null and
    blank hosts and names link nothing.
    """
    width = width_micros(gap)
    us = F.unix_micros("detected_at")
    key = ["kind", "group_id", "text"]
    shared = F.array(
        F.struct(F.lit("host").alias("kind"), F.lit(0).cast("long").alias("group_id"), F.col("asset.agent_uuid").alias("text")),
        F.struct(F.lit("name").alias("kind"), F.col("group_id").cast("long").alias("group_id"), F.col("name").alias("text")))
    links = alerts.select("id", us.alias("us"), ((us - F.pmod(us, F.lit(width))) / width).cast("long").alias("bucket"),
                          F.explode(shared).alias("k")).select("id", "us", "bucket", "k.*").where(
        present("text") & F.col("group_id").isNotNull())

    buckets = links.groupBy(*key, "bucket").agg(F.min("us").alias("first"), F.max("us").alias("last"))
    ordered = Window.partitionBy(*key).orderBy("bucket")
    apart = F.coalesce(F.col("first") - F.lag("last").over(ordered) > width, F.lit(True))
    stretch = F.last(F.when(F.col("apart"), F.col("bucket")), ignorenulls=True).over(ordered)
    buckets = materialize(buckets.withColumn("apart", apart).select(*key, "bucket", stretch.alias("stretch")), "alert-buckets")
    nodes = materialize(buckets.select(*key, "stretch").distinct().withColumn("node", F.monotonically_increasing_id()),
                        "alert-stretches")
    joined = materialize(links.join(buckets, [*key, "bucket"]).join(nodes, [*key, "stretch"]).groupBy("id").agg(
        F.min("node").alias("a"), F.max("node").alias("b")), "alert-links")
    component = connected_components(joined.select("a", "b")).select(F.col("node").alias("a"), "component")
    member = joined.join(component, "a", "left").select("id", F.coalesce("component", "a").alias("component"))

    rows = alerts.select("id", "detected_at").join(member, "id", "left")
    incidents = rows.where(F.col("component").isNotNull()).groupBy("component").agg(
        F.min("id").alias("incident_id"), F.count(F.lit(1)).alias("alerts"), F.min("detected_at").alias("started_at"),
        F.max("detected_at").alias("ended_at"))
    return rows.join(incidents, "component", "left").select(
        "id", F.coalesce("incident_id", "id").alias("incident_id"), F.coalesce("alerts", F.lit(1)).cast("long").alias("alerts"),
        F.coalesce("started_at", "detected_at").alias("started_at"), F.coalesce("ended_at", "detected_at").alias("ended_at"))


def alert_floods(alerts: DataFrame, span: timedelta = FLOOD_SPAN) -> DataFrame:
    """(account_id, detection_product, name, alerts, peak_alerts, peak_start) for the new alerts of each detection.

    ``peak_alerts`` is the most alerts in any half-open span of that length, and
    ``peak_start`` the earliest alert from which on it holds them. Each span-long bucket is
    searched together with the one after it, so a detection that dominates the table
    is spread over its buckets.
    """
    width = width_micros(span)
    key = ["account_id", "detection_product", "name"]
    us = F.unix_micros("detected_at")
    moments = alerts.where(F.col("status") == F.lit("NEW")).groupBy(*key, us.alias("us")).agg(F.count(F.lit(1)).alias("n"))
    bucket = ((F.col("us") - F.pmod("us", F.lit(width))) / width).cast("long")
    twice = moments.withColumn("own", bucket).withColumn("bucket", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    ahead = Window.partitionBy(*key, "bucket").orderBy("us").rangeBetween(0, width - 1)
    peaks = twice.withColumn("within", F.sum("n").over(ahead)).where("own = bucket")
    best = F.max(F.struct("within", (-F.col("us")).alias("before")))
    return peaks.groupBy(*key).agg(F.sum("n").alias("alerts"), best.alias("best")).select(
        *key, "alerts", F.col("best.within").alias("peak_alerts"), F.timestamp_micros(-F.col("best.before")).alias("peak_start"))
