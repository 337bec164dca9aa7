"""Runtime coverage: how much telemetry comes from Kubernetes, ECS and standalone containers.

Seven probes measure container activity. All of them are answered from a
single scan: every event is expanded into the (probe, key) pairs it counts
for, and one grouped count with partial aggregation on each task produces
every probe's groups. The expansion happens inside the scan stage, so only
aggregated rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import blank_key, present
from tidewatch.operators.telemetry import PROCESS_CREATION, is_standalone_container

# (probe name, key column or None for a keyless probe, column that must be present
#  or None when the probe filters on event type).
PROBES = [
    ("process_endpoint_types", "endpoint_type", None),
    ("k8s_clusters", "cluster_name", "cluster_name"),
    ("k8s_images", "container_image", "container_image"),
    ("ecs_clusters", "task_cluster", "task_cluster"),
    ("ecs_task_events", None, "task_arn"),
    ("ecs_services", "task_service_name", "task_service_name"),
    ("container_events", None, "container_image"),
]
PROBE_NAMES = [p[0] for p in PROBES]
KEYLESS_PROBES = [p[0] for p in PROBES if p[1] is None]

PREVIEW_ROWS = 15
EVIDENCE_PREVIEW_ROWS = 25

EVIDENCE_KEYS = [
    "endpoint_name", "endpoint_type", "cluster_name", "namespace", "pod_name",
    "container_name", "container_image",
]


def _probe_condition(probe: str, required: str | None) -> Column:
    if probe == "process_endpoint_types":
        return F.col("event_type") == F.lit(PROCESS_CREATION)
    return present(required)


def probe_rows(events: DataFrame) -> DataFrame:
    """(probe, key) for every probe an event counts in; key is null for keyless probes."""
    entries = []
    for name, key, required in PROBES:
        key_col = blank_key(key) if key else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(name).alias("probe"), key_col.alias("key"),
                                _probe_condition(name, required).alias("kept")))
    return (events.select(F.explode(F.array(*entries)).alias("p"))
            .where(F.col("p.kept"))
            .select("p.probe", "p.key"))


def probe_list(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, p) for i, p in enumerate(PROBE_NAMES)], "probe_no int, probe string")


def coverage_breakdown(events: DataFrame) -> DataFrame:
    """(probe, key, event_count) per probe and group; keyless probes always give one row.

    A zero-weight seed row per keyless probe joins the event rows before the
    single aggregation, so empty keyless probes show 0 without a second scan.
    """
    spark = events.sparkSession
    seeds = spark.createDataFrame([(p, None, 0) for p in KEYLESS_PROBES], "probe string, key string, w int")
    rows = probe_rows(events).select("probe", "key", F.lit(1).alias("w")).unionByName(seeds)
    return rows.groupBy("probe", "key").agg(F.sum("w").cast("long").alias("event_count"))


def coverage_totals(breakdown: DataFrame) -> DataFrame:
    """(probe, groups, events) for all seven probes, empty probes as zero."""
    spark = breakdown.sparkSession
    per_probe = breakdown.groupBy("probe").agg(
        F.count_if(F.col("event_count") > 0).alias("groups"),
        F.sum("event_count").alias("events"))
    # One row per probe at most, so broadcasting it is always safe.
    return (probe_list(spark).join(F.broadcast(per_probe), "probe", "left")
            .select("probe_no", "probe",
                    F.coalesce("groups", F.lit(0)).cast("long").alias("groups"),
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"))
            .orderBy("probe_no").drop("probe_no"))


def coverage_probe(breakdown: DataFrame, preview_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Per probe: totals plus the largest groups (count desc, key asc) and how many are left."""
    ranked = breakdown.where(F.col("event_count") > 0).withColumn(
        "rn", F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("event_count"), F.asc("key"))))
    preview = (ranked.where(F.col("rn") <= preview_rows)
               .groupBy("probe")
               .agg(F.array_sort(F.collect_list(F.struct("rn", "key", "event_count"))).alias("items"))
               .select("probe", F.transform("items", lambda x: F.struct(
                   x["key"].alias("key"), x["event_count"].alias("event_count"))).alias("preview")))
    totals = coverage_totals(breakdown)
    empty = F.array().cast("array<struct<key:string,event_count:bigint>>")
    return (totals.join(F.broadcast(preview), "probe", "left")
            .select("probe", "groups", "events",
                    F.coalesce("preview", empty).alias("preview"))
            .withColumn("more_groups", F.col("groups") - F.size("preview"))
            .join(F.broadcast(probe_list(breakdown.sparkSession)), "probe").orderBy("probe_no").drop("probe_no"))


def coverage_summary(events: DataFrame) -> DataFrame:
    """Kubernetes, ECS and image totals, ECS presence, and whether images outnumber clusters by >10%."""
    return _flagged(events.agg(
        F.count_if(present("cluster_name")).alias("k8s_events"),
        F.count_if(present("task_cluster")).alias("ecs_events"),
        F.count_if(present("container_image")).alias("image_events")))


def _flagged(sums: DataFrame) -> DataFrame:
    return sums.select(
        "k8s_events", "ecs_events", "image_events",
        (F.col("ecs_events") > 0).alias("ecs_present"),
        (F.col("image_events") * 10 > F.col("k8s_events") * 11).alias("untagged_containers"))


def summary_from_breakdown(breakdown: DataFrame) -> DataFrame:
    """The coverage summary from a stored breakdown: its totals are sums over three of the probes."""
    def events(probe: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("probe") == F.lit(probe), F.col("event_count"))), F.lit(0)).cast("long")

    return _flagged(breakdown.agg(events("k8s_clusters").alias("k8s_events"), events("ecs_clusters").alias("ecs_events"),
                                  events("container_events").alias("image_events")))


def scope_gap_counts(events: DataFrame) -> DataFrame:
    """Events with a cluster name, and standalone-container events; separate counts."""
    return events.agg(
        F.count_if(present("cluster_name")).alias("cluster_events"),
        F.count_if(is_standalone_container()).alias("standalone_events"))


def standalone_evidence(events: DataFrame) -> DataFrame:
    """Standalone-container event counts by the seven evidence keys (null and blank as '')."""
    return (events.where(is_standalone_container())
            .groupBy(*[blank_key(k).alias(k) for k in EVIDENCE_KEYS])
            .agg(F.count(F.lit(1)).alias("event_count")))


def preview_groups(evidence: DataFrame, rows: int = EVIDENCE_PREVIEW_ROWS) -> DataFrame:
    """The largest evidence groups (count desc, then keys asc) with rank, and the groups left over.

    ``orderBy(...).limit(n)`` runs as a distributed top-n: each task keeps its
    best n groups and only those reach the final merge.
    """
    order = [F.desc("event_count")] + [F.asc(k) for k in EVIDENCE_KEYS]
    total = evidence.count()
    top = evidence.orderBy(*order).limit(rows)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    shown = min(rows, total)
    return ranked.select("rank", *EVIDENCE_KEYS, "event_count",
                         F.lit(total - shown).cast("long").alias("groups_left"))


def evidence_with_cluster_count(events: DataFrame) -> DataFrame:
    """One pass: evidence groups of standalone rows plus one group (null keys) of the other rows.

    ``event_count`` counts standalone rows and ``cluster_events`` rows with a
    cluster name, so both headline counts and the evidence table come from a
    single scan and a single partial+final aggregation.
    """
    standalone = is_standalone_container()
    keys = [F.when(standalone, blank_key(k)).alias(k) for k in EVIDENCE_KEYS]
    return (events.where(standalone | present("cluster_name"))
            .groupBy(*keys)
            .agg(F.count_if(standalone).alias("event_count"),
                 F.count_if(present("cluster_name")).alias("cluster_events")))


def evidence_from_combined(combined: DataFrame) -> DataFrame:
    return combined.where(F.col("event_count") > 0).select(*EVIDENCE_KEYS, "event_count")


def standalone_audit(combined: DataFrame) -> DataFrame:
    """Headline counts of cluster and standalone events, evidence group count, and a miss flag."""
    return combined.agg(
        F.coalesce(F.sum("cluster_events"), F.lit(0)).cast("long").alias("cluster_events"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("standalone_events"),
        F.count_if(F.col("event_count") > 0).alias("evidence_groups"),
    ).withColumn("misses_containers", F.col("standalone_events") > 0)
