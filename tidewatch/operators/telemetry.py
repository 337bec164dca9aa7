"""Telemetry operators: filters, node counts and the container report.

The container report answers "which containers were active, and how many
processes did their node start?". It joins every container event in a window
to a per-node count of process creations over the whole window.

Semantics kept from the original tools:

* Present means not null and not blank ('').
* The node key is ``agent_uuid`` with null and blank both read as '', so
  events without an agent id still match the blank key's count.
* A report row without a count gets null, never 0, and the join never drops
  or repeats report rows (the counts are unique per key).
* Scope ``k8s`` keeps events with a cluster name; scope ``all`` keeps events
  with a container image. ``all`` is not a superset of ``k8s``.
* A standalone container is an event with an image on an endpoint that is not
  a Kubernetes node; a null endpoint type counts as "not a node".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import blank_key, not_equal_or_null, present

PROCESS_CREATION = "Process Creation"
KUBERNETES_NODE = "kubernetes node"

DETAIL_COLUMNS = [
    "endpoint_name", "agent_uuid", "container_image", "container_image_sha256",
    "container_labels", "container_name", "cluster_name", "namespace", "pod_labels", "pod_name",
]
REPORT_COLUMNS = ["event_count"] + DETAIL_COLUMNS
# CSV header of the container report, in column order.
REPORT_HEADER = [
    "eventCount", "endpoint.name", "agent.uuid", "k8sCluster.containerImage",
    "k8sCluster.containerImage.sha256", "k8sCluster.containerLabels", "k8sCluster.containerName",
    "k8sCluster.name", "k8sCluster.namespace", "k8sCluster.podLabels", "k8sCluster.podName",
]
NODE_COUNT_COLUMNS = ["agent_uuid", "event_count"]
NODE_COUNT_HEADER = ["agent.uuid", "eventCount"]

SCOPES = ("k8s", "all")

# Container columns checked by the population audit.
CONTAINER_COLUMNS = [
    "container_image", "container_image_sha256", "container_labels", "container_name",
    "cluster_name", "namespace", "pod_labels", "pod_name",
]


def equals_all(**values: str) -> Column:
    """AND of exact, case-sensitive equalities; a null field never matches."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def filter_equals(events: DataFrame, **values: str) -> DataFrame:
    return events.where(equals_all(**values))


def filter_present(events: DataFrame, *columns: str) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(c)
    return events.where(cond)


def is_node_process() -> Column:
    return equals_all(event_type=PROCESS_CREATION, endpoint_type=KUBERNETES_NODE)


def is_standalone_container() -> Column:
    return present("container_image") & not_equal_or_null("endpoint_type", KUBERNETES_NODE)


def filter_not_equals(events: DataFrame) -> DataFrame:
    """Standalone-container events: image present and endpoint not a Kubernetes node."""
    return events.where(is_standalone_container())


def scope_condition(scope: str) -> Column:
    if scope == "k8s":
        return present("cluster_name")
    if scope == "all":
        return present("container_image")
    raise ValueError(f"unknown report scope {scope!r}; use one of {SCOPES}")


def node_process_counts(events: DataFrame) -> DataFrame:
    """(agent_uuid, event_count) of process creations on Kubernetes nodes.

    Null and blank agent ids are one key, ''. Aggregation is partial on each
    task before the shuffle, so a busy node costs one row per task.
    """
    return (events.where(is_node_process())
            .groupBy(blank_key("agent_uuid").alias("agent_uuid"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def container_detail(events: DataFrame, scope: str = "k8s", extra: list[str] | None = None) -> DataFrame:
    """The ten detail columns for every container event of the scope, unchanged."""
    return events.where(scope_condition(scope)).select(*DETAIL_COLUMNS, *(extra or []))


def runtime_activity(events: DataFrame) -> DataFrame:
    """Container activity by runtime, cluster, workload, agent and image: events, process creations, first and last time.

    An event belongs to Kubernetes if it names a cluster or, without an ECS task, comes from
    a Kubernetes node; to ECS if it names a task; and else to a standalone container. Nulls are blank.
    """
    task = present("task_cluster") | present("task_arn") | present("task_service_name")
    runtime = (F.when(present("cluster_name"), F.lit("kubernetes")).when(task, F.lit("ecs"))
               .when(F.col("endpoint_type") == F.lit(KUBERNETES_NODE), F.lit("kubernetes")).otherwise(F.lit("standalone")))

    def by_runtime(kubernetes: Column, ecs: Column, standalone: Column) -> Column:
        return F.when(F.col("runtime") == F.lit("kubernetes"), kubernetes).when(F.col("runtime") == F.lit("ecs"), ecs).otherwise(
            standalone)

    return (events.where(present("cluster_name") | present("container_image") | task).withColumn("runtime", runtime)
            .groupBy("runtime", by_runtime(blank_key("cluster_name"), blank_key("task_cluster"), F.lit("")).alias("cluster"),
                     by_runtime(blank_key("pod_name"), blank_key("task_arn"), blank_key("container_name")).alias("workload"),
                     blank_key("agent_uuid").alias("agent_uuid"), blank_key("container_image").alias("container_image"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == F.lit(PROCESS_CREATION)).alias("process_events"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


def lookup_join(report: DataFrame, counts: DataFrame, key: str = "agent_uuid",
                count_col: str = "event_count") -> DataFrame:
    """Left-join per-key counts onto report rows and put the count first.

    ``counts`` must be unique on ``key`` (it is when built by
    ``node_process_counts`` or read by ``read_lookup``), so every report row
    appears exactly once. The report key is compared with null and blank as ''.
    Mark ``counts`` for broadcast beforehand when its size is known to be small.
    """
    lookup = counts.select(F.col(key).alias("_lookup_key"), F.col(count_col).alias("_lookup_count"))
    joined = report.join(lookup, blank_key(report[key]) == lookup["_lookup_key"], "left")
    rest = [c for c in report.columns]
    return joined.select(F.col("_lookup_count").alias(count_col), *rest)


def join_match_stats(report: DataFrame, key: str = "agent_uuid", count_col: str = "event_count") -> DataFrame:
    """One row: report rows, rows without a count, rows matched through the blank key."""
    return report.agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(F.col(count_col).isNull()).alias("unmatched_rows"),
        F.count_if(F.col(count_col).isNotNull() & (blank_key(key) == F.lit(""))).alias("blank_key_rows"),
    )


def column_population(report: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per container column: rows where it is present, report rows, and an all-blank flag.

    One aggregate pass computes every column's count; the result is reshaped
    into one row per column with ``stack``.
    """
    columns = columns or CONTAINER_COLUMNS
    aggs = [F.count_if(present(c)).alias(f"p{i}") for i, c in enumerate(columns)]
    wide = report.agg(F.count(F.lit(1)).alias("total"), *aggs)
    stacked = ", ".join(f"'{c}', p{i}" for i, c in enumerate(columns))
    sums = " + ".join(f"p{i}" for i in range(len(columns)))
    return wide.selectExpr(
        f"stack({len(columns)}, {stacked}) as (`column`, populated)",
        "total",
        f"(total > 0 and ({sums}) = 0) as all_blank",
    ).select("column", F.col("populated").cast("long"), F.col("total").cast("long"), "all_blank")


def count_by(events: DataFrame, *keys: str) -> DataFrame:
    """Row counts by zero or more keys; null and blank form one group, ''."""
    if not keys:
        return events.agg(F.count(F.lit(1)).alias("event_count"))
    return (events.groupBy(*[blank_key(k).alias(k) for k in keys])
            .agg(F.count(F.lit(1)).alias("event_count")))


def shared_hostnames(events: DataFrame) -> DataFrame:
    """(endpoint_name, agents, events) for host names reported by two or more agents.

    The container report keys node counts by agent id; a host name shared by
    several agents (re-imaged or cloned hosts) is ambiguous to a reader.
    """
    return (events.where(present("endpoint_name") & present("agent_uuid"))
            .groupBy("endpoint_name")
            .agg(F.count_distinct("agent_uuid").alias("agents"), F.count(F.lit(1)).alias("events"))
            .where(F.col("agents") >= 2))


def cluster_namespace_activity(report: DataFrame) -> DataFrame:
    """Per cluster and namespace of a container report: events, pods, containers, rows without a count."""
    return (report.groupBy("cluster_name", blank_key("namespace").alias("namespace"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct(F.when(present("pod_name"), F.col("pod_name"))).alias("pods"),
                 F.count_distinct(F.when(present("container_name"), F.col("container_name"))).alias("containers"),
                 F.count_if(F.col("event_count").isNull()).alias("unmatched_rows")))
