"""Readers for the stored security tables.

Tables are Parquet, one folder or file per table under a data folder. Readers
never select all columns eagerly: callers project what they need and Spark
prunes the scan to those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TELEMETRY_COLUMNS = [
    "event_id", "ts", "ingested_at", "agent_uuid", "endpoint_name", "endpoint_type",
    "event_type", "cluster_name", "namespace", "pod_name", "pod_labels", "container_image",
    "container_image_sha256", "container_name", "container_labels", "task_cluster",
    "task_arn", "task_service_name",
]

BLOCKLIST_COLUMNS = [
    "id", "value", "sha256_value", "os_type", "type", "scope_type", "scope_id", "scope_path",
    "scope_name", "source", "description", "created_at", "user_name",
]

ALERT_COLUMNS = [
    "id", "name", "detected_at", "status", "analyst_verdict", "detection_product", "severity",
    "notes", "account_id", "site_id", "group_id", "asset",
]

# Source field names of the telemetry columns, as the event store spells them.
TELEMETRY_FIELD_NAMES = {
    "agent_uuid": "agent.uuid",
    "endpoint_name": "endpoint.name",
    "endpoint_type": "endpoint.type",
    "event_type": "event.type",
    "cluster_name": "k8sCluster.name",
    "namespace": "k8sCluster.namespace",
    "pod_name": "k8sCluster.podName",
    "pod_labels": "k8sCluster.podLabels",
    "container_image": "k8sCluster.containerImage",
    "container_image_sha256": "k8sCluster.containerImage.sha256",
    "container_name": "k8sCluster.containerName",
    "container_labels": "k8sCluster.containerLabels",
    "task_cluster": "task.cluster",
    "task_arn": "task.taskArn",
    "task_service_name": "task.serviceName",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
