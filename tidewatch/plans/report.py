"""Container report jobs.

``container_report`` is the flagship: every Kubernetes container event in a
window with its node's process-creation count over the whole window.

Plan shape: two pruned scans of the telemetry window. The node counts are a
partial+final aggregate over four columns; they are stored once, and Spark
broadcasts them while their size allows it, so the wide report rows are not
shuffled. Beyond that the join is a shuffle join and adaptive execution
splits the hot keys (blank agent ids, busy nodes).

``run_container_report`` is the restartable job that writes the lookup, the
report (optionally split into window-anchored intervals), CSV exports and a
manifest; see its docstring.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import present
from tidewatch.functions.time import TimeWindow, bucket_index
from tidewatch.operators import audit as au
from tidewatch.operators import intervals as iv
from tidewatch.operators import telemetry as tm
from tidewatch.operators.joins import materialize
from tidewatch.plans.defaults import REPORT_WINDOW, REPORT_WINDOW_END, REPORT_WINDOW_START
from tidewatch.session import new_work_dir, pin_utc
from tidewatch.sinks.csv_report import read_report, write_report
from tidewatch.sinks.manifest import manifest_frame, write_manifest
from tidewatch.sources.lookup import read_lookup, read_lookup_checked
from tidewatch.sources.tables import read_table
from tidewatch.sources.window import scan_window as scan

NODE_COUNTS_FILE = "{scope}_node_process_counts.csv"
REPORT_FILE = "{scope}_container_report.csv"


def telemetry_in_window(spark: SparkSession, data_dir: str, window: TimeWindow = REPORT_WINDOW) -> DataFrame:
    pin_utc(spark)
    return scan(read_table(spark, data_dir, "telemetry"), window)


def report_with_counts(events: DataFrame, scope: str = "k8s", extra: list[str] | None = None,
                       counts: DataFrame | None = None) -> DataFrame:
    """Container detail rows of ``scope`` with the node count first.

    The counts are stored once, so Spark knows their size and broadcasts them
    when they are small.
    """
    if counts is None:
        counts = materialize(tm.node_process_counts(events), "node-counts")
    return tm.lookup_join(tm.container_detail(events, scope, extra), counts)


# ---- standard runs, one per report -------------------------------------------------

def scan_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every telemetry event in the standard window given as ISO 8601 text."""
    window = TimeWindow.of(REPORT_WINDOW_START, REPORT_WINDOW_END)
    return telemetry_in_window(spark, data_dir, window)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process-creation events from Kubernetes nodes in the window, full rows."""
    return tm.filter_equals(telemetry_in_window(spark, data_dir),
                            event_type=tm.PROCESS_CREATION, endpoint_type=tm.KUBERNETES_NODE)


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in the window that carry a Kubernetes cluster name, full rows."""
    return tm.filter_present(telemetry_in_window(spark, data_dir), "cluster_name")


def filter_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standalone-container events in the window, null endpoint type included."""
    return tm.filter_not_equals(telemetry_in_window(spark, data_dir))


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts by event type and endpoint type in the window."""
    return tm.count_by(telemetry_in_window(spark, data_dir), "event_type", "endpoint_type")


def node_process_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-agent process-creation counts on Kubernetes nodes over the window."""
    return tm.node_process_counts(telemetry_in_window(spark, data_dir))


def container_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten container detail columns of every Kubernetes container event."""
    return tm.container_detail(telemetry_in_window(spark, data_dir), "k8s")


def container_report_rows(spark: SparkSession, data_dir: str, scope: str = "k8s") -> DataFrame:
    """Report rows of ``scope`` with the node count first, as a plan (nothing written)."""
    return report_with_counts(telemetry_in_window(spark, data_dir), scope)


def container_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report, scope k8s: node count followed by the ten detail columns.

    Runs the report job: node-count lookup, report CSV and manifest are written
    under a new folder of the shared checkpoint root; returns the committed rows.
    """
    result = run_container_report(spark, read_table(spark, data_dir, "telemetry"),
                                  new_work_dir(spark, "container-report"), REPORT_WINDOW, scope="k8s", split=None)
    return result["rows"].select(*tm.REPORT_COLUMNS)


def container_report_all_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of scope all: every event with a container image, with its node count (job run, rows returned)."""
    result = run_container_report(spark, read_table(spark, data_dir, "telemetry"),
                                  new_work_dir(spark, "container-report-all"), REPORT_WINDOW, scope="all", split=None)
    return result["rows"].select(*tm.REPORT_COLUMNS)


def runtime_container_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All container activity whatever its runtime, written as CSV; returns the report rows."""
    report = materialize(tm.runtime_activity(telemetry_in_window(spark, data_dir)), "runtime-report")
    write_report(report, f"{new_work_dir(spark, 'runtime-report')}/{REPORT_FILE.format(scope='runtime')}", report.columns)
    return report


def lookup_join_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows, rows without a count, and rows matched through the blank key."""
    return tm.join_match_stats(container_report_rows(spark, data_dir))


def shared_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host names reported by two or more agents in the window."""
    return tm.shared_hostnames(telemetry_in_window(spark, data_dir))


def agent_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents that sent nothing for six hours or more: holes in the report that aren't idle hosts."""
    return au.agent_silences(telemetry_in_window(spark, data_dir), REPORT_WINDOW)


def cluster_namespace_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report summarised per cluster and namespace."""
    return tm.cluster_namespace_activity(container_report_rows(spark, data_dir))


def column_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container column: how many scope-all report rows have it populated."""
    events = telemetry_in_window(spark, data_dir)
    return tm.column_population(tm.container_detail(events, "all"))


def time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows per 60-minute slice of the window, empty slices included."""
    events = telemetry_in_window(spark, data_dir)
    return iv.time_slices(events.where(present("cluster_name")), REPORT_WINDOW)


def assign_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows per non-empty 6-hour interval anchored at the window start."""
    events = telemetry_in_window(spark, data_dir)
    return iv.assign_interval(events.where(present("cluster_name")), REPORT_WINDOW)


def container_report_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report with its 6-hour interval start and stamp on every row.

    Runs the split report job: one CSV folder per non-empty interval stamp and
    a manifest with rows per output; returns the committed rows.
    """
    result = run_container_report(spark, read_table(spark, data_dir, "telemetry"),
                                  new_work_dir(spark, "container-report-split"), REPORT_WINDOW, scope="k8s",
                                  split=iv.SPLIT)
    return result["rows"].select(*tm.REPORT_COLUMNS, "interval_start", "interval_stamp")


def node_counts_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node process-creation counts per agent per window-anchored day."""
    return iv.node_counts_by_interval(telemetry_in_window(spark, data_dir), REPORT_WINDOW)


def coverage_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Kubernetes, ECS, image and standalone event counts, empty days included."""
    return iv.coverage_by_interval(telemetry_in_window(spark, data_dir), REPORT_WINDOW)


# ---- writing jobs -------------------------------------------------------------------

def save_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the node counts as a CSV lookup sorted by key and return what reads back."""
    out = new_work_dir(spark, "node-counts")
    path = f"{out}/{NODE_COUNTS_FILE.format(scope='k8s')}"
    write_node_counts(node_process_counts(spark, data_dir), path)
    return read_lookup(spark, path)


def read_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the node counts, then reload them through the validating lookup reader."""
    return save_node_counts(spark, data_dir)


def write_node_counts(counts: DataFrame, path: str) -> None:
    """Lookup CSV with header agent.uuid,eventCount, rows ascending by key.

    ``orderBy`` range-partitions the keys, so part files are in key order and
    each is sorted; the blank key is an empty cell.
    """
    write_report(counts.orderBy("agent_uuid"), path, tm.NODE_COUNT_COLUMNS, tm.NODE_COUNT_HEADER)


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flagship report as CSV and return the file's rows read back as text."""
    out = new_work_dir(spark, "report-csv")
    path = f"{out}/{REPORT_FILE.format(scope='k8s')}"
    write_report(container_report_rows(spark, data_dir), path, tm.REPORT_COLUMNS, tm.REPORT_HEADER)
    return read_report(spark, path, tm.REPORT_HEADER, tm.REPORT_COLUMNS)


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flagship report job (no split) and return its manifest."""
    out = new_work_dir(spark, "report-run")
    result = run_container_report(spark, read_table(spark, data_dir, "telemetry"), out,
                                  REPORT_WINDOW, scope="k8s", split=None, export_csv=True)
    return result["manifest"].select("command", "window_start", "window_end", "scope",
                                     "totals", "outputs")


# ---- restartable report job ---------------------------------------------------------

def parameter_fingerprint(window: TimeWindow, scope: str, slice_width: timedelta,
                          split: timedelta | None) -> str:
    params = {"window": window.describe(), "scope": scope,
              "slice_us": int(slice_width / timedelta(microseconds=1)),
              "split_us": int(split / timedelta(microseconds=1)) if split else None}
    return hashlib.sha256(json.dumps(params, sort_keys=True).encode()).hexdigest()[:16]


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def run_container_report(spark: SparkSession, telemetry: DataFrame, out_dir: str,
                         window: TimeWindow, scope: str = "k8s",
                         slice_width: timedelta = iv.SLICE, split: timedelta | None = iv.SPLIT,
                         fresh: bool = False, max_slices: int | None = None,
                         export_csv: bool = True) -> dict:
    """Restartable container report.

    State lives under ``out_dir/<fingerprint>``, where the fingerprint covers
    the window, scope, slice and split, so a run with other parameters never
    reuses it. Each invocation:

    1. Computes the node counts over the whole window once and commits them as
       the lookup CSV before any detail row is written.
    2. Takes the slices not yet logged as committed (at most ``max_slices``,
       in order), computes their report rows in one job and commits them as a
       new Parquet batch folder, then appends the batch to the progress log.
       Only logged batches are output, so a batch whose job died before
       logging is never counted and its slices are redone exactly once.
    3. When every slice is committed, exports the CSV report (one folder per
       interval stamp when split) and writes the manifest, with totals read
       back from the committed output.

    ``fresh`` starts a new generation and ignores earlier progress. Returns a
    dict with ``done``, ``rows`` (committed report rows) and, when done,
    ``manifest``.
    """
    pin_utc(spark)
    root = f"{out_dir.rstrip('/')}/{parameter_fingerprint(window, scope, slice_width, split)}"
    generations = _read_or_none(spark, f"{root}/_generations", "generation string, started string")
    if fresh or generations is None or generations.limit(1).count() == 0:
        generation = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (spark.createDataFrame([(generation, generation)], "generation string, started string")
         .coalesce(1).write.mode("append").parquet(f"{root}/_generations"))
    else:
        generation = generations.orderBy(F.desc("generation")).first()["generation"]
    gen_dir = f"{root}/{generation}"
    events = scan(telemetry, window)

    # Node counts go to a new attempt folder; the log names the attempt that committed,
    # so a folder left by an interrupted attempt is never read and never overwritten.
    counts_log = _read_or_none(spark, f"{gen_dir}/_counts", "path string")
    counts_row = None if counts_log is None else counts_log.first()
    if counts_row is None:
        counts_path = f"{gen_dir}/counts-{uuid.uuid4().hex[:8]}/{NODE_COUNTS_FILE.format(scope=scope)}"
        write_node_counts(tm.node_process_counts(events), counts_path)
        (spark.createDataFrame([(counts_path,)], "path string").coalesce(1)
         .write.mode("append").parquet(f"{gen_dir}/_counts"))
    else:
        counts_path = counts_row["path"]
    counts, node_keys = read_lookup_checked(spark, counts_path)

    progress_schema = "batch string, slice_no int"
    progress = _read_or_none(spark, f"{gen_dir}/_progress", progress_schema)
    # The log has one row per committed slice, so it is small enough to read once here.
    logged = [] if progress is None else [(r["batch"], r["slice_no"]) for r in progress.collect()]
    done_slices = {slice_no for _, slice_no in logged}
    batches = {batch for batch, _ in logged}
    n_slices = window.bucket_count(slice_width)
    pending = [i for i in range(n_slices) if i not in done_slices]
    if max_slices is not None:
        pending = pending[:max_slices]
    if pending:
        batch = f"batch-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        lo, hi = pending[0], pending[-1]
        # Literal time bounds of the batch reach the Parquet reader; the slice list
        # then drops any committed slice that lies between the pending ones.
        batch_window = TimeWindow(window.start + slice_width * lo,
                                  min(window.start + slice_width * (hi + 1), window.end))
        rows = scan(events, batch_window).withColumn("_slice", bucket_index("ts", window, slice_width))
        rows = rows.where(F.col("_slice").isin(pending))
        report = report_with_counts(rows, scope, extra=["ts"], counts=counts)
        if split is not None:
            report = iv.with_interval(report, window, split)
        (report.drop("interval_no").write.mode("errorifexists")
         .parquet(f"{gen_dir}/committed/{batch}"))
        (spark.createDataFrame([(batch, i) for i in pending], progress_schema)
         .coalesce(1).write.mode("append").parquet(f"{gen_dir}/_progress"))
        done_slices.update(pending)
        batches.add(batch)

    result = {"done": len(done_slices) == n_slices, "generation_dir": gen_dir,
              "counts_path": counts_path}
    committed = _batch_rows(spark, gen_dir, batches)
    result["rows"] = committed
    if not result["done"]:
        return result

    report_name = REPORT_FILE.format(scope=scope)
    outputs: dict[str, int] = {NODE_COUNTS_FILE.format(scope=scope): node_keys}
    # One aggregate over the committed rows gives rows and unmatched rows per output file.
    per_file: dict[str | None, tuple[int, int]] = {}
    if committed is not None:
        keys = ["interval_stamp"] if split is not None else []
        for r in committed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                              F.count_if(F.col("event_count").isNull()).alias("u")).collect():
            per_file[r["interval_stamp"] if split is not None else None] = (int(r["n"]), int(r["u"]))
    report_rows = sum(n for n, _ in per_file.values())
    unmatched = sum(u for _, u in per_file.values())
    if export_csv and committed is not None:
        export_dir = f"{gen_dir}/export-{uuid.uuid4().hex[:8]}"
        if split is not None:
            write_report(committed, f"{export_dir}/{report_name}", tm.REPORT_COLUMNS, tm.REPORT_HEADER,
                         partition_by=["interval_stamp"])
            for stamp_text, (n, _) in per_file.items():
                outputs[f"{report_name}/interval_stamp={stamp_text}"] = n
        else:
            write_report(committed, f"{export_dir}/{report_name}", tm.REPORT_COLUMNS, tm.REPORT_HEADER)
            outputs[report_name] = report_rows
        result["export_dir"] = export_dir
    manifest = manifest_frame(
        spark, "container_report", window_start=window.start, window_end=window.end, scope=scope,
        totals={"node_keys": node_keys, "report_rows": report_rows, "unmatched_rows": unmatched},
        outputs=outputs,
        parameters={"slice_minutes": slice_width / timedelta(minutes=1),
                    "split_hours": (split / timedelta(hours=1)) if split else None})
    write_manifest(manifest, f"{gen_dir}/manifest-{uuid.uuid4().hex[:8]}.json")
    result["manifest"] = manifest
    return result


def committed_report(spark: SparkSession, gen_dir: str) -> DataFrame | None:
    """Report rows of every batch named in the progress log of a generation."""
    progress = _read_or_none(spark, f"{gen_dir}/_progress", "batch string, slice_no int")
    if progress is None:
        return None
    return _batch_rows(spark, gen_dir, {r[0] for r in progress.select("batch").distinct().collect()})


def _batch_rows(spark: SparkSession, gen_dir: str, batches: set[str]) -> DataFrame | None:
    if not batches:
        return None
    return spark.read.parquet(*[f"{gen_dir}/committed/{b}" for b in sorted(batches)]).drop("ts")
