"""Plan shape: filters reach the scan, columns are pruned, no Python in the hot path, small sides broadcast."""

from __future__ import annotations

import contextlib
import io

from tidewatch.plans import report, triage


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_container_report_pushes_window_and_broadcasts_counts(spark, sf001):
    text = plan_text(report.container_report_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text
    assert "IsNotNull(cluster_name)" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    scan = text[text.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert "task_arn" not in read_schema  # unused columns are pruned from the scan
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_check_has_no_python_udf(spark, sf001):
    text = plan_text(triage.check_indicators(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_date_layout_prunes_partitions_and_keeps_results(spark, sf001, tmp_path):
    from tidewatch.operators.telemetry import node_process_counts
    from tidewatch.plans.defaults import REPORT_WINDOW
    from tidewatch.sinks.layout import write_events_by_date
    from tidewatch.sources.tables import read_table
    from tidewatch.sources.window import scan_window

    flat = read_table(spark, sf001, "telemetry")
    path = str(tmp_path / "telemetry")
    write_events_by_date(flat, path)
    laid_out = spark.read.parquet(path)
    scanned = scan_window(laid_out, REPORT_WINDOW)
    text = plan_text(scanned)
    assert "PartitionFilters: [isnotnull(event_date" in text
    a = sorted(tuple(r) for r in node_process_counts(scanned).collect())
    b = sorted(tuple(r) for r in node_process_counts(scan_window(flat, REPORT_WINDOW)).collect())
    assert a == b and a


def test_large_counts_use_a_shuffle_join_with_the_same_rows(spark, sf001):
    from tidewatch.plans.report import report_with_counts, telemetry_in_window

    events = telemetry_in_window(spark, sf001)
    small = report_with_counts(events, "k8s")
    rows_small = small.collect()
    # Without a threshold Spark treats the stored counts as it would large ones.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        large = report_with_counts(events, "k8s")
        text = plan_text(large)
        rows_large = large.collect()
    finally:
        for k in keys:
            spark.conf.unset(k)
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(map(tuple, rows_small), key=key) == sorted(map(tuple, rows_large), key=key)
