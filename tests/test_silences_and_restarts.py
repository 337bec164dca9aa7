"""Agent silences, effective blocklists, landed number text, and bulk alert runs that die half-way."""

from __future__ import annotations

import pytest
from tidewatch.operators import blocklist as bl
from tidewatch.operators import coverage as cv
from tidewatch.operators.alerts import AlertActions
from tidewatch.operators.scopes import scope_closure, select_scopes
from tidewatch.plans import alerts
from tidewatch.sinks.snapshot import read_current


def test_effective_blocklist_names_the_nearest_scope(spark):
    scopes = spark.createDataFrame([(1, "tenant", "T", None), (2, "account", "A", 1), (3, "group", "G", 2),
                                    (4, "group", "G", 1)],
                                   "scope_id long, scope_type string, scope_name string, parent_id long")
    # Made-up hashes: entry 11 carries the same one in both columns.
    entries = spark.createDataFrame(
        [(10, "AA", None, "linux", "black_hash", 1), (11, " aa", "aa", "linux", "black_hash", 2),
         (12, "bb", None, "macos", "white_hash", 3)],
        "id long, value string, sha256_value string, os_type string, type string, scope_id long").selectExpr(
        "*", "'' scope_path", "'' scope_name", "'' source")
    got = bl.effective_blocklist(entries, scopes, scope_closure(scopes))
    assert sorted(map(tuple, got.collect())) == [(3, "aa", "linux", 2, 2), (4, "aa", "linux", 1, 1)]
    assert sorted(r[0] for r in select_scopes(scopes, ("account", "A"), 1, "G").collect()) == [1, 2, 3, 4]
    with pytest.raises(ValueError, match="no scope matches"):
        select_scopes(scopes, "A", ("site", "A"))


def test_coverage_counts_by_hand(spark):
    columns = ["event_type", "endpoint_type", "cluster_name", "container_image", "task_cluster", "task_arn",
               "task_service_name"]
    rows = [("Process Creation", None, "c1", "i1", None, None, None), ("IP Connect", "server", "", "i1", "t", "arn", ""),
            ("Process Creation", "server", None, None, None, None, None)]
    events = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    breakdown = cv.coverage_breakdown(events)
    assert {(r["probe"], r["key"]): r["event_count"] for r in breakdown.collect()} == {
        ("process_endpoint_types", ""): 1, ("process_endpoint_types", "server"): 1, ("k8s_clusters", "c1"): 1,
        ("k8s_images", "i1"): 2, ("ecs_clusters", "t"): 1, ("ecs_task_events", None): 1, ("container_events", None): 2}
    for some in (events, events.limit(0)):
        summary = cv.coverage_summary(some).first()
        assert cv.summary_from_breakdown(cv.coverage_breakdown(some)).first() == summary
    assert tuple(cv.coverage_summary(events).first()) == (1, 1, 2, True, True)


def test_run_that_dies_after_publishing_adds_its_note_once(spark, sf01, tmp_path, monkeypatch):
    def run():
        return alerts.run_bulk_resolve(spark, sf01, str(tmp_path), AlertActions(note="once only"), apply=True, run_id="r")

    def die(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(alerts, "_write_outputs", die)
        with pytest.raises(RuntimeError):
            run()
    again = run()
    assert again["done"]
    noted = read_current(spark, again["table_root"]).selectExpr("size(filter(notes, n -> n = 'once only')) n")
    assert {r["n"] for r in noted.where("n > 0").distinct().collect()} == {1}


def test_results_saved_by_half_are_not_read(spark, sf01, tmp_path):
    def run(**more):
        return alerts.run_bulk_resolve(spark, sf01, str(tmp_path), AlertActions(resolve=True), apply=True, run_id="r",
                                       batch_size=7, **more)

    first = run(max_batches=1)
    # Made-up leftovers of an interrupted invocation.
    spark.createDataFrame([("x", "a", "failure")], alerts.RESULTS_SCHEMA).write.parquet(f"{first['ledger']}/results-left")
    second = run()
    assert second["done"] and second["results"].where("alert_id = 'x'").isEmpty()
    assert {r["outcome"] for r in second["outcomes"].collect()} == {"resolved"}
