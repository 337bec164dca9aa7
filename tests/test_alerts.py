"""Alert matching, batching, actions and outcome folding."""

from __future__ import annotations

import pytest

from tidewatch.operators import alerts as al


def test_fold_precedence_and_unknown(spark):
    requested = spark.createDataFrame([(i,) for i in ["ok", "bad", "skip", "none", "mixed"]], "id string")
    results = spark.createDataFrame([
        ("ok", "a1", "success"), ("ok", "a2", "success"), ("ok", "a2", "success"),
        ("bad", "a1", "failure"), ("skip", "a1", "skip"),
        ("mixed", "a1", "success"), ("mixed", "a1", "failure"), ("mixed", "a2", "skip"),
        ("other", "a1", "success"),
    ], "alert_id string, action_id string, result string")
    got = {r["id"]: r["outcome"] for r in al.fold_outcomes(requested, results).collect()}
    assert got == {"ok": "resolved", "bad": "failed", "skip": "skipped", "none": "unknown", "mixed": "failed"}


def test_batches_of_two(spark):
    ids = spark.createDataFrame([(f"id-{i}",) for i in [5, 3, 1, 4, 2]], "id string")
    rows = al.assign_batches(ids, 2, partitions=3).orderBy("pos").collect()
    assert [r["id"] for r in rows] == ["id-1", "id-2", "id-3", "id-4", "id-5"]
    assert [r["pos"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["batch_no"] for r in rows] == [1, 1, 2, 2, 3]


def test_batches_over_many_ranges_are_dense(spark):
    ids = spark.range(1000).selectExpr("format_string('%05d', id) as id")
    rows = al.assign_batches(ids, 250, partitions=7).collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 1001))
    assert {r["batch_no"] for r in rows} == {1, 2, 3, 4}


def test_enum_values_must_be_identifiers():
    with pytest.raises(ValueError):
        al.AlertActions(status="RESOLVED; drop")
    with pytest.raises(ValueError):
        al.AlertActions()
    with pytest.raises(ValueError):
        al.AlertActions(resolve=True, status="IN_PROGRESS")
    assert al.AlertActions(status="IN_PROGRESS").dry_run_outcome() == "would-in_progress"
    assert al.AlertActions(note="x").dry_run_outcome() == "would-act"


def test_shorthand_splits_on_first_equals_and_trims_only_the_field():
    assert al.parse_shorthand(" severity =a=b ") == ("severity", "a=b ")
    with pytest.raises(ValueError):
        al.parse_shorthand("severity")


def alerts_frame(spark):
    return spark.createDataFrame([
        ("1", "NEW", "Identity", None, None, 10), ("2", "NEW", "EDR", "TRUE_POSITIVE", ["n"], 10),
        ("3", "RESOLVED", "Identity", "FALSE_POSITIVE", [], 11), ("4", None, "Identity", None, None, 10),
    ], "id string, status string, detection_product string, analyst_verdict string, notes array<string>, "
       "account_id long")


def test_clauses_and_scope(spark):
    a = alerts_frame(spark)
    scopes = spark.createDataFrame([(10,)], "scope_id long")
    got = al.match_alerts(a, al.AlertFilter(product="Identity", status="NEW"), scopes)
    assert [r["id"] for r in got.collect()] == ["1"]
    tree = [{"or": [{"fieldId": "status", "stringEqual": {"value": "NEW"}},
                    {"fieldId": "status", "stringEqual": {"value": "RESOLVED"}}]}]
    got = al.match_alerts(a, al.AlertFilter(clauses=tree, scope_ids=[10, 11]))
    assert sorted(r["id"] for r in got.collect()) == ["1", "2", "3"]
    with pytest.raises(ValueError):
        al.AlertFilter().condition()


def test_actions_results_and_new_state(spark):
    a = alerts_frame(spark)
    targets = spark.createDataFrame([("1",), ("3",), ("missing",)], "id string")
    actions = al.AlertActions(status="RESOLVED", verdict="FALSE_POSITIVE", note="closed")
    res = {(r["alert_id"], r["action_id"]): r["result"] for r in al.action_results(a, targets, actions).collect()}
    assert res[("1", al.STATUS_UPDATE)] == "success"
    assert res[("3", al.STATUS_UPDATE)] == "skip" and res[("3", al.VERDICT_UPDATE)] == "skip"
    assert res[("missing", al.ADD_NOTE)] == "failure"
    state = {r["id"]: r for r in al.apply_alert_actions(a, al.action_results(a, targets, actions), actions).collect()}
    assert state["1"]["status"] == "RESOLVED" and state["1"]["notes"] == ["closed"]
    assert state["3"]["notes"] == ["closed"] and state["2"]["status"] == "NEW"


def test_projection_puts_id_first_and_blanks_missing(spark):
    a = spark.createDataFrame([("1", None, ["x"], ("h", None, "linux"))],
                              "id string, name string, notes array<string>, "
                              "asset struct<name:string,agent_uuid:string,os_type:string>")
    r = al.project_alerts(a, ["name", "asset", "notes", "ticket"]).first()
    assert list(r.asDict()) == ["id", "name", "asset", "notes", "ticket"]
    assert r["name"] == "" and r["ticket"] == "" and r["notes"] == '["x"]'
    import json
    assert json.loads(r["asset"]) == {"name": "h", "agent_uuid": None, "os_type": "linux"}


def test_resumed_apply_equals_single_run(spark, sf01, tmp_path):
    from tidewatch.plans.alerts import run_bulk_resolve
    from tidewatch.sinks.snapshot import read_current

    actions = al.AlertActions(status="RESOLVED", note="closed in bulk")
    single = run_bulk_resolve(spark, sf01, str(tmp_path / "one"), actions, apply=True, run_id="r", batch_size=7)
    first = run_bulk_resolve(spark, sf01, str(tmp_path / "two"), actions, apply=True, run_id="r",
                             batch_size=7, max_batches=2)
    assert not first["done"]
    second = run_bulk_resolve(spark, sf01, str(tmp_path / "two"), actions, apply=True, run_id="r", batch_size=7)
    assert second["done"]
    a = sorted(tuple(r) for r in read_current(spark, single["table_root"]).select("id", "status", "notes").collect())
    b = sorted(tuple(r) for r in read_current(spark, second["table_root"]).select("id", "status", "notes").collect())
    assert a == b
    assert {r["outcome"] for r in second["outcomes"].collect()} == {"resolved"}
    # A different run id never reuses the saved progress.
    other = run_bulk_resolve(spark, sf01, str(tmp_path / "two"), actions, apply=True, run_id="r2", batch_size=7,
                             max_batches=1)
    assert other["ledger"] != second["ledger"]
