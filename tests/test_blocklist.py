"""Blocklist plans and updates: OS expansion, idempotent additions, owned-only removals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import blocklist as bl
from tidewatch.operators import indicators as ind
from tidewatch.sources.indicators import clean_lines

A, C = "a" * 40, "c" * 64
SCHEMA = ("id long, value string, sha256_value string, os_type string, type string, scope_type string, "
          "scope_id long, scope_path string, scope_name string, source string, description string, "
          "created_at timestamp, user_name string")


def entries(spark, rows):
    full = [r + (None, None, None) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def hashes(spark, values):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, line string")
    return ind.dedupe_indicators(ind.classify_indicators(clean_lines(lines)))


def test_os_expansion():
    assert bl.expand_os_types(["all"]) == ["windows", "macos", "linux", "windows_legacy"]
    assert bl.expand_os_types(["windows", "windows"]) == ["windows"]
    with pytest.raises(ValueError):
        bl.expand_os_types([])
    with pytest.raises(ValueError):
        bl.expand_os_types(["beos"])


def target(spark):
    return spark.createDataFrame([(10, "account", "Global / Acc", "Acc")],
                                 "scope_id long, scope_type string, scope_path string, scope_name string")


def test_only_missing_pairs_are_added_and_re_applying_adds_nothing(spark):
    base = entries(spark, [(1, A, None, "windows", "black_hash", "account", 10, None, "Acc", "user")])
    scopes = spark.createDataFrame([(10,)], "scope_id long")
    plan = bl.plan_additions(hashes(spark, [A, C, "d" * 32]), base, scopes, ["windows", "linux"])
    got = sorted((r["hash"], r["os_type"], r["outcome"]) for r in plan.collect())
    assert got == [(A, "linux", "would-add"), (A, "windows", "already-blocked"),
                   (C, "linux", "would-add"), (C, "windows", "would-add")]
    added = bl.new_entries(plan, target(spark))
    state = bl.apply_additions(base, added)
    assert state.count() == 4
    sha256_rows = state.where(F.col("sha256_value") == C).collect()
    assert all(r["value"] is None for r in sha256_rows) and len(sha256_rows) == 2
    again = bl.plan_additions(hashes(spark, [A, C]), state, scopes, ["windows", "linux"])
    assert {r["outcome"] for r in again.collect()} == {"already-blocked"}
    assert bl.apply_additions(state, bl.new_entries(again, target(spark))).count() == 4


def test_existence_ignores_scope_among_visible_scopes(spark):
    # The entry sits at the tenant (scope 1); adding at the account (scope 10) sees it.
    base = entries(spark, [(1, A, None, "linux", "black_hash", "tenant", 1, None, "Global", "user")])
    visible = spark.createDataFrame([(1,), (10,)], "scope_id long")
    plan = bl.plan_additions(hashes(spark, [A]), base, visible, ["linux"])
    assert plan.first()["outcome"] == "already-blocked"


def test_removal_covers_owned_entries_only_and_deletes_each_id_once(spark):
    base = entries(spark, [(1, A, C, "windows", "black_hash", "account", 10, None, "Acc", "user"),
                           (2, A, None, "linux", "black_hash", "tenant", 1, None, "Global", "user"),
                           (3, A, None, "macos", "white_hash", "account", 10, None, "Acc", "user")])
    owned = spark.createDataFrame([(10,)], "scope_id long")
    plan = bl.plan_removals(hashes(spark, [A, C, "b" * 40]), base, owned)
    got = sorted((r["hash"], r["outcome"], r["matched_id"]) for r in plan.collect())
    assert got == [(A, "would-remove", "1"), ("b" * 40, "not-found", ""), (C, "would-remove", "1")]
    state = bl.apply_removals(base, plan)
    assert sorted(r["id"] for r in state.collect()) == [2, 3]
    report = bl.removal_outcomes(plan)
    assert {r["outcome"] for r in report.collect()} == {"removed", "not-found"}


def test_dry_run_changes_nothing(spark, sf001, tmp_path):
    from tidewatch.plans.triage import run_blocklist_remove
    from tidewatch.sources.tables import read_table

    result = run_blocklist_remove(spark, sf001, str(tmp_path / "dry"), apply=True, dry_run=True)
    assert {r["outcome"] for r in result["report"].collect()} <= {"would-remove", "not-found"}
    with pytest.raises(FileNotFoundError):
        from tidewatch.sinks.snapshot import read_current
        read_current(spark, result["table_root"])
    assert read_table(spark, sf001, "blocklist").count() > 0


def test_applied_add_twice_is_idempotent(spark, sf001, tmp_path):
    from tidewatch.plans.triage import run_blocklist_add
    from tidewatch.sinks.snapshot import read_current

    root = str(tmp_path / "table")
    first = run_blocklist_add(spark, sf001, str(tmp_path / "r1"), apply=True, table_root=root)
    n1 = read_current(spark, root).count()
    second = run_blocklist_add(spark, sf001, str(tmp_path / "r2"), apply=True, table_root=root)
    assert read_current(spark, root).count() == n1
    assert {r["outcome"] for r in second["report"].collect()} == {"already-blocked"}
    assert "added" in {r["outcome"] for r in first["report"].collect()}
