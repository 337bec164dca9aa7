"""Jobs act on the scopes, alerts and fields they were asked for, and report failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewatch.operators.alerts import AlertActions, AlertFilter
from tidewatch.operators.scopes import scope_closure
from tidewatch.plans import triage
from tidewatch.plans.alerts import run_bulk_resolve


def account_id(spark, data_dir: str, name: str) -> int:
    scopes = spark.read.parquet(os.path.join(data_dir, "scopes.parquet"))
    return scopes.where((F.col("scope_name") == name) & (F.col("scope_type") == "account")).first()["scope_id"]


def test_alert_filter_scope_ids_and_free_fields(spark, sf01, tmp_path):
    other = account_id(spark, sf01, "Account 05")
    flt = AlertFilter(product="EDR", status="NEW", scope_type="account", scope_ids=[other])
    dry = run_bulk_resolve(spark, sf01, str(tmp_path / "dry"), AlertActions(resolve=True), flt,
                           fields=["name", "ticket"])
    assert {r[0] for r in dry["matched"].select("account_id").distinct().collect()} == {other}
    assert dry["report"].columns == ["id", "name", "ticket", "outcome"]
    assert {r[0] for r in dry["report"].select("ticket").distinct().collect()} == {""}
    with pytest.raises(ValueError):
        run_bulk_resolve(spark, sf01, str(tmp_path / "none"), AlertActions(resolve=True),
                         AlertFilter(product="EDR", scope_ids=[-1]))


def test_run_id_used_again_for_other_alerts_starts_anew(spark, sf01, tmp_path):
    first, second = (account_id(spark, sf01, a) for a in ("Account 05", "Account 06"))
    for account in (first, second):
        got = run_bulk_resolve(spark, sf01, str(tmp_path), AlertActions(resolve=True), AlertFilter(
            product="EDR", status="NEW", scope_ids=[account]), apply=True, run_id="same", fields=["name"])
        assert {r[0] for r in got["matched"].select("account_id").distinct().collect()} == {account}


def test_additions_are_checked_at_their_target(spark, sf001, tmp_path):
    args = dict(target="Account 05", apply=True, table_root=str(tmp_path / "table"))
    first = triage.run_blocklist_add(spark, sf001, str(tmp_path / "a"), **args)
    assert first["report"].where("outcome = 'added'").count() > 0
    again = triage.run_blocklist_add(spark, sf001, str(tmp_path / "b"), **args)
    assert again["report"].where("outcome <> 'already-blocked'").count() == 0


def test_unknown_scopes_are_errors(spark, sf001, tmp_path):
    for run in (lambda: triage.run_check(spark, sf001, str(tmp_path / "c"), selector="Acount 03"),
                lambda: triage.run_blocklist_add(spark, sf001, str(tmp_path / "d"), target="Acount 03"),
                lambda: triage.run_blocklist_remove(spark, sf001, str(tmp_path / "e"), target="Acount 03")):
        with pytest.raises(ValueError, match="no scope matches"):
            run()


def test_failed_publishing_is_reported(spark, sf001, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(triage, "publish_snapshot", fail)
    added = triage.run_blocklist_add(spark, sf001, str(tmp_path / "a"), apply=True)["report"]
    assert {r[0] for r in added.select("outcome").distinct().collect()} <= {"failed", "already-blocked"}
    removed = triage.run_blocklist_remove(spark, sf001, str(tmp_path / "r"), apply=True)["report"]
    assert {r[0] for r in removed.select("outcome").distinct().collect()} <= {"delete-failed", "not-found"}


def test_a_scope_above_itself_is_a_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        scope_closure(spark.createDataFrame([(1, None), (2, 2)], "scope_id long, parent_id long"))


def test_date_layout_keeps_every_event_whatever_the_session_zone(spark, tmp_path):
    from tidewatch.functions.time import TimeWindow
    from tidewatch.sinks.layout import write_events_by_date
    from tidewatch.sources.window import scan_window

    events = spark.sql("select 1L event_id, timestamp'2026-03-02 01:00:00Z' ts union all "
                       "select 2L, timestamp'2026-03-02 23:00:00Z'")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        write_events_by_date(events, str(tmp_path / "t"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    stored = spark.read.parquet(str(tmp_path / "t"))
    window = TimeWindow.of("2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z")
    assert scan_window(stored, window).count() == 2
