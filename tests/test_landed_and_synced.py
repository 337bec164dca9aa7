"""Alert context, feed sync, the landed report and manifests, on hand-made rows."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidewatch.operators.alert_context import _covered, alert_container_context
from tidewatch.plans import triage
from tidewatch.plans.alerts import alert_report_csv
from tidewatch.plans.feed_sync import run_feed_sync
from tidewatch.plans.landed_report import run_landed_report
from tidewatch.sinks.csv_report import read_report
from tidewatch.sinks.manifest import read_manifest
from tidewatch.sinks.snapshot import read_current

DETECTED = datetime(2026, 3, 3, 10, 20, 30, 500, tzinfo=timezone.utc)


def test_alert_context_counts_each_event_once_within_the_span(spark):
    micro, hour = timedelta(microseconds=1), timedelta(hours=1)
    # Made-up deliveries: (event, time before detection, agent, image, cluster).
    rows = [(1, timedelta(0), "a", "i1", "c2"), (1, timedelta(0), "a", "i1", "c2"), (2, -micro, "a", "late", "c"),
            (3, 24 * hour, "a", "early", "c"), (4, 24 * hour - micro, "a", "i2", ""), (5, 5 * hour, "a", "i2", "c1"),
            (5, 9 * hour, "a", "i3", None), (6, 23 * hour, "a", "", "none"), (7, 30 * hour, "a", "i9", "c"),
            (7, hour, "a", "I1", "c1"), (8, hour, "A", "other", "c"), (9, hour, "", "blank", "c"), (10, 12 * hour, "a", "i1", "c1")]
    telemetry = spark.createDataFrame([(e, DETECTED - before, a, i, c) for e, before, a, i, c in rows],
                                      "event_id long, ts timestamp, agent_uuid string, container_image string, cluster_name string")
    alerts = spark.createDataFrame(
        [("x", ("h", "a"), DETECTED), ("y", ("h", ""), DETECTED), ("z", None, DETECTED), ("w", ("h", "quiet"), DETECTED),
         ("v", ("h", "a"), DETECTED), ("u", ("h", "a"), DETECTED - 23 * hour)],
        "id string, asset struct<name string, agent_uuid string>, detected_at timestamp")
    got = {r["id"]: r for r in alert_container_context(alerts, telemetry).withColumn(
        "us", F.unix_micros("last_seen")).collect()}
    assert (got["x"]["events"], got["x"]["images"], got["x"]["clusters"]) == (5, ["I1", "i1", "i2", "i3"], ["c1", "c2"])
    assert got["x"]["us"] == int(DETECTED.timestamp()) * 1_000_000 + DETECTED.microsecond
    assert got["v"][1:] == got["x"][1:]
    assert (got["u"]["events"], got["u"]["images"]) == (3, ["early", "i2", "i9"])
    for i, agent in (("y", ""), ("z", None), ("w", "quiet")):
        assert got[i][1:] == (agent, 0, [], [], None, None)


def test_alert_spans_are_covered_once_by_few_blocks(spark):
    spans = [(first, first + minutes) for first in (-70, 0, 5, 63, 1000) for minutes in (0, 1, 2, 7, 9, 64, 130, 1440)]
    rows = _covered(spark.createDataFrame([("a", 1000 * i, *s) for i, s in enumerate(spans)],
                                          "agent_uuid string, end long, first long, last long")).collect()
    for i, (first, last) in enumerate(spans):
        blocks = [r for r in rows if r["end"] == 1000 * i]
        assert sorted(m for r in blocks for m in range(r["at"], r["at"] + r["width"])) == list(range(first + 1, last))
        assert all(r["at"] % r["width"] == 0 for r in blocks) and len(blocks) <= 50


def test_alert_context_does_not_broadcast_spans_or_events(spark, capsys):
    alerts = spark.createDataFrame([("x", ("h", "a"), DETECTED)],
                                   "id string, asset struct<name string, agent_uuid string>, detected_at timestamp")
    telemetry = spark.createDataFrame([(1, DETECTED, "a", "i", "c")],
                                      "event_id long, ts timestamp, agent_uuid string, container_image string, cluster_name string")
    alert_container_context(alerts, telemetry).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [" in line and "Inner" in line]
    assert len(joins) >= 3 and all("SortMergeJoin" in line for line in joins)


def test_feed_sync_touches_only_its_own_entries(spark, tmp_path):
    def day(d):
        return datetime(2026, 1, d, tzinfo=timezone.utc)

    a, b, c, d = ("a" * 40, "b" * 64, "c" * 40, "d" * 40)
    data = str(tmp_path / "data")
    spark.createDataFrame([(1, "tenant", "T", None), (2, "account", "A", 1), (3, "site", "S", 2)],
                          "scope_id long, scope_type string, scope_name string, parent_id long").withColumn(
        "scope_path", F.col("scope_name")).write.parquet(f"{data}/scopes.parquet")
    spark.createDataFrame([
        ("1", f" {a.upper()}\t", "sha1", 3, day(1), day(20)),  # expires between the runs
        ("2", b, "SHA256", 3, day(1), None), ("3", b, "SHA256", 3, day(2), None),
        ("4", c, "SHA1", 3, day(15), None),  # appears between the runs
        ("5", d, "SHA1", 3, day(1), None), ("6", "e" * 32, "MD5", 3, day(1), None), ("7", a, "SHA256", 3, day(1), None)],
        "ioc_id string, value string, type string, scope_id long, created_at timestamp, valid_until timestamp").write.parquet(
        f"{data}/iocs.parquet")
    others = [(10, d.upper(), None, os, "black_hash", 1) for os in ("windows", "macos", "linux")] + [
        (13, d, None, "windows_legacy", "white_hash", 1), (14, b, b, "linux", "black_hash", 3), (15, a, None, "linux", "black_hash", 2)]
    blocklist = spark.createDataFrame(others, "id long, value string, sha256_value string, os_type string, type string, scope_id long")
    for column in ("scope_type", "scope_path", "scope_name", "source", "description", "user_name"):
        blocklist = blocklist.withColumn(column, F.lit("someone"))
    blocklist.withColumn("created_at", F.lit(day(1))).write.parquet(f"{data}/blocklist.parquet")
    before = {tuple(r) for r in spark.read.parquet(f"{data}/blocklist.parquet").collect()}

    table = str(tmp_path / "table")
    changes = []
    for i, as_of in enumerate((day(10), day(20), day(20))):
        result = run_feed_sync(spark, data, table, str(tmp_path / f"run{i}"), as_of, apply=True)
        changes.append({(r["hash"][0], r["os_type"], r["change"]) for r in result["report"].collect()})
        state = read_current(spark, table)
        assert {tuple(r) for r in state.where("user_name <> 'feed-sync'").collect()} == before
        made = {(r["value"] or r["sha256_value"])[0] + r["os_type"] for r in state.where("user_name = 'feed-sync'").collect()}
        assert made == {h + os for h, os, change in changes[-1] if change != "removed"}
    three, four = ("windows", "macos", "windows_legacy"), ("windows", "macos", "linux", "windows_legacy")
    kept = {("b", os, "kept") for os in three} | {("d", "windows_legacy", "kept")}
    assert changes[0] == {(h, os, "added") for h in "ab" for os in three} | {("d", "windows_legacy", "added")}
    assert changes[1] == kept | {("a", os, "removed") for os in three} | {("c", os, "added") for os in four}
    assert changes[2] == kept | {("c", os, "kept") for os in four}
    dry = run_feed_sync(spark, data, table, str(tmp_path / "dry"), day(10))
    assert dry["manifest"].first()["dry_run"] and read_current(spark, table).count() == len(before) + 8


def test_landed_report_joins_last_counts_and_sets_errors_aside(spark, tmp_path, capsys):
    def table(values, **more):
        return json.dumps({"status": "success", "columns": [{"name": "eventCount"}, {"name": "agent.uuid"}], "values": values, **more})

    def events(*agents):
        return json.dumps({"status": "success", "matches": [{"attributes": {"agent.uuid": a, "endpoint.name": 'h,"1"'}} for a in agents]})

    # Made-up pages: agent a is counted on pages 1 and 5, and page 5 is read first.
    bodies = [(5, "table", 200, table([[1, "a"], [7, "a"]], omittedEvents=3)), (1, "table", 200, table([
        [{"special": "+infinity"}, "b"], [4, None], [9, "a"], ["text", "c"]])), (2, "events", 200, events("a", "b", None)),
        (3, "events", 200, events("c", "d", "a")), (4, "events", 503, events("a")), (6, "table", 200, json.dumps(
            {"status": "success", "columns": [{"name": "agent.uuid"}], "values": [["a"]]}))]
    pages = spark.createDataFrame([(i, f"r{i}", kind, 1, status, body) for i, kind, status, body in bodies],
                                  "page_id long, request_id string, kind string, page_no int, http_status int, body string")
    out = str(tmp_path / "out")
    result = run_landed_report(spark, pages, out)
    got = {(r["page_id"], r["match_no"]): (r["agent_uuid"], r["event_count"]) for r in result["rows"].collect()}
    assert got == {(2, 1): ("a", 7.0), (2, 2): ("b", math.inf), (2, 3): (None, 4.0), (3, 1): ("c", None), (3, 2): ("d", None),
                   (3, 3): ("a", 7.0)}
    assert [(r["page_id"], r["error"]) for r in result["set_aside"].collect()] == [(4, "http")]
    assert "1 pages of counts leave out 3 events" in capsys.readouterr().err
    saved = read_report(spark, result["counts_path"], ["agent.uuid", "eventCount"]).collect()
    assert sorted(r["agent.uuid"] for r in saved) == ["", "a", "b", "c"]
    totals = read_manifest(spark, f"{out}/manifest.json").first()["totals"]
    assert totals == {"report_rows": 6, "rows_without_count": 2, "omitted_events": 3, "set_aside.http": 1}


def test_manifests_record_scope_ids_and_skipped_hashes(spark, sf001, tmp_path, monkeypatch):
    scopes = spark.read.parquet(f"{sf001}/scopes.parquet")

    def ids(*names):
        return sorted(r["scope_id"] for r in scopes.where(F.col("scope_name").isin(*names)).collect())

    site, account = ("site", "Data Center 5"), "Account 03"
    triage.run_blocklist_add(spark, sf001, str(tmp_path / "add"), target=site)
    triage.run_blocklist_remove(spark, sf001, str(tmp_path / "remove"), target=[account, site], include_children=True)
    triage.run_check(spark, sf001, str(tmp_path / "check"), selector=[account, site])
    read = {n: read_manifest(spark, str(tmp_path / n / "manifest.json")).first() for n in ("add", "remove", "check")}
    assert read["add"]["scope_ids"] == ids("Data Center 5")
    assert read["remove"]["scope_ids"] == read["check"]["scope_ids"] == ids("Data Center 5", account)
    skipped = read_report(spark, str(tmp_path / "add" / "skipped.csv"), ["hash", "hashType"])
    submitted = triage.dedupe_indicators(spark, sf001).where("hash_type = 'md5'")
    assert {r["hash"] for r in skipped.collect()} == {r["hash"] for r in submitted.collect()}
    assert read["add"]["totals"]["skipped_md5"] == submitted.count() > 0

    monkeypatch.setattr("tidewatch.plans.alerts.new_work_dir", lambda *_: str(tmp_path / "alerts"))
    alert_report_csv(spark, sf001)
    assert read_manifest(spark, str(tmp_path / "alerts" / "manifest.json")).first()["scope_ids"] == ids(account, "Account 05")
