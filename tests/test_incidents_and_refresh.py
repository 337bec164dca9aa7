"""Incidents, floods, retry plans, refreshed alerts and request audits, on hand-made rows and against brute force."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidewatch.operators.alerts import bulk_retry_plan
from tidewatch.operators.incidents import alert_floods, alert_incidents
from tidewatch.operators.landed import request_audit
from tidewatch.plans.alerts import run_refresh_alerts
from tidewatch.sinks.snapshot import read_current

T0 = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)
ALERTS = ("id string, name string, group_id long, asset struct<name string, agent_uuid string>, detected_at timestamp, "
          "status string, account_id long, detection_product string")


def test_incidents_are_the_connected_alerts(spark):
    rng = random.Random(9)
    rows = [(f"{i:03d}", rng.choice(["n1", "n2", "N1", "", None]), rng.randrange(3),
             rng.choice([None, ("h", None), ("h", ""), *[("h", f"a{k}") for k in range(12)]]),
             T0 + timedelta(minutes=rng.randrange(0, 6000, 20))) for i in range(250)]
    alerts = spark.createDataFrame([(*r, "NEW", 1, "EDR") for r in rows], ALERTS)
    incident = {r[0]: r[0] for r in rows}

    def linked(x, y):
        host = x[3] and y[3] and x[3][1] and x[3][1] == y[3][1]
        return abs(x[4] - y[4]) <= timedelta(hours=1) and (host or (x[1] and x[1:3] == y[1:3]))

    for x in rows:
        for y in rows:
            if linked(x, y):
                low, high = sorted((incident[x[0]], incident[y[0]]))
                incident = {k: low if v == high else v for k, v in incident.items()}
    got = alert_incidents(alerts).collect()
    assert {r["id"]: r["incident_id"] for r in got} == incident and len(got) == len(rows)
    times = {r[0]: r[4] for r in rows}
    members = {i: [k for k, v in incident.items() if v == i] for i in set(incident.values())}
    assert 20 < len(members) < 240
    spans = alert_incidents(alerts).select("id", "alerts", F.unix_micros("started_at"), F.unix_micros("ended_at")).collect()
    for i, n, start, end in spans:
        mine = [int(times[k].timestamp()) * 1_000_000 for k in members[incident[i]]]
        assert (n, start, end) == (len(mine), min(mine), max(mine))


def test_floods_find_the_busiest_span_from_any_moment(spark):
    hours = [0, 0, 5, 23.5, 24, 40, 40, 47.5, 47.9, 100]
    rows = [(str(i), "n", 1, None, T0 + timedelta(hours=h), "NEW", 1, "EDR") for i, h in enumerate(hours)]
    rows += [("x", None, 1, None, T0, "NEW", 1, "EDR"), ("y", "", 1, None, T0, "NEW", 1, "EDR"), ("z", "n", 1, None, T0, "new", 1, "EDR")]
    got = {r["name"]: r for r in alert_floods(spark.createDataFrame(rows, ALERTS)).withColumn("us", F.unix_micros("peak_start")).collect()}
    assert (got["n"]["alerts"], got["n"]["peak_alerts"]) == (10, 5)
    assert got["n"]["us"] == int((T0 + timedelta(hours=24)).timestamp()) * 1_000_000
    assert got[None]["peak_alerts"] == got[""]["peak_alerts"] == 1


def test_retry_plan_names_failed_and_missing_actions(spark):
    results = spark.createDataFrame(
        [("r1", "a", "x", "success"), ("r1", "a", "x", "failure"), ("r1", "a", "y", "skip"), ("r1", "b", "x", "success"),
         ("r1", "gone", "y", "failure"), ("r1", "c", "x", "success"), ("r1", "c", "y", "success"), ("r2", "c", "x", "failure")] * 2,
        "run_id string, alert_id string, action_id string, result string")
    alerts = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    got = {tuple(r) for r in bulk_retry_plan(results, alerts, batch_size=1).collect()}
    assert got == {("r1", "a", "x", "failed", 1), ("r1", "b", "y", "missing", 2), ("r2", "c", "x", "failed", 1)}


def landed_pages(spark, rows):
    return spark.createDataFrame([(i, request, kind, no, T0 + timedelta(minutes=at), status, json.dumps(body))
                                  for i, request, kind, no, at, status, body in rows],
                                 "page_id long, request_id string, kind string, page_no int, fetched_at timestamp, "
                                 "http_status int, body string")


def test_requests_are_complete_only_with_every_page_and_an_end(spark):
    def events(n):
        return {"status": "success", "matches": [{}] * n, "continuationToken": "t"}

    def listing(cursor):
        return {"data": [], "pagination": {"nextCursor": cursor}}

    table = {"status": "success", "columns": [{"name": "agent.uuid"}], "values": []}
    pages = landed_pages(spark, [  # made-up requests
        (1, "whole", "events", 1, 0, 200, events(2)), (2, "whole", "events", 2, 0, 200, events(0)),
        (3, "open", "events", 1, 0, 200, events(1)), (4, "hole", "iocs", 1, 0, 200, listing("n")), (5, "hole", "iocs", 3, 0, 200, listing("")),
        (6, "again", "iocs", 1, 0, 503, listing(None)), (7, "again", "iocs", 1, 0, 200, listing(None)),
        (8, "less", "table", 1, 0, 200, {**table, "omittedEvents": 4}), (9, "failed", "iocs", 2, 0, 500, listing(None))])
    got = {r["request_id"]: tuple(r)[2:] for r in request_audit(pages).collect()}
    assert got == {"whole": (2, 0, 0, True, True), "open": (1, 0, 0, False, False), "hole": (3, 1, 0, True, False),
                   "again": (1, 0, 0, True, True), "less": (1, 0, 4, True, False), "failed": (2, 2, 0, False, False)}


def test_refreshing_alerts_twice_changes_nothing_more(spark, tmp_path):
    def page(*nodes):
        return {"data": {"alerts": {"edges": [{"node": n} for n in nodes]}}}

    # Made-up pages: alert a is landed three times; the page fetched last has the smaller id.
    landed_pages(spark, [
        (5, "r", "alerts", 1, 1, 200, page({"id": "a", "status": "NEW", "name": "old"})),
        (2, "r", "alerts", 2, 9, 200, page({"id": "a", "status": "OPEN"}, {"id": "a", "status": "RESOLVED"}, {"id": "", "name": "x"}, None)),
        (6, "r", "alerts", 3, 10, 500, page({"id": "a", "status": "LOST"})),
        (7, "r", "alerts", 4, 2, 200, page({"id": "new", "severity": "LOW"}, {"id": "same", "status": "NEW"}))]).write.parquet(
        f"{tmp_path}/api_pages.parquet")
    stored = spark.createDataFrame([(i, "n", "NEW", None, "EDR", "HIGH", ["note"]) for i in ("a", "same", "quiet")],
                                   "id string, name string, status string, analyst_verdict string, detection_product string, "
                                   "severity string, notes array<string>").withColumn("detected_at", F.lit(T0))
    stored.write.parquet(f"{tmp_path}/alerts.parquet")
    runs = [run_refresh_alerts(spark, str(tmp_path), f"{tmp_path}/table", f"{tmp_path}/out{i}") for i in range(2)]
    first = {r["id"]: r for r in runs[0].collect()}
    assert {i: r["change"] for i, r in first.items()} == {"a": "updated", "new": "added", "same": "unchanged", "quiet": "unchanged"}
    assert (first["a"]["status"], first["a"]["name"], first["a"]["notes"]) == ("RESOLVED", "n", ["note"])
    assert {r["change"] for r in runs[1].collect()} == {"unchanged"}
    assert read_current(spark, f"{tmp_path}/table").columns == stored.columns
