"""Container report: join invariants, CSV round trip, lookup validation, manifests and resume."""

from __future__ import annotations

import glob
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.time import TimeWindow
from tidewatch.operators import telemetry as tm
from tidewatch.plans.report import run_container_report, write_node_counts
from tidewatch.sinks.csv_report import read_report, write_report
from tidewatch.sources.lookup import InvalidLookup, read_lookup
from tidewatch.sources.tables import TELEMETRY_COLUMNS, read_table

T0 = datetime(2026, 3, 2, 0, 17, tzinfo=timezone.utc)


def events(spark, rows):
    """Rows of (ts offset minutes, agent, endpoint type, event type, cluster, image); other fields null."""
    full = []
    for i, (m, agent, etype, evtype, cluster, image) in enumerate(rows):
        rec = {c: None for c in TELEMETRY_COLUMNS}
        rec.update(event_id=i, ts=T0 + timedelta(minutes=m), ingested_at=T0 + timedelta(minutes=m),
                   agent_uuid=agent, endpoint_type=etype, event_type=evtype, cluster_name=cluster,
                   container_image=image)
        full.append(tuple(rec[c] for c in TELEMETRY_COLUMNS))
    schema = ", ".join(f"{c} {'long' if c == 'event_id' else 'timestamp' if c in ('ts', 'ingested_at') else 'string'}"
                       for c in TELEMETRY_COLUMNS)
    return spark.createDataFrame(full, schema)


NODE, PC = "kubernetes node", "Process Creation"


def test_join_never_drops_or_repeats_rows_and_blank_keys_match(spark):
    ev = events(spark, [
        (0, "a", NODE, PC, "c1", "img"), (1, "a", NODE, PC, None, None), (2, None, NODE, PC, None, None),
        (3, "", NODE, "DNS", "c1", None), (4, "b", "server", PC, "c1", None), (5, "a", NODE, "DNS", "c1", "img"),
        (5, "a", NODE, "DNS", "c1", "img"),
    ])
    counts = tm.node_process_counts(ev)
    assert {r["agent_uuid"]: r["event_count"] for r in counts.collect()} == {"a": 2, "": 1}
    report = tm.lookup_join(tm.container_detail(ev, "k8s"), counts)
    rows = report.collect()
    assert len(rows) == 5
    assert sorted((r["agent_uuid"], r["event_count"]) for r in rows if r["agent_uuid"] != "b") == \
        [("", 1), ("a", 2), ("a", 2), ("a", 2)]
    assert [r["event_count"] for r in rows if r["agent_uuid"] == "b"] == [None]
    stats = tm.join_match_stats(report).first()
    assert (stats["report_rows"], stats["unmatched_rows"], stats["blank_key_rows"]) == (5, 1, 1)


def test_scope_all_is_not_a_superset(spark):
    ev = events(spark, [(0, "a", NODE, "DNS", "c1", None), (1, "a", "server", "DNS", None, "img")])
    assert tm.container_detail(ev, "k8s").count() == 1
    assert tm.container_detail(ev, "all").count() == 1
    assert tm.filter_not_equals(events(spark, [(0, "a", None, "DNS", None, "img")])).count() == 1


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up label text with separators, quotes, line breaks, padding and non-ASCII.
    values = ['a,b', 'say "hi"', 'two\nlines', '  padded  ', 'Zürich ✓', '', None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n long, v string")
    path = str(tmp_path / "r.csv")
    write_report(df, path, ["n", "v"], ["n", "k8sCluster.containerLabels"])
    raw = b"".join(open(f, "rb").read() for f in sorted(glob.glob(path + "/part-*")))
    assert raw.startswith(b"n,k8sCluster.containerLabels\r\n")
    assert b'"say ""hi"""' in raw
    back = read_report(spark, path, ["n", "k8sCluster.containerLabels"], ["n", "v"])
    got = {int(r["n"]): r["v"] for r in back.collect()}
    assert got == {i: (v if v is not None else "") for i, v in enumerate(values)}


def test_a_task_writes_many_rows_to_several_csv_files(spark, tmp_path):
    path = str(tmp_path / "many.csv")
    write_report(spark.range(0, 150_000, 1, 1).select(F.concat(F.lit("line\n"), "id").alias("cell")), path, ["cell"])
    assert len(glob.glob(f"{path}/part-*")) == 2
    back = read_report(spark, path, ["cell"])
    assert (back.count(), back.distinct().count()) == (150_000, 150_000)


def test_lookup_reader_validates(spark, tmp_path):
    good = spark.createDataFrame([("", 3), ("a", 2)], "agent_uuid string, event_count long")
    path = str(tmp_path / "counts.csv")
    write_node_counts(good, path)
    got = {r["agent_uuid"]: r["event_count"] for r in read_lookup(spark, path).collect()}
    assert got == {"": 3, "a": 2}
    with pytest.raises(InvalidLookup):
        read_lookup(spark, str(tmp_path / "missing.csv"))
    bad_header = str(tmp_path / "bad.csv")
    write_report(good, bad_header, ["agent_uuid", "event_count"], ["agent", "count"])
    with pytest.raises(InvalidLookup):
        read_lookup(spark, bad_header)
    dupes = str(tmp_path / "dupes.csv")
    write_report(good.unionByName(good), dupes, ["agent_uuid", "event_count"], ["agent.uuid", "eventCount"])
    with pytest.raises(InvalidLookup):
        read_lookup(spark, dupes)
    text = str(tmp_path / "text.csv")
    write_report(spark.createDataFrame([("a", "x")], "a string, b string"), text, ["a", "b"],
                 ["agent.uuid", "eventCount"])
    with pytest.raises(InvalidLookup):
        read_lookup(spark, text)


def test_resumed_report_equals_single_run_and_manifest_matches_files(spark, sf001, tmp_path):
    telemetry = read_table(spark, sf001, "telemetry")
    window = TimeWindow.of("2026-03-02T00:17:00Z", "2026-03-28T00:00:00")
    one = run_container_report(spark, telemetry, str(tmp_path / "one"), window)
    first = run_container_report(spark, telemetry, str(tmp_path / "two"), window, max_slices=100)
    assert not first["done"]
    again = run_container_report(spark, telemetry, str(tmp_path / "two"), window, max_slices=100)
    assert not again["done"]
    done = run_container_report(spark, telemetry, str(tmp_path / "two"), window)
    assert done["done"]
    cols = tm.REPORT_COLUMNS + ["interval_stamp"]
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    a = sorted(map(tuple, one["rows"].select(cols).collect()), key=key)
    b = sorted(map(tuple, done["rows"].select(cols).collect()), key=key)
    assert a == b
    totals = done["manifest"].first()["totals"]
    assert totals["report_rows"] == len(b)
    outputs = done["manifest"].first()["outputs"]
    per_stamp = {k: v for k, v in outputs.items() if k.startswith("k8s_container_report.csv/")}
    assert sum(per_stamp.values()) == len(b)
    folders = glob.glob(done["export_dir"] + "/k8s_container_report.csv/interval_stamp=*")
    assert {f.removeprefix(done["export_dir"] + "/") for f in folders} == set(per_stamp)
    # Other parameters never reuse saved progress.
    other = run_container_report(spark, telemetry, str(tmp_path / "two"), window, scope="all", max_slices=1)
    assert other["generation_dir"] != done["generation_dir"]
    fresh = run_container_report(spark, telemetry, str(tmp_path / "two"), window, fresh=True, max_slices=1)
    assert fresh["generation_dir"] != done["generation_dir"] and not fresh["done"]


def test_inverted_window_is_an_error():
    with pytest.raises(ValueError):
        TimeWindow.of("2026-03-28T00:00:00", "2026-03-02T00:17:00Z")


def test_column_population_flags_all_blank(spark):
    ev = events(spark, [(0, "a", "server", "DNS", None, "img")]).withColumn("container_image", F.lit(""))
    out = {r["column"]: r for r in tm.column_population(ev).collect()}
    assert out["container_image"]["total"] == 1 and out["container_image"]["all_blank"]
