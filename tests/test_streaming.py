"""Streaming jobs on made-up arrivals: restart without double counting, watermark closing, once-only reports."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidewatch.functions.time import TimeWindow
from tidewatch.sources.tables import TELEMETRY_COLUMNS
from tidewatch.streaming import telemetry as st

T0 = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)
SCHEMA = ", ".join(f"{c} {'long' if c == 'event_id' else 'timestamp' if c in ('ts', 'ingested_at') else 'string'}"
                   for c in TELEMETRY_COLUMNS)


def events(spark, rows):
    """Rows of (event_id, minutes after 10:00, agent, cluster); process creations on nodes."""
    out = []
    for eid, minutes, agent, cluster in rows:
        rec = dict.fromkeys(TELEMETRY_COLUMNS)
        rec.update(event_id=eid, ts=T0 + timedelta(minutes=minutes), ingested_at=T0 + timedelta(minutes=minutes),
                   agent_uuid=agent, endpoint_type="kubernetes node", event_type="Process Creation",
                   cluster_name=cluster)
        out.append(tuple(rec[c] for c in TELEMETRY_COLUMNS))
    return spark.createDataFrame(out, SCHEMA)


def run(query):
    for q in query if isinstance(query, list) else [query]:
        q.awaitTermination()
        assert q.exception() is None


def test_node_counts_survive_a_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    window = TimeWindow.of("2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z")
    first = events(spark, [(1, 0, "a", "c"), (2, 5, "a", "c"), (3, 6, None, "c")])
    second = events(spark, [(4, 30, "a", "c"), (5, 40, "", "c"), (6, 60 * 10, "b", "c"), (7, 60 * 15, "late", "c")])
    first.write.parquet(landing + "/arrival=1")
    schema = first.schema
    run(st.node_counts_query(st.read_landing(spark, landing, schema), window, out, ckpt))
    second.write.parquet(landing + "/arrival=2")
    run(st.node_counts_query(st.read_landing(spark, landing, schema), window, out, ckpt))
    got = {r["agent_uuid"]: r["event_count"] for r in st.latest_counts(spark, out).collect()}
    assert got == {"a": 3, "": 2, "b": 1}  # 01:00 next day falls outside the window


def test_hours_close_after_the_lateness_allowance(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = events(spark, [(1, 0, "a", "c1"), (2, 30, "a", "c1"), (3, 20, "a", "c2")])
    first.write.parquet(landing + "/arrival=1")
    schema = first.schema
    run(st.interval_counts_query(st.read_landing(spark, landing, schema), out, ckpt))
    # 13:30 moves the watermark to 11:30, which closes the 10:00 hour.
    events(spark, [(4, 210, "a", "c1")]).write.parquet(landing + "/arrival=2")
    run(st.interval_counts_query(st.read_landing(spark, landing, schema), out, ckpt))
    # Arrives after its hour was closed: beyond the allowance, so it is not counted.
    events(spark, [(5, 15, "a", "c1")]).write.parquet(landing + "/arrival=3")
    run(st.interval_counts_query(st.read_landing(spark, landing, schema), out, ckpt))
    rows = {(r["cluster_name"], r["interval_start"].hour if r["interval_start"].tzinfo else
             r["interval_start"].replace(tzinfo=timezone.utc).hour, r["event_count"])
            for r in spark.read.parquet(out).withColumn(
                "interval_start", F.col("interval_start")).collect()}
    assert rows == {("c1", 10, 2), ("c2", 10, 1)}


def test_streaming_check_reports_each_hash_once(spark, tmp_path):
    a, b = "a" * 40, "b" * 64
    lines = spark.createDataFrame([(1, "f", 1, a), (2, "f", 2, "junk"), (3, "f", 3, a.upper())],
                                  "line_id long, file_name string, line_no long, line string")
    later = spark.createDataFrame([(4, "g", 1, " " + a), (5, "g", 2, b)],
                                  "line_id long, file_name string, line_no long, line string")
    blocklist = spark.createDataFrame(
        [(1, a, None, "linux", "black_hash", "tenant", 1, "Global", "Global", "user")],
        "id long, value string, sha256_value string, os_type string, type string, scope_type string, "
        "scope_id long, scope_path string, scope_name string, source string")
    iocs = spark.createDataFrame([], "ioc_id string, value string, type string, source string, name string")
    reputation = spark.createDataFrame([], "sha1 string, verdict string")
    landing, out, rej = (str(tmp_path / n) for n in ("in", "out", "rej"))

    def check():
        arriving = st.read_landing(spark, landing, lines.schema)
        query = st.indicator_check_query(arriving, blocklist, iocs, reputation, out, str(tmp_path / "check"))
        run([query, st.rejected_lines_query(arriving, rej, str(tmp_path / "reject"))])
        return query

    lines.write.parquet(landing + "/arrival=1")
    check()
    later.write.parquet(landing + "/arrival=2")
    progress = check().lastProgress
    report = {r["hash"]: r["coverage"] for r in st.read_batches(spark, out).collect()}
    assert report == {a: "blocked", b: "not-blocked"}
    assert st.read_batches(spark, out).count() == 2
    assert [r["value"] for r in spark.read.parquet(rej).collect()] == ["junk"]
    # The second run knows the first one's hash from its state.
    assert [op["numRowsTotal"] for op in progress["stateOperators"]] == [2]


def test_hours_close_by_the_arrival_of_each_row(spark, tmp_path):
    def at(minutes):
        return T0 + timedelta(minutes=minutes)

    # Made-up (event minutes, arrival minutes, cluster): the hour from 10:00 closes at 13:00.
    rows = [(0, 1, "a"), (59, 179, "a"), (59, 180, "a"), (-1, 119, "a"), (-1, 120, "a"), (500, 3, "a"), (5, 6, ""), (5, 6, None),
            (5, 6, "A"), (0, 1, "a"), (60, 400, "b")]
    arrivals = spark.createDataFrame([(at(e), at(i), c) for e, i, c in rows],
                                     "ts timestamp, ingested_at timestamp, cluster_name string")
    want = {(at(0), "a", 3), (at(0), "A", 1), (at(-60), "a", 1), (at(480), "a", 1)}
    results = []
    for cuts in ([], [2, 5, 9]):
        landing, out, ckpt = (str(tmp_path / f"{n}{len(cuts)}") for n in ("in", "out", "ckpt"))
        for i, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            spark.createDataFrame(arrivals.collect()[start:end], arrivals.schema).write.parquet(f"{landing}/arrival={i}")
            run(st.arrival_counts_query(st.read_landing(spark, landing, arrivals.schema), out, ckpt))
        results.append({(r["us"], r["cluster_name"], r["events"]) for r in st.arrival_counts(spark, out).withColumn(
            "us", F.unix_micros("hour_start")).collect()})
    assert results[0] == results[1] == {(int(t.timestamp()) * 1_000_000, c, n) for t, c, n in want}


def test_replayed_batch_is_committed_once(spark, tmp_path):
    root = str(tmp_path / "out")
    first = spark.createDataFrame([(1,)], "x int")
    st.commit_batch(first, root, 0)
    st.commit_batch(spark.createDataFrame([(2,)], "x int"), root, 0)  # a replay of batch 0
    st.commit_batch(spark.createDataFrame([(3,)], "x int"), root, 1)
    assert sorted(r["x"] for r in st.read_batches(spark, root).collect()) == [1, 3]
    assert [r["x"] for r in st.read_batches(spark, root, 0).collect()] == [1]
    first.withColumn("_attempt", F.lit("2-dead")).write.mode("append").parquet(root + "/rows")  # died before logging
    assert st.read_batches(spark, root).count() == 2


def test_many_small_files_make_one_micro_batch(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.range(6).repartition(6).write.parquet(landing)
    arriving = st.read_landing(spark, landing, spark.range(1).schema, max_bytes_per_trigger=1 << 20)
    run(arriving.writeStream.foreachBatch(lambda batch, batch_id: st.commit_batch(batch, out, batch_id)).option(
        "checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    assert spark.read.parquet(f"{out}/_log").count() == 1
    assert st.read_batches(spark, out).count() == 6
