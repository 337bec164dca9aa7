"""Indicator reading, classification, de-duplication and the layered check."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewatch.operators import indicators as ind
from tidewatch.sources.indicators import clean_lines, read_indicator_files

A, B, C, D = "a" * 40, "b" * 40, "c" * 64, "d" * 32


def lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_id long, line string")


def test_comment_lines_and_blank_lines_are_dropped(spark):
    df = clean_lines(lines(spark, ["# a comment", A, "   ", " " + B + "  # note", "\t\r", "#"]))
    assert [r["value"] for r in df.orderBy("line_id").collect()] == [A, B]


def test_classify_keeps_rejects_with_reason(spark):
    df = ind.classify_indicators(clean_lines(lines(spark, [A, C, D, "not hex", "abc", A.upper()])))
    rows = df.orderBy("line_id").collect()
    assert [r["hash_type"] for r in rows] == ["sha1", "sha256", "md5", None, None, "sha1"]
    assert [r["reason"] for r in rows][3:5] == [ind.REJECT_REASON] * 2
    assert rows[5]["hash"] == A


def test_dedupe_is_case_insensitive_and_keeps_first_position(spark):
    df = ind.dedupe_indicators(ind.classify_indicators(clean_lines(lines(spark, [A.upper(), A, "junk", C]))))
    rows = {r["hash"]: r["pos"] for r in df.collect()}
    assert rows == {A: 1, C: 4}


def test_read_indicator_files_orders_literals_then_files(spark, tmp_path):
    f1 = tmp_path / "a.txt"
    f1.write_text(f"# header\n{B}\n\n{C} # trailing\n")
    df = read_indicator_files(spark, [str(f1)], literal_values=[A])
    assert [r["value"] for r in df.orderBy("line_id").collect()] == [A, B, C]


def blocklist(spark, rows):
    schema = ("id long, value string, sha256_value string, os_type string, type string, scope_type string, "
              "scope_id long, scope_path string, scope_name string, source string")
    return spark.createDataFrame(rows, schema)


def test_index_finds_entries_by_either_hash_in_lower_case(spark):
    bl = blocklist(spark, [(1, A, C, "windows", "black_hash", "account", 10, None, "Acc", "user"),
                           (2, " " + A.upper() + "\t", None, "linux", "black_hash", "site", 11, "", "", "api"),
                           (3, B, None, "linux", "white_hash", "site", 11, None, None, "api"),
                           (4, "", "  ", "linux", "black_hash", "site", 11, None, None, "api")])
    idx = ind.index_entries(bl)
    got = sorted((r["id"], r["hash_column"], r["hash"], r["scope"]) for r in idx.collect())
    assert got == [(1, "sha256_value", C, "Acc"), (1, "value", A, "Acc"), (2, "value", A, "")]


def hashes(spark, values):
    return ind.dedupe_indicators(ind.classify_indicators(clean_lines(lines(spark, values))))


def test_coverage_truth_table(spark):
    # A: on the blocklist; B: in a feed; C: malicious only; D: md5 without a feed hit.
    bl = blocklist(spark, [(1, A, None, "windows", "black_hash", "tenant", 1, None, "Global", "user")])
    iocs = spark.createDataFrame([("i1", B, "sha1", "feed", "Bad"), ("i2", " " + D.upper(), "MD5", None, None)],
                                 "ioc_id string, value string, type string, source string, name string")
    rep = spark.createDataFrame([("c" * 40, "malicious")], "sha1 string, verdict string")
    e = "e" * 32
    h = hashes(spark, [A, B, "c" * 40, D, e, "f" * 40])
    layers = ind.check_layers(h, ind.index_entries(bl), iocs, rep)
    got = {r["hash"]: r["coverage"] for r in layers.collect()}
    assert got == {A: "blocked", B: "blocked", "c" * 40: "reputation-flagged", D: "blocked",
                   e: "unknown-md5", "f" * 40: "not-blocked"}


def test_feed_match_needs_the_matching_type(spark):
    iocs = spark.createDataFrame([("i1", A, "SHA1", "s", "n"), ("i2", B, "SHA1", "s", "n"),
                                  ("i3", A, "SHA256", "s", "n")],
                                 "ioc_id string, value string, type string, source string, name string")
    got = ind.match_threat_intel(hashes(spark, [A]), iocs).collect()
    assert [(r["hash"], r["ioc_id"]) for r in got] == [(A, "i1")]


def test_check_report_with_feed_skipped_and_md5_not_applicable(spark):
    bl = blocklist(spark, [])
    layers = ind.check_layers(hashes(spark, [A, D]), ind.index_entries(bl), None, None)
    rep = ind.check_report(layers, feed_state=ind.LAYER_SKIPPED, reputation_state=ind.LAYER_SKIPPED)
    rows = {r["hash"]: r for r in rep.collect()}
    assert rows[A]["in_threat_intel"] == "skipped" and rows[A]["on_blocklist"] == "no"
    assert rows[D]["on_blocklist"] == "n/a"
    assert rows[A]["reputation_verdict"] == ""


def test_rollup_lists_are_sorted_distinct_and_skip_blanks(spark):
    bl = blocklist(spark, [(1, A, None, "windows", "black_hash", "tenant", 1, "Z", None, ""),
                           (2, A, None, "linux", "black_hash", "site", 2, "A", None, "user"),
                           (3, A, None, "linux", "black_hash", "site", 3, None, "A", "user")])
    h = hashes(spark, [A])
    out = ind.rollup_matches(h, ind.match_blocklist(h, ind.index_entries(bl)),
                             ind.match_threat_intel(h, spark.createDataFrame(
                                 [], "ioc_id string, value string, type string, source string, name string")))
    r = out.first()
    assert (r["blocklist_os_types"], r["blocklist_scopes"], r["blocklist_sources"]) == ("linux,windows", "A,Z", "user")
    assert r["threat_intel_sources"] == "" and r["threat_intel_names"] == ""
    assert out.where(F.col("hash") == A).count() == 1


def test_check_job_layers_and_selectors(spark, sf001, tmp_path):
    import glob

    from tidewatch.plans.triage import run_check

    full = run_check(spark, sf001, str(tmp_path / "full"))
    hashes = full["report"].count()
    assert full["manifest"].first()["totals"]["hashes"] == hashes
    assert glob.glob(str(tmp_path / "full" / "check.csv" / "part-*"))
    assert full["rejected"].count() == full["manifest"].first()["totals"]["rejected"]

    groups_only = run_check(spark, sf001, str(tmp_path / "group"), selector="Default Group")
    assert {r["in_threat_intel"] for r in groups_only["report"].collect()} == {"skipped"}

    off = run_check(spark, sf001, str(tmp_path / "off"), feeds=False, reputation=False)
    rows = off["report"].collect()
    assert {r["in_threat_intel"] for r in rows} == {"skipped"} and {r["reputation_verdict"] for r in rows} == {""}
    assert len(rows) == hashes

    scoped = run_check(spark, sf001, str(tmp_path / "acct"), selector="Account 03", include_children=True)
    on_full = {r["hash"] for r in full["report"].collect() if r["on_blocklist"] == "yes"}
    on_scoped = {r["hash"] for r in scoped["report"].collect() if r["on_blocklist"] == "yes"}
    assert on_scoped <= on_full


def test_file_positions_follow_submission_order_across_splits(spark, tmp_path):
    # Made-up submitted hash files; the small split size forces several blocks per file.
    big = tmp_path / "b_big.txt"
    values = [f"{i:040x}" for i in range(3000)]
    big.write_text("\n".join(values) + "\n")
    small = tmp_path / "a_small.txt"
    small.write_text("# header\n" + A + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_indicator_files(spark, [str(big), str(small)], literal_values=[B])
        got = [r["value"] for r in df.orderBy("line_id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [B, A] + values


def test_empty_blocklist_with_a_feed_hit_and_a_failed_feed_layer(spark):
    bl = blocklist(spark, [])
    iocs = spark.createDataFrame([("i1", A, "SHA1", "feed", "Bad")],
                                 "ioc_id string, value string, type string, source string, name string")
    layers = ind.check_layers(hashes(spark, [A, B]), ind.index_entries(bl), iocs, None)
    rows = {r["hash"]: r for r in ind.check_report(layers, reputation_state=ind.LAYER_SKIPPED).collect()}
    assert (rows[A]["on_blocklist"], rows[A]["in_threat_intel"], rows[A]["coverage"]) == ("no", "yes", "blocked")
    failed = ind.check_report(ind.check_layers(hashes(spark, [A, B]), ind.index_entries(bl), None, None),
                              feed_state=ind.LAYER_ERROR)
    assert {r["in_threat_intel"] for r in failed.collect()} == {"error"}
    assert {r["coverage"] for r in failed.collect()} == {"not-blocked"}
