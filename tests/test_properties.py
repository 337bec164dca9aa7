"""Property tests: random inputs (each example one Spark job) against brute-force Python versions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewatch.functions.columns import strip_ws
from tidewatch.operators import alerts as al
from tidewatch.operators import indicators as ind
from tidewatch.sources.indicators import clean_lines

SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       　"
HEX = "0123456789abcdefABCDEF"
PIECES = st.one_of(st.text(alphabet=SPACES, max_size=3), st.text(alphabet=HEX, min_size=30, max_size=66),
                   st.sampled_from(["#", "# note", "g", "０", "x" * 40, "-"]))
LINES = st.lists(st.lists(PIECES, max_size=4).map("".join), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_kind(value: str) -> str | None:
    if value and all(c in HEX for c in value):
        return {32: "md5", 40: "sha1", 64: "sha256"}.get(len(value))
    return None


@SETTINGS
@given(LINES)
def test_strip_matches_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, s string")
    got = {r[0]: r[1] for r in df.select("i", strip_ws("s")).collect()}
    assert got == {i: s.strip() for i, s in enumerate(lines)}


@SETTINGS
@given(LINES)
def test_classification_matches_brute_force(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = {r["line_id"]: (r["value"], r["hash"], r["hash_type"])
           for r in ind.classify_indicators(clean_lines(df)).collect()}
    want = {}
    for i, line in enumerate(lines):
        value = line.split("#", 1)[0].strip()
        if value:
            kind = python_kind(value)
            want[i] = (value, value.lower() if kind else None, kind)
    assert got == want


RESULTS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]), st.sampled_from(["s", "v", "n"]),
                             st.sampled_from(["success", "failure", "skip"])), max_size=30)


@SETTINGS
@given(RESULTS, st.sets(st.sampled_from(["a", "b", "c", "d", "e", "f"]), min_size=1))
def test_fold_matches_brute_force(spark, results, requested):
    req = spark.createDataFrame([(i,) for i in sorted(requested)], "id string")
    res = spark.createDataFrame(results, "alert_id string, action_id string, result string")
    got = {r["id"]: r["outcome"] for r in al.fold_outcomes(req, res).collect()}
    want = {}
    for i in requested:
        seen = {r for a, _, r in results if a == i}
        want[i] = ("failed" if "failure" in seen else "skipped" if "skip" in seen
                   else "resolved" if "success" in seen else "unknown")
    assert got == want


@SETTINGS
@given(st.sets(st.text(alphabet="abcdef0123", min_size=1, max_size=6), max_size=60), st.integers(1, 7),
       st.integers(1, 5))
def test_batches_match_sorted_enumeration(spark, ids, size, partitions):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: (r["pos"], r["batch_no"]) for r in al.assign_batches(df, size, partitions).collect()}
    ordered = sorted(ids, key=lambda s: s.encode("utf-8"))
    assert got == {i: (n + 1, n // size + 1) for n, i in enumerate(ordered)}


SLICES = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.integers(0, 300), st.integers(1, 200),
                            st.integers(0, 3), st.integers(0, 50), st.integers(0, 3)), min_size=1, max_size=25)
