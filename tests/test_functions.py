"""Column functions and time helpers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.columns import blank_key, hash_kind, not_equal_or_null, present, scope_label, strip_ws
from tidewatch.functions.time import TimeWindow, bucket_index, bucket_start, stamp

# Python's str.strip() white space, Unicode spaces included.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"


def test_strip_ws_matches_python_strip(spark):
    samples = [SPACES + "abc" + SPACES, " a b ", "　x ", "", SPACES, "​keep​", "ü é"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_hash_kind_vectors(spark):
    a, c, d = "a" * 40, "c" * 64, "d" * 32
    values = [a, c, d, "not hex at all", "abc", "A" * 40, "g" * 40, "０" * 32, None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(hash_kind("v")).collect()]
    assert got == ["sha1", "sha256", "md5", None, None, "sha1", None, None, None]


def test_present_blank_key_and_null_safe_inequality(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("kubernetes node",), ("server",)], "v string")
    rows = df.select(present("v"), blank_key("v"), not_equal_or_null("v", "kubernetes node")).collect()
    assert [r[0] for r in rows] == [False, False, True, True, True]
    assert [r[1] for r in rows] == ["", "", " ", "kubernetes node", "server"]
    assert [r[2] for r in rows] == [True, True, True, False, True]


def test_scope_label_falls_back(spark):
    df = spark.createDataFrame([("p", "n"), (None, "n"), ("", "n"), (None, ""), (None, None)], "p string, n string")
    assert [r[0] for r in df.select(scope_label("p", "n")).collect()] == ["p", "n", "n", "", ""]


def test_window_rejects_empty_and_inverted():
    with pytest.raises(ValueError):
        TimeWindow.of("2026-03-02T00:00:00Z", "2026-03-02T00:00:00Z")
    with pytest.raises(ValueError):
        TimeWindow.of("2026-03-03T00:00:00", "2026-03-02T00:00:00")


def test_naive_bounds_mean_utc():
    w = TimeWindow.of("2026-03-02T00:17:00Z", "2026-03-28T00:00:00")
    assert w.start == datetime(2026, 3, 2, 0, 17, tzinfo=timezone.utc)
    assert w.end == datetime(2026, 3, 28, tzinfo=timezone.utc)
    assert w.bucket_count(timedelta(minutes=60)) == 624


def test_buckets_are_anchored_at_the_window_start(spark):
    w = TimeWindow.of("2026-03-02T00:17:00Z", "2026-03-03T00:00:00Z")
    ts = [datetime(2026, 3, 2, 0, 17, tzinfo=timezone.utc), datetime(2026, 3, 2, 6, 16, 59, tzinfo=timezone.utc),
          datetime(2026, 3, 2, 6, 17, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    six = timedelta(hours=6)
    rows = df.select(bucket_index("ts", w, six).alias("i")).select(
        "i", stamp(bucket_start(F.col("i"), w, six))).collect()
    assert [(r[0], r[1]) for r in rows] == [(0, "20260302T001700Z"), (0, "20260302T001700Z"),
                                            (1, "20260302T061700Z")]


def test_scale_conf_sizes_partitions_by_input():
    from tidewatch.session import scale_conf

    big = scale_conf(100 << 40)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
    assert big["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
    mid = scale_conf(50 << 30)
    assert mid["spark.sql.shuffle.partitions"] == "200"
    assert scale_conf(200 << 30)["spark.sql.shuffle.partitions"] == "800"
    assert scale_conf(1)["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "200"
