"""What each text filter removes, in every order in which the filters can run.

A text's failures are a mask with one bit for each of five filters. Every mask maps to
a big integer with a 64-bit field for each step of each order (120 orders of five
steps): the field is 1 if the filter at that step acts on such a text. Multiplied by the number
of texts and summed, one addition counts all 600 steps at once, and no field can
overflow into the next: a count stays below 2 ** 64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.words import short_batches, utf8

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
FIELD_BYTES = 8
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no code point
SYMBOLS = b"#$%&*|"
REPEATED = 1 << FILTERS.index("E")


def text_failures(text: bytes) -> int:
    """Mask of the filters A to D that a UTF-8 text fails.

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 % of the
    characters are A-Z. D: it holds any of ``SYMBOLS``.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
              100 * capitals > 10 * len(text.translate(None, CONTINUATION)),
              len(text.translate(None, SYMBOLS)) < len(text))
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def count_failures(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(part, failed, good, toxic, n): texts by part, mask of failed filters and label.

    Filter E fails a text that equals the text of any smaller id. Rows without an id
    never fail it, and of the rows that share the smallest id all pass. Null texts are
    empty; a null part is the empty string. A text is good or toxic if any label of its id says so.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "id": batch["id"], "part": batch["part"], "failed": np.array([text_failures(t) for t in batch["text"]], np.int32),
                "same": [xxhash.xxh3_128_digest(t) for t in batch["text"]]})

    known = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = short_batches(docs).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(part_col, F.lit("")).alias("part"),
        utf8(text_col).alias("text")).mapInPandas(judge, "id long, part string, failed int, same binary")
    kind = ["part", "failed", "good", "toxic"]
    judged = judged.join(known, "id", "left").select(
        "id", "same", "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    # Copies are counted before texts meet: each kind of row knows its smallest id and how many rows have it.
    rows = judged.groupBy("id", "same", *kind).agg(F.count("*").alias("n"))
    groups = rows.groupBy("same", *kind).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("without_id"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"))
    first = F.min("first.id").over(Window.partitionBy("same"))
    passing = F.col("without_id") + F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = groups.withColumn("smallest", first).select(*kind, F.explode(F.array(
        F.struct(F.lit(0).alias("more"), passing.alias("n")),
        F.struct(F.lit(REPEATED).alias("more"), (F.col("n") - passing).alias("n")))).alias("s"))
    return split.where("s.n > 0").groupBy(
        "part", F.col("failed").bitwiseOR(F.col("s.more")).alias("failed"), "good", "toxic").agg(F.sum("s.n").alias("n"))


def pack(acts: Callable[[str, str], bool]) -> int:
    """An integer with a field for each step of each order, 1 where ``acts(filter, filters before it)``."""
    fields = [int(acts(order[step], order[:step])) for order in ORDERS for step in range(len(FILTERS))]
    return int.from_bytes(np.array(fields, "<u8").tobytes(), "little")


def unpack(packed: int) -> np.ndarray:
    """The fields of a packed integer: one row for each order, one column for each step."""
    data = packed.to_bytes(len(ORDERS) * len(FILTERS) * FIELD_BYTES, "little")
    return np.frombuffer(data, "<u8").astype(np.int64).reshape(len(ORDERS), len(FILTERS))


def _tables() -> dict[str, list[int]]:
    """For each mask: the steps that remove such a text, that would if it weren't gone, and where it fails alone."""
    failing = [{f for i, f in enumerate(FILTERS) if mask >> i & 1} for mask in range(1 << len(FILTERS))]
    return {
        "removed": [pack(lambda f, before, m=m: f in m and not m & set(before)) for m in failing],
        "redundant": [pack(lambda f, before, m=m: f in m and bool(m & set(before))) for m in failing],
        "unique_fails": [pack(lambda f, before, m=m: m == {f}) for m in failing]}


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from the counts of ``count_failures``.

    ``kept`` texts are left after the step, ``removed`` go here (of these ``good_lost``
    and ``toxic_lost`` by label), ``redundant`` fail the filter but were gone,
    ``unique_fails`` fail no other filter, and ``shapley`` sums the texts that the
    step's filter removes over all orders. Parts come from the counts: no texts, no rows.
    """
    packed = _tables()

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        sums = dict.fromkeys([*packed, "good_lost", "toxic_lost"], 0)
        for mask, good, toxic, n in zip(part["failed"], part["good"], part["toxic"], part["n"].tolist()):
            for name, table in packed.items():
                sums[name] += n * table[mask]
            sums["good_lost"] += n * good * packed["removed"][mask]
            sums["toxic_lost"] += n * toxic * packed["removed"][mask]
        steps = {name: unpack(total) for name, total in sums.items()}
        filters = np.array([list(order) for order in ORDERS])
        shapley = {f: steps["removed"][filters == f].sum() for f in FILTERS}
        return pd.DataFrame({
            "part": part["part"].iloc[0], "filter_order": np.repeat(ORDERS, len(FILTERS)),
            "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
            "kept": (part["n"].sum() - steps["removed"].cumsum(axis=1)).ravel(),
            **{name: values.ravel() for name, values in steps.items()},
            "shapley": [shapley[f] for f in filters.ravel()]})

    # At most 128 rows a part: 32 masks, two labels.
    return counts.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")
