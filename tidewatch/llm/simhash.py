"""SimHash near-duplicates with Golay-code keys.

Each text becomes a 64-bit fingerprint: bit i is set when more than half of its
shingle hashes have it set. Two texts are near-duplicates when their
fingerprints differ in at most three bits.

Candidate search. A fingerprint is cut into segments of 22, 21 and 21 bits, each
read as a word of the perfect binary Golay code [23, 12, 7]. Decoding maps a
word to the codeword within three bits of it; two words that differ in at most
one bit always share a codeword among "the word's own codeword and those of its
one-bit neighbours", of which there are at most six. Three errors over three
segments leave two cases:

* one segment equal and another with at most one error: keys join the equal
  segment with each codeword of the other (six ordered segment pairs);
* one error in every segment: keys join one segment's own codeword with every
  codeword pair of the two others, and the reverse, so each side expands only
  where the other doesn't.

That is about 64 keys of 33 to 36 bits for a distinct fingerprint. Fingerprints
that share a key are verified by their true bit distance. Only a spanning
forest of each bucket's links is returned, never all of its pairs: a search from
each fingerprint over those not reached yet, so memory is eight bytes for each
distinct fingerprint of a bucket. Equal fingerprints count once, whatever the
number of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import lower_words, short_batches, utf8
from tidewatch.operators.components import connected_components
from tidewatch.operators.joins import materialize

SEED = 42
MAX_DISTANCE = 3
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # shift and width of each segment
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SHINGLES_AT_ONCE = 100_000
KEYS_AT_ONCE = 100_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one text; 0 without words. Fewer words than a shingle form one shingle."""
    words = lower_words(text)
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, SHINGLES_AT_ONCE):
        stop = min(n, start + SHINGLES_AT_ONCE)
        parts = [words[start + i:stop + i] for i in range(min(shingle_words, len(words)))]
        hashes = np.array([digest(b" ".join(s), SEED) for s in zip(*parts)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint as a signed long) for every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": values.view(np.int64)})

    rows = short_batches(docs).select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, fingerprint long")


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits of a word, and the error that each syndrome stands for."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    single = [remainder(1 << i) for i in range(23)]
    errors = np.zeros(2048, np.int64)
    for i in range(23):
        errors[single[i]] = 1 << i
        for j in range(i):
            errors[single[i] ^ single[j]] = 1 << i | 1 << j
            for k in range(j):
                errors[single[i] ^ single[j] ^ single[k]] = 1 << i | 1 << j | 1 << k
    low = np.array([remainder(w) for w in range(4096)])
    high = np.array([remainder(w << 12) for w in range(2048)])
    return low, high, errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    low, high, errors = _golay_tables()
    return (words ^ errors[low[words & 4095] ^ high[words >> 12]]) >> 11


def _near_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Per word, the distinct codeword indices of it and its one-bit neighbours; -1 fills the row.

    The word's own index comes first.
    """
    own = codeword_index(words)
    flips = np.array([1 << i for i in range(width)])
    near = np.sort(codeword_index(words[:, None] ^ flips), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == own[:, None]] = -1
    near = -np.sort(-near, axis=1)[:, :5]
    return np.column_stack([own, near])


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) pairs: any two fingerprints within three bits share a key."""
    u = prints.astype(np.uint64)
    words = [((u >> np.uint64(s)) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in SEGMENTS]
    near = [_near_indices(x, w) for x, (_, w) in zip(words, SEGMENTS)]
    row = np.arange(len(u))
    rows, keys = [], []

    def add(case: int, key: np.ndarray, valid: np.ndarray) -> None:
        at = np.broadcast_to(row.reshape(-1, *[1] * (valid.ndim - 1)), valid.shape)[valid]
        rows.append(at)
        keys.append(np.broadcast_to(key, valid.shape)[valid] | case << 40)

    case = 0
    for equal in range(3):
        for other in range(3):
            if other != equal:
                add(case, words[equal][:, None] << 12 | near[other], near[other] >= 0)
                case += 1
    first, second, third = near
    add(case, first[:, :1, None] << 24 | second[:, :, None] << 12 | third[:, None, :],
        (second[:, :, None] >= 0) & (third[:, None, :] >= 0))
    rest = first[:, 1:]  # the pair of own codewords is there already
    add(case, rest << 24 | second[:, :1] << 12 | third[:, :1], rest >= 0)
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray, max_distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """A spanning forest of the links between distinct fingerprints, found by search over those not reached yet."""
    left, links = prints, []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count(left ^ node) <= max_distance
            if near.any():
                found = left[near]
                links += [(node, x) for x in found]
                queue.extend(found)
                left = left[~near]
    return links


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each run of equal keys; the last run of a portion waits for the next one."""

    def links(key: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        two = starts[sizes == 2]
        close = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= MAX_DISTANCE]
        found = [np.column_stack([prints[close], prints[close + 1]])]
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            if more := spanning_links(prints[s:s + n]):
                found.append(np.array(more, dtype=np.uint64))
        pairs = np.unique(np.concatenate(found), axis=0).astype(np.uint64).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    held: list[tuple[np.ndarray, np.ndarray]] = []
    rows, enough = 0, KEYS_AT_ONCE
    for batch in batches:
        held.append((batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)))
        rows += len(batch)
        if rows >= enough:
            key, prints = (np.concatenate(x) for x in zip(*held))
            last = np.searchsorted(key, key[-1])
            if last:
                yield links(key[:last], prints[:last])
            held, rows = [(key[last:], prints[last:])], len(key) - last
            enough = max(KEYS_AT_ONCE, 2 * rows)  # a long run is put together a few times only
    if rows:
        yield links(*(np.concatenate(x) for x in zip(*held)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest id reachable over links of at most three
    differing bits, the row's own id included. Texts without words have
    fingerprint 0 and link like any other. Rows with a null id take part and
    get their component's smallest id; it is null when no member has one.
    Other columns of ``docs`` are not read.
    """

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            row, key = bucket_keys(values.view(np.uint64))
            yield pd.DataFrame({"key": key, "fingerprint": values[row]})

    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    buckets = distinct.select("fingerprint").mapInPandas(expand, "key long, fingerprint long")
    links = buckets.repartition("key").sortWithinPartitions("key").mapInPandas(_verify, "a long, b long")
    member = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    classes = distinct.join(member, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows are told apart by a number of their own, so different texts that share
    an id are judged each by itself. Of rows that repeat the smallest id, one
    stays; rows without an id come last.
    """
    number = "_row"
    while number.lower() in map(str.lower, docs.columns):
        number += "_"
    numbered = materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered, number, text_col, shingle_words).select(F.col("id").alias("_row"), "component_id")
    ids = numbered.select(F.col(number).alias("_row"), F.col(id_col).cast("long").alias("_id"))
    order = F.struct(F.col("_id").isNull(), F.col("_id"), F.col("_row"))
    groups = materialize(groups.join(ids, "_row"), "groups")
    first = groups.groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    copies = materialize(groups.select("_row").join(first.select("_row"), "_row", "left_anti"), "copies")
    return numbered.join(copies.withColumnRenamed("_row", number), number, "left_anti").drop(number)
