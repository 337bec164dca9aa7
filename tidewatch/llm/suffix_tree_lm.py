"""Language-model scores from a probabilistic suffix tree over words.

The tree's contexts are runs of one to ``LONGEST`` words; a mark before each text
is the first word of its contexts, and the end of a text is predicted like a word.
A next word belongs to a context if it follows it ``MIN_COUNT`` times or more. A
context is retained when its next words are distributed so differently than after
its suffix (the context without its first word) that the gain in log likelihood
exceeds the cost of its parameters, half the logarithm of its count for each.
Distributions are smoothed with the suffix's (Witten-Bell), and next words that
don't belong to a context keep the suffix's proportions within the mass left over,
so every distribution sums to one. Without context, a word has its share of the
training tokens; unseen words are one outcome, with the Good-Turing mass of words
seen once.

The log probability of a word is a sum with one term for each run of words that
ends at it or just before it. So the model is one distributed table of runs and
what each adds to a text, and scoring is a join. It grows with the corpus: no limit
is a share of the input. Only to save work, runs that make up at least one in
``LISTED`` of all tokens are broadcast, and a bit map of fixed size keeps most runs
that aren't in the table out of the joins. Texts are scored in rounds, so that the
runs on their way to the table take a bounded share of the input's size on disk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import portions, short_batches, utf8
from tidewatch.operators.joins import materialize, shuffle_cleanup

LONGEST = 4  # words of a context
MIN_COUNT = 4  # occurrences from which a run of words can be part of the tree
LISTED = 2 ** 19
RANGE_TOKENS = 2 ** 19
ROUND_RUNS = 0.25  # runs that a round of scoring looks up in the distributed table, for each training token
RANGE_RUNS = 2 ** 21  # of these, in a range of keys
PORTION = 4 << 20  # bytes of text that a task handles at a time
# Lengths of the runs counted in each pass over the texts. Short runs have a pass each, as their counts rule out most longer ones.
PASSES = ((2, 2), (3, 3), (4, LONGEST + 1))
MAP_BITS = 21  # the bit map has 2 ** MAP_BITS numbers of 64 bits
RUN_TYPES = {"key": np.int64, "adds": np.float64, "count": np.int64}
SUMS = "row long, id long, has_id boolean, training boolean, n_tokens long, n_known long, base double, score double"
SUM_COLUMNS = [column.split()[0] for column in SUMS.split(", ")]
END = b""  # no word is empty
END_KEY = np.uint64(xxhash.xxh64_intdigest(END)).astype(np.int64)
START_KEY = np.uint64(xxhash.xxh64_intdigest(b" ")).astype(np.int64)  # nor has one a space
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                                 0x27D4EB2F165667C5)]


def number_words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' words in one row, each text between a start and an end, as numbers; the text of each; and what each number stands for, a signed 64-bit hash."""
    lower = pc.ascii_lower(pa.array(texts, pa.large_binary()).view(pa.large_string()))
    split = pc.ascii_split_whitespace(lower)
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
    number, text = coded.indices.to_numpy(), pc.list_parent_indices(split).to_numpy()
    found = keys[number] != END_KEY  # white space at a text's border leaves an empty string
    length = np.bincount(text[found], minlength=len(texts)) + 2
    after = np.cumsum(length)
    row = np.full(length.sum(), -1, np.int32)
    row[after - length], row[after - 1] = len(words), len(words) + 1
    row[row < 0] = number[found]
    return row, np.repeat(np.arange(len(texts)), length), np.append(keys, [START_KEY, END_KEY])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): occurrences of each word hash, with one end for every row."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches, max_bytes=PORTION):
            row, _, keys = number_words(batch["text"])
            n = np.bincount(row, minlength=len(keys))
            counted = (n > 0) & (keys != START_KEY)
            yield pd.DataFrame({"word": keys[counted], "n": n[counted]})

    return short_batches(docs).select(utf8(text_col).alias("text")).mapInPandas(
        count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def run_keys(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Keys of runs, from those of the run without its last and without its first word: Spark's ``xxhash64`` of both."""
    p1, p2, p3, p4, p5 = PRIMES

    def turn(x: np.ndarray, bits: int) -> np.ndarray:
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    key = np.full(len(context), 42, np.uint64)
    for part in (context, suffix):
        key = turn(key + p5 + np.uint64(8) ^ turn(part.view(np.uint64) * p2, 31) * p1, 27) * p1 + p4
        key = (key ^ key >> np.uint64(33)) * p2
        key = (key ^ key >> np.uint64(29)) * p3
        key = key ^ key >> np.uint64(32)
    return key.view(np.int64)


def tally(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A position of each distinct key, in the order of the keys, and the sum of its ``n``; there is at least one key."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return order[first], np.add.reduceat(n[order], first)


@dataclass
class BitMap:
    """Says of every key of a table, and of few others, that the table has it."""

    bits: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys.view(np.uint64) >> np.uint64(64 - MAP_BITS)
        return (self.bits[at.view(np.int64)] >> (keys & 63) & 1).astype(bool)


def bit_map(table: DataFrame) -> BitMap:
    """The bit map of the column ``key``."""
    with shuffle_cleanup(table.sparkSession):
        rows = table.groupBy(F.shiftrightunsigned("key", 64 - MAP_BITS).alias("at")).agg(
            F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << MAP_BITS, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return BitMap(bits)


def count_runs(docs: DataFrame, shorter: DataFrame, shortest: int, longest: int, tokens: int,
               text_col: str = "text") -> DataFrame:
    """(length, context, suffix, n) of the runs that occur ``MIN_COUNT`` times or more, stored.

    ``shorter`` has the keys of all such runs with one word less than
    ``shortest``: a run can't occur more often than its parts. Most runs are rare,
    so they don't travel as rows: each task packs its counts into one array for each
    range of keys, and a range has about ``RANGE_TOKENS`` of the ``tokens`` in
    ``docs`` at any size of the corpus.
    """
    bits = max(1, math.ceil(math.log2(max(tokens, 1) / RANGE_TOKENS)))
    shared = docs.sparkSession.sparkContext.broadcast(bit_map(shorter))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches, max_bytes=PORTION):
            row, text, words = number_words(batch["text"])
            keys = words[row]
            for length in range(2, longest + 1):
                if length == shortest:
                    frequent = shared.value.has(keys)
                context, suffix = keys[:-1], keys[1:]
                keys = run_keys(context, suffix)
                if length < shortest:
                    continue
                frequent = frequent[:-1] & frequent[1:]
                at = np.flatnonzero(frequent & (text[:len(keys)] == text[length - 1:]))
                if not len(at):
                    continue
                first, n = tally(keys[at], np.ones(len(at), np.int32))
                at = at[first]
                part = keys[at] >> (64 - bits)
                cuts = np.flatnonzero(np.diff(part, prepend=part[:1] - 1))
                yield pd.DataFrame({"length": np.int32(length), "part": part[cuts]} | {
                    name: [x.tobytes() for x in np.split(values, cuts[1:])]
                    for name, values in (("context", context[at]), ("suffix", suffix[at]), ("n", n.astype(np.int32)))})

    def add(packed: pd.DataFrame) -> pd.DataFrame:
        context, suffix, n = (np.frombuffer(b"".join(packed[name]), kind) for name, kind in (
            ("context", np.int64), ("suffix", np.int64), ("n", np.int32)))
        first, n = tally(run_keys(context, suffix), n.astype(np.int64))
        first, n = first[n >= MIN_COUNT], n[n >= MIN_COUNT]
        return pd.DataFrame({"length": packed["length"].iloc[0], "context": context[first], "suffix": suffix[first], "n": n})

    counted = materialize(short_batches(docs).select(utf8(text_col).alias("text")).mapInPandas(
        count, "length int, part long, context binary, suffix binary, n binary").groupBy("length", "part").applyInPandas(
        add, "length int, context long, suffix long, n long"), "counted-runs")
    shared.destroy()  # every executor has a copy on disk
    return counted


def _grow(runs: DataFrame, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs (key, n, p, own) of one length and the retained contexts (context, size, kinds, after) before their last words.

    ``p`` is the probability of the last word after the others, ``own`` and
    ``after`` are what run and context add to log10 probabilities. ``shorter`` has
    the runs with one word less.
    """
    runs = materialize(runs.join(shorter.select(F.col("key").alias("suffix"), F.col("p").alias("suffix_p")), "suffix"),
                       "runs")
    n, size, kinds, suffix_p = (F.col(c) for c in ("n", "size", "kinds", "suffix_p"))
    others, left = size - F.col("seen"), F.greatest(1 - F.col("covered"), F.lit(1e-12))
    gain = F.col("gain") - F.col("seen") * F.log(size) + F.when(
        others > 0, others * F.log(others / (size * left))).otherwise(0.0)
    contexts = runs.groupBy("context").agg(
        F.count("*").alias("kinds"), F.sum("n").alias("seen"), F.sum("suffix_p").alias("covered"),
        F.sum(n * F.log(n / suffix_p)).alias("gain")).join(
        shorter.select(F.col("key").alias("context"), F.col("n").alias("size")), "context").where(
        gain > kinds * F.log(size) / 2)
    contexts = materialize(contexts.select("context", "size", "kinds", F.log10(
        (others + kinds * left) / ((size + kinds) * left)).alias("after")), "contexts")
    p = (n + kinds * suffix_p) / (size + kinds)
    return materialize(runs.join(contexts, "context", "left").select(
        F.xxhash64("context", "suffix").alias("key"), "n", F.coalesce(p, suffix_p).alias("p"),
        (F.log10(p / suffix_p) - F.col("after")).alias("own")), "level"), contexts


@dataclass
class Totals:
    tokens: int  # all training tokens
    distinct: int  # all distinct training tokens
    once: int  # of these, seen once

    @property
    def unseen(self) -> float:
        """Probability of an unseen word without context."""
        return (self.once + 1) / (self.tokens + 2)


def train(docs: DataFrame, vocabulary: DataFrame, text_col: str = "text") -> tuple[DataFrame, Totals]:
    """The tree of all rows of ``docs``, whose word counts are ``vocabulary``, as a table (key, n, word, own, after).

    Each run of words adds ``own`` to the log10 probability of its last word and
    ``after`` to that of the word that follows it. ``word`` is true for single words.
    """
    row = vocabulary.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    totals = Totals(row[0] or 0, row[1], row[2])
    p = F.col("n") * ((1 - totals.unseen) / max(totals.tokens, 1))
    words = vocabulary.select(F.col("word").alias("key"), "n", p.alias("p"))
    # Every text has one start and one end.
    starts = words.where(F.col("key") == int(END_KEY)).withColumn("key", F.lit(int(START_KEY)))
    shorter = words.unionByName(starts).where(F.col("n") >= MIN_COUNT)
    zero = F.lit(0.0)
    parts = [words.select("key", "n", F.lit(True).alias("word"), F.log10("p").alias("own"), zero.alias("after"))]

    def add(runs: DataFrame, shorter: DataFrame) -> DataFrame:
        level, contexts = _grow(runs, shorter)
        parts.append(level.where("own is not null").select(
            "key", "n", F.lit(False).alias("word"), "own", zero.alias("after")))
        parts.append(contexts.select(
            F.col("context").alias("key"), F.col("size").alias("n"), F.lit(False).alias("word"), zero.alias("own"),
            "after"))
        return level

    for shortest, longest in PASSES:
        runs = count_runs(docs, shorter, shortest, longest, totals.tokens, text_col)
        for length in range(shortest, longest + 1):
            shorter = add(runs.where(F.col("length") == length), shorter)
    tree = parts[0]
    for part in parts[1:]:
        tree = tree.unionByName(part)
    return materialize(tree.groupBy("key").agg(
        F.max("n").alias("n"), F.max("word").alias("word"), F.sum("own").alias("own"), F.sum("after").alias("after")),
        "tree"), totals


@dataclass
class Runs:
    """Runs of the tree: keys in order, what each adds to a text, and the counts of single words (others: 0)."""

    keys: np.ndarray
    adds: np.ndarray
    counts: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions in ``keys``; -1 for other runs."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def sums(self, at: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """For each text, over its runs at positions ``at``: single words, their base scores, and what all runs add."""
        counts = self.counts[at]
        return np.array([np.bincount(text, x, texts) for x in (counts > 0, np.log10(counts + 1.0), self.adds[at])])


def _pack_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """The runs of one range of keys, in order, as one row."""
    ordered = runs.sort_values("key")
    return pd.DataFrame({"part": runs["part"].iloc[:1]} | {
        name: [ordered[name].to_numpy(kind).tobytes()] for name, kind in RUN_TYPES.items()})


def _look_up(texts: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
    """What the runs of one range of keys add to each text; rows about whole texts pass through."""
    tree = Runs(*(np.frombuffer(b"".join(runs[name]), kind) for name, kind in RUN_TYPES.items()))
    packed = texts["keys"].notna()
    found = [texts.loc[~packed, SUM_COLUMNS]]
    for row, keys, text in zip(*(texts.loc[packed, name] for name in ("row", "keys", "texts"))):
        at, text = tree.find(np.frombuffer(keys, np.int64)), np.frombuffer(text, np.int32)
        text, at = text[at >= 0], at[at >= 0]
        if len(at):
            known, base, score = tree.sums(at, text, text.max() + 1)
            some = np.unique(text)
            found.append(pd.DataFrame({"row": row + some.astype(np.int64), "id": 0, "has_id": False, "training": False,
                                       "n_tokens": 0, "n_known": known[some].astype(np.int64), "base": base[some],
                                       "score": score[some]}))
    return pd.concat(found, ignore_index=True)


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, training, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from the rows where ``training`` is true. ``score`` is its
    log10 probability of the whole text with its end, ``base_score`` that of
    single words with add-one smoothing. Null and empty texts are an end alone;
    repeated rows count and are scored each. Without training rows every word is
    unseen.
    """
    learned = docs.where(training)
    tree, totals = train(learned, materialize(count_words(learned, text_col), "vocabulary"), text_col)
    tree = tree.select("key", "n", (F.col("own") + F.col("after")).alias("adds"),
                       F.when(F.col("word"), F.col("n")).otherwise(0).alias("count"))
    is_listed = F.col("n") * LISTED >= totals.tokens
    top = tree.where(is_listed).toArrow().to_pandas().sort_values("key")
    shared = docs.sparkSession.sparkContext.broadcast(
        (Runs(*(top[name].to_numpy(kind) for name, kind in RUN_TYPES.items())), bit_map(tree)))

    # What the training texts look up in the distributed table; other texts have no more such runs for each token.
    others = tree.where(~is_listed)
    looked_up = others.agg(F.sum("n")).first()[0] or 0
    rounds = max(1, math.ceil(looked_up / (ROUND_RUNS * max(totals.tokens, 1))))
    bits = max(1, math.ceil(math.log2(max(looked_up, 1) / rounds / RANGE_RUNS)))
    ranges = materialize(others.select(F.shiftright("key", 64 - bits).alias("part"), *RUN_TYPES).groupBy("part").applyInPandas(
        _pack_runs, "part long, key binary, adds binary, count binary"), "ranges")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed, every = shared.value
        row = TaskContext.get().partitionId() << 32
        for batch in portions(batches, max_bytes=PORTION):
            each, text, words = number_words(batch["text"])
            total = np.zeros((3, len(batch)))
            rest = []
            keys = words[each]
            for length in range(1, LONGEST + 2):
                if length == 1:  # looked up once for each distinct word
                    at, possible = listed.find(words)[each], every.has(words)[each]
                    in_text = np.flatnonzero(possible)
                    at = at[in_text]
                else:
                    keys = run_keys(keys[:-1], keys[1:])
                    in_text = np.flatnonzero(every.has(keys) & (text[:len(keys)] == text[length - 1:]))
                    at = listed.find(keys[in_text])
                here, there = at >= 0, in_text[at < 0]
                of, at = text[in_text[here]], at[here]
                if length == 1:
                    total += listed.sums(at, of, len(batch))
                else:
                    total[2] += np.bincount(of, listed.adds[at], len(batch))
                rest.append((text[there], keys[there]))
            rows = np.arange(row, row + len(batch))
            yield pd.DataFrame({
                "part": (rows & (1 << bits) - 1) - (1 << bits - 1), "row": rows, "id": batch["id"], "has_id": batch["has_id"],
                "training": batch["training"], "n_tokens": np.bincount(text, minlength=len(batch)) - 1,
                "n_known": total[0].astype(np.int64), "base": total[1], "score": total[2], "keys": None, "texts": None})
            of, keys = (np.concatenate(x) for x in zip(*rest))
            if len(keys):
                order = np.argsort(keys)
                of, keys = of[order].astype(np.int32), keys[order]
                part = keys >> (64 - bits)
                cuts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
                yield pd.DataFrame({
                    "part": part[cuts], "row": row, "id": 0, "has_id": False, "training": False, "n_tokens": 0, "n_known": 0,
                    "base": 0.0, "score": 0.0, "keys": [x.tobytes() for x in np.split(keys, cuts[1:])],
                    "texts": [x.tobytes() for x in np.split(of, cuts[1:])]})
            row += len(batch)

    number = F.col(id_col).cast("long")
    unknown = F.sum("n_tokens") - F.sum("n_known")
    scores = None
    for i in range(rounds):
        scored = docs.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(rounds)) == i).select(
            F.coalesce(number, F.lit(0)).alias("id"), number.isNotNull().alias("has_id"),
            F.coalesce(training, F.lit(False)).alias("training"), utf8(text_col).alias("text")).mapInPandas(score, f"part long, {SUMS}, keys binary, texts binary")
        part = materialize(scored.groupBy("part").cogroup(ranges.groupBy("part")).applyInPandas(_look_up, SUMS).groupBy("row").agg(
            F.when(F.bool_or("has_id"), F.sum("id")).alias("id"), F.bool_or("training").alias("training"),
            F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(totals.tokens).cast("long").alias("train_tokens"),
            (F.sum("base") - F.sum("n_tokens") * math.log10(totals.tokens + totals.distinct + 1)).alias("base_score"),
            (F.sum("score") + unknown * math.log10(totals.unseen)).alias("score")).drop("row"), "scores")
        scores = part if scores is None else scores.unionByName(part)
    shared.destroy()
    return scores
