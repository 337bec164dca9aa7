"""Text quality classifier: hashed word n-grams, logistic regression, follow-the-regularised-leader.

A text is cut into runs of letters and digits and runs of other marks, so that
``word.###`` gives the word and its trailing marks apart; a word equal to the
one before it becomes a repeat mark. Single runs and neighbouring pairs are
hashed into a fixed table of weights, counts are scaled to unit length, and the
score is a sparse dot product through the logistic function.

Training reads a bounded sample of labelled texts (``max_rows``, those with the
smallest id hashes) in one task, updating per coordinate with FTRL-Proximal
(McMahan et al., 2013), whose L1 term keeps weights of accidental words at zero.
The model is one fixed-size array, broadcast to the tasks that score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidewatch.llm.words import Memo, short_batches, utf8

RUNS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
BITS = 18
BIAS = 1 << BITS  # position of the constant feature
REPEAT = 1
RUNS_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class Ftrl:
    """Learning rate (alpha, beta), L1 and L2 strength, passes over the sample."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.1
    epochs: int = 4


def _run_hashes() -> Memo:
    return Memo(lambda run: xxhash.xxh64_intdigest(run) >> 1 | 2)


def features(text: bytes, hashes: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of a text's n-gram features, the constant one last."""
    runs = RUNS.findall(text)
    counts: dict[int, int] = {}
    for start in range(0, len(runs), RUNS_AT_ONCE):
        h = np.fromiter(map(hashes.__getitem__, runs[max(0, start - 1):start + RUNS_AT_ONCE]), np.int64)
        h[1:][h[1:] == h[:-1]] = REPEAT
        pairs = (h[:-1] * 0x9E3779B97F4A7C1 ^ h[1:]) * 0x2545F4914F6CDD1D
        single = h[1 if start else 0:] * 0x2545F4914F6CDD1D
        at, n = np.unique(np.concatenate([single, pairs]).view(np.uint64) >> np.uint64(64 - BITS), return_counts=True)
        if len(runs) <= RUNS_AT_ONCE:
            break
        for k, c in zip(at.tolist(), n.tolist()):
            counts[k] = counts.get(k, 0) + c
    if counts:
        at, n = np.array(list(counts)), np.array(list(counts.values()))
    if not runs:
        return np.array([BIAS]), np.array([1.0])
    return np.append(at.astype(np.int64), BIAS), np.append(n / np.sqrt(np.sum(n.astype(float) ** 2)), 1.0)


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], settings: Ftrl) -> np.ndarray:
    """Weights after ``epochs`` passes of per-coordinate FTRL-Proximal over the examples."""
    z, n, weights = (np.zeros(BIAS + 1) for _ in range(3))
    for _ in range(settings.epochs):
        for at, x, label in examples:
            zi, ni = z[at], n[at]
            w = np.where(np.abs(zi) <= settings.l1, 0.0, (np.sign(zi) * settings.l1 - zi) / (
                (settings.beta + np.sqrt(ni)) / settings.alpha + settings.l2))
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / settings.alpha * w
            n[at] += g * g
    used = np.abs(z) > settings.l1
    weights[used] = (np.sign(z[used]) * settings.l1 - z[used]) / (
        (settings.beta + np.sqrt(n[used])) / settings.alpha + settings.l2)
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = 8192, settings: Ftrl = Ftrl()) -> np.ndarray:
    """Weights learned from at most ``max_rows`` labelled ids of ``labels`` (label 0 or 1).

    Rows with a null id or label teach nothing; an id with conflicting labels
    teaches its smallest. Without any labelled text all weights are zero, which
    scores every text 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("_id")).agg(
        F.min(label_col).cast("int").alias("_label"))
    sample = known.where("_id is not null").orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    texts = short_batches(docs).select(F.col(id_col).cast("long").alias("_id"), utf8(text_col).alias("_text"))
    rows = texts.join(F.broadcast(sample), "_id").groupBy("_id").agg(
        F.min("_text").alias("_text"), F.first("_label").alias("_label"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _run_hashes()
        for batch in batches:
            found = [features(t, hashes) for t in batch["_text"]]
            yield pd.DataFrame({"id": batch["_id"], "label": batch["_label"],
                                "at": [a.astype("<i4").tobytes() for a, _ in found],
                                "x": [x.astype("<f4").tobytes() for _, x in found]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        seen = pd.concat(parts, ignore_index=True)
        order = seen.assign(key=[xxhash.xxh64_intdigest(str(i)) for i in seen["id"]]).sort_values(["key", "id"])
        examples = [(np.frombuffer(a, "<i4"), np.frombuffer(x, "<f4").astype(float), y)
                    for a, x, y in zip(order["at"], order["x"], order["label"])]
        yield pd.DataFrame({"weights": [fit(examples, settings).astype("<f4").tobytes()]})

    found = rows.mapInPandas(extract, "id long, label int, at binary, x binary")
    # The sample is bounded by max_rows, so one task can hold its sparse features.
    model = found.repartition(1).mapInPandas(learn, "weights binary").first()
    return np.frombuffer(model["weights"], "<f4").astype(float) if model else np.zeros(BIAS + 1)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> Column:
    """A column with the score of each text, 0 to 1, higher for better texts; null counts as empty."""
    model = short_batches(docs).sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, w = _run_hashes(), model.value
        for texts in parts:
            logits = np.array([w[at] @ x for at, x in (features(t, hashes) for t in texts)], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-logits)))

    return scored(utf8(text_col))
