"""Order-preserving sequence packing with optimal cuts.

Texts are tokenised and laid end to end in stored order; a dynamic programme
then chooses where sequences end. A cut may fall at the end of a text, at the
end of a sentence, or, inside a longer stretch without such an end, every 32
tokens. Each sequence costs its padding, plus a penalty when it cuts a text and
a higher one when it cuts a sentence.
For a cut at position p the cheapest predecessor q within one sequence length
minimises cost(q) + q, a sliding-window minimum that a monotone queue yields in
constant time, so the programme is linear in the number of boundaries.

Every input partition is packed by itself, a block of tokens at a time, with no
shuffle and bounded memory: only the last sequence of a partition can be short
for want of text.
"""

from __future__ import annotations

import base64
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import short_batches

# How byte-level BPE of this vocabulary family splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SENTENCE_ENDS = (b".", b"!", b"?", "。".encode(), "！".encode(), "？".encode())
# Runs of white space (Unicode's, as the pattern above has it) that are too long for the pattern's search.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
# The vocabulary's one token that its rank file doesn't list.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
STRETCH = 32  # tokens between two allowed cuts, at most

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "padding long")


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file (base64 token, rank), and which ids end a sentence or a line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ends = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        ends[rank] = token.rstrip().endswith(SENTENCE_ENDS) or b"\n" in token
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), ends


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text of any length, the end-of-text token included.

    The last character of a run of white space belongs to the word after it; the
    rest of the run is one piece, so a long run is merged by itself.
    """
    parts = []
    for i, section in enumerate(text.split(END_OF_TEXT)):  # the added token divides the text before anything else
        if i:
            parts.append(np.array([END_OF_TEXT_ID], np.uint32))
        at = 0
        for run in LONG_SPACE.finditer(section):
            end = run.end() - (run.end() < len(section))
            parts.append(encoding.encode_to_numpy(section[at:run.start()], disallowed_special=()))
            parts.append(np.array(encoding._encode_single_piece(section[run.start():end]), np.uint32))
            at = end
        parts.append(encoding.encode_to_numpy(section[at:], disallowed_special=()))
    return np.concatenate(parts)


def choose_cuts(positions: list[int], penalties: list[float], capacity: int) -> tuple[list[float], list[int]]:
    """Cheapest cost of ending a sequence at each boundary, and the boundary where that sequence begins.

    ``positions`` ascend from 0 in steps of at most ``capacity``.
    """
    cost, previous = [0.0], [0]
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, 0)])  # cost + position, position, index
    for j in range(1, len(positions)):
        p = positions[j]
        while p - queue[0][1] > capacity:
            queue.popleft()
        best, _, i = queue[0]
        c = best + capacity - p + penalties[j]
        cost.append(c)
        previous.append(i)
        while queue and queue[-1][0] >= c + p:
            queue.pop()
        queue.append((c + p, p, j))
    return cost, previous


def _boundaries(doc_ends: np.ndarray, sentence_ends: np.ndarray, total: int, stretch: int,
                cut_penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """All allowed cut positions, at most ``stretch`` apart, with their penalties."""
    penalty = np.full(total + 1, np.inf)
    penalty[sentence_ends] = cut_penalty
    penalty[doc_ends] = 0
    penalty[0] = 0
    at = np.flatnonzero(np.isfinite(penalty))
    inside = np.diff(at) - 1
    inner = inside // stretch  # cuts between each boundary and the next
    nth = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner)
    penalty[np.repeat(at[:-1], inner) + (nth + 1) * stretch] = 4 * cut_penalty
    at = np.flatnonzero(np.isfinite(penalty))
    return at, penalty[at]


class _Packer:
    """Packs a stream of (doc_id, ids) into sequences, a block at a time."""

    def __init__(self, capacity: int, cut_penalty: float, sentence_table: np.ndarray, first_sequence: int):
        self.capacity, self.cut_penalty, self.table = capacity, cut_penalty, sentence_table
        self.sequence = first_sequence
        self.docs: list[tuple] = []  # id, ids still to place, ids placed before, ids in all
        self.waiting = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, 0, len(ids)))
        self.waiting += len(ids)

    def pack(self, last: bool) -> pd.DataFrame:
        ids = np.concatenate([d[1] for d in self.docs])
        doc_ends = np.cumsum([len(d[1]) for d in self.docs])
        total = len(ids)
        known = np.flatnonzero(self.table[np.minimum(ids, len(self.table) - 1)]) + 1
        at, penalty = _boundaries(doc_ends, known, total, min(STRETCH, self.capacity), self.cut_penalty)
        cost, previous = choose_cuts(at.tolist(), penalty.tolist(), self.capacity)
        end = len(at) - 1
        if not last:  # the open end: the cheapest boundary in the last sequence length
            first = int(np.searchsorted(at, total - self.capacity))
            end = first + int(np.argmin(cost[first:]))
        cuts = [end]
        while cuts[-1]:
            cuts.append(previous[cuts[-1]])
        cuts = at[cuts[::-1]]
        return self._pieces(ids, doc_ends, cuts)

    def _pieces(self, ids: np.ndarray, doc_ends: np.ndarray, cuts: np.ndarray) -> pd.DataFrame:
        stop = cuts[-1]
        edges = np.union1d(cuts, doc_ends[doc_ends < stop])
        begin, end = edges[:-1], edges[1:]
        doc = np.searchsorted(doc_ends, begin, side="right")
        sequence = np.searchsorted(cuts, begin, side="right") - 1
        doc_begins = np.r_[0, doc_ends[:-1]]
        placed = np.array([d[2] for d in self.docs])
        lengths = np.diff(cuts)
        power_of_two = lengths & (lengths - 1) == 0
        padding = np.where(power_of_two, 0, self.capacity - lengths)
        raw = ids.astype("<u4").tobytes()
        out = pd.DataFrame({
            "doc_id": pd.array([self.docs[d][0] for d in doc], dtype="Int64"),
            "start": begin - doc_begins[doc] + placed[doc],
            "length": end - begin,
            "ids": [raw[4 * b:4 * e] for b, e in zip(begin.tolist(), end.tolist())],
            "doc_tokens": [self.docs[d][3] for d in doc],
            "sequence_id": self.sequence + sequence,
            "offset": begin - cuts[sequence],
            "padding": padding[sequence],
        })
        self.sequence += len(cuts) - 1
        rest = int(np.searchsorted(doc_ends, stop, side="right"))
        left = self.docs[rest:]
        if left:
            done = stop - doc_begins[rest]
            doc_id, tail, before, whole = left[0]
            left[0] = (doc_id, tail[done:], before + done, whole)
        self.docs = left
        self.waiting = len(ids) - stop
        return out


def pack_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1, cut_penalty: float = 4.0,
                   block_tokens: int = 1 << 20) -> DataFrame:
    """Pieces of token sequences of at most ``capacity`` ids, covering every id of every row once.

    A text's ids are its byte-level BPE ids followed by ``end_id``; a null or
    empty text is the end id alone. ``ids`` holds a piece's ids as little-endian
    unsigned 32-bit numbers. ``start`` counts from the text's first id,
    ``offset`` from the sequence's. ``padding`` is what the piece's sequence
    lacks to ``capacity``; a sequence whose length is a power of two needs none.
    Rows with null or repeated ids are packed like any other; an empty table
    gives no rows. Other columns are not read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, table = load_encoding(rank_file)
        packer = _Packer(capacity, cut_penalty, table, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch["id"].array, batch["text"]):
                ids = encode_text(encoding, text)
                packer.add(doc_id, np.append(ids, np.uint32(end_id)))
                if packer.waiting >= block_tokens:
                    yield packer.pack(last=False)
        if packer.docs:
            yield packer.pack(last=True)

    rows = short_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(run, PIECES)
