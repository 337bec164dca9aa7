"""SentencePiece encoding as a max-plus scan, and exact decoding.

A text's pieces are those with the highest total score. Long documents are cut
into chunks that are worked on in parallel. A chunk's transfer matrix holds, for
every number of characters that the piece before may reach into it and that its
own last piece may reach beyond it, the best score in between. Combining such
matrices with (max, +) is associative; a scan over the matrices of a document,
a few kilobytes each, fixes the state at every chunk boundary, and each chunk
then finds its own pieces between its two states.

Scores are whole multiples of 1/4096, so that sums are exact, also in the 32-bit
numbers of the SentencePiece library, and any order of combination gives the same
optimum. Between two states the library itself searches the best pieces. Vocabularies trained with merges carry merge ranks
instead of log probabilities; ``rank_scores`` turns a rank r into the log
probability -log(r + 2) that Zipf's law gives it, up to a constant.

Spaces become the mark U+2581 and, so that decoding is exact, that mark becomes
a space, which no piece holds: like any character outside the vocabulary it is
written as its UTF-8 bytes. No other normalisation is applied.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import sentencepiece_model_pb2

from tidewatch.llm.words import Memo, short_batches
from tidewatch.operators.joins import materialize

MARK = "▁"
SWAP = str.maketrans({" ": MARK, MARK: " "})
UNITS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")  # no piece has a mark after another character
UNREACHED = -(1 << 60)
SCORE_UNIT = 4096
EXACT = 1 << 24  # 32-bit numbers are exact up to here
STRETCHES = re.compile(f".{{600}}{MARK}*[^{MARK}]*|.+", re.S)  # whole units, so each is searched by itself


class Vocabulary:
    """Pieces with whole-number scores, and the bytes that each id stands for."""

    def __init__(self, pieces: list[tuple[str, int, int]], byte_ids: list[int], id_bytes: list[bytes],
                 library: sentencepiece.SentencePieceProcessor):
        self.pieces = {p: (score, i) for p, score, i in pieces}
        # Every beginning of a piece, with the piece's score where it is one itself: a search stops at the first miss.
        self.prefixes = {p[:n]: None for p in self.pieces for n in range(1, len(p))}
        self.prefixes |= {p: score for p, (score, _) in self.pieces.items()}
        self.byte_ids, self.id_bytes, self.library = byte_ids, id_bytes, library
        self.fallback = min(score for _, score, _ in pieces) - 10 * SCORE_UNIT
        self.id_scores = np.full(len(id_bytes), self.fallback)
        self.id_scores[[i for _, _, i in pieces]] = [score for _, score, _ in pieces]
        self.reach = max(map(len, self.pieces))
        self.unit = Memo(self.solve)

    def scores(self, text: str, start: int = 0) -> Iterator[tuple[int, int]]:
        """Best score of text[start:p] and where its last piece begins, for each p from ``start`` on."""
        find, n = self.prefixes.get, len(text)
        best, begin = [UNREACHED] * (n - start + 1), [start] * (n - start + 1)
        best[0] = 0
        for i in range(start, n):
            here = best[i - start]
            yield here, begin[i - start]
            if text[i] not in self.pieces and here + self.fallback > best[i + 1 - start]:
                best[i + 1 - start], begin[i + 1 - start] = here + self.fallback, i
            for j in range(i + 1, n + 1):
                score = find(text[i:j], UNREACHED)
                if score is None:
                    continue
                if score == UNREACHED:
                    break
                if here + score > best[j - start]:
                    best[j - start], begin[j - start] = here + score, i
        yield best[-1], begin[-1]

    def solve(self, text: str) -> tuple[bytes, int]:
        """Best ids of a text, whose spaces and marks are swapped, as little-endian 32-bit numbers; their score."""
        found = list(self.scores(text))
        out, end = [], len(text)
        while end:
            begin = found[end][1]
            piece = self.pieces.get(text[begin:end])
            out.append([piece[1]] if piece else [self.byte_ids[b] for b in text[begin:end].translate(SWAP).encode()])
            end = begin
        return array("i", [i for ids in reversed(out) for i in ids]).tobytes(), found[-1][0]

    def encode(self, swapped: str) -> bytes:
        """Best ids of a text of any length."""
        stretches, out = STRETCHES.findall(swapped), []
        for text, ids in zip(stretches, self.library.encode(stretches, num_threads=1)):
            ids = np.array(ids, "<i4")
            if " " in text or self.id_scores[ids].sum() <= -EXACT:  # the library takes spaces for marks
                out += [ids for ids, _ in map(self.unit.__getitem__, UNITS.findall(text))]
            else:
                out.append(ids.tobytes())
        return b"".join(out)

    def transfer(self, text: str, length: int) -> np.ndarray:
        """Best score from each of the first ``reach`` positions to each one from ``length`` on.

        All paths meet where a unit begins, so only the text before the first such
        place and after the last one needs a search from every position. In a
        text without them, searches soon run in parallel: once their scores differ
        by a constant over a whole piece length, they do so to the end.
        """
        reach = self.reach
        units = [m.start() for m in UNITS.finditer(text, reach)][1:]
        meets = [u for u in units if u <= length]
        if meets:
            head = np.array([[*self.scores(text[s:meets[0]])][-1][0] for s in range(reach)])
            middle = sum(self.unit[u][1] for u in UNITS.findall(text[meets[0]:meets[-1]]))
            tail = [s for s, _ in self.scores(text[meets[-1]:])][length - meets[-1]:][:reach]
            tail += [UNREACHED] * (reach - len(tail))
            return np.maximum(head[:, None] + middle + np.array(tail), UNREACHED)
        first = [s for s, _ in self.scores(text)]
        matrix = np.full((reach, reach), UNREACHED)
        ends = first[length:length + reach]
        matrix[0, :len(ends)] = ends
        for start in range(1, min(reach, len(text) + 1)):
            gap, steady = None, 0
            for p, (score, _) in enumerate(self.scores(text, start), start):
                if p >= length:
                    matrix[start, p - length] = score
                now = score - first[p]
                gap, steady = now, steady + 1 if now == gap else 1
                if steady > reach and p < length:
                    matrix[start, :len(ends)] = np.array(ends) + gap
                    break
        return matrix

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.id_bytes[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str, rank_scores: bool) -> Vocabulary:
    """Vocabulary of a SentencePiece model file with byte pieces."""
    with open(model_file, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    pieces, byte_ids, id_bytes = [], [0] * 256, []
    for i, entry in enumerate(model.pieces):
        piece = entry.piece
        if entry.type == kinds.BYTE:
            byte_ids[int(piece[3:5], 16)] = i
            id_bytes.append(bytes([int(piece[3:5], 16)]))
        elif entry.type in (kinds.CONTROL, kinds.UNKNOWN) or MARK in piece.lstrip(MARK):
            id_bytes.append(b"")
            if entry.type == kinds.NORMAL:
                entry.type = kinds.UNUSED
        else:
            score = round(SCORE_UNIT * (-math.log(2 - entry.score) if rank_scores else entry.score))
            entry.score = score / SCORE_UNIT
            pieces.append((piece, score, i))
            id_bytes.append(piece.replace(MARK, " ").encode())
    # The library searches by score if the model says so, and changes no character of its input.
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    model.normalizer_spec.Clear()
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = False
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    return Vocabulary(pieces, byte_ids, id_bytes, library)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """State before each chunk and after the last one on the best path from state 0 to state 0."""
    reached = np.full(len(matrices[0]), UNREACHED)
    reached[0] = 0
    came_from = []
    for m in matrices:
        total = reached[:, None] + m
        came_from.append(np.argmax(total, axis=0))
        reached = np.maximum(total.max(axis=0), UNREACHED)
    states = [0]
    for back in reversed(came_from):
        states.append(int(back[states[-1]]))
    return states[::-1]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
           rank_scores: bool = True, chunk_chars: int = 1 << 15) -> DataFrame:
    """(id, part, ids) with the piece ids of every row; long texts come in several parts, numbered from 0.

    A leading space is added to every text that isn't empty, as the vocabulary
    expects. Null and empty texts have one part without ids. Repeated rows are
    encoded each. A text can hold 2 GB, so a document has a bounded number of
    chunk matrices.
    """
    schema = "id long, part int, ids binary"

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(model_file, rank_scores)
        for batch in batches:
            ids = [vocabulary.encode((" " + t).translate(SWAP)) if t else b"" for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "part": 0, "ids": ids})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = load_vocabulary(model_file, rank_scores).reach
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["id"].array, batch["text"]):
                text, row = (" " + text).translate(SWAP), row + 1
                for part, at in enumerate(range(0, len(text), chunk_chars)):
                    yield pd.DataFrame({"row": [row], "id": pd.array([doc_id], "Int64"), "part": [part],
                                        "length": [min(chunk_chars, len(text) - at)],
                                        "chunk": [text[at:at + chunk_chars + reach - 1]]})

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(model_file, rank_scores)
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "part": batch["part"], "matrix": [
                vocabulary.transfer(c, n).tobytes() for c, n in zip(batch["chunk"], batch["length"])]})

    def scan(document: pd.DataFrame) -> pd.DataFrame:
        document = document.sort_values("part")
        matrices = [np.frombuffer(m, np.int64) for m in document["matrix"]]
        side = math.isqrt(len(matrices[0]))
        states = boundary_states([m.reshape(side, side) for m in matrices])
        return pd.DataFrame({"row": document["row"], "part": document["part"], "first": states[:-1],
                             "beyond": states[1:]})

    def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(model_file, rank_scores)
        for batch in batches:
            ids = [vocabulary.encode(c[a:n + b]) for c, a, n, b in zip(
                batch["chunk"], batch["first"], batch["length"], batch["beyond"])]
            yield pd.DataFrame({"id": batch["id"], "part": batch["part"], "ids": ids})

    rows = short_batches(docs).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long = F.char_length("text") >= chunk_chars
    chunks = materialize(rows.where(long).mapInPandas(
        cut, "row long, id long, part int, length int, chunk string"), "chunks")
    states = chunks.select("row", "part", "length", "chunk").repartition("row", "part").mapInPandas(
        transfers, "row long, part int, matrix binary").groupBy("row").applyInPandas(
        scan, "row long, part int, first int, beyond int")
    parts = chunks.join(states, ["row", "part"]).mapInPandas(between, schema)
    return rows.where(~long).mapInPandas(whole, schema).union(parts)


def decode(model_file: str, ids_col: str = "ids", part_col: str = "part", rank_scores: bool = True) -> Column:
    """A column with the text of each part; a document's parts in order give the whole text.

    Characters are never divided between parts. The space added before the first part is taken off.
    """

    @pandas_udf("string")
    def texts(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        vocabulary = load_vocabulary(model_file, rank_scores)
        for ids, part in parts:
            found = [vocabulary.decode(np.frombuffer(i, "<i4").tolist()) for i in ids]
            yield pd.Series([t[1:] if p == 0 else t for t, p in zip(found, part)])

    return texts(F.col(ids_col), F.col(part_col))
