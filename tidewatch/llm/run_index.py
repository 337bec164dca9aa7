"""Removal of long repeated passages with run-length indexes.

Every ``WINDOW``-byte string of a text goes to the group of its anchor, the
``ANCHOR``-byte string in it whose hash is smallest. Equal strings have equal
anchors, so repeats meet in one group, and neighbouring strings mostly share their
anchor and travel together as one segment. Segments whose anchor occurs once can't
hold a repeat; copies of a segment are counted, not compared.

Where one anchor has different segments, a run-length index finds what they share:
the Burrows-Wheeler transform of the segments is cut into runs of equal bytes, and
the suffixes at the ends of runs are sampled with the length of their match with the
suffix beside them. Within a run, the match of the next position in the text is one
byte shorter and needs no sample. So the samples, streamed in text order, give the
longest match elsewhere of every position; matches of ``WINDOW`` bytes or more are
marked.

An index covers a few thousand segments. Anchors with more different segments than
``CROWDED`` (at the edge of a passage that very many texts share) are split down to
the hashes of single strings, which travel packed in arrays, one for each range of
hashes. All strings of a segment hold its anchor, so they overlap, and the repeated
ones cover one span: from the first to the end of the last.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import portions, short_batches, utf8
from tidewatch.operators.joins import materialize

WINDOW = 200
ANCHOR = 32
CROWDED = 1000
INDEXED = 2500  # segments of an index, on average
CHUNK = 4 << 20  # bytes handled at once
RANGE_WINDOWS = 1 << 20  # single strings in a range of hashes, on average
PLACE = np.uint64((1 << 24) - 1)  # bits for a place in a chunk
BASE = 0x9E3779B185EBCA87
BYTE_KEYS = np.fromiter((xxhash.xxh64_intdigest(bytes([b])) for b in range(256)), np.uint64, 256)


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on, put together from those of 1, 2, 4... bytes."""
    power, size, done, out = BYTE_KEYS[data], 1, 0, None
    while size <= width:
        if width & size:
            part = power[done:]
            out = part if out is None else out[:len(part)] * np.uint64(pow(BASE, size, 1 << 64)) + part[:len(out)]
            done += size
        power, size = power[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + power[size:], size * 2
    out = (out ^ out >> np.uint64(29)) * np.uint64(BASE)
    return out ^ out >> np.uint64(32)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return values if size == width else np.minimum(values[:size - width], values[width - size:])


def _chunks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Texts joined to chunks: text, place in it and length of each part, and the bytes. Long texts are cut with overlap."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - WINDOW + 1, CHUNK):
            part = text[at:at + CHUNK + WINDOW - 1]
            held.append((i, at, part))
            size += len(part)
            if size >= CHUNK:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    return (np.array([h[0] for h in held]), np.array([h[1] for h in held]), np.array([len(h[2]) for h in held]),
            b"".join(h[2] for h in held))


def find_segments(texts: pd.Series) -> Iterator[pd.DataFrame]:
    """(text, start, length, anchor, content) of all segments; ``text`` counts the rows of ``texts``."""
    for text, offset, length, data in _chunks(texts):
        # The smallest hash and the first place that has it: low bits make room for the place.
        hashes = rolling_hash(np.frombuffer(data, np.uint8), ANCHOR)
        place = np.arange(len(hashes), dtype=np.uint64)
        anchor = sliding_minimum(hashes & ~PLACE | place, WINDOW - ANCHOR + 1)
        part = np.repeat(np.arange(len(length)), length)
        within = part[:len(anchor)] == part[WINDOW - 1:]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | ~within[:-1]
        starts = np.flatnonzero(new & within)
        last = np.append(starts[1:], len(anchor))
        ends = np.minimum(last + WINDOW - 1, np.cumsum(length)[part[starts]])
        view = memoryview(data)
        content = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())),
                              np.uint64, len(starts))
        of = part[starts]
        yield pd.DataFrame({
            "text": text[of], "start": starts - (np.cumsum(length) - length)[of] + offset[of],
            "length": (ends - starts).astype(np.int32), "anchor": hashes[anchor[starts] & PLACE].view(np.int64),
            "content": content.view(np.int64)})


def suffix_ranks(data: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes in order of their first ``depth`` symbols or more, and their ranks by the first 4, 8, 16... symbols.

    Symbols have nine bits. Where key and position fit in one number, plain numbers
    are sorted, which is several times faster than sorting positions by key.
    """
    bits, place = len(data).bit_length(), np.arange(len(data))

    def ordered(key: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
        if key_bits + bits < 64:
            both = np.sort(key << bits | place)
            return both & (1 << bits) - 1, both >> bits
        order = np.argsort(key)
        return order, key[order]

    padded = np.concatenate([data, np.zeros(4, data.dtype)]).astype(np.int64)
    key, key_bits, size, levels = np.zeros(len(data), np.int64), 36, 4, []
    for i in range(size):
        key = key << 9 | padded[i:i + len(data)]
    while True:
        order, keys = ordered(key, key_bits)
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.append(1, keys[1:] != keys[:-1]))
        levels.append((size, rank.astype(np.int32)))
        if size >= depth or rank[order[-1]] == len(data):
            return order, levels
        key = rank << bits
        key[:-size] |= rank[size:]
        key_bits, size = 2 * bits, size * 2


def long_matches(segments: list[bytes]) -> list[list[tuple[int, int]]]:
    """For each segment, the (start, end) of matches of ``WINDOW`` bytes or more elsewhere in ``segments``."""
    length = np.array([len(s) for s in segments])
    first = np.cumsum(length + 1) - length - 1
    data = np.frombuffer(b"".join(s + b"\0" for s in segments), np.uint8) + np.int16(1)
    data[first + length] = 0  # the end of a segment is no byte
    order, levels = suffix_ranks(data, 2 * WINDOW)
    before = data[order - 1]
    before[np.isin(order, first)] = -1  # nothing stands before a segment
    ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))  # each run's last suffix; the next run's first follows
    one, other = order[ends], order[ends + 1]
    left = np.repeat(first + length, length + 1) - np.arange(len(data))  # bytes up to the end of the segment
    match = np.zeros(len(ends), np.int64)
    for size, rank in [*reversed(levels), *[(1, data)] * 3]:
        a, b = one + match, other + match
        same = (a < len(data)) & (b < len(data))
        same[same] = rank[a[same]] == rank[b[same]]
        match += same * size
    match = np.minimum(match, np.minimum(left[one], left[other]))
    long = match >= WINDOW
    start = np.concatenate([one[long], other[long]])
    end = start + np.tile(match[long], 2)
    by_start = np.argsort(start, kind="stable")
    of = np.searchsorted(first, start[by_start], "right") - 1
    found: list[list[tuple[int, int]]] = [[] for _ in segments]
    for i, a, b in zip(of.tolist(), (start[by_start] - first[of]).tolist(), (end[by_start] - first[of]).tolist()):
        if found[i] and a <= found[i][-1][1]:
            found[i][-1] = (found[i][-1][0], max(b, found[i][-1][1]))
        else:
            found[i].append((a, b))
    return found


def _index(group: pd.DataFrame) -> pd.DataFrame:
    """Long matches between the segments of one group."""
    rows = [(i, a, b) for i, spans in enumerate(long_matches(group["bytes"].tolist())) for a, b in spans]
    at, start, end = (np.array(x, np.int64) for x in zip(*rows)) if rows else (np.array([], np.int64),) * 3
    return pd.DataFrame({"anchor": group["anchor"].to_numpy()[at], "content": group["content"].to_numpy()[at],
                         "from": start, "to": end})


def _pack_windows(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Hash, segment and place of every ``WINDOW``-byte string, in one row for each range of hashes."""
    for batch in portions(batches, "bytes", CHUNK // 4):
        length = batch["bytes"].map(len).to_numpy()
        of = np.repeat(np.arange(len(batch)), length)
        place = np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length)
        at = np.flatnonzero(place + WINDOW <= length[of])
        window = rolling_hash(np.frombuffer(b"".join(batch["bytes"]), np.uint8), WINDOW)[at]
        order = np.argsort(window)
        window, at = window[order], at[order]
        part = (window >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        yield pd.DataFrame({"part": part[cuts]} | {
            name: [x.tobytes() for x in np.split(values, cuts[1:])]
            for name, values in (("window", window), ("anchor", batch["anchor"].to_numpy(np.int64)[of[at]]),
                                 ("content", batch["content"].to_numpy(np.int64)[of[at]]), ("from", place[at].astype(np.int32)))})


def _repeated_windows(packed: pd.DataFrame) -> pd.DataFrame:
    """What the strings of one range that occur twice or more cover in each segment."""
    window, anchor, content, place = (np.frombuffer(b"".join(packed[name]), kind) for name, kind in (
        ("window", np.uint64), ("anchor", np.int64), ("content", np.int64), ("from", np.int32)))
    order = np.argsort(window)
    same = (np.diff(window[order]) == 0) & (np.diff(anchor[order]) == 0)
    at = order[np.append(False, same) | np.append(same, False)]
    spans = pd.DataFrame({"anchor": anchor[at], "content": content[at], "from": place[at].astype(np.int64)}).groupby(
        ["anchor", "content"])["from"].agg(["min", "max"]).reset_index()
    spans["max"] += WINDOW
    return spans.rename(columns={"min": "from", "max": "to"})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(row, spans): for texts (row, text) with repeats, the (from, to) byte spans that ``WINDOW``-byte repeats cover.

    Spans of one text can overlap.
    """
    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in find_segments(batch["text"]):
                yield found.assign(row=batch["row"].to_numpy()[found["text"]]).drop(columns="text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(s["anchor"], s["content"], s["crowded"], text[s["start"]:s["start"] + s["length"]])
                    for text, found in zip(batch["text"], batch["found"]) for s in found]
            yield pd.DataFrame(rows, columns=["anchor", "content", "crowded", "bytes"])

    key = ["anchor", "content"]
    every = materialize(texts.mapInPandas(
        segments, "row long, start long, length int, anchor long, content long"), "segments")
    # Stored before the join, so that the join alone reads the segments of a frequent anchor and Spark can split them.
    shared = materialize(every.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1").drop("n"),
        "shared-anchors")
    every = materialize(every.join(shared, "anchor"), "shared-segments")

    # One row for each different segment, with the place of one of its copies.
    distinct = materialize(every.groupBy(*key, "differ").agg(
        F.count("*").alias("copies"), F.first("row").alias("row"), F.first("start").alias("start"),
        F.first("length").alias("length")), "distinct-segments")
    differing = distinct.where("differ")
    crowded = differing.groupBy("anchor").agg((F.count("*") > CROWDED).alias("crowded"))
    wanted = differing.join(crowded, "anchor").groupBy("row").agg(
        F.collect_list(F.struct(*key, "start", "length", "crowded")).alias("found"))
    pieces = materialize(texts.join(wanted, "row").select("text", "found").mapInPandas(
        cut, "anchor long, content long, crowded boolean, bytes binary"), "segment-texts")

    n_pieces, n_windows = pieces.agg(
        F.count("*"), F.sum(F.when(F.col("crowded"), F.length("bytes") - WINDOW + 1))).first()
    groups = 1 + n_pieces // INDEXED
    bits = max(1, math.ceil(math.log2((n_windows or 1) / RANGE_WINDOWS)))
    matches = pieces.where("not crowded").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInPandas(
        lambda group: _index(group), "anchor long, content long, from long, to long")
    single = pieces.where("crowded").mapInPandas(
        lambda batches: _pack_windows(batches, bits),
        "part long, window binary, anchor binary, content binary, from binary").groupBy("part").applyInPandas(
        _repeated_windows, "anchor long, content long, from long, to long")
    copied = distinct.where("copies > 1").select(*key, F.lit(0).cast("long").alias("from"),
                                                 F.col("length").cast("long").alias("to"))
    spans = materialize(matches.unionByName(single).unionByName(copied).groupBy(*key).agg(
        F.collect_list(F.struct("from", "to")).alias("spans")), "segment-spans")
    return every.join(spans, key).groupBy("row").agg(F.flatten(F.collect_list(F.transform(
        "spans", lambda s: F.struct((s["from"] + F.col("start")).alias("from"),
                                    (s["to"] + F.col("start")).alias("to"))))).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept, kept_sha256) for every row of ``docs``.

    ``kept`` is the text as UTF-8 bytes without each byte that a ``WINDOW``-byte
    string covers which also starts anywhere else in ``docs``, in the same text or
    another. A cut can fall within a character, so ``kept`` is binary. Null texts are
    empty; copies of a text of ``WINDOW`` bytes or more all become empty; shorter
    texts stay whole.
    """
    texts = materialize(short_batches(docs).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        utf8(text_col).alias("text")), "texts")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                kept, end, runs = [], 0, 0
                for a, b in sorted((s["from"], s["to"]) for s in spans) if spans is not None else ():
                    if a > end or not runs:
                        kept.append(text[end:a])
                        runs += 1
                    end = max(end, b)
                kept = b"".join([*kept, text[end:]])
                rows.append((len(text), len(text) - len(kept), runs, kept, hashlib.sha256(kept).hexdigest()))
            yield pd.concat([batch[["id"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])], axis=1)

    return texts.join(repeated_spans(texts.select("row", "text")), "row", "left").select("id", "text", "spans").mapInPandas(
        remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
