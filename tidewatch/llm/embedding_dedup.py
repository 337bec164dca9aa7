"""Near-duplicate embeddings by exact cosine, compared tile by tile in principal-component order.

Equal vectors form one class, compared once whatever its size. The classes' unit
vectors are rotated to their principal axes, computed from the second moments
of all of them. Vectors with cosine t lie within r = sqrt(2 - 2 t) of each other, so a
grid of width r over the two leading coordinates leaves only neighbouring cells
to compare. Cells are dealt into blocks, and every pair of neighbouring blocks is one
tile. A vector travels once for each tile of its block, so blocks are as large as a
task can hold, or an eighth of all vectors if that is less. The tiles are compared
in several rounds: a round's copies take no more than ``COPIES`` times the vectors'
own size, and they are deleted before the next one.

Inside a tile only the leading coordinates of all pairs are multiplied, in single
precision. What the others can still add is at most the product of their norms, so
that norm is one more coordinate, and the product is never below the cosine. Rows and
columns that may hold a link are decided by the full product in double precision. If
too many of them hold none, the next pieces of the tile take more coordinates.

All pairs of neighbouring cells are compared, so the time still grows with the square
of the different vectors where these fill only a few cells.

A tile returns a link count for each vector and a spanning forest of its links,
never the pairs, so a group of near copies yields output in proportion to its
size although all its pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.components import connected_components
from tidewatch.operators.joins import materialize

BLOCK_BYTES = 32 << 20  # of a block's vectors
BLOCK_ROWS = 16_384  # vectors of a block that are never too many for one task's time
PIECE = 512  # rows and columns of a tile that are multiplied at once, so that their products stay in the cache
COPIES = 3
LEAST_BYTES = 64 << 20  # copies of a round that are never too many
FIRST_AXES = 8  # leading coordinates that are tried first
SLACK = 1e-9  # rounding allowance of the grid


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    m = np.asarray(vectors, dtype=np.float64)
    return m / np.sqrt(np.einsum("ij,ij->i", m, m))[:, None]


def principal_axes(classes: DataFrame, dims: int) -> np.ndarray:
    """Eigenvectors of the unit vectors' second moments, largest first; one small matrix leaves each task."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if len(batch):
                u = _unit(batch["vector"].tolist())
                total += u.T @ u
        yield pd.DataFrame({"m": [total.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for batch in batches:
            for m in batch["m"]:
                total += np.frombuffer(m).reshape(dims, dims)
        yield pd.DataFrame({"m": [total.tobytes()]})

    parts = classes.select("vector").mapInPandas(moments, "m binary").repartition(8).mapInPandas(add, "m binary")
    total = sum(np.frombuffer(r["m"]).reshape(dims, dims) for r in parts.collect())
    return np.linalg.eigh(total)[1][:, ::-1].copy()


def _leading(vectors: np.ndarray, axes: np.ndarray, count: int) -> np.ndarray:
    """The unit vectors' first ``count`` coordinates and, as one more, the norm of all others, in single precision."""
    leading = np.empty((len(vectors), count + 1), np.float32)
    for i in range(0, len(vectors), PIECE):
        y = _unit(vectors[i:i + PIECE]) @ axes[:, :count]
        leading[i:i + PIECE, :count] = y
        leading[i:i + PIECE, count] = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", y, y)))
    return leading


def linked_pieces(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float,
                  same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows of ``a``, rows of ``b``, boolean matrix of their links) for each piece of the tile that has links.

    A link is a cosine >= threshold. With ``same``, ``a`` and ``b`` are one block and each pair counts once.
    """
    dims, leading = axes.shape[1], None
    count = min(FIRST_AXES, dims)
    for i in range(0, len(a), PIECE):
        for j in range(i if same else 0, len(b), PIECE):
            if leading is None:
                leading = [_leading(side, axes, count) for side in (a, b)]
            # Single precision is off by less than (count + 3) / 2^24.
            bound, least = leading[0][i:i + PIECE] @ leading[1][j:j + PIECE].T, threshold - (count + 4) / 2 ** 23
            if bound.max() < least:
                continue
            possible = bound >= least
            if same and i == j:
                possible = np.triu(possible, 1)
            rows = np.flatnonzero(possible.any(axis=1))
            if not len(rows):
                continue
            cols = np.flatnonzero(possible[rows].any(axis=0))
            links = _unit(a[i + rows]) @ _unit(b[j + cols]).T >= threshold
            if same and i == j:
                links &= rows[:, None] < cols
            linked = np.count_nonzero(links.any(axis=1))
            if linked:
                yield i + rows, j + cols, links
            if count < dims and len(rows) - linked > len(possible) / 8:
                count, leading = min(dims, count * 3 // 2), None


def spanning_forest(links: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) links that connect whatever ``links`` connects, at most one for each row and column."""
    open_rows, open_cols, forest = links.any(axis=1), np.ones(links.shape[1], bool), []
    for first in np.flatnonzero(open_rows):
        if not open_rows[first]:
            continue
        open_rows[first] = False
        rows = [first]
        while rows:
            row = rows.pop()
            for col in np.flatnonzero(links[row] & open_cols):
                open_cols[col] = False
                forest.append((row, col))
                for other in np.flatnonzero(links[:, col] & open_rows):
                    open_rows[other] = False
                    forest.append((other, col))
                    rows.append(other)
    return forest


def _usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.95, block_rows: int | None = None) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors``.

    n_links counts the other rows with cosine >= ``threshold``; component_id is
    the smallest id reachable over such links, the row's own included. Vectors
    that are null, zero, of another length than most, or that hold null or
    non-finite components link with nothing, and so do rows without an id. Rows
    that share an id stand for one item with the links of all. Other columns
    are not read.
    """
    vector = F.col(vector_col).cast("array<double>")
    # Single precision is kept where the vectors have no more.
    kind = np.dtype("f4" if dict(vectors.dtypes)[vector_col] == "array<float>" else "f8")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    dims = rows.where(_usable(F.col("vector"))).agg(F.mode(F.size("vector"))).first()[0] or 1
    usable = _usable(F.col("vector")) & (F.size("vector") == dims) & F.col("id").isNotNull()
    # 128 bits of hash name a class: equal vectors, and nothing else, share them.
    key = F.when(usable, F.struct(F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("g")))
    keyed = rows.select("id", key.alias("key"), "vector")
    classes = materialize(keyed.where("key is not null").groupBy("key").agg(
        F.min("id").alias("first_id"), F.count("*").alias("size"), F.any_value("vector").alias("vector")), "classes")

    axes = principal_axes(classes, dims)
    n_classes = classes.count()
    row_bytes = dims * kind.itemsize
    block_rows = block_rows or max(PIECE, min(max(BLOCK_ROWS, n_classes // 8), BLOCK_BYTES // row_bytes))
    width = math.sqrt(2 - 2 * threshold) + SLACK

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.array(batch["vector"].tolist())
                u = _unit(vectors)
                cell = np.floor(u @ axes[:, :2] / width).astype(int)
                yield pd.DataFrame({"first_id": batch["first_id"], "size": batch["size"], "x": cell[:, 0],
                                    "y": cell[:, -1], "vector": [v.tobytes() for v in vectors.astype(kind)]})

    placed = materialize(classes.select("first_id", "size", "vector").mapInPandas(
        place, "first_id long, size long, x int, y int, vector binary"), "cells")
    # Unit vectors fall into at most (2 / width + 2)^2 cells.
    blocks_of = placed.groupBy("x", "y").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks"), F.count("*").alias("rows"))
    dealt = placed.join(F.broadcast(blocks_of.drop("rows")), ["x", "y"]).withColumn(
        "block", F.struct("x", "y", F.pmod(F.xxhash64("first_id"), "blocks").alias("part")))
    left = blocks_of.select("x", "y", (F.col("rows") / F.col("blocks")).alias("rows"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"))
    near = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                               for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])).alias("d")
    right = left.select(F.col("x").alias("bx"), F.col("y").alias("by"), F.col("part").alias("bpart"),
                        F.col("rows").alias("brows"))
    tiles = left.select("x", "y", "part", "rows", near).join(
        right, (F.col("bx") == F.col("x") + F.col("d.dx")) & (F.col("by") == F.col("y") + F.col("d.dy"))).where(
        (F.col("x") != F.col("bx")) | (F.col("y") != F.col("by")) | (F.col("part") <= F.col("bpart")))
    tiles = materialize(tiles.select(F.struct("x", "y", "part").alias("a"),
                                     F.struct(F.col("bx").alias("x"), F.col("by").alias("y"),
                                              F.col("bpart").alias("part")).alias("b"),
                                     (F.col("rows") + F.col("brows")).alias("rows")), "tiles")
    copied = (tiles.agg(F.sum("rows")).first()[0] or 0) * row_bytes
    rounds = max(1, math.ceil(copied / max(COPIES * n_classes * row_bytes, LEAST_BYTES)))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        same = len(a) > 0 and bool(a["same"].iloc[0])
        sides = (a, a if same else b)
        ids, sizes = ([side[name].to_numpy() for side in sides] for name in ("first_id", "size"))
        blocks = [np.frombuffer(b"".join(side["vector"]), kind).reshape(len(side), dims) for side in sides]
        counts, forest = [np.zeros(len(side), np.int64) for side in sides], []
        for rows, cols, links in linked_pieces(*blocks, axes, threshold, same):
            counts[0][rows] += links @ sizes[1][cols]
            counts[1][cols] += sizes[0][rows] @ links
            forest += [(ids[0][rows[row]], ids[1][cols[col]]) for row, col in spanning_forest(links)]
        total = np.concatenate(counts)
        return pd.concat([
            pd.DataFrame({"id": np.concatenate(ids)[total > 0], "links": total[total > 0]}),
            pd.DataFrame(forest, columns=["id", "other"]),
        ]).astype({"id": "Int64", "links": "Int64", "other": "Int64"})[["id", "other", "links"]]

    def side(name: str, tiles: DataFrame) -> DataFrame:
        return dealt.select("block", "first_id", "size", "vector").join(
            F.broadcast(tiles), F.col("block") == F.col(name)).select(
            F.xxhash64("a", "b"), "first_id", "size", "vector", F.col("a") == F.col("b")).toDF(
            "tile", "first_id", "size", "vector", "same")

    found = None
    for i in range(rounds):
        now = tiles.where(F.pmod(F.xxhash64("a", "b"), F.lit(rounds)) == i)
        part = materialize(side("a", now).groupBy("tile").cogroup(side("b", now.where("a <> b")).groupBy("tile")).applyInPandas(
            compare, "id long, other long, links long"), "links")
        found = part if found is None else found.unionByName(part)

    counts = found.where("links is not null").groupBy("id").agg(F.sum("links").alias("links"))
    member = connected_components(found.where("other is not null").select(
        F.col("id").alias("a"), F.col("other").alias("b")))
    named = classes.select("key", "first_id", "size").join(
        counts, F.col("first_id") == F.col("id"), "left").drop("id").join(
        member, F.col("first_id") == F.col("node"), "left").select(
        F.col("key").alias("_key"), (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    return keyed.select("id", "key").join(named, F.col("key") == F.col("_key"), "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
