"""How far the sources of each language differ in the words they use.

Shares are whole numbers of billionths, smoothed so that no word has none; two
shares p and q of a word add ``(p - q) ** 2 // (p + q)`` to the divergence of their
sources. All arithmetic is exact.

The counts form a matrix of sources by words that is mostly zero. Its columns are
dealt to blocks, and each block is a quadtree: a quadrant with no count ends there,
others are split in four down to leaves of ``LEAF`` x ``LEAF`` cells. All pairs of
sources go down the tree together: where both quadrants are empty, the two sources'
zero shares are the same for every word, so one product prices the whole quadrant.
Only leaves with a count on either side are compared cell by cell.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.words import short_batches, utf8
from tidewatch.operators.joins import materialize

MIN_DOCS = 10
TOP_TERMS = 10
LEAF = 8
BLOCK_TERMS = 4096
HELD_TERMS = 300_000
UNIT = 1_000_000_000
# A-Z become a-z, other ASCII characters than letters become spaces, bytes of longer characters stay.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and the texts that hold it. Nulls are empty."""

    def rows(counts: dict, held: dict) -> pd.DataFrame:
        return pd.DataFrame([(*group, term.decode(errors="replace"), n, held[group][term])
                             for group, terms in counts.items() for term, n in terms.items()],
                            columns=["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, held = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.translate(TERM_BYTES).split()
                counts[lang, source].update(terms)
                held[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield rows(counts, held)
                counts.clear()
                held.clear()
        yield rows(counts, held)

    return short_batches(docs).select(
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], utf8(text_col).alias("text")).mapInPandas(
        count, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str) -> Column:
    """Smoothed share, in billionths, of a term with ``n`` of ``total`` occurrences among ``terms`` terms; 1 without terms."""
    return F.expr(f"1 + coalesce(if(terms = 0, 0, cast({n} + 2 as decimal(20, 0)) * {UNIT} div ({total} + 2 * terms)), 0)")


def cell_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Quadtree:
    """The nonzero cells of a matrix of shares: occupied quadrants by level, and the leaves' cells."""

    def __init__(self, row: np.ndarray, column: np.ndarray, share: np.ndarray, zero: np.ndarray, columns: int):
        """``share`` of the cells at (row, column); all other cells of a row hold its ``zero`` share."""
        self.zero = np.append(zero, np.ones(-len(zero) % LEAF, np.int64))
        leaf, at = np.unique(self.key(row // LEAF, column // LEAF), return_inverse=True)
        self.levels = [leaf]
        self.leaves = np.repeat(self.zero.reshape(-1, LEAF)[leaf >> 32][:, :, None], LEAF, axis=2)
        self.leaves[at, row % LEAF, column % LEAF] = share
        while LEAF << len(self.levels) - 1 < max(len(zero), columns):
            below = self.levels[-1]
            self.levels.append(np.unique(self.key(below >> 33, (below & 0xFFFFFFFF) >> 1)))

    @staticmethod
    def key(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return row.astype(np.int64) << 32 | column

    def find(self, level: int, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Positions of quadrants among the occupied ones of a level; -1 for empty ones."""
        keys, wanted = self.levels[level], self.key(row, column)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, at, -1)


def pair_divergence(row: np.ndarray, column: np.ndarray, share: np.ndarray, zero: np.ndarray, columns: int) -> np.ndarray:
    """Divergence of all pairs of rows, summed over ``columns`` columns."""
    size = len(zero)
    total = np.zeros((size + -size % LEAF,) * 2, np.int64)
    if not columns or not len(row):
        return total[:size, :size]
    tree = Quadtree(row, column, share, zero, columns)
    blocks = len(tree.zero) // LEAF
    empty = np.zeros((blocks, blocks), np.int64)  # columns where both sides are empty
    one = other = at = np.zeros(1, np.int64)
    for level in range(len(tree.levels) - 1, -1, -1):
        side = 1 << level
        a, b = tree.find(level, one, at), tree.find(level, other, at)
        width = np.clip(columns - at * side * LEAF, 0, side * LEAF)
        none = (a < 0) & (b < 0)
        for i, j, w in zip(one[none], other[none], width[none]):
            empty[i * side:(i + 1) * side, j * side:(j + 1) * side] += w
        one, other, at, a, b, width = (x[~none] for x in (one, other, at, a, b, width))
        if level:
            half = np.arange(8)
            one, other, at = ((2 * x[:, None] + (half >> bit & 1)).ravel() for bit, x in enumerate((one, other, at)))
            inside = (one * side // 2 < blocks) & (other * side // 2 < blocks) & (at * side // 2 * LEAF < columns) & (
                one <= other)
            one, other, at = one[inside], other[inside], at[inside]
    zeros = tree.zero.reshape(-1, LEAF)
    for start in range(0, len(one), 4096):
        part = slice(start, start + 4096)

        def cells(found: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return np.where((found < 0)[:, None, None], zeros[rows][:, :, None], tree.leaves[found])

        f = cell_divergence(cells(a[part], one[part])[:, :, None, :], cells(b[part], other[part])[:, None, :, :])
        f *= (np.arange(LEAF) < width[part, None])[:, None, None, :]
        np.add.at(total.reshape(blocks, LEAF, blocks, LEAF).transpose(0, 2, 1, 3), (one[part], other[part]), f.sum(axis=3))
    total += np.repeat(np.repeat(empty, LEAF, 0), LEAF, 1) * cell_divergence(tree.zero[:, None], tree.zero[None, :])
    above = np.triu(total)
    return (above + np.triu(above, 1).T)[:size, :size]


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    """Divergence of all pairs of sources over the terms of one block; rows without a term list the sources."""
    sources = block[block["term"].isna()].sort_values("source")
    cells = block[block["term"].notna()]
    names = sources["source"].to_numpy()
    column, terms = pd.factorize(cells["term"])
    found = pair_divergence(pd.Index(names).get_indexer(cells["source"]), column, cells["share"].to_numpy(np.int64),
                            sources["share"].to_numpy(np.int64), len(terms))
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": names[one], "item": names[other],
                         "value": found[one, other]})


def source_divergence(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the language's other sources by their divergence over all
    terms in ``MIN_DOCS`` or more of its texts; part ``term`` has the ``TOP_TERMS``
    terms that set the source apart from the language as a whole, among those with a
    larger share in the source. Terms are runs of letters and non-ASCII characters, A-Z lower-cased. Ties
    go to the smaller item. Null languages and sources are empty strings; a language
    without such terms has pairs of divergence 0 and no terms.
    """
    by_term = Window.partitionBy("lang", "term")
    cells = materialize(count_terms(docs, text_col).select(
        "lang", "source", "term", "n", F.sum("n").over(by_term).alias("lang_n"),
        F.sum("docs").over(by_term).alias("docs")).where(F.col("docs") >= MIN_DOCS), "term-counts")
    langs = cells.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = materialize(groups.join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                         .join(langs, "lang", "left").fillna(0), "sources")
    cells = cells.join(groups, ["lang", "source"])

    blocks = F.expr(f"cast(terms div {BLOCK_TERMS} as int)")
    dealt = cells.select("lang", "source", "term", share("n", "total").alias("share"),
                         F.pmod(F.xxhash64("term"), blocks + 1).cast("int").alias("block"))
    listed = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), share("0", "total").alias("share"),
                           F.explode(F.sequence(F.lit(0), blocks)).alias("block"))
    pairs = dealt.unionByName(listed).groupBy("lang", "block").applyInPandas(
        _compare_block, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))

    p, q = F.col("p"), F.col("q")
    terms = cells.select("lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"),
                         share("lang_n", "lang_total").alias("q")).where(p > q).select(
        "lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [part.withColumn("rank", rank).withColumn("part", F.lit(name))
              for name, part in (("pair", pairs), ("term", terms))]
    ranked[1] = ranked[1].where(F.col("rank") <= TOP_TERMS)
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")
