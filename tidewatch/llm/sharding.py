"""Vector bin packing of texts into shards of near-equal bytes, tokens and rows.

Equal texts stay together. They are hashed into a fixed number of parcels, whose
totals (bytes, words, rows) are all the packing needs to know: a table of
bounded size, whatever the number of texts. Parcels are placed from large to
small. A shard can take a parcel while its bytes fit its fair share; among
those that can, the one where the dot product of the parcel with the shard's
residual capacity is highest gets it.

A group of equal texts larger than a whole shard's share, in any dimension, can't
stay together without unbalancing the shards: its rows are dealt by id into
parcels of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.words import WORD_PATTERN
from tidewatch.operators.joins import materialize

PARCELS_PER_SHARD = 256
SPLIT_PARCELS = 64  # parcels over which a group larger than a shard is dealt
NUMBERED_TOGETHER = 512  # blocks of each shard whose rows are numbered side by side


@dataclass(frozen=True)
class ShardPlan:
    """Shard of each parcel, and the text hashes whose groups are split."""

    placement: DataFrame
    split: list[int]


def place(parcels: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each parcel, given its bytes, words and rows."""
    share = np.maximum(parcels.sum(axis=0), 1) / shards
    items = parcels / share
    left = np.ones((shards, parcels.shape[1]))
    placed = np.zeros(len(parcels), int)
    for i in np.lexsort((*items.T, items.max(axis=1)))[::-1]:
        fits = left[:, 0] >= items[i, 0]
        if not fits.any():
            fits = left[:, 0] == left[:, 0].max()
        value = np.where(fits, left @ items[i], -np.inf)
        placed[i] = np.argmax(value)
        left[placed[i]] -= items[i]
    return placed


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, words, text_key) of every row: UTF-8 bytes plus one, and hashes of the text.

    A null text has no bytes and counts as equal to an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"))


def _parcel(parcels: int, split: list[int]):
    whole = F.pmod("text_key", F.lit(parcels))
    if not split:
        return whole
    nth = F.array_position(F.array(*[F.lit(k) for k in split]), F.col("text_key")) - 1
    return F.when(nth < 0, whole).otherwise(
        parcels + nth * SPLIT_PARCELS + F.pmod(F.xxhash64("id"), F.lit(SPLIT_PARCELS)))


def plan_shards(measured: DataFrame, shards: int) -> ShardPlan:
    """Place all parcels of ``measured`` rows. The driver sees totals of a bounded number of parcels."""
    parcels = shards * PARCELS_PER_SHARD
    totals = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]

    def collect(split: list[int]):
        found = measured.groupBy(_parcel(parcels, split).alias("parcel")).agg(*totals).collect()
        return [r["parcel"] for r in found], np.array([r[1:] for r in found], float).reshape(-1, 3)

    names, sums = collect([])
    share = sums.sum(axis=0) / shards
    crowded = [int(p) for p, s in zip(names, sums) if (s > share).any()]
    split: list[int] = []
    if crowded and shards > 1:
        # At most 3 * shards groups can exceed a share in one of three dimensions.
        too_large = (F.col("size") > float(share[0])) | (F.col("words") > float(share[1])) | (
            F.col("rows") > float(share[2]))
        split = sorted(r["text_key"] for r in measured.where(_parcel(parcels, []).isin(crowded)).groupBy(
            "text_key").agg(*totals).where(too_large).collect() if r["rows"] > 1)
        if split:
            names, sums = collect(split)
    placed = place(sums, shards).tolist() if len(names) else []
    spark = measured.sparkSession
    return ShardPlan(spark.createDataFrame(list(zip(map(int, names), placed)), "parcel long, shard int"), split)


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``; slots count from 0 in each shard.

    Bytes differ between shards by no more than about one parcel; words and rows
    follow as closely as the texts allow. Repeated rows and rows without an id
    each get a slot of their own. Texts are read once and never shuffled.
    """
    measured = materialize(measure(docs, id_col, text_col), "measured")
    plan = plan_shards(measured, shards)
    placed = measured.withColumn("parcel", _parcel(shards * PARCELS_PER_SHARD, plan.split)).join(
        F.broadcast(plan.placement), "parcel").withColumn(
        "block", F.pmod(F.xxhash64("id", "text_key"), F.lit(NUMBERED_TOGETHER)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    nth = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "text_key")) - 1
    return placed.withColumn("nth", nth).join(F.broadcast(first), ["shard", "block"]).select(
        "id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all columns of ``docs`` under ``path``, one folder ``shard=N`` for each shard, without a shuffle."""
    measured = materialize(measure(docs, id_col, text_col), "measured")
    plan = plan_shards(measured, shards)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumns({"text_key": F.xxhash64(text), "id": F.col(id_col)})
    parcel = _parcel(shards * PARCELS_PER_SHARD, plan.split).alias("parcel")
    keyed.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), parcel).join(
        F.broadcast(plan.placement), "parcel").select("row.*", "shard").write.partitionBy("shard").parquet(path)
