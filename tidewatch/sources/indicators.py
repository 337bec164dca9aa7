"""Submitted indicator lists.

Analysts submit hash files. Each line loses everything from its first ``#``
and its surrounding white space; lines left empty are dropped. The position of
a line (``line_id``) keeps submission order, so later steps can report hashes
in first-seen order without relying on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import strip_ws


def clean_lines(lines: DataFrame, line_col: str = "line", pos_col: str = "line_id") -> DataFrame:
    """(line_id, value): comment-free, stripped, non-empty line text."""
    value = strip_ws(F.substring_index(F.col(line_col), "#", 1))
    return (lines.select(F.col(pos_col).alias("line_id"), value.alias("value"))
            .where(F.col("value") != F.lit("")))


def read_indicator_lines(lines_table: DataFrame) -> DataFrame:
    """Indicator values from a stored table of submitted lines (line_id, line)."""
    return clean_lines(lines_table)


def read_indicator_files(spark: SparkSession, paths: list[str],
                         literal_values: list[str] | None = None) -> DataFrame:
    """Indicator values from literal values followed by text files, in that order.

    Positions: literal values come first (0..k-1); file lines follow, ordered by
    file path and then by position in the file. Files are read as splittable
    text, so a large file is spread over many tasks. A line's position is its
    block's offset plus its index within the block: each block (one split of
    one file) is counted, and the offsets are a running sum over the small
    table of blocks in (file, block start) order.
    """
    literal_values = literal_values or []
    frames = []
    if literal_values:
        frames.append(spark.createDataFrame(
            [(i, v) for i, v in enumerate(literal_values)], "line_id long, line string"))
    if paths:
        lines = spark.read.text(paths).select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"))
        blocks = lines.groupBy("_file", "_block").agg(
            F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
        in_order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = blocks.select("_file", "_block", "_first",
                                F.coalesce(F.sum("_n").over(in_order), F.lit(0)).alias("_offset"))
        start = len(literal_values)
        frames.append(lines.join(F.broadcast(offsets), ["_file", "_block"]).select(
            (F.lit(start) + F.col("_offset") + F.col("_seq") - F.col("_first")).alias("line_id"), "line"))
    if not frames:
        raise ValueError("no indicators given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return clean_lines(out)
