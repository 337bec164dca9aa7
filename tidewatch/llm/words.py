"""Word handling shared by the text operators.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Texts travel to Python as UTF-8
bytes: ``bytes.lower`` changes A-Z alone and ``bytes.split`` cuts at exactly
these white-space bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The same word definition for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null becomes an empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def lower_words(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased."""
    return text.lower().split()


def short_batches(df: DataFrame, rows: int = 500) -> DataFrame:
    """``df``, with its session set to send at most ``rows`` rows at a time to Python: texts can be long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(key)) <= rows:
        df.sparkSession.conf.set(key, str(rows))
    return df


def portions(batches: Iterator[pd.DataFrame], column: str = "text", max_bytes: int = 8 << 20) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` put together until they hold ``max_bytes`` of text."""
    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += sum(map(len, batch[column]))
        if size >= max_bytes:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


class Memo(dict):
    """A dictionary that computes missing values; emptied when it holds ``limit`` keys."""

    def __init__(self, compute: Callable[[Any], Any], limit: int = 200_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
