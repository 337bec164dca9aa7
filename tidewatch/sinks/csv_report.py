"""CSV reports with a fixed header.

Reports keep a fixed column order and the field names analysts know (dotted
source names such as ``k8sCluster.name``). Cells are quoted only where needed,
quotes are doubled, null and blank are both an empty cell, white space is kept
and lines end with CRLF.

Output is a folder of part files, each with the header, written by the
executors in parallel; Spark commits the folder atomically, so a failed job
leaves no partial report behind. Quoted cells may hold line breaks, so a part file
can't be split when it is read back; its rows are therefore limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_FILE = 100_000

CSV_WRITE_OPTIONS = {
    "header": "true",
    "lineSep": "\r\n",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "enforceSchema": "false",
}


def write_report(df: DataFrame, path: str, columns: list[str], header: list[str] | None = None,
                 partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV report with ``columns`` in order under the ``header`` names.

    Extra columns of ``df`` are ignored. ``partition_by`` columns are written as
    folder names (``name=value``) and left out of the files.
    """
    header = header or columns
    if len(columns) != len(header):
        raise ValueError("columns and header differ in length")
    cells = [F.col(c).cast("string").alias(h) for c, h in zip(columns, header)]
    writer_df = df.select(*cells, *[F.col(p) for p in (partition_by or [])])
    writer = writer_df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_report(spark: SparkSession, path: str, header: list[str],
                columns: list[str] | None = None, blank_as_empty: bool = True) -> DataFrame:
    """Read a CSV report back as strings, checking its header.

    The header must be exactly ``header`` (the reader is told not to trust the
    schema, so a different header fails the read). Empty cells come back as ''
    when ``blank_as_empty``.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(h, StringType(), True) for h in header])
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    names = columns or header
    cols = []
    for h, n in zip(header, names):
        c = F.col(f"`{h}`")
        cols.append((F.coalesce(c, F.lit("")) if blank_as_empty else c).alias(n))
    return df.select(cols)
