"""The container report from landed API pages.

The event store answers in pages that are landed as they come: event matches, and
tabular pages with the events of each agent. The job joins the two without asking
the store again. Pages with an error are set aside with their reason, and the rest
still give a report.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import blank_key
from tidewatch.operators import telemetry as tm
from tidewatch.operators.joins import materialize
from tidewatch.session import new_work_dir, pin_utc
from tidewatch.sinks.csv_report import write_report
from tidewatch.sinks.manifest import manifest_frame, tally_map, write_manifest
from tidewatch.sources import pages as pg
from tidewatch.sources.tables import read_table


def last_counts(rows: DataFrame) -> DataFrame:
    """(agent_uuid, event_count) with each agent's last count, by page and then by row; it can be null.

    The greatest (page, row) wins wherever it is read, so the order in which pages
    arrive doesn't matter, and tasks reduce their rows before any shuffle.
    """
    last = F.max(F.struct("page_id", "row_no", "count"))
    return rows.groupBy(F.col("key").alias("agent_uuid")).agg(last.alias("last")).select(
        "agent_uuid", F.col("last.count").alias("event_count"))


def run_landed_report(spark: SparkSession, pages: DataFrame, out_dir: str) -> dict:
    """Write the report of landed pages: lookup, report, pages set aside, and manifest under ``out_dir``.

    Returns ``rows`` (page_id, match_no, event_count and the ten detail columns), one
    for each match, ``set_aside`` (page_id, kind, request_id, error), ``counts_path``
    and ``manifest``. Warns when a page of counts says that it leaves events out.
    """
    pin_utc(spark)
    set_aside = materialize(pg.page_errors(pages), "set-aside-pages")
    write_report(set_aside, f"{out_dir}/set_aside.csv", ["page_id", "kind", "request_id", "error"],
                 ["pageId", "kind", "requestId", "reason"])

    landed = materialize(pg.decode_count_pages(pages), "landed-counts")
    omitted = landed.where("omitted > 0").select("page_id", "omitted").distinct().agg(
        F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("omitted"), F.lit(0)).alias("events")).first()
    if omitted["pages"]:
        print(f"warning: {omitted['pages']} pages of counts leave out {omitted['events']} events; counts are too low",
              file=sys.stderr)
    counts = materialize(last_counts(landed), "node-counts")
    counts_path = f"{out_dir}/node_counts.csv"
    write_report(counts.orderBy("agent_uuid"), counts_path, tm.NODE_COUNT_COLUMNS, tm.NODE_COUNT_HEADER)

    found = counts.select(F.col("agent_uuid").alias("_agent"), "event_count")
    matches = pg.decode_event_pages(pages)
    rows = materialize(matches.join(found, blank_key("agent_uuid") == F.col("_agent"), "left").select(
        "page_id", "match_no", *tm.REPORT_COLUMNS), "landed-report")
    write_report(rows, f"{out_dir}/report.csv", tm.REPORT_COLUMNS, tm.REPORT_HEADER)
    totals = rows.agg(F.count(F.lit(1)).alias("report_rows"),
                      F.count_if(F.col("event_count").isNull()).alias("rows_without_count")).first().asDict()
    manifest = manifest_frame(
        spark, "landed_container_report", outputs={"report.csv": totals["report_rows"], "node_counts.csv": counts.count()},
        totals={**totals, "omitted_events": omitted["events"],
                **{f"set_aside.{k}": n for k, n in tally_map(set_aside, "error").items()}})
    write_manifest(manifest, f"{out_dir}/manifest.json")
    return {"rows": rows, "set_aside": set_aside, "counts_path": counts_path, "manifest": manifest}


def landed_container_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event match of the landed pages with its agent's last landed count."""
    return run_landed_report(spark, read_table(spark, data_dir, "api_pages"), new_work_dir(spark, "landed-report"))["rows"]
