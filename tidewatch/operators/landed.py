"""Landed pages against what should have landed, and against the stored alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import present
from tidewatch.sources import pages as pg

LANDED_FIELDS = ["name", "detected_at", "status", "analyst_verdict", "detection_product", "severity"]


def request_audit(pages: DataFrame) -> DataFrame:
    """(request_id, kind, pages, lost_pages, omitted_events, ended, complete) for every landed request.

    A request is complete when each of its pages landed without an error, none leaves
    events out, and the last one says that nothing follows. Of a page that landed
    repeatedly, the one with the largest id counts.
    """
    v = F.col("v")
    matches = F.try_variant_get(v, "$.matches", "array<variant>")
    cursor = pg.scalar_text(F.variant_get(v, "$.pagination.nextCursor", "variant"))
    more = F.try_variant_get(v, "$.data.alerts.pageInfo.hasNextPage", "boolean")
    kind = F.col("kind")
    ends = (F.when(kind == F.lit("events"), F.coalesce(F.size(matches), F.lit(0)) <= 0)
            .when(kind.isin("restrictions", "iocs"), ~present(F.coalesce(cursor, F.lit(""))))
            .when(kind == F.lit("alerts"), ~F.coalesce(more, F.lit(False))).otherwise(F.lit(True)))
    omitted = F.when(kind == F.lit("table"), F.coalesce(F.try_variant_get(v, "$.omittedEvents", "long"), F.lit(0))).otherwise(0)
    read = pages.select("page_id", "request_id", "kind", "page_no", F.try_parse_json("body").alias("v"),
                        pg.error_of_page().alias("error"))
    landed = F.when(F.col("error").isNull(), F.struct("page_id", omitted.alias("omitted"), ends.alias("ends")))
    numbers = read.select("request_id", "kind", "page_no", landed.alias("landed")).groupBy(
        "request_id", "kind", "page_no").agg(F.max("landed").alias("page"))
    totals = numbers.groupBy("request_id", "kind").agg(
        F.max("page_no").alias("pages"), F.count("page").alias("usable"),
        F.coalesce(F.sum("page.omitted"), F.lit(0)).alias("omitted_events"),
        F.coalesce(F.max_by("page.ends", "page_no"), F.lit(False)).alias("ended"))
    lost = (F.col("pages") - F.col("usable")).cast("long")
    return totals.select("request_id", "kind", "pages", lost.alias("lost_pages"), "omitted_events", "ended",
                         (F.col("ended") & (lost == 0) & (F.col("omitted_events") == 0)).alias("complete"))


def last_landed_alerts(pages: DataFrame) -> DataFrame:
    """(id and ``LANDED_FIELDS``) of each landed alert as last fetched; pages with errors and rows without an id are left out."""
    fetched = pages.where(F.col("kind") == F.lit("alerts")).select("page_id", "fetched_at")
    rows = pg.decode_alert_pages(pages).where(present("id")).join(fetched, "page_id")
    last = F.max(F.struct("fetched_at", "page_id", "edge_no", *LANDED_FIELDS))
    return rows.groupBy("id").agg(last.alias("last")).select("id", *[F.col(f"last.{c}").alias(c) for c in LANDED_FIELDS])


def merge_alerts(alerts: DataFrame, landed: DataFrame) -> DataFrame:
    """The alerts table with landed values in place of stored ones, new alerts, and ``change`` for every row.

    A null never replaces a value. Fields that pages don't carry (notes, scope ids,
    asset) stay as stored, and are null for new alerts.
    """
    new = landed.select("id", F.lit(True).alias("_landed"), *[F.col(c).alias(f"_new_{c}") for c in LANDED_FIELDS])
    old = alerts.withColumn("_stored", F.lit(True))
    changed = F.lit(False)
    for c in LANDED_FIELDS:
        changed = changed | (F.col(f"_new_{c}").isNotNull() & ~F.col(f"_new_{c}").eqNullSafe(F.col(c)))
    change = F.when(F.col("_stored").isNull(), F.lit("added")).when(changed, F.lit("updated")).otherwise(F.lit("unchanged"))
    return old.join(new, "id", "full").select(
        *[F.coalesce(f"_new_{c}", c).alias(c) if c in LANDED_FIELDS else F.col(c) for c in alerts.columns],
        change.alias("change"))
