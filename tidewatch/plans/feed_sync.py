"""The job that keeps the blocklist in step with the threat-intel feeds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import feed_sync as fs
from tidewatch.operators.joins import materialize
from tidewatch.operators.scopes import scope_closure
from tidewatch.plans.defaults import SYNC_TIMES
from tidewatch.session import new_work_dir, pin_utc
from tidewatch.sinks.csv_report import write_report
from tidewatch.sinks.manifest import manifest_frame, tally_map, write_manifest
from tidewatch.sinks.snapshot import publish_snapshot, read_current
from tidewatch.sources.tables import read_table


def run_feed_sync(spark: SparkSession, data_dir: str, table_root: str, out_dir: str, as_of: datetime | None = None,
                  apply: bool = False, closure: DataFrame | None = None) -> dict:
    """Plan (and with ``apply`` make) the changes that bring the blocklist in step with the feeds at ``as_of``.

    The blocklist is the current snapshot under ``table_root``, or the stored table
    before the first one; ``closure`` is that of the scope tree, when the caller has it. An applied run publishes a new snapshot there, also when
    nothing changed. Report and manifest go to ``out_dir``. Running twice for the same
    time changes nothing.
    """
    pin_utc(spark)
    as_of = as_of or datetime.now(timezone.utc)
    iocs, scopes = (read_table(spark, data_dir, n) for n in ("iocs", "scopes"))
    try:
        blocklist = read_current(spark, table_root)
    except FileNotFoundError:
        blocklist = read_table(spark, data_dir, "blocklist")
    owned = fs.with_owner(blocklist)
    wanted = fs.wanted_entries(iocs, owned.where(~F.col("synced")),
                               closure or scope_closure(scopes), as_of)
    plan = materialize(fs.plan_sync(wanted, owned.where("synced")), "feed-sync")
    if apply:
        added = fs.new_sync_entries(plan, scopes, as_of)
        if not added.join(blocklist, "id", "left_semi").isEmpty():
            raise RuntimeError("a generated entry id is already in use")
        publish_snapshot(fs.apply_sync(blocklist, plan, added), table_root, cause=f"feed sync as of {as_of.isoformat()}")
    write_report(plan, f"{out_dir}/sync.csv", fs.SYNC_COLUMNS)
    manifest = manifest_frame(spark, "feed-sync", dry_run=not apply, totals=tally_map(plan, "change"),
                              parameters={"as_of": as_of.isoformat()})
    write_manifest(manifest, f"{out_dir}/manifest.json")
    return {"report": plan.select(*fs.SYNC_COLUMNS), "manifest": manifest}


def sync_feeds_to_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two syncs a month apart: what the second one added, kept and removed of the entries of the first."""
    work = new_work_dir(spark, "feed-sync")
    closure = scope_closure(read_table(spark, data_dir, "scopes"))
    for i, as_of in enumerate(SYNC_TIMES):
        result = run_feed_sync(spark, data_dir, f"{work}/blocklist", f"{work}/run-{i + 1}", as_of, apply=True,
                               closure=closure)
    return result["report"]
