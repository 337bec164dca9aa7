"""Indicator triage and blocklist change jobs.

``run_check`` answers "is each submitted hash already covered?" across the
blocklist, threat-intel feeds and reputation. ``run_blocklist_add`` and
``run_blocklist_remove`` plan bulk changes at one scope and, when applied,
publish a new blocklist snapshot. All three write a CSV report and a JSON
manifest beside it.

The submitted hash list is usually far smaller than the feeds. It is stored
first, so Spark knows its size and broadcasts it while it is small: the feeds and
the blocklist are then scanned once and filtered without being shuffled whole.
"""

from __future__ import annotations

import sys
from datetime import datetime, timezone

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import blocklist as bl
from tidewatch.operators import indicators as ind
from tidewatch.operators.joins import materialize
from tidewatch.operators.scopes import Selector, resolve_scopes, scope_closure, select_scopes, visible_scopes
from tidewatch.plans.defaults import TARGET_ACCOUNT, TARGET_SITE
from tidewatch.session import new_work_dir, pin_utc
from tidewatch.sinks.csv_report import read_report, write_report
from tidewatch.sinks.manifest import manifest_frame, read_manifest, tally_map, write_manifest
from tidewatch.sinks.snapshot import publish_snapshot, read_current
from tidewatch.sources.indicators import read_indicator_lines
from tidewatch.sources.tables import read_table


class NothingToDo(ValueError):
    """The request leaves nothing to act on (for example only MD5 hashes to add)."""


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    pin_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def classified_lines(spark: SparkSession, data_dir: str, values: DataFrame | None = None) -> DataFrame:
    """Classified submitted values: ``values`` (line_id, value) when given, else the stored lines."""
    if values is None:
        (lines,) = _tables(spark, data_dir, "indicator_lines")
        values = read_indicator_lines(lines)
    return ind.classify_indicators(values)


def submitted_hashes(spark: SparkSession, data_dir: str, values: DataFrame | None = None) -> DataFrame:
    """Distinct valid submitted hashes, stored once."""
    return materialize(ind.dedupe_indicators(classified_lines(spark, data_dir, values)), "hashes")


def target_scope(scopes: DataFrame, name: str = TARGET_ACCOUNT, scope_type: str = "account") -> DataFrame:
    return resolve_scopes(scopes, name, scope_type)


def chosen_scopes(scopes: DataFrame, target: Selector | list[Selector]) -> DataFrame:
    """The scopes of one or several selectors; a bare name stands for an account."""
    chosen = target if isinstance(target, list) else [target]
    return select_scopes(scopes, *[("account", s) if isinstance(s, str) else s for s in chosen])


def _require_hashes(hashes: DataFrame) -> DataFrame:
    if hashes.isEmpty():
        raise NothingToDo("no valid hash was submitted")
    return hashes


# ---- standard runs -------------------------------------------------------------------

def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted lines without comments, white space and blank lines, in submission order."""
    (lines,) = _tables(spark, data_dir, "indicator_lines")
    return read_indicator_lines(lines)


def classify_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted value as md5, sha1 or sha256, or a reject with its reason."""
    return classified_lines(spark, data_dir)


def dedupe_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive distinct valid hashes with their first position."""
    return ind.dedupe_indicators(classified_lines(spark, data_dir))


def index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocklist entries indexed by each normalised hash they carry."""
    (blocklist,) = _tables(spark, data_dir, "blocklist")
    return ind.index_entries(blocklist).drop("scope_id")


def blocklist_os_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes blocked at a scope for some OS types but not all, with the missing ones."""
    (blocklist,) = _tables(spark, data_dir, "blocklist")
    return bl.os_gaps(blocklist)


def ioc_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid SHA1/SHA256 feed hashes with how many distinct sources and scopes report them."""
    (iocs,) = _tables(spark, data_dir, "iocs")
    return ind.feed_overlap(iocs)


def scope_closure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scope paired with itself and each scope above it, with the distance."""
    (scopes,) = _tables(spark, data_dir, "scopes")
    return scope_closure(scopes)


def entries_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocklist entries visible from the target account: inherited from above and set below."""
    blocklist, scopes = _tables(spark, data_dir, "blocklist", "scopes")
    visible = visible_scopes(scope_closure(scopes), target_scope(scopes), parents=True, children=True)
    return bl.entries_in_scope(blocklist, visible)


def iocs_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat-intel indicators visible from the target account, the tenant and its sites."""
    iocs, scopes = _tables(spark, data_dir, "iocs", "scopes")
    visible = visible_scopes(scope_closure(scopes), target_scope(scopes), parents=True, children=True)
    return bl.iocs_in_scope(iocs, visible)


def match_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted hashes against blocklist entries through either hash column."""
    (blocklist,) = _tables(spark, data_dir, "blocklist")
    return ind.match_blocklist(submitted_hashes(spark, data_dir), ind.index_entries(blocklist))


def match_threat_intel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted hashes against threat-intel indicators by value and type."""
    (iocs,) = _tables(spark, data_dir, "iocs")
    return ind.match_threat_intel(submitted_hashes(spark, data_dir), iocs)


def attach_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reputation verdict per submitted hash."""
    (reputation,) = _tables(spark, data_dir, "reputation")
    return ind.attach_reputation(submitted_hashes(spark, data_dir), reputation)


def rollup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hash, the joined sorted distinct values of matching entries and indicators."""
    blocklist, iocs = _tables(spark, data_dir, "blocklist", "iocs")
    hashes = submitted_hashes(spark, data_dir)
    return ind.rollup_matches(hashes, ind.match_blocklist(hashes, ind.index_entries(blocklist)),
                              ind.match_threat_intel(hashes, iocs))


def check_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    blocklist, iocs, reputation = _tables(spark, data_dir, "blocklist", "iocs", "reputation")
    hashes = submitted_hashes(spark, data_dir)
    return ind.check_layers(hashes, ind.index_entries(blocklist), iocs, reputation)


def coverage_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One triage word per submitted hash."""
    return ind.coverage_verdict(check_layers(spark, data_dir))


def check_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11-column check report, one row per distinct submitted hash (every entry and IOC visible)."""
    return ind.check_report(check_layers(spark, data_dir)).select(*ind.CHECK_COLUMNS)


def check_indicators_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check report as seen from the target account, its ancestors and its descendants.

    Blocklist entries and feed indicators count only when their scope is
    visible from the account; reputation is global.
    """
    blocklist, iocs, reputation, scopes = _tables(spark, data_dir, "blocklist", "iocs", "reputation", "scopes")
    visible = materialize(visible_scopes(scope_closure(scopes), target_scope(scopes), parents=True,
                                         children=True), "visible-scopes")
    hashes = submitted_hashes(spark, data_dir)
    layers = ind.check_layers(hashes, ind.index_entries(blocklist.join(visible, "scope_id", "left_semi")),
                              iocs.join(visible, "scope_id", "left_semi"), reputation)
    return ind.check_report(layers).select(*ind.CHECK_COLUMNS)


def plan_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run plan: every SHA1/SHA256 hash x OS marked already-blocked or would-add."""
    blocklist, scopes = _tables(spark, data_dir, "blocklist", "scopes")
    return _plan_additions(submitted_hashes(spark, data_dir), blocklist, scopes)


def _plan_additions(hashes, blocklist, scopes, os_types=("all",), target=TARGET_ACCOUNT):
    if hashes.where(F.col("hash_type").isin("sha1", "sha256")).isEmpty():
        raise NothingToDo("no SHA1 or SHA256 hashes to add")
    existing = visible_scopes(scope_closure(scopes), chosen_scopes(scopes, target), parents=True, children=False)
    return bl.plan_additions(hashes, blocklist, existing, list(os_types))


def plan_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run plan: entries owned by the target account per hash, or not-found."""
    blocklist, scopes = _tables(spark, data_dir, "blocklist", "scopes")
    return bl.plan_removals(submitted_hashes(spark, data_dir), blocklist, target_scope(scopes))


def apply_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New blocklist state with the planned additions, published as a snapshot and read back."""
    result = run_blocklist_add(spark, data_dir, new_work_dir(spark, "blocklist-add"), apply=True)
    return read_current(spark, result["table_root"])


def apply_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """New blocklist state without the planned removals, published as a snapshot and read back."""
    result = run_blocklist_remove(spark, data_dir, new_work_dir(spark, "blocklist-remove"), apply=True)
    return read_current(spark, result["table_root"])


def blocklist_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied bulk addition at the target account for all OS types; the report rows."""
    return run_blocklist_add(spark, data_dir, new_work_dir(spark, "blocklist-add"), apply=True)["report"]


def blocklist_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied bulk removal at the target account; the report rows."""
    return run_blocklist_remove(spark, data_dir, new_work_dir(spark, "blocklist-remove"), apply=True)["report"]


def blocklist_add_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an addition at one site would do: its report file read back, with the manifest's tally of each outcome."""
    out = new_work_dir(spark, "blocklist-add")
    run_blocklist_add(spark, data_dir, out, target=("site", TARGET_SITE))
    manifest = read_manifest(spark, f"{out}/manifest.json").first()
    totals = F.create_map(*[F.lit(x) for k, n in manifest["totals"].items() for x in (k, n)])
    report = read_report(spark, f"{out}/add.csv", bl.ADD_HEADER, bl.ADD_COLUMNS)
    return report.select("*", F.lit(manifest["dry_run"]).alias("dry_run"),
                         F.try_element_at(totals, F.concat(F.lit("outcome."), "outcome")).alias("outcome_total"))


def blocklist_remove_subtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied bulk removal at an account and a site of another one, everything below them included."""
    return run_blocklist_remove(spark, data_dir, new_work_dir(spark, "blocklist-remove"), apply=True,
                                target=[TARGET_ACCOUNT, ("site", TARGET_SITE)], include_children=True)["report"]


def effective_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint group: each hash blocked there for an OS, and the nearest scope that blocks it."""
    blocklist, scopes = _tables(spark, data_dir, "blocklist", "scopes")
    return bl.effective_blocklist(blocklist, scopes, scope_closure(scopes))


def redundant_blocklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries shadowed by an entry for the same hash and OS at an ancestor scope."""
    blocklist, scopes = _tables(spark, data_dir, "blocklist", "scopes")
    return bl.redundant_entries(blocklist, scope_closure(scopes))


def visible_entries_per_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope: own entries, entries visible including inherited ones, distinct visible hashes."""
    blocklist, scopes = _tables(spark, data_dir, "blocklist", "scopes")
    return bl.visible_entries_per_scope(blocklist, scopes, scope_closure(scopes))


def feed_blocklist_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed SHA1/SHA256 hashes that no blocklist entry carries."""
    iocs, blocklist = _tables(spark, data_dir, "iocs", "blocklist")
    return bl.feed_blocklist_gap(ind.valid_feed_candidates(iocs), blocklist)


# ---- jobs with reports, manifests and snapshots -------------------------------------

def run_check(spark: SparkSession, data_dir: str, out_dir: str, feeds: bool = True,
              reputation: bool = True, selector: Selector | list[Selector] | None = None,
              include_parents: bool = True, include_children: bool = False,
              values: DataFrame | None = None, feed_dir: str | None = None) -> dict:
    """Check every submitted hash and write the report CSV, rejects CSV and manifest.

    ``selector`` is a scope id, a name at any level, a (level, name) pair, or a
    list of these; one that matches no scope is an error. Entries are visible from it, its parents (by default) and its children (on request). IOCs
    attach to tenant, account and site scopes only, so a selector that is a
    group skips the feed layer. Without a selector everything is visible.

    ``feed_dir`` holds the feed's table when it isn't stored with the others. A
    feed that can't be read is reported as ``error`` and the other layers decide.
    """
    blocklist, rep, scopes = _tables(spark, data_dir, "blocklist", "reputation", "scopes")
    hashes = _require_hashes(submitted_hashes(spark, data_dir, values))
    feed_scopes = selected = None
    feed_state = ind.LAYER_ON if feeds else ind.LAYER_SKIPPED
    if selector is not None:
        selected = select_scopes(scopes, *(selector if isinstance(selector, list) else [selector]))
        closure = scope_closure(scopes)
        visible = visible_scopes(closure, selected, include_parents, include_children)
        blocklist = blocklist.join(visible, "scope_id", "left_semi")
        if selected.where(F.col("scope_type") != F.lit("group")).isEmpty():
            feed_state = ind.LAYER_SKIPPED
        else:
            feed_scopes = visible_scopes(closure, selected, True, True)
    iocs = None
    if feed_state == ind.LAYER_ON:
        try:
            iocs = read_table(spark, feed_dir or data_dir, "iocs")
            if feed_scopes is not None:
                iocs = iocs.join(feed_scopes, "scope_id", "left_semi")
            # Read here and now, so that a feed that fails half-way fails alone.
            iocs = materialize(ind.normalized_iocs(iocs).join(hashes.select("hash"), "hash", "left_semi"), "feed")
        except PySparkException as error:
            print(f"warning: threat-intel feed not checked: {str(error).splitlines()[0]}", file=sys.stderr)
            iocs, feed_state = None, ind.LAYER_ERROR
    layers = ind.check_layers(hashes, ind.index_entries(blocklist),
                              iocs,
                              rep if reputation else None)
    report = ind.check_report(layers, feed_state=feed_state,
                              reputation_state=ind.LAYER_ON if reputation else ind.LAYER_SKIPPED)
    report = materialize(report)
    write_report(report, f"{out_dir}/check.csv", ind.CHECK_COLUMNS, ind.CHECK_HEADER)
    rejected = ind.rejects(classified_lines(spark, data_dir, values))
    write_report(rejected, f"{out_dir}/rejected.csv", ["line_id", "value", "reason"])
    manifest = manifest_frame(
        spark, "check", scope=None if selector is None else str(selector), scope_ids=selected,
        totals={"hashes": report.count(), "rejected": rejected.count(),
                **{f"coverage.{k}": v for k, v in tally_map(report, "coverage").items()}},
        parameters={"feeds": feed_state, "reputation": reputation,
                    "include_parents": include_parents, "include_children": include_children})
    write_manifest(manifest, f"{out_dir}/manifest.json")
    return {"report": report, "rejected": rejected, "manifest": manifest}


def run_blocklist_add(spark: SparkSession, data_dir: str, out_dir: str, apply: bool = False,
                      dry_run: bool | None = None, target: Selector = TARGET_ACCOUNT,
                      os_types: tuple[str, ...] = ("all",), description: str | None = None,
                      source: str = bl.BULK_ADD_SOURCE, created_at: datetime | None = None,
                      user_name: str | None = None, table_root: str | None = None,
                      values: DataFrame | None = None) -> dict:
    """Plan (and with ``apply``) add the submitted hashes at ``target``: an account name, scope id or (level, name).

    A dry run is the default and an explicit ``dry_run`` wins over ``apply``.
    An applied run publishes a new blocklist snapshot under ``table_root``
    (default ``out_dir/blocklist``), reading the current snapshot there when
    one exists, so a re-run adds nothing. MD5 hashes can't be blocked; they are listed
    in ``skipped.csv``.
    """
    applying = apply and not dry_run
    scopes = read_table(spark, data_dir, "scopes")
    table_root = table_root or f"{out_dir}/blocklist"
    blocklist = _current_blocklist(spark, data_dir, table_root)
    hashes = submitted_hashes(spark, data_dir, values)
    plan = materialize(_plan_additions(hashes, blocklist, scopes, os_types, target))
    result = {"plan": plan, "table_root": table_root}
    report = plan
    if applying:
        target_row = scopes.join(chosen_scopes(scopes, target).select("scope_id"), "scope_id", "left_semi")
        if len(target_row.limit(2).collect()) > 1:
            raise ValueError(f"{target!r} matches several scopes; name the target by its id")
        added = materialize(bl.new_entries(plan, target_row, created_at or datetime.now(timezone.utc),
                                           user_name, description, source))
        clash = added.join(blocklist.select("id"), "id", "left_semi").limit(1).count()
        if clash:
            raise RuntimeError("a generated entry id is already in use")
        new_state = bl.apply_additions(blocklist, added)
        try:
            path = publish_snapshot(new_state, table_root)
            report = bl.addition_outcomes(plan, added, spark.read.parquet(path))
        except (PySparkException, OSError) as error:  # the report tells what was not added
            report = bl.failed_additions(plan, str(error).split("\n")[0])
    report = materialize(report)
    write_report(report, f"{out_dir}/add.csv", bl.ADD_COLUMNS, bl.ADD_HEADER)
    rejected = ind.rejects(classified_lines(spark, data_dir, values))
    write_report(rejected, f"{out_dir}/rejected.csv", ["line_id", "value", "reason"])
    skipped = hashes.where(F.col("hash_type") == F.lit("md5")).select("hash", "hash_type")
    write_report(skipped, f"{out_dir}/skipped.csv", ["hash", "hash_type"], ["hash", "hashType"])
    manifest = manifest_frame(
        spark, "add", scope=str(target), scope_ids=chosen_scopes(scopes, target), dry_run=not applying,
        totals={"hashes": plan.select("hash").distinct().count(), "rejected": rejected.count(),
                "skipped_md5": skipped.count(),
                **{f"outcome.{k}": v for k, v in tally_map(report, "outcome").items()}},
        parameters={"os_types": bl.expand_os_types(list(os_types)), "source": source})
    write_manifest(manifest, f"{out_dir}/manifest.json")
    result.update(report=report.select(*bl.ADD_COLUMNS), manifest=manifest)
    return result


def run_blocklist_remove(spark: SparkSession, data_dir: str, out_dir: str, apply: bool = False,
                         dry_run: bool | None = None,
                         target: Selector | list[Selector] = TARGET_ACCOUNT, include_children: bool = False,
                         table_root: str | None = None, values: DataFrame | None = None) -> dict:
    """Plan (and with ``apply``) remove entries owned by ``target`` for the submitted hashes.

    ``target`` is an account name, scope id, (level, name) pair or a list of
    these; ``include_children`` takes in every scope below them.

    Each planned id is deleted once even when two submitted hashes match it.
    """
    applying = apply and not dry_run
    scopes = read_table(spark, data_dir, "scopes")
    table_root = table_root or f"{out_dir}/blocklist"
    blocklist = _current_blocklist(spark, data_dir, table_root)
    owners = chosen_scopes(scopes, target).select("scope_id")
    if include_children:
        owners = visible_scopes(scope_closure(scopes), owners, parents=False, children=True)
    hashes = _require_hashes(submitted_hashes(spark, data_dir, values))
    plan = materialize(bl.plan_removals(hashes, blocklist, owners))
    report = plan
    if applying:
        try:
            publish_snapshot(bl.apply_removals(blocklist, plan), table_root)
            removed = True
        except (PySparkException, OSError) as error:
            print(f"removal failed: {error}", file=sys.stderr)
            removed = False
        report = bl.removal_outcomes(plan, succeeded=removed)
    write_report(report, f"{out_dir}/remove.csv", bl.REMOVE_COLUMNS, bl.REMOVE_HEADER)
    rejected = ind.rejects(classified_lines(spark, data_dir, values))
    write_report(rejected, f"{out_dir}/rejected.csv", ["line_id", "value", "reason"])
    manifest = manifest_frame(
        spark, "remove", scope=str(target), scope_ids=chosen_scopes(scopes, target), dry_run=not applying,
        totals={"hashes": plan.select("hash").distinct().count(),
                "entries_matched": bl.planned_removal_ids(plan).count(), "rejected": rejected.count(),
                **{f"outcome.{k}": v for k, v in tally_map(report, "outcome").items()}})
    write_manifest(manifest, f"{out_dir}/manifest.json")
    return {"plan": plan, "report": report.select(*bl.REMOVE_COLUMNS), "manifest": manifest,
            "table_root": table_root}


def _current_blocklist(spark: SparkSession, data_dir: str, table_root: str) -> DataFrame:
    try:
        return read_current(spark, table_root)
    except FileNotFoundError:
        return read_table(spark, data_dir, "blocklist")
