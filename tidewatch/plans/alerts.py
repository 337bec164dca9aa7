"""Bulk alert triage jobs.

``run_bulk_resolve`` matches alerts, collects every match before any change,
and then either reports what would happen (the default) or applies the
actions, publishes a new alerts snapshot and reports folded outcomes.

Applied runs are restartable: targets are numbered and cut into batches, and
each invocation commits the results of the batches it finished to an outcome
ledger keyed by the run id and a fingerprint of the targets and actions. A
restart skips committed batches and merges saved and new outcomes; progress
from another run id, target set or action set is never reused.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import alerts as al
from tidewatch.operators import alert_context, incidents, landed
from tidewatch.operators.joins import materialize
from tidewatch.operators.scopes import require_scopes, resolve_scopes, select_scopes
from tidewatch.plans.defaults import (
    ALERT_BATCH_SIZE, ALERT_NOTE, ALERT_PRODUCT, ALERT_RUN_ID, ALERT_STATUS, SECOND_ACCOUNT, TARGET_ACCOUNT,
)
from tidewatch.session import new_work_dir, pin_utc
from tidewatch.sinks.csv_report import read_report, write_report
from tidewatch.sinks.manifest import manifest_frame, tally_map, write_manifest
from tidewatch.sinks.snapshot import publish_snapshot, read_current, snapshot_caused_by
from tidewatch.sources.pages import page_errors
from tidewatch.sources.tables import read_table


def standard_filter() -> al.AlertFilter:
    return al.AlertFilter(product=ALERT_PRODUCT, status=ALERT_STATUS, scope_type="account")


def matched(spark: SparkSession, data_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    pin_utc(spark)
    alerts = alerts if alerts is not None else read_table(spark, data_dir, "alerts")
    scopes = read_table(spark, data_dir, "scopes")
    return al.match_alerts(alerts, standard_filter(), resolve_scopes(scopes, TARGET_ACCOUNT, "account"))


# ---- standard runs -------------------------------------------------------------------

def match_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the target account with the standard product and status, full rows."""
    return matched(spark, data_dir)


def alert_container_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every alert, the containers that ran on its host in the 24 hours before detection."""
    pin_utc(spark)
    return alert_context.alert_container_context(read_table(spark, data_dir, "alerts"),
                                                 read_table(spark, data_dir, "telemetry"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert with the incident that it belongs to, by shared host or by the same detection in one group."""
    pin_utc(spark)
    return incidents.alert_incidents(read_table(spark, data_dir, "alerts"))


def alert_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """New alerts per account, product and name, with their busiest 24 hours: candidates for a bulk resolve."""
    pin_utc(spark)
    return incidents.alert_floods(read_table(spark, data_dir, "alerts"))


def bulk_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action of a bulk run that failed or was never confirmed for an alert, in new batches per run."""
    return al.bulk_retry_plan(read_table(spark, data_dir, "action_results"), read_table(spark, data_dir, "alerts"))


def refresh_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts table brought up to date from landed alert pages, and what changed."""
    work = new_work_dir(spark, "refresh-alerts")
    merged = run_refresh_alerts(spark, data_dir, f"{work}/alerts", f"{work}/out")
    return merged.select("id", *landed.LANDED_FIELDS, "change")


def project_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alerts projected to name, status, asset, notes and a field the table lacks."""
    pin_utc(spark)
    return al.project_alerts(read_table(spark, data_dir, "alerts"),
                             ["name", "status", "asset", "notes", "ticket"])


def target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched ids restricted to the target account's scope ids."""
    alerts = read_table(spark, data_dir, "alerts")
    scopes = read_table(spark, data_dir, "scopes")
    return al.target_alerts(alerts, matched(spark, data_dir, alerts), "account",
                            resolve_scopes(scopes, TARGET_ACCOUNT, "account"))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched ids in order cut into update batches of at most 250."""
    return al.assign_batches(matched(spark, data_dir), ALERT_BATCH_SIZE)


def standard_actions() -> al.AlertActions:
    return al.AlertActions(status="RESOLVED", verdict="FALSE_POSITIVE", note=ALERT_NOTE)


def apply_alert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched alert and action: the result of applying status, verdict and note."""
    result = run_bulk_resolve(spark, data_dir, new_work_dir(spark, "alert-actions"),
                              actions=standard_actions(), apply=True, run_id=ALERT_RUN_ID)
    return result["results"]


def fold_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per matched alert from the recorded action results."""
    results = read_table(spark, data_dir, "action_results")
    return al.fold_outcomes(matched(spark, data_dir), results)


def alert_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched alerts' report fields with the outcome folded from recorded results."""
    m = matched(spark, data_dir)
    results = read_table(spark, data_dir, "action_results")
    return al.alert_outcome_report(m, al.fold_outcomes(m, results))


def outcome_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched alerts per folded outcome, ascending by outcome."""
    return al.outcome_tally(alert_outcome_report(spark, data_dir))


def alert_backlog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert backlog by account, status, severity and product, with the oldest detection."""
    pin_utc(spark)
    return al.alert_backlog_counts(read_table(spark, data_dir, "alerts"))


def action_result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions that got more than one distinct result for one alert in one run."""
    return al.result_conflicts(read_table(spark, data_dir, "action_results"))


def orphan_action_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action results for alert ids the alerts table does not hold."""
    return al.orphan_results(read_table(spark, data_dir, "action_results"), read_table(spark, data_dir, "alerts"))


def bulk_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run bulk resolve of the matched alerts: the report rows."""
    result = run_bulk_resolve(spark, data_dir, new_work_dir(spark, "bulk-resolve"),
                              actions=al.AlertActions(resolve=True))
    return result["report"]


def alert_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of two accounts' matched alerts with chosen fields and recorded outcomes, written as CSV and read back."""
    alerts, scopes, results = (read_table(spark, data_dir, n) for n in ("alerts", "scopes", "action_results"))
    flt = standard_filter()
    chosen = select_scopes(scopes, ("account", TARGET_ACCOUNT), ("account", SECOND_ACCOUNT))
    matches = al.match_alerts(alerts, flt, chosen)
    report = al.project_alerts(matches, ["name", "severity", "asset", "notes", "ticket"]).join(
        al.fold_outcomes(matches, results), "id")
    out = new_work_dir(spark, "alert-report")
    write_report(report, f"{out}/report.csv", report.columns)
    manifest = manifest_frame(
        spark, "alert_report", scope=f"{TARGET_ACCOUNT}, {SECOND_ACCOUNT}", scope_ids=chosen, dry_run=False,
        totals={f"outcome.{k}": v for k, v in tally_map(report, "outcome").items()},
        parameters={"filters": flt.describe(), "fields": report.columns})
    write_manifest(manifest, f"{out}/manifest.json")
    return read_report(spark, f"{out}/report.csv", report.columns)


# ---- the job ------------------------------------------------------------------------

def fingerprint(run_id: str, targets: DataFrame, actions: al.AlertActions) -> str:
    """Run id, actions and an order-independent digest of the target ids."""
    digest = targets.agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("s"),
                         F.bit_xor(F.hash("id")).alias("x")).first()
    payload = {"run_id": run_id, "actions": actions.describe(),
               "targets": [int(digest["n"]), str(digest["s"]), int(digest["x"] or 0)]}
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()[:16]


RESULTS_SCHEMA = "alert_id string, action_id string, result string"
COMMITTED_SCHEMA = "path string, last_batch int"


def _read_ledger(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def run_bulk_resolve(spark: SparkSession, data_dir: str, out_dir: str, actions: al.AlertActions,
                     alert_filter: al.AlertFilter | None = None, target: str = TARGET_ACCOUNT,
                     apply: bool = False, dry_run: bool | None = None, run_id: str | None = None,
                     batch_size: int = ALERT_BATCH_SIZE, max_batches: int | None = None,
                     fields: list[str] | None = None, table_root: str | None = None,
                     state_dir: str | None = None) -> dict:
    """Match, then report (dry run) or apply the actions batch by batch.

    Applied runs keep their state under ``state_dir/<run_id>`` (default
    ``out_dir/_runs``): the matched alerts as they were when the run started
    (so a restart sees the same matches and pre-update values) and an outcome
    ledger per fingerprint of targets and actions. ``max_batches`` bounds the batches
    committed by one invocation; call again to continue. When every batch is
    committed, the new alert state is published once under ``table_root``
    (default ``out_dir/alerts``). Returns the report, and for applied runs the
    per-action results, outcomes and ``done`` flag.
    """
    pin_utc(spark)
    applying = apply and not dry_run
    flt = alert_filter or al.AlertFilter(product=ALERT_PRODUCT, status=ALERT_STATUS, scope_type="account")
    scopes = read_table(spark, data_dir, "scopes")
    if flt.scope_ids is None:
        scope_ids = require_scopes(resolve_scopes(scopes, target, flt.scope_type), target)
    else:
        scope_ids = scopes.where(F.col("scope_id").isin(flt.scope_ids)
                                 & (F.col("scope_type") == F.lit(flt.scope_type))).select("scope_id")
        require_scopes(scope_ids, flt.scope_ids)
        target = ", ".join(map(str, flt.scope_ids))
    table_root = table_root or f"{out_dir}/alerts"
    current = _current_alerts(spark, data_dir, table_root)
    fields = list(fields or al.DEFAULT_REPORT_FIELDS)
    fields = fields if "id" in fields else ["id", *fields]
    if not applying:
        # Every match is collected (materialised) before anything else happens.
        matches = materialize(al.match_alerts(current, flt, scope_ids))
        report = _with_fields(matches, fields).select(*fields).withColumn("outcome", F.lit(actions.dry_run_outcome()))
        _write_outputs(spark, out_dir, report, fields, flt, actions, target, scope_ids, dry_run=True)
        return {"matched": matches, "table_root": table_root, "report": report, "done": True}

    run_id = run_id or f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:6]}"
    run_root = f"{state_dir or out_dir + '/_runs'}/{run_id}"
    # The matched alerts as they were when the run id first started: a restart
    # sees the same matches, and their pre-update values feed skips and reports.
    # They are kept by what was asked for: a run id used again for other alerts starts anew.
    asked = json.dumps([flt.describe(), str(flt.condition()), target], sort_keys=True, default=str)
    matches = _saved_once(spark, f"{run_root}/matched-{hashlib.sha256(asked.encode()).hexdigest()[:16]}",
                          al.match_alerts(current, flt, scope_ids))
    targets = materialize(al.target_alerts(matches, matches, flt.scope_type, scope_ids))
    ledger_root = f"{run_root}/{fingerprint(run_id, targets, actions)}"
    batches = materialize(al.assign_batches(targets, batch_size))
    # Batches are numbered from 1 and committed in order, so the log needs only the last one of each invocation.
    log = _read_ledger(spark, f"{ledger_root}/_committed", COMMITTED_SCHEMA)
    committed = [] if log is None else [(r["path"], r["last_batch"]) for r in log.collect()]
    done = max((last for _, last in committed), default=0)
    total = batches.agg(F.max("batch_no")).first()[0] or 0
    upto = total if max_batches is None else min(total, done + max_batches)
    if upto > done:
        todo = batches.where((F.col("batch_no") > done) & (F.col("batch_no") <= upto))
        res = al.action_results(matches, todo.select("id"), actions)
        path = f"{ledger_root}/results-{uuid.uuid4().hex[:8]}"
        res.select("alert_id", "action_id", "result").write.mode("errorifexists").parquet(path)
        # One log row commits the whole folder; a folder of an interrupted invocation is never read.
        (spark.createDataFrame([(path, upto)], COMMITTED_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{ledger_root}/_committed"))
        committed.append((path, upto))
        done = upto
    finished = done == total
    results = (spark.read.schema(RESULTS_SCHEMA).parquet(*[p for p, _ in committed]) if committed
               else spark.createDataFrame([], RESULTS_SCHEMA)).distinct()
    outcomes = al.fold_outcomes(targets, results)
    result = {"matched": matches, "table_root": table_root, "done": finished, "run_id": run_id,
              "ledger": ledger_root, "results": results, "outcomes": outcomes}
    if not finished:
        return result
    # The log row that publishes the new state names this ledger, so no restart applies the actions again.
    result["snapshot"] = snapshot_caused_by(spark, table_root, ledger_root) or publish_snapshot(
        al.apply_alert_actions(current, results, actions), table_root, cause=ledger_root)
    report = al.alert_outcome_report(_with_fields(matches, fields), outcomes, fields)
    if _read_ledger(spark, f"{ledger_root}/_reported", "run_id string") is None:
        _write_outputs(spark, out_dir, report, fields, flt, actions, target, scope_ids, dry_run=False)
        (spark.createDataFrame([(run_id,)], "run_id string").coalesce(1)
         .write.mode("append").parquet(f"{ledger_root}/_reported"))
    result["report"] = report
    return result


def _with_fields(alerts: DataFrame, fields: list[str]) -> DataFrame:
    """``alerts`` with a blank column for every report field that the table lacks."""
    return alerts.withColumns({f: F.lit("") for f in fields if f not in alerts.columns})


def run_refresh_alerts(spark: SparkSession, data_dir: str, table_root: str, out_dir: str) -> DataFrame:
    """Merge the landed alert pages into the current alerts and publish the result as a new snapshot.

    Pages with an error are listed in ``out_dir/set_aside.csv`` and don't stop the run.
    Returns the new state with ``change``: added, updated or unchanged. A second run
    with the same pages changes nothing.
    """
    pin_utc(spark)
    pages = read_table(spark, data_dir, "api_pages")
    set_aside = page_errors(pages.where(F.col("kind") == F.lit("alerts")))
    write_report(set_aside, f"{out_dir}/set_aside.csv", ["page_id", "error"], ["pageId", "reason"])
    merged = materialize(landed.merge_alerts(_current_alerts(spark, data_dir, table_root), landed.last_landed_alerts(pages)),
                         "merged-alerts")
    publish_snapshot(merged.drop("change"), table_root, cause="refresh from landed pages")
    return merged


def _current_alerts(spark: SparkSession, data_dir: str, table_root: str) -> DataFrame:
    try:
        return read_current(spark, table_root)
    except FileNotFoundError:
        return read_table(spark, data_dir, "alerts")


def _saved_once(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """``df`` written once under ``root``; later calls read what was saved.

    Each attempt writes a new folder and a small log names the one that
    committed, so a folder left by an interrupted attempt is never read.
    """
    log = _read_ledger(spark, f"{root}/_saved", "path string")
    row = None if log is None else log.first()
    if row is None:
        path = f"{root}/attempt-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        (spark.createDataFrame([(path,)], "path string").coalesce(1)
         .write.mode("append").parquet(f"{root}/_saved"))
    else:
        path = row["path"]
    return spark.read.parquet(path)


def _write_outputs(spark, out_dir, report, fields, flt, actions, target, scope_ids, dry_run):
    json_fields = [f for f in fields if report.schema[f].dataType.typeName() in ("array", "struct", "map")]
    csv_df = report
    for f in json_fields:
        csv_df = csv_df.withColumn(f, F.to_json(F.col(f)))
    name = f"report-{uuid.uuid4().hex[:8]}"
    write_report(csv_df, f"{out_dir}/{name}.csv", fields + ["outcome"])
    manifest = manifest_frame(
        spark, "bulk_resolve", scope=target, scope_ids=scope_ids, dry_run=dry_run,
        totals={f"outcome.{k}": v for k, v in tally_map(report, "outcome").items()},
        parameters={"filters": flt.describe(), "actions": actions.describe()})
    write_manifest(manifest, f"{out_dir}/{name}-manifest.json")
