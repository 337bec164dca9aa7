"""Bulk alert updates: match alerts, plan or apply actions, fold the results.

Filters are built from clauses (``field=value`` shorthands, a clause tree of
``stringEqual`` / ``and`` / ``or``, or any Spark ``Column``), ANDed and
restricted to scope ids of one type. Matching compares strings exactly and
case-sensitively; a null field never matches.

Actions are applied as one set-based update: the targeted alerts get the new
status, verdict and note, every (alert, action) gets a result, and the new
table state is published as a snapshot. Results fold into one outcome per
alert: ``failed`` beats ``skipped`` beats ``resolved``; an alert no result
mentions is ``unknown``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.joins import materialize

# Alert fields by the names the alert API uses, and their table columns.
FIELD_COLUMNS = {
    "id": "id", "name": "name", "detectedAt": "detected_at", "status": "status",
    "analystVerdict": "analyst_verdict", "detectionProduct": "detection_product",
    "severity": "severity", "notes": "notes", "accountId": "account_id", "siteId": "site_id",
    "groupId": "group_id", "asset": "asset",
}
DEFAULT_REPORT_FIELDS = ["id", "name", "detected_at", "status", "analyst_verdict",
                         "detection_product", "severity"]
SCOPE_COLUMNS = {"account": "account_id", "site": "site_id", "group": "group_id"}

STATUS_UPDATE = "alert/statusUpdate"
VERDICT_UPDATE = "alert/analystVerdictUpdate"
ADD_NOTE = "alert/addNote"
RESULTS = ("success", "failure", "skip")
# Fold precedence: a higher rank wins.
RESULT_RANK = {"success": 1, "skip": 2, "failure": 3}
OUTCOME_BY_RANK = {1: "resolved", 2: "skipped", 3: "failed"}
UNKNOWN = "unknown"
RESOLVED = "RESOLVED"
ENUM_PATTERN = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def column_for(field_name: str) -> str:
    return FIELD_COLUMNS.get(field_name, field_name)


def parse_shorthand(text: str) -> tuple[str, str]:
    """``field=value`` split on the first '='; only the field is trimmed."""
    if "=" not in text:
        raise ValueError(f"filter {text!r} is not field=value")
    name, value = text.split("=", 1)
    name = name.strip()
    if not name:
        raise ValueError(f"filter {text!r} has no field")
    return name, value


def clause_to_column(clause: dict) -> Column:
    """A clause tree: {fieldId, stringEqual: {value}}, {and: [...]}, {or: [...]}."""
    if "and" in clause:
        parts = [clause_to_column(c) for c in clause["and"]]
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out
    if "or" in clause:
        parts = [clause_to_column(c) for c in clause["or"]]
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return out
    if "fieldId" in clause and "stringEqual" in clause:
        value = clause["stringEqual"]["value"]
        return F.col(column_for(clause["fieldId"])).cast("string") == F.lit(value)
    raise ValueError(f"unsupported clause {clause!r}; use stringEqual, and, or")


@dataclass
class AlertFilter:
    """What to match: product, status, extra clauses, scope ids of one type."""

    product: str | None = None
    status: str | None = None
    filters: list[str] = field(default_factory=list)
    clauses: list[dict] | None = None
    columns: list[Column] = field(default_factory=list)
    scope_type: str = "account"
    scope_ids: list[int] | None = None
    match_all: bool = False

    def condition(self) -> Column:
        parts: list[Column] = []
        if self.clauses is not None:
            if self.product or self.status or self.filters:
                raise ValueError("a clause list excludes the product/status/field=value shorthands")
            parts += [clause_to_column(c) for c in self.clauses]
        if self.product is not None:
            parts.append(F.col("detection_product") == F.lit(self.product))
        if self.status is not None:
            parts.append(F.col("status") == F.lit(self.status))
        for text in self.filters:
            name, value = parse_shorthand(text)
            parts.append(F.col(column_for(name)).cast("string") == F.lit(value))
        parts += self.columns
        if not parts and not self.match_all:
            raise ValueError("at least one filter is required (or match_all)")
        out = F.lit(True)
        for p in parts:
            out = out & p
        return out

    def describe(self) -> dict:
        return {"product": self.product, "status": self.status, "filters": self.filters,
                "clauses": self.clauses, "scope_type": self.scope_type}


def match_alerts(alerts: DataFrame, flt: AlertFilter, scope_ids: DataFrame | None = None) -> DataFrame:
    """Alerts meeting every clause within the scope ids (a DataFrame of ``scope_id`` or a list)."""
    scope_col = SCOPE_COLUMNS[flt.scope_type]
    out = alerts.where(flt.condition())
    if scope_ids is not None:
        out = out.join(scope_ids.select(F.col("scope_id").alias(scope_col)), scope_col, "left_semi")
    elif flt.scope_ids is not None:
        out = out.where(F.col(scope_col).isin(flt.scope_ids))
    return out.select(*alerts.columns)


def project_alerts(alerts: DataFrame, fields: list[str]) -> DataFrame:
    """Report projection: ``id`` first when not asked for, all strings.

    Nested values become JSON text, a field the table lacks is blank, and any
    null is blank.
    """
    names = list(fields)
    if "id" not in names:
        names = ["id"] + names
    types = {f.name: f.dataType for f in alerts.schema.fields}
    cols = []
    for name in names:
        c = column_for(name)
        if c not in types:
            cols.append(F.lit("").alias(name))
            continue
        dt = types[c].typeName()
        if dt in ("struct", "array", "map"):
            value = F.to_json(F.col(c), {"ignoreNullFields": "false"})
        else:
            value = F.col(c).cast("string")
        cols.append(F.coalesce(value, F.lit("")).alias(name))
    return alerts.select(cols)


def target_alerts(alerts: DataFrame, ids: DataFrame, scope_type: str, scope_ids: DataFrame) -> DataFrame:
    """(id) of alerts whose id is among the non-empty collected ids and whose scope is selected."""
    scope_col = SCOPE_COLUMNS[scope_type]
    wanted = ids.where(F.col("id").isNotNull() & (F.col("id") != F.lit(""))).select("id").distinct()
    return (alerts.join(wanted, "id", "left_semi")
            .join(scope_ids.select(F.col("scope_id").alias(scope_col)), scope_col, "left_semi")
            .select("id"))


def number_rows(rows: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """The distinct ``keys`` of ``rows`` with ``pos``: their position from 1 on, in ascending order.

    No task sees every row: rows are range-partitioned, each range counts its
    rows, running offsets over the (few) range counts give each range its first
    position, and rows are ranked within their range.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Stored once, so the range counts and the ranks within ranges read the same assignment.
    ranged = materialize(rows.select(*keys).distinct().repartitionByRange(n, *keys)
                         .withColumn("_range", F.spark_partition_id()), "id-ranges")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*keys)))
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long")
    return local.join(F.broadcast(offsets), "_range").select(*keys, pos.alias("pos"))


def assign_batches(ids: DataFrame, batch_size: int = 250, partitions: int | None = None) -> DataFrame:
    """(id, pos, batch_no): ids in code-point order numbered 1.. and cut into batches."""
    if batch_size < 1:
        raise ValueError("batch size must be positive")
    return number_rows(ids, ["id"], partitions).withColumn(
        "batch_no", (F.floor((F.col("pos") - 1) / F.lit(batch_size)) + 1).cast("int"))


def bulk_retry_plan(results: DataFrame, alerts: DataFrame, batch_size: int = 250) -> DataFrame:
    """(run_id, alert_id, action_id, reason, batch_no): what bulk runs still owe the alerts that they touched.

    Every alert of a run should have a result for every action of the run. An action
    with any failure is due as ``failed``, one without a result as ``missing``.
    Alerts that no longer exist can't be retried. Per run, the alerts with something
    due are cut into batches in order of their ids.
    """
    failed = F.max(F.when(F.col("result") == F.lit("failure"), 1).otherwise(0))
    known = materialize(results.groupBy("run_id", "alert_id", "action_id").agg(failed.alias("failed")).join(
        alerts.select(F.col("id").alias("alert_id")), "alert_id", "left_semi"), "known-results")
    actions = results.select("run_id", "action_id").distinct()
    wanted = known.select("run_id", "alert_id").distinct().join(actions, "run_id")
    reason = F.when(F.col("failed").isNull(), F.lit("missing")).when(F.col("failed") == 1, F.lit("failed"))
    due = materialize(wanted.join(known, ["run_id", "alert_id", "action_id"], "left").withColumn("reason", reason)
                      .where(F.col("reason").isNotNull()).drop("failed"), "due-actions")
    numbered = number_rows(due, ["run_id", "alert_id"])
    first = numbered.groupBy("run_id").agg(F.min("pos").alias("first"))
    batches = numbered.join(first, "run_id").select(
        "run_id", "alert_id", (F.floor((F.col("pos") - F.col("first")) / F.lit(batch_size)) + 1).cast("long").alias("batch_no"))
    return due.join(batches, ["run_id", "alert_id"]).select("run_id", "alert_id", "action_id", "reason", "batch_no")


@dataclass
class AlertActions:
    """Status, analyst verdict and note to apply. At least one is required."""

    resolve: bool = False
    status: str | None = None
    verdict: str | None = None
    note: str | None = None

    def __post_init__(self):
        if self.resolve and self.status and self.status != RESOLVED:
            raise ValueError("resolve conflicts with another status")
        if self.resolve:
            self.status = RESOLVED
        for label, value in (("status", self.status), ("verdict", self.verdict)):
            if value is not None and not ENUM_PATTERN.match(value):
                raise ValueError(f"{label} {value!r} is not an identifier")
        if self.status is None and self.verdict is None and self.note is None:
            raise ValueError("at least one action is required")

    def action_ids(self) -> list[str]:
        out = []
        if self.status is not None:
            out.append(STATUS_UPDATE)
        if self.verdict is not None:
            out.append(VERDICT_UPDATE)
        if self.note is not None:
            out.append(ADD_NOTE)
        return out

    def dry_run_outcome(self) -> str:
        if self.status == RESOLVED:
            return "would-resolve"
        if self.status is not None:
            return "would-" + self.status.lower()
        return "would-act"

    def describe(self) -> dict:
        return {"status": self.status, "verdict": self.verdict, "note": self.note}


def action_results(alerts: DataFrame, target_ids: DataFrame, actions: AlertActions) -> DataFrame:
    """(alert_id, action_id, result) per targeted id and action.

    ``skip`` when the alert already holds the value, ``failure`` for an id the
    table lacks, else ``success``. A note is always added (once per run).
    """
    current = alerts.select("id", "status", "analyst_verdict").withColumn("_found", F.lit(True))
    t = target_ids.select("id").distinct().join(current, "id", "left")
    parts = []
    for action_id in actions.action_ids():
        if action_id == STATUS_UPDATE:
            same = F.col("status").eqNullSafe(F.lit(actions.status))
        elif action_id == VERDICT_UPDATE:
            same = F.col("analyst_verdict").eqNullSafe(F.lit(actions.verdict))
        else:
            same = F.lit(False)
        result = (F.when(F.col("_found").isNull(), F.lit("failure"))
                  .when(same, F.lit("skip")).otherwise(F.lit("success")))
        parts.append(F.struct(F.lit(action_id).alias("action_id"), result.alias("result")))
    return (t.select(F.col("id").alias("alert_id"), F.explode(F.array(*parts)).alias("r"))
            .select("alert_id", "r.action_id", "r.result"))


def apply_alert_actions(alerts: DataFrame, results: DataFrame, actions: AlertActions) -> DataFrame:
    """New alert table state: successful actions applied, everything else unchanged.

    A null note list becomes a one-element list.
    """
    ok = (results.where(F.col("result") == F.lit("success"))
          .groupBy("alert_id")
          .agg(F.max(F.when(F.col("action_id") == F.lit(STATUS_UPDATE), True)).alias("_st"),
               F.max(F.when(F.col("action_id") == F.lit(VERDICT_UPDATE), True)).alias("_vd"),
               F.max(F.when(F.col("action_id") == F.lit(ADD_NOTE), True)).alias("_nt"))
          .withColumnRenamed("alert_id", "id"))
    j = alerts.join(ok, "id", "left")
    cols = []
    for c in alerts.columns:
        if c == "status" and actions.status is not None:
            cols.append(F.when(F.col("_st"), F.lit(actions.status)).otherwise(F.col(c)).alias(c))
        elif c == "analyst_verdict" and actions.verdict is not None:
            cols.append(F.when(F.col("_vd"), F.lit(actions.verdict)).otherwise(F.col(c)).alias(c))
        elif c == "notes" and actions.note is not None:
            appended = F.concat(F.coalesce(F.col(c), F.array().cast("array<string>")),
                                F.array(F.lit(actions.note)))
            cols.append(F.when(F.col("_nt"), appended).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(cols)


def fold_outcomes(requested: DataFrame, results: DataFrame) -> DataFrame:
    """(id, outcome) per requested id; repeated results change nothing, unrequested ids are ignored."""
    req = requested.select("id").distinct()
    rank = F.create_map(*[x for k, v in RESULT_RANK.items() for x in (F.lit(k), F.lit(v))])
    ranked = (results.join(req.withColumnRenamed("id", "alert_id"), "alert_id", "left_semi")
              .groupBy("alert_id").agg(F.max(rank[F.col("result")]).alias("_rank")))
    label = F.create_map(*[x for k, v in OUTCOME_BY_RANK.items() for x in (F.lit(k), F.lit(v))])
    return (req.join(ranked.withColumnRenamed("alert_id", "id"), "id", "left")
            .select("id", F.coalesce(label[F.col("_rank")], F.lit(UNKNOWN)).alias("outcome")))


def alert_outcome_report(matched: DataFrame, outcomes: DataFrame,
                         fields: list[str] | None = None) -> DataFrame:
    """The matched alerts' report fields (values before the update) and their outcome."""
    fields = fields or DEFAULT_REPORT_FIELDS
    return (matched.select(*fields).join(outcomes, "id", "left")
            .select(*fields, F.coalesce("outcome", F.lit(UNKNOWN)).alias("outcome")))


def outcome_tally(report: DataFrame, label: str = "outcome") -> DataFrame:
    """(outcome, alerts) per label that occurs, ascending by label."""
    return report.groupBy(label).agg(F.count(F.lit(1)).alias("alerts")).orderBy(label)


def alert_backlog_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and oldest detection per (account, status, severity, product)."""
    return (alerts.groupBy("account_id", "status", "severity", "detection_product")
            .agg(F.count(F.lit(1)).alias("alerts"), F.min("detected_at").alias("oldest_detected_at")))


def result_conflicts(results: DataFrame) -> DataFrame:
    """(run_id, alert_id, action_id, results, rows) where one action got different results in one run.

    Such rows make the folded outcome depend on precedence rather than on a
    single answer; they are worth a look before trusting a bulk run.
    """
    return (results.groupBy("run_id", "alert_id", "action_id")
            .agg(F.array_sort(F.collect_set("result")).alias("results"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("results") > 1))


def orphan_results(results: DataFrame, alerts: DataFrame) -> DataFrame:
    """(alert_id, rows, runs) of action results naming an alert the table does not hold."""
    return (results.join(alerts.select(F.col("id").alias("alert_id")), "alert_id", "left_anti")
            .groupBy("alert_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("run_id").alias("runs")))
