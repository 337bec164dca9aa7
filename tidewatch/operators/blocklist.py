"""Blocklist changes: plan and apply bulk additions and removals.

Every change is planned first (a dry run) and applied only on request. An
applied change returns the complete new table state; callers publish it as a
new snapshot (``tidewatch.sinks.snapshot``), so the old state stays readable
until the new one is committed.

Visibility differs by command, as in the tools analysts used before:

* additions check entries at the target scope and its ancestors (never its
  descendants); the existence key is (hash, OS) without the scope, so an
  entry in any of those scopes suppresses the addition;
* removals touch only entries owned by the target scope itself, on every OS;
  inherited entries cannot be removed there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import joined_distinct
from tidewatch.operators.indicators import BLACK_HASH, blocklist_entries, index_entries

# OS types of a blocklist entry; 'all' expands to every one of them.
OS_TYPES = ["windows", "macos", "linux", "windows_legacy"]

ADD_COLUMNS = ["hash", "hash_type", "os_type", "outcome", "matched_id", "detail"]
ADD_HEADER = ["hash", "hashType", "osType", "outcome", "matchedId", "detail"]
REMOVE_COLUMNS = ["hash", "hash_type", "os_type", "outcome", "matched_id", "scope", "detail"]
REMOVE_HEADER = ["hash", "hashType", "osType", "outcome", "matchedId", "scope", "detail"]

ALREADY_BLOCKED = "already-blocked"
WOULD_ADD = "would-add"
ADDED = "added"
WOULD_REMOVE = "would-remove"
REMOVED = "removed"
NOT_FOUND = "not-found"
DELETE_FAILED = "delete-failed"
PRESENT_IN_SCOPE = "present in scope"
BULK_ADD_SOURCE = "bulk-add"


def expand_os_types(os_types: list[str]) -> list[str]:
    """Validated, de-duplicated OS list in the given order; 'all' is every OS type."""
    if not os_types:
        raise ValueError("at least one OS type is required")
    out: list[str] = []
    for os_type in os_types:
        names = OS_TYPES if os_type == "all" else [os_type]
        for name in names:
            if name not in OS_TYPES:
                raise ValueError(f"unknown OS type {name!r}; use {OS_TYPES} or 'all'")
            if name not in out:
                out.append(name)
    return out


def entries_in_scope(blocklist: DataFrame, visible: DataFrame) -> DataFrame:
    """(id, os_type, scope_type, scope_id, scope) of ``black_hash`` entries at visible scopes."""
    return (blocklist_entries(blocklist).join(visible.select("scope_id"), "scope_id", "left_semi")
            .select("id", "os_type", "scope_type", "scope_id", "scope"))


def iocs_in_scope(iocs: DataFrame, visible: DataFrame) -> DataFrame:
    """Indicators whose scope is visible, without their time columns."""
    return (iocs.join(visible.select("scope_id"), "scope_id", "left_semi")
            .select("ioc_id", "value", "type", "source", "name", "scope_type", "scope_id"))


def plan_additions(hashes: DataFrame, blocklist: DataFrame, existing_scopes: DataFrame,
                   os_types: list[str]) -> DataFrame:
    """(hash, hash_type, os_type, outcome, matched_id, detail) for every SHA1/SHA256 hash and OS.

    MD5 hashes cannot be blocklisted and are skipped. The OS list is a short
    literal array exploded next to each hash, so the plan is one narrow
    projection plus one join against the distinct existing (hash, OS) pairs.
    """
    os_list = expand_os_types(os_types)
    candidates = hashes.where(F.col("hash_type").isin("sha1", "sha256"))
    pairs = candidates.select(
        "hash", "hash_type", F.explode(F.array(*[F.lit(o) for o in os_list])).alias("os_type"))
    existing = (index_entries(blocklist).join(existing_scopes.select("scope_id"), "scope_id", "left_semi")
                .select("hash", "os_type").distinct().withColumn("_exists", F.lit(True)))
    planned = pairs.join(existing, ["hash", "os_type"], "left")
    blocked = F.col("_exists").isNotNull()
    return planned.select(
        "hash", "hash_type", "os_type",
        F.when(blocked, F.lit(ALREADY_BLOCKED)).otherwise(F.lit(WOULD_ADD)).alias("outcome"),
        F.lit("").alias("matched_id"),
        F.when(blocked, F.lit(PRESENT_IN_SCOPE)).otherwise(F.lit("")).alias("detail"))


def new_entry_id(hash_col, os_col, scope_id_col):
    """Deterministic 60-bit id from the hash, OS and scope: the same addition always gets the same id."""
    digest = F.sha2(F.concat_ws("|", hash_col, os_col, scope_id_col.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def new_entries(plan: DataFrame, target: DataFrame, created_at: datetime | None = None,
                user_name: str | None = None, description: str | None = None,
                source: str = BULK_ADD_SOURCE) -> DataFrame:
    """Blocklist rows for the planned 'would-add' pairs at the target scope.

    ``target`` is the single scopes row of the target. SHA1 goes in ``value``,
    SHA256 in ``sha256_value``.
    """
    t = target.select(F.col("scope_id").alias("t_scope_id"), F.col("scope_type").alias("t_scope_type"),
                      F.col("scope_path").alias("t_scope_path"), F.col("scope_name").alias("t_scope_name"))
    adds = plan.where(F.col("outcome") == F.lit(WOULD_ADD)).join(F.broadcast(t), how="inner")
    created = F.lit(created_at).cast("timestamp") if created_at else F.current_timestamp()
    return adds.select(
        new_entry_id(F.col("hash"), F.col("os_type"), F.col("t_scope_id")).alias("id"),
        F.when(F.col("hash_type") == F.lit("sha1"), F.col("hash")).alias("value"),
        F.when(F.col("hash_type") == F.lit("sha256"), F.col("hash")).alias("sha256_value"),
        "os_type",
        F.lit(BLACK_HASH).alias("type"),
        F.col("t_scope_type").alias("scope_type"),
        F.col("t_scope_id").alias("scope_id"),
        F.col("t_scope_path").alias("scope_path"),
        F.col("t_scope_name").alias("scope_name"),
        F.lit(source).alias("source"),
        F.lit(description).cast("string").alias("description"),
        created.alias("created_at"),
        F.lit(user_name).cast("string").alias("user_name"))


def apply_additions(blocklist: DataFrame, added: DataFrame) -> DataFrame:
    """Every existing row unchanged plus the new entries (ids not already in use)."""
    fresh = added.join(blocklist.select("id"), "id", "left_anti")
    return blocklist.unionByName(fresh.select(*blocklist.columns))


def addition_outcomes(plan: DataFrame, added: DataFrame, new_state: DataFrame) -> DataFrame:
    """Applied-run report: 'added' with the new id when the entry is in the new state, else 'failed'."""
    stored = new_state.select("id").withColumn("_stored", F.lit(True))
    ids = added.select("id", F.coalesce("value", "sha256_value").alias("hash"), "os_type")
    joined = plan.join(ids, ["hash", "os_type"], "left").join(stored, "id", "left")
    ok = F.col("_stored").isNotNull()
    outcome = (F.when(F.col("outcome") == F.lit(ALREADY_BLOCKED), F.lit(ALREADY_BLOCKED))
               .when(ok, F.lit(ADDED)).otherwise(F.lit("failed")))
    return joined.select(
        "hash", "hash_type", "os_type", outcome.alias("outcome"),
        F.when(F.col("outcome") == F.lit(WOULD_ADD), F.coalesce(F.col("id").cast("string"), F.lit("")))
        .otherwise(F.lit("")).alias("matched_id"),
        F.when(F.col("outcome") == F.lit(ALREADY_BLOCKED), F.lit(PRESENT_IN_SCOPE))
        .when(ok, F.lit("")).otherwise(F.lit("insert was not stored")).alias("detail"))


def plan_removals(hashes: DataFrame, blocklist: DataFrame, owned_scopes: DataFrame) -> DataFrame:
    """One 'would-remove' row per hash and matching owned entry, or one 'not-found' row per hash."""
    owned = (index_entries(blocklist).join(owned_scopes.select("scope_id"), "scope_id", "left_semi")
             .select("hash", "id", "os_type", "scope").dropDuplicates(["hash", "id"]))
    joined = hashes.select("hash", "hash_type").join(owned, "hash", "left")
    found = F.col("id").isNotNull()
    return joined.select(
        "hash", "hash_type",
        F.coalesce("os_type", F.lit("")).alias("os_type"),
        F.when(found, F.lit(WOULD_REMOVE)).otherwise(F.lit(NOT_FOUND)).alias("outcome"),
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("matched_id"),
        F.coalesce("scope", F.lit("")).alias("scope"),
        F.lit("").alias("detail"))


def planned_removal_ids(plan: DataFrame) -> DataFrame:
    """(id) of every planned removal, each once."""
    return (plan.where(F.col("outcome") == F.lit(WOULD_REMOVE))
            .select(F.col("matched_id").cast("long").alias("id")).distinct())


def apply_removals(blocklist: DataFrame, plan: DataFrame) -> DataFrame:
    """Every row whose id is not planned for removal, unchanged."""
    return blocklist.join(planned_removal_ids(plan), "id", "left_anti").select(*blocklist.columns)


def failed_additions(plan: DataFrame, error: str) -> DataFrame:
    """Applied-run report when the new state could not be published: nothing planned was added."""
    planned = F.col("outcome") == F.lit(WOULD_ADD)
    return plan.withColumn("detail", F.when(planned, F.lit(error)).otherwise(F.col("detail"))).withColumn(
        "outcome", F.when(planned, F.lit("failed")).otherwise(F.col("outcome"))).select(*ADD_COLUMNS)


def removal_outcomes(plan: DataFrame, succeeded: bool = True) -> DataFrame:
    """Applied-run report: matched rows 'removed' (or all 'delete-failed'), others 'not-found'."""
    matched = F.col("outcome") == F.lit(WOULD_REMOVE)
    return plan.select(
        "hash", "hash_type", "os_type",
        F.when(matched, F.lit(REMOVED if succeeded else DELETE_FAILED)).otherwise(F.lit(NOT_FOUND))
        .alias("outcome"),
        "matched_id", "scope",
        F.when(matched & F.lit(not succeeded), F.lit("see stderr")).otherwise(F.lit("")).alias("detail"))


def redundant_entries(blocklist: DataFrame, closure: DataFrame) -> DataFrame:
    """Entries shadowed by an entry for the same hash and OS at a proper ancestor scope.

    Equi-join on (hash, os_type) and then on (entry scope, ancestor scope)
    through the closure; a hash shared by many entries only meets entries of
    the same OS, and the closure bounds the pairs to real ancestors.
    """
    idx = index_entries(blocklist).select("id", "hash", "os_type", "scope_id").distinct()
    anc = closure.where(F.col("distance") > 0).select(
        F.col("scope_id").alias("e_scope"), F.col("ancestor_id").alias("a_scope"))
    e = idx.select(F.col("id"), "hash", "os_type", F.col("scope_id"))
    a = idx.select(F.col("id").alias("shadowed_by"), "hash", "os_type",
                   F.col("scope_id").alias("shadowed_by_scope_id"))
    e_anc = e.join(anc, e["scope_id"] == anc["e_scope"]).drop("e_scope")
    return (e_anc.join(a, (e_anc["hash"] == a["hash"]) & (e_anc["os_type"] == a["os_type"])
                       & (e_anc["a_scope"] == a["shadowed_by_scope_id"]))
            .select("id", e_anc["hash"], e_anc["os_type"], "scope_id", "shadowed_by",
                    "shadowed_by_scope_id"))


def visible_entries_per_scope(blocklist: DataFrame, scopes: DataFrame, closure: DataFrame) -> DataFrame:
    """Per scope: owned entries, entries visible from it (own + ancestors), distinct visible hashes."""
    entries = blocklist_entries(blocklist)
    own = entries.groupBy("scope_id").agg(F.count(F.lit(1)).alias("own_entries"))
    up = closure.select("scope_id", "ancestor_id")
    visible_entries = (up.join(own.withColumnRenamed("scope_id", "ancestor_id"), "ancestor_id")
                       .groupBy("scope_id").agg(F.sum("own_entries").alias("visible_entries")))
    # Distinct visible hashes without copying hashes down the tree: a hash held at
    # scope u counts for u's subtree unless an ancestor of u also holds it. Each
    # scope then sums, over its ancestors and itself, the hashes held there first.
    held = index_entries(blocklist).select("scope_id", "hash").distinct()
    proper = closure.where(F.col("distance") > 0).select("scope_id", "ancestor_id")
    held_above = held.select(F.col("scope_id").alias("ancestor_id"), "hash")
    shadowed = (held.join(proper, "scope_id")
                .join(held_above, ["ancestor_id", "hash"], "left_semi")
                .select("scope_id", "hash").distinct())
    first_held = (held.join(shadowed, ["scope_id", "hash"], "left_anti")
                  .groupBy("scope_id").agg(F.count(F.lit(1)).alias("first_held")))
    visible_hashes = (up.join(first_held.withColumnRenamed("scope_id", "ancestor_id"), "ancestor_id")
                      .groupBy("scope_id").agg(F.sum("first_held").alias("visible_hashes")))
    return (scopes.select("scope_id", "scope_type")
            .join(own, "scope_id", "left").join(visible_entries, "scope_id", "left")
            .join(visible_hashes, "scope_id", "left")
            .select("scope_id", "scope_type",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("own_entries", "visible_entries", "visible_hashes")]))


def effective_blocklist(blocklist: DataFrame, scopes: DataFrame, closure: DataFrame) -> DataFrame:
    """(group_id, hash, os_type, blocked_by, entries): what each endpoint group really blocks.

    Entries are counted per scope before they are handed down, so a hash listed
    many times at a high scope costs one row per group below it.
    """
    held = (index_entries(blocklist).select("id", "scope_id", "hash", "os_type").distinct()
            .groupBy("scope_id", "hash", "os_type").agg(F.count(F.lit(1)).alias("n")))
    groups = scopes.where(F.col("scope_type") == F.lit("group")).select("scope_id")
    above = closure.join(groups, "scope_id", "left_semi").select(
        F.col("scope_id").alias("group_id"), F.col("ancestor_id").alias("scope_id"), "distance")
    return (held.join(above, "scope_id").groupBy("group_id", "hash", "os_type")
            .agg(F.min_by("scope_id", "distance").alias("blocked_by"), F.sum("n").alias("entries")))


def feed_blocklist_gap(candidates: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Feed SHA1/SHA256 hashes no entry carries: (hash, hash_type, ioc_rows, sources)."""
    carried = index_entries(blocklist).select("hash").distinct()
    return (candidates.join(carried, "hash", "left_anti")
            .groupBy("hash", "hash_type")
            .agg(F.count(F.lit(1)).alias("ioc_rows"),
                 joined_distinct(F.collect_set("source")).alias("sources")))


def os_gaps(blocklist: DataFrame) -> DataFrame:
    """(scope_id, hash, os_types, missing_os_types) where a hash is blocked at a scope for some OS types only.

    Each group holds at most the four OS types, so the collected sets stay small.
    """
    idx = index_entries(blocklist).select("scope_id", "hash", "os_type")
    every = F.array(*[F.lit(o) for o in OS_TYPES])
    return (idx.groupBy("scope_id", "hash")
            .agg(F.array_sort(F.collect_set("os_type")).alias("os_types"))
            .withColumn("missing_os_types", F.array_sort(F.array_except(every, F.col("os_types"))))
            .where(F.size("missing_os_types") > 0))
