"""Blocklist entries that follow the threat-intel feeds.

A sync compares three things: what the feeds want blocked now, the entries that
earlier syncs made, and the entries of everyone else. It adds what is wanted and not
blocked by others, removes its own entries that are no longer wanted, and leaves all
others alone. Its own entries are told apart by their author and an id that only the
sync makes, so they need no list of their own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.blocklist import OS_TYPES
from tidewatch.operators.indicators import BLACK_HASH, index_entries, valid_feed_candidates

SYNC_USER = "feed-sync"
SYNC_SOURCE = "threat-intel feeds"
ENTRY_KEY = ["scope_id", "hash", "os_type"]
SYNC_COLUMNS = ["scope_id", "hash", "hash_type", "os_type", "change"]

ADDED = "added"
KEPT = "kept"
REMOVED = "removed"


def sync_entry_id(scope_id: Column, hash_value: Column, os_type: Column) -> Column:
    """Id of the sync's entry for a hash and OS at a scope: 60 bits of a digest that no other job takes ids from."""
    digest = F.sha2(F.concat_ws("|", F.lit(SYNC_USER), hash_value, os_type, scope_id.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def with_owner(blocklist: DataFrame) -> DataFrame:
    """The blocklist with ``synced``: whether an earlier sync made the entry."""
    made = sync_entry_id(F.col("scope_id"), F.coalesce("value", "sha256_value"), F.col("os_type"))
    return blocklist.withColumn("synced", (F.col("user_name").eqNullSafe(F.lit(SYNC_USER))) & (F.col("id") == made))


def wanted_entries(iocs: DataFrame, others: DataFrame, closure: DataFrame, as_of: datetime) -> DataFrame:
    """(scope_id, hash, hash_type, os_type) that the feeds want blocked at ``as_of`` and ``others`` don't block.

    An indicator is live from its creation until it expires, and wanted at its own
    scope for every OS. An entry of others there or at any scope above it will do.
    """
    now = F.lit(as_of).cast("timestamp")
    live = valid_feed_candidates(iocs).where(
        (F.col("created_at") <= now) & (F.col("valid_until").isNull() | (F.col("valid_until") > now))).select(
        "scope_id", "hash", "hash_type").distinct()
    # Others' entries are few beside the feeds: each meets the scopes below it, not each indicator those above it.
    blocked = index_entries(others).select("hash", "os_type", F.col("scope_id").alias("ancestor_id")).distinct().join(
        closure.select("scope_id", "ancestor_id"), "ancestor_id").select(*ENTRY_KEY).distinct()
    every_os = F.explode(F.array(*[F.lit(o) for o in OS_TYPES])).alias("os_type")
    return live.select("*", every_os).join(blocked, ENTRY_KEY, "left_anti")


def plan_sync(wanted: DataFrame, owned: DataFrame) -> DataFrame:
    """(scope_id, hash, hash_type, os_type, change, id): the sync's entries after and before the run."""
    before = owned.select(
        "scope_id", F.coalesce("value", "sha256_value").alias("hash"), "os_type", "id",
        F.when(F.col("value").isNotNull(), F.lit("sha1")).otherwise(F.lit("sha256")).alias("old_type"))
    change = F.when(F.col("id").isNull(), F.lit(ADDED)).when(F.col("hash_type").isNull(), F.lit(REMOVED)).otherwise(F.lit(KEPT))
    return wanted.join(before, ENTRY_KEY, "full").select(
        "scope_id", "hash", F.coalesce("hash_type", "old_type").alias("hash_type"), "os_type", change.alias("change"),
        F.coalesce("id", sync_entry_id(F.col("scope_id"), F.col("hash"), F.col("os_type"))).alias("id"))


def new_sync_entries(plan: DataFrame, scopes: DataFrame, as_of: datetime) -> DataFrame:
    """Blocklist rows for the additions of a plan."""
    kind = F.col("hash_type")
    return plan.where(F.col("change") == F.lit(ADDED)).join(
        scopes.select("scope_id", "scope_type", "scope_path", "scope_name"), "scope_id", "left").select(
        "id", F.when(kind == F.lit("sha1"), F.col("hash")).alias("value"),
        F.when(kind == F.lit("sha256"), F.col("hash")).alias("sha256_value"), "os_type", F.lit(BLACK_HASH).alias("type"),
        "scope_type", "scope_id", "scope_path", "scope_name", F.lit(SYNC_SOURCE).alias("source"),
        F.lit(None).cast("string").alias("description"), F.lit(as_of).cast("timestamp").alias("created_at"),
        F.lit(SYNC_USER).alias("user_name"))


def apply_sync(blocklist: DataFrame, plan: DataFrame, added: DataFrame) -> DataFrame:
    """The blocklist without the removed entries of the sync and with the new ones; all others as they were."""
    gone = plan.where(F.col("change") == F.lit(REMOVED)).select("id")
    return blocklist.join(gone, "id", "left_anti").select(*blocklist.columns).unionByName(added.select(*blocklist.columns))
