"""Indicator triage: is each submitted file hash already blocked?

Layers checked per hash:

* the blocklist (entries carry a SHA1 in ``value`` and/or a SHA256 in
  ``sha256_value``; the OS is not part of the match),
* threat-intel feeds (normalised value and upper-cased type; MD5 can match),
* reputation (SHA1 only).

For scale each layer is first semi-joined to the submitted hashes and reduced
to one row per hash; the layers are then left-joined onto the hash list by a
unique key, so no layer multiplies another and a hash that is common
everywhere costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import (
    REJECT_REASON, hash_kind, joined_distinct, norm_hash, present, scope_label, yes_no,
)

BLACK_HASH = "black_hash"

CHECK_COLUMNS = [
    "hash", "hash_type", "coverage", "on_blocklist", "blocklist_os_types", "blocklist_scopes",
    "blocklist_sources", "in_threat_intel", "threat_intel_sources", "threat_intel_names",
    "reputation_verdict",
]
# CSV header of the check report, in column order.
CHECK_HEADER = [
    "hash", "hashType", "coverage", "onBlocklist", "blocklistOsTypes", "blocklistScopes",
    "blocklistSources", "inThreatIntel", "threatIntelSources", "threatIntelNames",
    "reputationVerdict",
]

# Coverage labels, first match wins.
BLOCKED = "blocked"
REPUTATION_FLAGGED = "reputation-flagged"
UNKNOWN_MD5 = "unknown-md5"
NOT_BLOCKED = "not-blocked"
NOT_SHA1 = "n/a(not-sha1)"

# States of an optional layer for a whole run.
LAYER_ON = "on"
LAYER_SKIPPED = "skipped"
LAYER_ERROR = "error"


def classify_indicators(values: DataFrame) -> DataFrame:
    """(line_id, value, hash, hash_type, reason); every non-hash value is a reject with a reason."""
    kind = hash_kind(F.col("value"))
    return values.select(
        "line_id", "value",
        F.when(kind.isNotNull(), F.lower("value")).alias("hash"),
        kind.alias("hash_type"),
        F.when(kind.isNull(), F.lit(REJECT_REASON)).alias("reason"))


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("hash").isNull()).select("line_id", "value", "reason")


def dedupe_indicators(classified: DataFrame) -> DataFrame:
    """(pos, hash, hash_type): one row per lower-cased hash, pos = first line holding it."""
    return (classified.where(F.col("hash").isNotNull())
            .groupBy("hash", "hash_type")
            .agg(F.min("line_id").alias("pos"))
            .select("pos", "hash", "hash_type"))


def blocklist_entries(blocklist: DataFrame) -> DataFrame:
    """``black_hash`` entries with normalised hash columns and the scope label."""
    return (blocklist.where(F.col("type") == F.lit(BLACK_HASH))
            .withColumn("sha1_norm", norm_hash("value"))
            .withColumn("sha256_norm", norm_hash("sha256_value"))
            .withColumn("scope", scope_label("scope_path", "scope_name")))


def index_entries(blocklist: DataFrame) -> DataFrame:
    """(id, hash_column, hash, os_type, scope, source): one row per entry and non-empty hash column."""
    entries = blocklist_entries(blocklist)
    pairs = F.array(
        F.struct(F.lit("value").alias("hash_column"), F.col("sha1_norm").alias("hash")),
        F.struct(F.lit("sha256_value").alias("hash_column"), F.col("sha256_norm").alias("hash")))
    return (entries.select("id", "os_type", "scope", "source", "scope_id", F.explode(pairs).alias("h"))
            .where(F.col("h.hash").isNotNull())
            .select("id", "h.hash_column", "h.hash", "os_type", "scope", "source", "scope_id"))


def match_blocklist(hashes: DataFrame, index: DataFrame) -> DataFrame:
    """(hash, hash_type, id, os_type, scope, source) per hash and entry carrying it."""
    return (hashes.select("hash", "hash_type")
            .join(index.select("hash", "id", "os_type", "scope", "source"), "hash")
            .dropDuplicates(["hash", "id"]))


def normalized_iocs(iocs: DataFrame) -> DataFrame:
    return (iocs.withColumn("hash", norm_hash("value"))
            .withColumn("ioc_type", F.upper("type")))


def match_threat_intel(hashes: DataFrame, iocs: DataFrame) -> DataFrame:
    """(hash, hash_type, ioc_id, source, name) per hash and matching indicator."""
    feed = normalized_iocs(iocs).select("hash", "ioc_type", "ioc_id", "source", "name")
    h = hashes.select("hash", "hash_type", F.upper("hash_type").alias("ioc_type"))
    return h.join(feed, ["hash", "ioc_type"]).select("hash", "hash_type", "ioc_id", "source", "name")


def attach_reputation(hashes: DataFrame, reputation: DataFrame) -> DataFrame:
    """(hash, hash_type, reputation_verdict): SHA1s get a verdict or 'unknown'; others 'n/a(not-sha1)'."""
    # Only verdicts of submitted hashes are shuffled to drop repeats.
    rep = (reputation.select(F.col("sha1").alias("hash"), "verdict")
           .join(hashes.select("hash"), "hash", "left_semi").dropDuplicates(["hash"]))
    joined = hashes.select("hash", "hash_type").join(rep, "hash", "left")
    verdict = (F.when(F.col("hash_type") != F.lit("sha1"), F.lit(NOT_SHA1))
               .otherwise(F.coalesce("verdict", F.lit("unknown"))))
    return joined.select("hash", "hash_type", verdict.alias("reputation_verdict"))


def blocklist_rollup(entry_matches: DataFrame) -> DataFrame:
    """Per hash: joined sorted distinct OS types, scopes and sources of matching entries."""
    return entry_matches.groupBy("hash").agg(
        joined_distinct(F.collect_set("os_type")).alias("blocklist_os_types"),
        joined_distinct(F.collect_set("scope")).alias("blocklist_scopes"),
        joined_distinct(F.collect_set("source")).alias("blocklist_sources"),
        F.lit(True).alias("on_blocklist"))


def threat_intel_rollup(ioc_matches: DataFrame) -> DataFrame:
    """Per hash: joined sorted distinct sources and names of matching indicators."""
    return ioc_matches.groupBy("hash").agg(
        joined_distinct(F.collect_set("source")).alias("threat_intel_sources"),
        joined_distinct(F.collect_set("name")).alias("threat_intel_names"),
        F.lit(True).alias("in_threat_intel"))


def rollup_matches(hashes: DataFrame, entry_matches: DataFrame, ioc_matches: DataFrame) -> DataFrame:
    """One row per hash with the five comma-joined lists ('' when none)."""
    out = (hashes.select("hash")
           .join(blocklist_rollup(entry_matches), "hash", "left")
           .join(threat_intel_rollup(ioc_matches), "hash", "left"))
    lists = ["blocklist_os_types", "blocklist_scopes", "blocklist_sources",
             "threat_intel_sources", "threat_intel_names"]
    return out.select("hash", *[F.coalesce(c, F.lit("")).alias(c) for c in lists])


def coverage_label(on_blocklist, in_threat_intel, verdict, hash_type):
    return (F.when(on_blocklist | in_threat_intel, F.lit(BLOCKED))
            .when(verdict == F.lit("malicious"), F.lit(REPUTATION_FLAGGED))
            .when(hash_type == F.lit("md5"), F.lit(UNKNOWN_MD5))
            .otherwise(F.lit(NOT_BLOCKED)))


def check_layers(hashes: DataFrame, index: DataFrame | None, iocs: DataFrame | None,
                 reputation: DataFrame | None) -> DataFrame:
    """Per hash: booleans and lists of every layer, the verdict and the coverage label.

    A layer passed as None is off: its flag is null and its lists are blank.
    Each layer is semi-joined to the submitted hashes before it is reduced, so
    each reduced layer has at most one row per submitted hash.
    """
    keys = hashes.select("hash")
    out = hashes.select("pos", "hash", "hash_type")
    if index is not None:
        matched = index.join(keys, "hash", "left_semi")
        out = out.join(blocklist_rollup(matched.select("hash", "os_type", "scope", "source")), "hash", "left")
    else:
        out = out.select("*", F.lit(None).cast("boolean").alias("on_blocklist"),
                         *[F.lit(None).cast("string").alias(c) for c in
                           ("blocklist_os_types", "blocklist_scopes", "blocklist_sources")])
    if iocs is not None:
        feed = normalized_iocs(iocs).join(keys, "hash", "left_semi")
        matched = match_threat_intel(hashes, feed)
        out = out.join(threat_intel_rollup(matched), "hash", "left")
    else:
        out = out.select("*", F.lit(None).cast("boolean").alias("in_threat_intel"),
                         *[F.lit(None).cast("string").alias(c) for c in
                           ("threat_intel_sources", "threat_intel_names")])
    if reputation is not None:
        out = out.join(attach_reputation(hashes, reputation).select("hash", "reputation_verdict"), "hash", "left")
    else:
        out = out.withColumn("reputation_verdict", F.lit(None).cast("string"))
    on_bl = F.coalesce("on_blocklist", F.lit(False)) if index is not None else F.lit(False)
    in_ti = F.coalesce("in_threat_intel", F.lit(False)) if iocs is not None else F.lit(False)
    return out.select(
        "pos", "hash", "hash_type",
        on_bl.alias("on_blocklist"), in_ti.alias("in_threat_intel"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in
          ("blocklist_os_types", "blocklist_scopes", "blocklist_sources",
           "threat_intel_sources", "threat_intel_names")],
        "reputation_verdict",
        coverage_label(on_bl, in_ti, F.col("reputation_verdict"), F.col("hash_type")).alias("coverage"))


def coverage_verdict(layers: DataFrame) -> DataFrame:
    return layers.select("hash", "hash_type", "on_blocklist", "in_threat_intel",
                         "reputation_verdict", "coverage")


def check_report(layers: DataFrame, blocklist_state: str = LAYER_ON, feed_state: str = LAYER_ON,
                 reputation_state: str = LAYER_ON) -> DataFrame:
    """The 11-column check report with text flags.

    MD5 hashes are never on a blocklist (``n/a``). A layer that was skipped or
    failed for the run shows its state instead of yes/no; reputation shows ''
    when it was not requested.
    """
    def flag(c, state, md5_na=False):
        if state != LAYER_ON:
            return F.lit(state)
        text = yes_no(c)
        if md5_na:
            text = F.when(F.col("hash_type") == F.lit("md5"), F.lit("n/a")).otherwise(text)
        return text

    if reputation_state == LAYER_ON:
        rep = F.col("reputation_verdict")
    elif reputation_state == LAYER_SKIPPED:
        rep = F.lit("")
    else:
        rep = F.lit(reputation_state)
    return layers.select(
        "hash", "hash_type", "coverage",
        flag(F.col("on_blocklist"), blocklist_state, md5_na=True).alias("on_blocklist"),
        "blocklist_os_types", "blocklist_scopes", "blocklist_sources",
        flag(F.col("in_threat_intel"), feed_state).alias("in_threat_intel"),
        "threat_intel_sources", "threat_intel_names",
        rep.alias("reputation_verdict"))


def valid_feed_candidates(iocs: DataFrame) -> DataFrame:
    """IOC rows of type SHA1/SHA256 whose normalised value is hex of the matching length."""
    n = normalized_iocs(iocs)
    kind = hash_kind(F.col("hash"))
    return n.where(F.col("ioc_type").isin("SHA1", "SHA256") & present("hash")
                   & (F.upper(kind) == F.col("ioc_type"))).withColumn("hash_type", kind)


def feed_overlap(iocs: DataFrame) -> DataFrame:
    """(hash, hash_type, sources, scopes, ioc_rows) per valid feed hash.

    ``sources`` counts distinct non-blank feed sources and ``scopes`` distinct
    scopes reporting the hash: a hash several feeds agree on is a stronger
    candidate than one seen by a single feed. Counting distinct values is a
    two-level aggregation, so a hash present in every feed stays cheap.
    """
    cands = valid_feed_candidates(iocs)
    return (cands.groupBy("hash", "hash_type")
            .agg(F.count_distinct(F.when(present("source"), F.col("source"))).alias("sources"),
                 F.count_distinct("scope_id").alias("scopes"),
                 F.count(F.lit(1)).alias("ioc_rows")))
