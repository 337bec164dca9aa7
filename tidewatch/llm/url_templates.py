"""URL filter: fixed host and path rules, and a learned tree of path templates for everything else.

Built from DataFrame operations alone. For each host, paths become a tree of
segments. Level by level, children of a node are generalised into a wildcard
when they are variable (identifiers, or many values seen a few times each) or
when their labels don't set them apart: a child keeps a branch of its own only
if the share of blocked pages under it differs significantly from that of its
siblings. Pages that a fixed rule decides are the labels. A template is rejected
when its smoothed purity, the blocked share of its labelled pages pulled towards
the overall share, reaches ``min_purity``.

The tree is built over distinct generalised paths, not pages; each level is
written to the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.joins import materialize

Rule = tuple[str, str]  # verdict ("allow" or "block"), then host/path-prefix

MANY_CHILDREN = 20  # distinct children from which a node's rarely seen ones are variable
RARE_PAGES = 3  # pages per child, on average, below which children are rarely seen
DIFFERENT = 2.58  # standard errors between two shares that count as different
PRIOR_PAGES = 2.0  # weight of the overall share in a template's purity


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):  # later, longer ones take precedence
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + prefix)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def segments(path: Column) -> Column:
    """The path's segments, identifiers (anything with a digit) as ``*``."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike(r"[0-9]"), "*").otherwise(s))


def _different(blocked: Column, n: Column, other_blocked: Column, other_n: Column) -> Column:
    """Two-proportion test of the blocked shares; false where either side has no labels."""
    pooled = (blocked + other_blocked) / (n + other_n)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / other_n))
    return F.when((n > 0) & (other_n > 0),
                  F.abs(blocked / n - other_blocked / other_n) > DIFFERENT * error).otherwise(False)


def path_templates(paths: DataFrame) -> DataFrame:
    """(host, segments, labelled, blocked, template) from stored rows (host, segments, pages, labelled, blocked).

    Each level handles the paths that have a further segment. A path that is
    alone in its node has no siblings further down, so the rest of it is
    wildcards: one very long path does not cost a level for each segment.
    """
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    rows, level, done = paths.withColumn("template", F.lit("")), 0, F.size("segments") == 0
    finished = []
    while True:
        finished.append(rows.where(done).select("host", "segments", "labelled", "blocked", "template"))
        here = rows.where(~done).select("host", "segments", "pages", "labelled", "blocked", "template",
                                        F.get("segments", F.lit(level)).alias("child"))
        if here.isEmpty():
            break
        branches = here.groupBy("host", "template", "child").agg(*sums, F.count("*").alias("paths"))
        nodes = branches.groupBy("host", "template").agg(
            F.count("*").alias("children"), F.sum("pages").alias("all_pages"), F.sum("paths").alias("all_paths"),
            F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
        variable = (F.col("children") >= MANY_CHILDREN) & (F.col("all_pages") < RARE_PAGES * F.col("children"))
        apart = _different(F.col("blocked"), F.col("labelled"), F.col("all_blocked") - F.col("blocked"),
                           F.col("all_labelled") - F.col("labelled"))
        part = F.when(~variable & apart, F.col("child")).otherwise("*")
        named = branches.join(nodes, ["host", "template"]).select(
            "host", "template", "child", part.alias("part"), (F.col("all_paths") == 1).alias("alone"))
        level += 1
        rest = F.when(F.col("alone"), F.repeat(F.lit("/*"), F.size("segments") - level)).otherwise("")
        rows = materialize(here.join(named, ["host", "template", "child"]).select(
            "host", "segments", "pages", "labelled", "blocked", "alone",
            F.concat("template", F.lit("/"), "part", rest).alias("template")), "templates")
        done = F.col("alone") | (F.size("segments") == level)
    return reduce(DataFrame.unionByName, finished)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
               min_purity: float = 0.8) -> DataFrame:
    """(id, host, path, rule, verdict, template, purity) for every row of ``pages``.

    ``rule`` is null where no fixed rule fits; the template's verdict holds there.
    Null and malformed URLs have an empty host and path. Repeated rows are judged
    alike. Without any labelled page everything undecided is allowed.
    """
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    urls = materialize(urls.select("*", rule_for(F.col("host"), F.col("path"), rules).alias("fixed"),
                                   segments(F.col("path")).alias("segments")), "urls")
    paths = materialize(urls.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("fixed").alias("labelled"),
        F.count_if(F.col("fixed.verdict") == "block").alias("blocked")), "paths")
    rows = path_templates(paths)
    overall = rows.agg((F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("share")).first()["share"]
    purity = (F.sum("blocked") + PRIOR_PAGES * (overall or 0.0)) / (F.sum("labelled") + PRIOR_PAGES)
    judged = rows.groupBy("host", "template").agg(purity.alias("purity"))
    known = rows.select("host", "segments", "template").join(judged, ["host", "template"])
    learned = F.when(F.col("purity") >= min_purity, "block").otherwise("allow")
    return urls.join(known, ["host", "segments"], "left").select(
        "id", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", learned).alias("verdict"), "template", "purity")
