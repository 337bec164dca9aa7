"""The tenant scope tree: tenant > account > site > group.

Blocklist entries and threat-intel indicators are inherited downward, so a
query "what applies at scope S" needs S's ancestors, and "what is set under S"
needs its descendants. Both come from the ancestor closure of the tree.

The closure follows ``parent_id`` to any depth by path doubling: each round
joins the known (scope, ancestor) pairs with the pairs of the ancestor, which
doubles the reach, so a tree of depth d needs about log2(d) join rounds. A
parent id that names no scope ends the chain. A cycle is reported as an error.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.joins import materialize

# A scope id, a scope name, or a (scope_type, scope_name) pair.
Selector = int | str | tuple[str, str]


def scope_closure(scopes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(scope_id, ancestor_id, distance): every scope with itself and each scope above it.

    One job per round finds the new pairs, stores them and checks for a cycle.
    """
    nodes = scopes.select("scope_id", "parent_id").where(F.col("scope_id").isNotNull()).distinct()
    known = nodes.select("scope_id")
    edges = (nodes.where(F.col("parent_id").isNotNull())
             .join(known.withColumnRenamed("scope_id", "parent_id"), "parent_id", "left_semi")
             .select("scope_id", F.col("parent_id").alias("ancestor_id"), F.lit(1).alias("distance")))
    # Each round joins the pairs found last (the largest distances so far) with all
    # pairs, which reaches ancestors up to twice as far, and writes the new pairs as
    # a small table. The pair table is the union of those tables, so every round's
    # plan stays flat; the round that finds nothing new ends the loop.
    parts = [materialize(edges, "closure")]
    if not parts[0].where(F.col("scope_id") == F.col("ancestor_id")).isEmpty():
        raise ValueError("the scope tree has a cycle")
    frontier = parts[0]
    for _ in range(max_rounds):
        pairs = _union(parts)
        left = frontier.select(F.col("scope_id"), F.col("ancestor_id").alias("_mid"),
                               F.col("distance").alias("_d1"))
        right = pairs.select(F.col("scope_id").alias("_mid"), F.col("ancestor_id"),
                             F.col("distance").alias("_d2"))
        step = left.join(right, "_mid").select(
            "scope_id", "ancestor_id", (F.col("_d1") + F.col("_d2")).alias("distance"))
        new = materialize(step.join(pairs.select("scope_id", "ancestor_id"), ["scope_id", "ancestor_id"], "left_anti")
                          .dropDuplicates(["scope_id", "ancestor_id"]), "closure")
        found = new.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("scope_id") == F.col("ancestor_id")).alias("cycles")).first()
        if found["cycles"]:
            raise ValueError("the scope tree has a cycle")
        if found["n"] == 0:
            break
        parts.append(new)
        frontier = new
    else:
        raise ValueError("scope tree deeper than the supported number of doubling rounds")
    pairs = _union(parts)
    self_pairs = nodes.select("scope_id", F.col("scope_id").alias("ancestor_id"), F.lit(0).alias("distance"))
    return self_pairs.unionByName(pairs).select(
        "scope_id", "ancestor_id", F.col("distance").cast("int"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_scopes(scopes: DataFrame, name: str, scope_type: str | None = None) -> DataFrame:
    """(scope_id) of the scopes with ``scope_name`` (and ``scope_type`` when given)."""
    cond = F.col("scope_name") == F.lit(name)
    if scope_type:
        cond = cond & (F.col("scope_type") == F.lit(scope_type))
    return scopes.where(cond).select("scope_id")


def select_scopes(scopes: DataFrame, *selectors: Selector) -> DataFrame:
    """(scope_id, scope_type) of every selected scope; a selector that matches nothing is an error.

    A selector is a scope id, a scope name, or a (scope_type, scope_name) pair
    such as ("site", "Data Center 5"). Selectors of different levels form a union.
    """
    def matches(selector) -> Column:
        if isinstance(selector, int):
            return F.col("scope_id") == F.lit(selector)
        if isinstance(selector, str):
            return F.col("scope_name") == F.lit(selector)
        return (F.col("scope_type") == F.lit(selector[0])) & (F.col("scope_name") == F.lit(selector[1]))

    if not selectors:
        raise ValueError("no scope selected")
    found = scopes.agg(*[F.count_if(matches(s)).alias(str(i)) for i, s in enumerate(selectors)]).first()
    for selector, n in zip(selectors, found):
        if not n:
            raise ValueError(f"no scope matches {selector!r}")
    return scopes.where(reduce(or_, map(matches, selectors))).select("scope_id", "scope_type").distinct()


def require_scopes(selected: DataFrame, selector: object) -> DataFrame:
    """``selected``, or an error when it is empty: a misspelt scope must not look like a clean result."""
    if selected.isEmpty():
        raise ValueError(f"no scope matches {selector!r}")
    return selected


def visible_scopes(closure: DataFrame, selected: DataFrame, parents: bool = True,
                   children: bool = False) -> DataFrame:
    """(scope_id) of the selected scopes, plus their ancestors and/or descendants.

    Several selected scopes form a union.
    """
    sel = selected.select(F.col("scope_id").alias("_sel"))
    parts = [selected.select("scope_id")]
    if parents:
        parts.append(closure.join(sel, closure["scope_id"] == sel["_sel"])
                     .select(F.col("ancestor_id").alias("scope_id")))
    if children:
        parts.append(closure.join(sel, closure["ancestor_id"] == sel["_sel"])
                     .select(F.col("scope_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
