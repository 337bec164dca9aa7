"""Scope closure at any depth, and sketch accuracy against exact answers."""

from __future__ import annotations

import pytest
from tidewatch.operators.scopes import scope_closure, visible_scopes


def chain(spark, depth, extra=()):
    rows = [(1, None)] + [(i, i - 1) for i in range(2, depth + 1)] + list(extra)
    return spark.createDataFrame(rows, "scope_id long, parent_id long")


def test_closure_of_a_deep_chain_matches_brute_force(spark):
    closure = scope_closure(chain(spark, 12, extra=[(100, 999)]))
    got = {(r["scope_id"], r["ancestor_id"]): r["distance"] for r in closure.collect()}
    want = {(s, a): s - a for s in range(1, 13) for a in range(1, s + 1)}
    want[(100, 100)] = 0  # a parent id that names no scope ends the chain
    assert got == want


def test_closure_rejects_cycles(spark):
    with pytest.raises(ValueError):
        scope_closure(spark.createDataFrame([(1, 2), (2, 1)], "scope_id long, parent_id long"))


def test_visible_scopes_union_of_selectors(spark):
    closure = scope_closure(chain(spark, 4))
    sel = spark.createDataFrame([(2,)], "scope_id long")
    up = {r[0] for r in visible_scopes(closure, sel, parents=True, children=False).collect()}
    down = {r[0] for r in visible_scopes(closure, sel, parents=False, children=True).collect()}
    assert up == {1, 2} and down == {2, 3, 4}
