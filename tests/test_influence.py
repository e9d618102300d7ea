"""Influence against the solution of its equations, on made-up members."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starlens.operators.influence import user_influence
from starlens.operators.social import tie_weight_coreview
from starlens.sources.tables import REVIEW_SCHEMA, USER_SCHEMA


def members(spark, friends):
    rows = [tuple({"user_id": u, "friends": f, "fans": i, "review_count": i, "elite": "2015,2016" if i % 4 == 0 else ""}
                  .get(c.name) for c in USER_SCHEMA.fields) for i, (u, f) in enumerate(friends)]
    return spark.createDataFrame(rows, USER_SCHEMA)


def test_two_members(spark):
    users = members(spark, [("A", "B, B, A"), ("B", "None")])
    got = {r.user_id: r.influence for r in user_influence(users, spark.createDataFrame([], REVIEW_SCHEMA)).collect()}
    assert got == pytest.approx({"A": 0.350877, "B": 0.649123}, abs=1e-6)


def test_influence_solves_its_equations(spark):
    rng = random.Random(3)
    names = [f"u{i:02d}" for i in range(60)]
    # A long chain with shortcuts; some members list nobody.
    users = members(spark, [(u, "None" if i % 11 == 10 else ", ".join({names[(i + 1) % 60], rng.choice(names)}))
                            for i, u in enumerate(names)])
    reviews = spark.createDataFrame([], REVIEW_SCHEMA)
    n, at = len(names), {u: i for i, u in enumerate(names)}
    flow = np.zeros((n, n))
    for r in tie_weight_coreview(users, reviews).collect():
        if r.src != r.dst:
            flow[at[r.dst], at[r.src]] = r.weight
    sums = flow.sum(axis=0)
    flow = np.where(sums > 0, flow / np.where(sums > 0, sums, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    got = {r.user_id: r.influence for r in user_influence(users, reviews).collect()}
    assert [got[u] for u in names] == pytest.approx(want.tolist(), rel=1e-3)
