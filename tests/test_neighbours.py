"""Neighbours found in blocks against a plain version, on made-up ratings."""

from __future__ import annotations

import math

import pytest
from starlens.operators.recommend import item_neighbour_estimates
from test_recommend import msd, random_ratings


@pytest.mark.parametrize("size", [10, 10_000])
def test_similar_items_in_blocks(spark, size):
    """Each user's ratings of the items most similar to another one; with blocks
    of 10 ratings some items exceed a block."""
    train = random_ratings(8, users=40)[0]
    frame = spark.createDataFrame(train, "user_code long, item_code long, stars double")
    by_user, by_item = {}, {}
    for u, i, r in train:
        by_user.setdefault(u, {})[i] = r
        by_item.setdefault(i, {})[u] = r
    assert min(map(len, by_item.values())) <= 10 < max(map(len, by_item.values()))
    targets = spark.createDataFrame([(u, i) for u in range(45) for i in range(14)], "user_code long, item_code long")
    got = {(r.user_code, r.item_code): r._est for r in item_neighbour_estimates(frame, targets, 3, size).collect()}
    want = {}
    for u in by_user:
        for i in by_item:
            near = sorted((-msd(by_item[i], by_item[j]), j, r) for j, r in by_user[u].items())
            near = [(-s, r) for s, _, r in near if s < 0][:3]
            if near:
                want[u, i] = sum(s * r for s, r in near) / sum(s for s, _ in near)
    assert got == pytest.approx(want)
