"""Competitors near each other, compared with a plain search of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from starlens.operators.nearby import EARTH_KM, OWN_BITS, nearby_competitors


def _km(a, b):
    half = lambda x, y: math.sin(math.radians(y - x) / 2) ** 2
    h = half(a[2], b[2]) + math.cos(math.radians(a[2])) * math.cos(math.radians(b[2])) * half(a[3], b[3])
    return 2 * EARTH_KM * math.asin(math.sqrt(min(h, 1.0)))


def test_more_categories_than_bits(spark):
    rng = random.Random(4)
    kinds = [f"kind {i}" for i in range(3 * OWN_BITS)]
    rows = [(f"b{i}", rng.choice((2.0, 3.5, 5.0)), 89.9 + rng.random() / 10 if i % 9 == 0 else 48 + rng.random() / 10,
             179.95 + rng.random() / 10, ", ".join(rng.sample(kinds, 9)), 1) for i in range(250)]
    # One pair shares a rare category only, another one the place only.
    rows += [("r1", 2.0, 10.0, 20.0, "rare, odd", 1), ("r2", 3.0, 10.0, 20.0, "rare, other", 1),
             ("r3", 4.0, 10.0, 20.0, "third", 1)]
    table = spark.createDataFrame(rows, "business_id string, stars double, latitude double, longitude double, "
                                        "categories string, is_open int")
    found = {r.business_id: r for r in nearby_competitors(table).collect()}
    assert len(found) == len(rows)
    for a in rows:
        near = [b[1] for b in rows if a[0] != b[0] and set(a[4].split(", ")) & set(b[4].split(", ")) and _km(a, b) <= 5]
        got = found[a[0]]
        assert (got.competitors, got.better) == (len(near), sum(stars > a[1] for stars in near))
        assert got.mean_stars == (pytest.approx(sum(near) / len(near)) if near else None)
    assert found["r1"].competitors == 1 and found["r3"].competitors == 0
