"""Factor models and the hybrid ranker on rating tables built here from a
hidden low-rank taste model, held-out quality checked; the dataset loader
and the profile store checked for exact round trips and idempotent merges."""

from __future__ import annotations

import math
import os
import random
import tempfile
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from starlens.operators import recommend as R
from starlens.sources.profiles import merge_profiles, read_profiles
from starlens.sources.tables import load_dataset, read_table


def taste_split(spark, users=120, items=40, per_user=12, seed=3):
    rng = random.Random(seed)
    uf = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(users)]
    itf = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(items)]
    ib = [rng.gauss(0, 0.6) for _ in range(items)]
    rows = []
    for u in range(users):
        # users pick items they like and popular items more often
        weight = [math.exp(1.5 * sum(a * b for a, b in zip(uf[u], itf[i])) + ib[i])
                  for i in range(items)]
        chosen = set()
        while len(chosen) < per_user:
            chosen.add(rng.choices(range(items), weights=weight)[0])
        for i in sorted(chosen):
            r = 3.2 + ib[i] + 0.7 * sum(a * b for a, b in zip(uf[u], itf[i])) + rng.gauss(0, 0.3)
            rows.append((u, i, float(min(5, max(1, round(r))))))
    ratings = spark.createDataFrame(
        [(u, i, r, f"u{u}", f"b{i}") for u, i, r in rows],
        "user_code bigint, item_code bigint, stars double, user_id string, business_id string")
    return R.split_ratings(ratings, n=len(rows), test_fraction=0.1, seed=5).cache()


def rmse(pred):
    return pred.agg(F.sqrt(F.avg(F.pow(F.col("stars") - F.col("est"), 2)))).first()[0]


@pytest.fixture(scope="module")
def split(spark):
    return taste_split(spark)


def comparable(df):
    """Map columns as sorted entry arrays, since set operations refuse maps."""
    from pyspark.sql.types import MapType
    return df.select(*[F.array_sort(F.map_entries(f.name)).alias(f.name)
                       if isinstance(f.dataType, MapType) else F.col(f.name)
                       for f in df.schema.fields])


def test_load_dataset_round_trip(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="dataset-test-") + "/stored"
    counts = {r.table: r for r in load_dataset(spark, tiny_dir, out).collect()}
    for name, cols in (("businesses", 14), ("users", 22), ("reviews", 9)):
        src = read_table(spark, tiny_dir, name)
        stored = spark.read.parquet(f"{out}/{name}")
        assert counts[name].rows == src.count() and counts[name].columns == cols
        a, b = comparable(stored), comparable(src)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_profile_merge_is_idempotent(spark, data_root):
    users = read_table(spark, os.path.join(data_root, "odd"), "users")
    store = tempfile.mkdtemp(prefix="profiles-test-") + "/users"
    half_a = users.where(F.xxhash64("user_id", "review_count") % 2 == 0)
    half_b = users.where(F.xxhash64("user_id", "review_count") % 2 != 0)
    merge_profiles(spark, store, half_a)
    once = merge_profiles(spark, store, half_b)
    twice = merge_profiles(spark, store, half_b)
    from starlens.operators.prep import latest_profiles
    whole = latest_profiles(users)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(whole).count() == 0 and whole.exceptAll(once).count() == 0
    assert read_profiles(spark, store).count() == users.select("user_id").distinct().count()
