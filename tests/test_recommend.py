"""Neighbour recommenders against a plain-Python version on small rating
tables built here, the worked example included, plus the exact-size split
and the coded ratings against DuckDB."""

from __future__ import annotations

import math
import os
import random

import pytest

from compare import assert_same
from starlens.operators import recommend as R


def split_frame(spark, train, test):
    rows = [(u, i, float(r), False) for u, i, r in train] + \
        [(u, i, float(r), True) for u, i, r in test]
    return spark.createDataFrame(rows, "user_code bigint, item_code bigint, stars double, "
                                       "in_test boolean")


def msd(a: dict, b: dict) -> float:
    common = set(a) & set(b)
    if not common:
        return 0.0
    return 1.0 / (1.0 + sum((a[c] - b[c]) ** 2 for c in common) / len(common))


def brute_knn(train, test, k, user_based=True):
    by_user, by_item = {}, {}
    for u, i, r in train:
        by_user.setdefault(u, {})[i] = r
        by_item.setdefault(i, {})[u] = r
    stars = [r for _, _, r in train]
    mu, lo, hi = sum(stars) / len(stars), min(stars), max(stars)
    out = {}
    for u, i, _ in test:
        if user_based:
            raters = by_item.get(i, {})
            neigh = [(msd(by_user.get(u, {}), by_user[v]), v, raters[v]) for v in raters]
        else:
            mine = by_user.get(u, {})
            neigh = [(msd(by_item.get(i, {}), by_item[j]), j, mine[j]) for j in mine]
        neigh.sort(key=lambda t: (-t[0], t[1]))
        top = [t for t in neigh[:k] if t[0] > 0]
        if not top:
            out[(u, i)] = (mu, True)
        else:
            est = sum(s * r for s, _, r in top) / sum(s for s, _, _ in top)
            out[(u, i)] = (min(max(est, lo), hi), False)
    return out


def random_ratings(seed, users=25, items=12, n=140):
    rng = random.Random(seed)
    pairs = sorted({(rng.randrange(users), rng.randrange(items)) for _ in range(n)})
    rows = [(u, i, float(rng.randint(1, 5))) for u, i in pairs]
    rng.shuffle(rows)
    return rows[:-15], rows[-15:] + [(99, 0, 3.0), (0, 77, 4.0)]


def check(got_df, want):
    got = {(r.user_code, r.item_code): (r.est, r.impossible) for r in got_df.collect()}
    assert set(got) == set(want)
    for key, (est, imp) in want.items():
        assert got[key][1] == imp, key
        assert math.isclose(got[key][0], est, rel_tol=1e-9), (key, got[key], est)


A, B, C = 0, 1, 2
EXAMPLE_TRAIN = [(A, 1, 5), (A, 2, 3), (B, 1, 4), (B, 2, 3), (B, 3, 4), (C, 1, 1), (C, 3, 2)]


def test_worked_example(spark):
    split = split_frame(spark, EXAMPLE_TRAIN, [(A, 3, 4)])
    assert math.isclose(R.user_knn(split).first().est, 142 / 37)
    assert math.isclose(R.item_knn(split).first().est, 29 / 7)


@pytest.mark.parametrize("seed,k", [(1, 40), (2, 3), (3, 1)])
def test_knn_matches_brute_force(spark, seed, k):
    train, test = random_ratings(seed)
    split = split_frame(spark, train, test)
    check(R.user_knn(split, k=k), brute_knn(train, test, k, user_based=True))
    check(R.item_knn(split, k=k), brute_knn(train, test, k, user_based=False))


def test_recommend_and_unseen(spark):
    train, _ = random_ratings(4)
    split = split_frame(spark, train, [])
    tr = R.training(split)
    users = [0, 3, 3, 1000]
    items = sorted({i for _, i, _ in train})
    rated = {(u, i) for u, i, _ in train}
    unseen = {(r.user_code, r.item_code) for r in R.unseen_items(tr, users).collect()}
    assert unseen == {(u, i) for u in (0, 3, 1000) for i in items if (u, i) not in rated}
    top = R.recommend_top_n(tr, users, n=4, k=5).collect()
    est = brute_knn(train, sorted((u, i, 0.0) for u, i in unseen), 5, user_based=True)
    for u in (0, 3, 1000):
        want = sorted(((-est[(u, i)][0], i) for (uu, i) in unseen if uu == u))[:4]
        got = sorted((r.rank, r.item_code, r.est) for r in top if r.user_code == u)
        assert [g[1] for g in got] == [i for _, i in want]
        assert all(math.isclose(g[2], -w[0]) for g, w in zip(got, want))


def test_groups_of_users_get_the_same_recommendations(spark):
    ratings = spark.createDataFrame([(u, i, float(1 + (u * i) % 5)) for u in range(40) for i in range(12)
                                     if (u + i * i) % 3], "user_code bigint, item_code bigint, stars double")
    users = ratings.select("user_code")
    rows = lambda df: sorted((r.user_code, r.rank, r.item_code, round(r.est, 9)) for r in df.collect())
    whole = rows(R.recommend_top_n(ratings, users, n=3, k=5))
    # Every third user has rated everything.
    assert len(whole) == 27 * 3
    assert whole == rows(R.recommend_everyone(ratings, users, n=3, k=5, pairs_at_once=2000))


def test_holdout_and_diagnostics(spark):
    train, test = random_ratings(5)
    split = split_frame(spark, train, test)
    pred = R.user_knn(split)
    rmse = {r.model: r for r in R.holdout_rmse({"user_knn": pred}).collect()}["user_knn"]
    want = brute_knn(train, test, 40)
    errs = [(s - want[(u, i)][0]) ** 2 for u, i, s in test]
    assert rmse.n == len(test)
    assert math.isclose(rmse.rmse, math.sqrt(sum(errs) / len(errs)))
    assert rmse.impossible == sum(1 for v in want.values() if v[1])
    diag = R.prediction_diagnostics(pred, R.training(split), n=3).collect()
    assert sorted(r.tag for r in diag) == ["best"] * 3 + ["worst"] * 3
    unseen_user = [r for r in diag if r.user_code == 99]
    assert all(r.user_n_rated == 0 for r in unseen_user)
    assert R.prediction_diagnostics(pred, R.training(split), n=0).count() == 0


def test_diagnostics_predict_once(spark):
    """The best and the worst come from the same predictions, not from two runs of the model."""
    split = split_frame(spark, *random_ratings(5))
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            made.add(len(rows))
            yield rows

    rows = R.test_rows(split).selectExpr("*", "3D AS est")
    assert R.prediction_diagnostics(rows.mapInPandas(count, rows.schema), R.training(split), n=3).count() == 6
    assert made.value == rows.count()


def test_split_sizes(spark):
    rows = [(u, i, 1.0 + (u * i) % 5, "x", "y") for u in range(30) for i in range(10)]
    ratings = spark.createDataFrame(rows, "user_code bigint, item_code bigint, stars double, "
                                          "user_id string, business_id string")
    split = R.split_ratings(ratings, n=123, test_fraction=0.05, seed=9)
    assert split.count() == 123
    assert split.where("in_test").count() == math.ceil(0.05 * 123)
    assert split.select("user_code", "item_code").distinct().count() == 123
    again = R.split_ratings(ratings.repartition(7), n=123, test_fraction=0.05, seed=9)
    assert sorted(split.collect()) == sorted(again.collect())
    with pytest.raises(ValueError):
        R.split_ratings(ratings, n=301)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_prepare_interactions_sql(spark, data_root, sample):
    path = os.path.join(data_root, sample)
    assert assert_same(R.prepare_interactions_job(spark, path), R.PREPARE_INTERACTIONS_SQL, path) > 0
