"""Social scores, pair features, pair sampling and graph measures on small
made-up users (names, ids and friend lists are invented for the tests)."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starlens.operators import friends, social
from starlens.sources.tables import REVIEW_SCHEMA, USER_SCHEMA, load_tables


def _users(spark, rows):
    """rows: (user_id, friends, elite, fans, review_count)."""
    data = [(u, "n", rc, dt.datetime(2015, 1, 1), 0, 0, 0, elite, friends, fans, 3.0) + (0,) * 11
            for u, friends, elite, fans, rc in rows]
    return spark.createDataFrame(data, USER_SCHEMA)


def _reviews(spark, rows):
    """rows: (review_id, user_id, business_id, stars)."""
    data = [(r, u, b, s, 0, 0, 0, "t", dt.datetime(2020, 1, 1)) for r, u, b, s in rows]
    return spark.createDataFrame(data, REVIEW_SCHEMA)


@pytest.fixture(scope="module")
def small(spark):
    users = _users(spark, [
        ("A", "B, C, Z", "2015,2016,2017,2018,2019,2020", 250, 10),
        ("B", "A, C", "", 0, 5),
        ("C", "None", "2019", 3, 1),
        ("B", "A", "", 0, 2),  # an older export of B
    ])
    reviews = _reviews(spark, [
        ("r1", "A", "i1", 5.0), ("r2", "A", "i2", 3.0),
        ("r3", "B", "i1", 4.0), ("r4", "B", "i2", 3.0), ("r5", "B", "i3", 4.0),
        ("r5", "B", "i3", 4.0),  # a replayed row
        ("r6", "C", "i1", 1.0), ("r7", "C", "i3", 2.0),
    ])
    return users, reviews


def test_friend_edges_keep_known_ids(spark, small):
    users, _ = small
    got = sorted(tuple(r) for r in social.friend_edges(users).collect())
    assert got == [("A", "B"), ("A", "C"), ("B", "A"), ("B", "C")]


def test_pair_features_example(spark, small):
    users, reviews = small
    f = {(r.src, r.dst): r for r in social.pair_social_features(users, reviews).collect()}
    ab = f[("A", "B")]
    assert (ab.is_friend, ab.common_friends, ab.common_businesses, ab.same_ratings,
            ab.rating_gap) == (1, 1, 2, 1, 0.5)


def test_shared_ratings_start_from_the_user_with_fewer(spark):
    """A busy user with many friends (made up) is never the one spelled out."""
    rng = random.Random(5)
    stars = {("busy", f"b{i}"): float(rng.randint(1, 5)) for i in range(60)}
    stars |= {(f"u{k}", f"b{rng.randrange(80)}"): float(rng.randint(1, 5)) for k in range(20) for _ in range(4)}
    ratings = spark.createDataFrame([(*k, v) for k, v in stars.items()], "user_id string, business_id string, stars double")
    links = [("busy", f"u{k}") for k in range(10)] + [(f"u{k}", "busy") for k in range(5, 21)] + [("u1", "u2")]
    pairs = spark.createDataFrame(links, "src string, dst string")
    got = sorted(tuple(r) for r in social.shared_ratings(pairs, ratings).collect())
    assert got == sorted((s, d, b, a, stars[d, b]) for s, d in links for (u, b), a in stars.items()
                         if u == s and (d, b) in stars)
    sizes = ratings.groupBy("user_id").agg(F.count("*").alias("size"))
    spelled_out = {r._less for r in social._lesser_first(pairs, sizes).collect()}
    assert spelled_out and "busy" not in spelled_out


def test_scores_and_tie_weights(spark, small):
    users, reviews = small
    s = {r.user_id: r for r in social.user_social_scores(users).collect()}
    assert (s["A"].elite_score, s["A"].elite_years, s["A"].fan_score) == (5, 6, 2.5)
    assert (s["B"].elite_score, s["B"].elite_years) == (1, 0)
    w = {(r.src, r.dst): r.weight for r in social.tie_weight(users).collect()}
    assert w[("A", "B")] == pytest.approx(8.5)
    cw = {(r.src, r.dst): r.weight for r in social.tie_weight_coreview(users, reviews).collect()}
    assert cw[("A", "B")] == pytest.approx(10.5)
    aw = {(r.src, r.dst): r.weight for r in social.tie_weight_affinity(users, reviews).collect()}
    assert aw[("A", "B")] == pytest.approx(6 + 2.5 + 1 + 0.5)


def test_sample_user_pairs_distinct_and_seeded(spark):
    users = _users(spark, [(f"u{i:03d}", "None", "", 0, 1) for i in range(30)])
    a = social.sample_user_pairs(users, n=100, seed=3).collect()
    b = social.sample_user_pairs(users, n=100, seed=3).collect()
    assert len(a) == 100 and len(set(a)) == 100 and sorted(a) == sorted(b)
    assert all(r.src < r.dst for r in a)
    every = social.sample_user_pairs(users, n=10_000, seed=1).collect()
    assert len(set(every)) == 30 * 29 // 2


def _brute_closeness(edges, nodes):
    adj = collections.defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    out = {}
    for u in nodes:
        dist = {u: 0}
        q = collections.deque([u])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        r, total = len(dist), sum(dist.values())
        out[u] = (r - 1, 0.0 if r == 1 else ((r - 1) / (len(nodes) - 1)) * ((r - 1) / total))
    return out


def _random_friends(rng, count, writers):
    """Users of whom the first ``writers`` follow two others nearby, a few follow anyone, and many follow one."""
    names = [f"u{i:03d}" for i in range(count)]
    edges = [(s, names[(i + rng.randint(1, 9)) % count]) for i, s in enumerate(names[:writers]) for _ in range(2)]
    edges += [(rng.choice(names[:writers]), rng.choice(names)) for _ in range(count // 20)]
    edges += [(s, names[7]) for s in names[:writers:4]]
    friends = collections.defaultdict(list)
    for s, d in edges:
        friends[s].append(d)
    return names, edges, [(u, ", ".join(friends[u]) or "None", "", 0, 1) for u in names]


def _brute_betweenness(edges, nodes):
    adj = collections.defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    score = dict.fromkeys(nodes, 0.0)
    for source in nodes:
        dist, paths, order = {source: 0}, collections.Counter({source: 1}), [source]
        for v in order:
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    order.append(w)
                if dist[w] == dist[v] + 1:
                    paths[w] += paths[v]
        delta = collections.Counter()
        for v in reversed(order):
            delta[v] = sum(paths[v] / paths[w] * (1 + delta[w]) for w in adj[v] if dist[w] == dist[v] + 1)
            score[v] += delta[v] if v != source else 0.0
    return score


@pytest.mark.parametrize("total", [1, 2, 3, 10, 91, 4950])
def test_shuffled_numbers_are_a_permutation(spark, total):
    shuffled = spark.range(total).select(social.shuffled_number(F.col("id"), total, seed=7).alias("p"))
    got = [r.p for r in shuffled.collect()]
    assert sorted(got) == list(range(total))
    assert total < 10 or got != sorted(got)


def test_large_pair_numbers_stay_exact(spark):
    total = 10**9 * (10**9 - 1) // 2
    row = (spark.range(100_000).select(social.shuffled_number(F.col("id"), total, seed=7).alias("p"))
           .agg(F.countDistinct("p"), F.min("p"), F.max("p"), F.sum(F.col("p") % 2)).first())
    assert row[0] == 100_000 and 0 <= row[1] and total * 0.99 < row[2] < total
    assert 49_000 < row[3] < 51_000


def test_shared_lists_of_busy_friends_change_no_favourite(spark, small_dir):
    t = load_tables(spark, small_dir)
    plain, shared = (sorted(tuple(r) for r in friends.friend_favourites(
        t.businesses, t.users, t.reviews, n=5, busy=busy).collect()) for busy in (10 ** 9, 8))
    assert plain and plain == shared
