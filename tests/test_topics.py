"""Review topics on made-up reviews about two things."""

from __future__ import annotations

import random

import pytest

from starlens.operators.topics import review_topics

FOOD = ["soup", "bread", "sauce", "pasta", "salad"]
ROOM = ["bed", "shower", "towel", "pillow", "lobby"]
SCHEMA = "review_id string, text string"


def test_topics_tell_two_subjects_apart(spark, tmp_path):
    rng = random.Random(1)
    rows = [(f"{name}{i}", " ".join(rng.choices(theme, k=12) + ["The", "visit"]))
            for name, theme in (("food", FOOD), ("room", ROOM)) for i in range(300)]
    rows += [rows[0], ("none", None), ("empty", ""), ("other", "unheard ? of")]
    shares_dir = str(tmp_path / "shares")
    found = review_topics(spark.createDataFrame(rows, SCHEMA), ["the", "unheard", "of"], shares_dir, topics=2).collect()
    weight = {(r.topic, r.word): r.weight for r in found}
    assert len(weight) == len(found) == 2 * 11 and min(weight.values()) > 0
    for topic in (0, 1):
        assert sum(w for (t, _), w in weight.items() if t == topic) == pytest.approx(1.0)
    food = max((0, 1), key=lambda t: weight[t, "soup"])
    assert all(weight[food, w] > 10 * weight[1 - food, w] for w in FOOD)
    assert all(weight[1 - food, w] > 10 * weight[food, w] for w in ROOM)

    stored = spark.read.parquet(shares_dir).collect()
    shares = {r.review_id: r.shares for r in stored}
    assert len(stored) == len(shares) == len(set(rows))
    assert all(sum(s) == pytest.approx(1.0) for s in shares.values())
    assert shares["food1"][food] > 0.6 > 0.4 > shares["room1"][food]
    assert shares["none"] == pytest.approx(shares["empty"]) == shares["other"]


def test_reviews_without_words(spark, tmp_path):
    rows = spark.createDataFrame([("a", None), ("b", "!")], SCHEMA)
    assert review_topics(rows, [], str(tmp_path / "shares")).count() == 0
    assert spark.read.parquet(str(tmp_path / "shares")).count() == 2
