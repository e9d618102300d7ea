"""Star quartiles per city against sorted lists."""

from __future__ import annotations

import math
from collections import defaultdict

from starlens.operators.explore import city_star_quantiles_approx_job
from starlens.operators.prep import open_city_reviews
from starlens.sources.tables import load_tables


def test_star_quartiles_of_cities(spark, tiny_dir):
    t = load_tables(spark, tiny_dir)
    stars = defaultdict(list)
    for r in open_city_reviews(t.businesses, t.reviews, ["stars"]).where("stars IS NOT NULL").collect():
        stars[r.city].append(r.stars)
    rows = {r.city: (r.n, r.q25, r.q50, r.q75) for r in city_star_quantiles_approx_job(spark, tiny_dir).collect()}
    at = lambda own, share: sorted(own)[math.ceil(share * len(own)) - 1]
    assert rows == {city: (len(own), *(at(own, q) for q in (0.25, 0.5, 0.75))) for city, own in stars.items()}
