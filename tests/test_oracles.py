"""Every query that SQL can state is compared with a DuckDB query over the
same Parquet tables, on a small sample and on a sample full of nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from starlens.operators import explore, friends, nearby, opinions, profile, social, text, timeseries
from starlens.plans import audit, city, reviews

CASES = [
    (explore, "city_star_variance"), (explore, "top_variance_cities"),
    (explore, "describe_city_stars"), (explore, "city_star_histograms"),
    (explore, "count_open_cities"), (explore, "open_closed_counts"),
    (explore, "reviewer_cohorts"), (explore, "reviews_per_business"),
    (explore, "top_categories"), (explore, "top_categories_by_reviews"),
    (explore, "top_values"), (explore, "top_businesses"), (explore, "filter_category"),
    (explore, "business_categories"), (explore, "city_category_star_variance"),
    (explore, "user_star_drift"),
] + [(profile, n) for n in (
    "geo_grid", "mean_stars_by_date_part", "count_by_date_part", "rating_scale",
    "review_text_length", "state_mean_stars", "null_profile", "describe_columns",
    "value_counts", "histogram_columns", "time_histogram", "star_density", "box_stats",
    "review_count_spread_by_open", "correlation_matrix", "stars_review_count_trend",
    "pair_bins", "review_date_parts")] + [(timeseries, n) for n in (
    "monthly_review_counts", "sentiment_series", "regression_frame", "seasonal_pivot",
    "top_business_series", "smooth_simple", "smooth_holt", "evaluate_baseline")] + [
    (social, n) for n in ("friend_edges", "user_social_scores", "pair_social_features",
                          "tie_weight", "tie_weight_coreview", "tie_weight_affinity")] + [
    (text, "top_words"), (text, "category_term_weights")] + [
    (city, n) for n in ("city_drilldown", "load_city_reviews", "latest_user_profiles")] + [
    (friends, "friend_favourites"), (friends, "friend_agreement"), (friends, "friend_predictions"),
    (nearby, "nearby_competitors"), (opinions, "sentiment_shifts"), (opinions, "praise_and_complaints"), (reviews, "curated_reviews"),
    (audit, "dataset_audit")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} sample")
    return path


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, sample_dir, module, name):
    job = getattr(module, f"{name}_job")
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, sample_dir), sql, sample_dir) >= 0
