"""Rows with offending keys are found without moving all others."""

from __future__ import annotations

from starlens.plans import audit


def test_rows_stay_where_they_are_when_few_keys_offend(spark, tmp_path):
    table = spark.createDataFrame([(n % 9 or None, f"text {n}") for n in range(90)], "id long, text string")
    # Made-up keys: before they are stored, Spark takes them for ten million.
    keys = spark.range(10_000_000).where("id % 5000000 = 3").unionByName(table.where("id IS NULL").select("id").distinct())
    found = audit._with_keys(table, keys, str(tmp_path / "keys"))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.text for r in found.collect()) == sorted(f"text {n}" for n in range(90) if n % 9 in (0, 3))
