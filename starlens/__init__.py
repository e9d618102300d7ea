"""starlens: review-site analytics on Spark.

Operators take and return Spark DataFrames over three tables of a business
review site (businesses, users, reviews). Every job is a Spark plan: scans,
joins, grouped aggregates, windows and folds, so the work spreads over the
cluster and grows with the tables.

Packages:

- ``starlens.sources``   table schemas, readers, checked loading and storing
- ``starlens.functions`` column expressions shared by operators
- ``starlens.operators`` profiling, city analytics, text, time series,
  recommenders, social ties and graph measures
- ``starlens.plans``     whole jobs that chain operators and store results
- ``starlens.streaming`` incremental monthly counts from a review stream
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
