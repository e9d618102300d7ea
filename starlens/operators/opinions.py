"""How guests' opinions of a business turn, and the words that go with them.

Reviews of four or five stars are positive, those of one or two negative. Both
reports first reduce the reviews to counts by business and month or word, which
combine within each task, so the busiest business weighs no more than its number
of months or different words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import month_start, words
from starlens.operators.prep import distinct_reviews
from starlens.sources.tables import load_tables

TIE = 1e-9


def _opinions(reviews: DataFrame, *columns: str) -> DataFrame:
    """Distinct positive and negative reviews with the given columns and
    ``positive``, 1 or 0."""
    stars = F.nanvl("stars", F.lit(None).cast("double"))
    return (distinct_reviews(reviews, ["business_id", "stars", *columns])
            .withColumn("positive", F.when(stars >= 4, 1).when(stars <= 2, 0))
            .where("positive IS NOT NULL").drop("stars"))


def sentiment_shifts(reviews: DataFrame) -> DataFrame:
    """(business_id, month, before, after, share_before, share_after): the month
    from which on the share of positive reviews differs most from before.

    A month counts by before * after * (share_after - share_before)^2, so that a
    few early reviews make no turn; of equal months the earliest is taken.
    Businesses with reviews in one month only have no row.
    """
    months = (_opinions(reviews, "date").where(F.col("date").isNotNull())
              .groupBy("business_id", month_start(F.col("date")).alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("positive").alias("good")))
    whole = Window.partitionBy("business_id")
    earlier = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    turns = (months.select("business_id", "month", F.sum("n").over(earlier).alias("before"),
                           F.sum("good").over(earlier).alias("_good"), F.sum("n").over(whole).alias("_n"),
                           F.sum("good").over(whole).alias("_all_good"))
             .where("before IS NOT NULL")
             .withColumn("after", F.col("_n") - F.col("before"))
             .withColumn("share_before", F.col("_good") / F.col("before"))
             .withColumn("share_after", (F.col("_all_good") - F.col("_good")) / F.col("after"))
             .withColumn("_turn", F.col("before") * F.col("after")
                         * F.pow(F.col("share_after") - F.col("share_before"), 2)))
    fields = ["month", "before", "after", "share_before", "share_after"]
    return (turns.withColumn("_most", F.max("_turn").over(whole)).where(F.col("_turn") >= F.col("_most") - TIE)
            .groupBy("business_id").agg(F.min(F.struct(*fields)).alias("turn")).select("business_id", "turn.*"))


def praise_and_complaints(reviews: DataFrame, n: int = 10) -> DataFrame:
    """(business_id, kind, rank, word, positive, negative, score): the ``n``
    words that most set a business's positive reviews apart from its negative
    ones ('praise'), and the reverse ('complaint').

    The score compares the shares of positive and of negative reviews that hold
    the word, in standard errors. Businesses need reviews of both kinds.
    """
    texts = _opinions(reviews, "text").where(F.col("text").isNotNull())
    totals = texts.groupBy("business_id").agg(
        F.sum("positive").alias("P"), F.sum(1 - F.col("positive")).alias("Q")).where("P > 0 AND Q > 0")
    counts = (texts.select("business_id", "positive", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
              .groupBy("business_id", "word").agg(F.sum("positive").alias("positive"),
                                                  F.sum(1 - F.col("positive")).alias("negative")))
    p, q, P, Q = (F.col(c) for c in ("positive", "negative", "P", "Q"))
    share = (p + q) / (P + Q)
    score = F.when(share == 1, 0.0).otherwise((p / P - q / Q) / F.sqrt(share * (1 - share) * (1 / P + 1 / Q)))
    scored = (counts.join(totals, "business_id").withColumn("score", F.round(score, 6)).where("score <> 0")
              .withColumn("kind", F.when(F.col("score") > 0, "praise").otherwise("complaint")))
    strongest = Window.partitionBy("business_id", "kind").orderBy(F.abs("score").desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= n)
            .select("business_id", "kind", "rank", "word", "positive", "negative", "score"))


def sentiment_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_shifts(load_tables(spark, data_dir).reviews)


def praise_and_complaints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return praise_and_complaints(load_tables(spark, data_dir).reviews)


# ----------------------------------------------------- reference SQL (DuckDB)

_OPINIONS_SQL = """r AS (SELECT DISTINCT ON (review_id) *, (stars >= 4)::INT AS good FROM reviews
      WHERE NOT isnan(stars) AND (stars >= 4 OR stars <= 2))"""

SENTIMENT_SHIFTS_SQL = f"""
WITH {_OPINIONS_SQL},
m AS (SELECT DISTINCT business_id, date_trunc('month', date)::DATE AS month FROM r),
t AS (SELECT m.business_id, m.month, count(*) FILTER (WHERE r.date < m.month) AS before,
             count(*) FILTER (WHERE r.date >= m.month) AS after,
             avg(r.good) FILTER (WHERE r.date < m.month) AS share_before,
             avg(r.good) FILTER (WHERE r.date >= m.month) AS share_after
      FROM m JOIN r USING (business_id) GROUP BY m.business_id, m.month),
v AS (SELECT *, before * after * pow(share_after - share_before, 2) AS turn FROM t WHERE before > 0)
SELECT DISTINCT ON (business_id) business_id, month, before, after, share_before, share_after FROM v
WHERE turn >= (SELECT max(turn) FROM v w WHERE w.business_id = v.business_id) - 1e-9
ORDER BY business_id, month
"""

PRAISE_AND_COMPLAINTS_SQL = f"""
WITH {_OPINIONS_SQL},
t AS (SELECT business_id, good, unnest(list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')))
        AS word FROM r WHERE text IS NOT NULL),
n AS (SELECT business_id, sum(good) AS P, sum(1 - good) AS Q FROM r WHERE text IS NOT NULL GROUP BY business_id),
c AS (SELECT business_id, word, sum(good)::BIGINT AS positive, sum(1 - good)::BIGINT AS negative
      FROM t GROUP BY business_id, word),
s AS (SELECT c.*, (positive + negative) / (P + Q) AS s, P, Q FROM c JOIN n USING (business_id) WHERE P > 0 AND Q > 0),
z AS (SELECT business_id, word, positive, negative, CASE WHEN s = 1 THEN 0 ELSE
        round((positive / P - negative / Q) / sqrt(s * (1 - s) * (1 / P + 1 / Q)), 6) END AS score FROM s),
k AS (SELECT *, CASE WHEN score > 0 THEN 'praise' ELSE 'complaint' END AS kind FROM z WHERE score <> 0),
o AS (SELECT *, row_number() OVER (PARTITION BY business_id, kind ORDER BY abs(score) DESC, word) AS rank FROM k)
SELECT business_id, kind, rank, word, positive, negative, score FROM o WHERE rank <= 10
"""
