"""Review text: word frequencies, category vocabulary, sentence and token
tables, and a sentiment classifier learned from the text alone.

Tokens come from built-in regular-expression functions, so splitting runs
inside generated code; counts are grouped aggregates that combine per task
before the shuffle, so a word as common as "the" never gathers its rows in
one place. The classifier is an MLlib pipeline over hashed term counts,
which needs no vocabulary held on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import WHITE, english_stop_words, seeded_uniform, strip, words
from starlens.operators.prep import distinct_reviews
from starlens.session import cut_lineage, output_dir
from starlens.sources.tables import load_tables

# A token inside a sentence: a run of letters, digits and apostrophes, or
# one other character that is not white space.
SENTENCE_TOKEN = rf"[\p{{L}}\p{{N}}']+|[^{WHITE}\p{{L}}\p{{N}}']"
# A sentence ends after . ! or ? followed by white space, or at a line break.
SENTENCE_END = rf"(?<=[.!?])[{WHITE}]+|\R"


def _stop_filter(token, stop_words: Sequence[str]):
    return ~token.isin(list(stop_words))


def token_counts(texts: DataFrame, text_col: str, stop_words: Sequence[str]) -> DataFrame:
    """(token, count) over the lower-cased words of every text, stop words out."""
    return (texts.select(F.explode(words(F.col(text_col))).alias("token"))
            .where(_stop_filter(F.col("token"), stop_words))
            .groupBy("token").agg(F.count(F.lit(1)).alias("count")))


def top_words(reviews: DataFrame, stop_words: Sequence[str], k: int = 100) -> DataFrame:
    """The k most frequent words over distinct review texts, ties by token."""
    texts = distinct_reviews(reviews, ["text"]).where(F.col("text").isNotNull())
    return (token_counts(texts, "text", stop_words)
            .orderBy(F.col("count").desc(), F.col("token").asc()).limit(k))


def category_term_weights(businesses: DataFrame, stop_words: Sequence[str],
                          k: int = 200) -> DataFrame:
    """Words of the category strings with count and weight = count / top count.

    The weight is taken over the k kept rows, whose first row holds the top
    count, so no pass over the whole vocabulary is needed for it.
    """
    texts = businesses.where(F.col("categories").isNotNull()).select("categories")
    top = (token_counts(texts, "categories", stop_words)
           .orderBy(F.col("count").desc(), F.col("token").asc()).limit(k))
    return top.withColumn("weight", F.col("count") / F.max("count").over(Window.partitionBy()))


def tokenize_reviews(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """(review_id, sentence, pos, token, is_stop) for every distinct review.

    Sentences are split at end punctuation followed by white space or at a
    line break; blank sentences are dropped before numbering.
    """
    texts = distinct_reviews(reviews, ["text"]).where(
        F.col("text").isNotNull() & (F.col("text") != ""))
    sentences = F.filter(F.split(F.col("text"), SENTENCE_END),
                         lambda s: strip(s) != "")
    per_sentence = texts.select("review_id", F.posexplode(sentences).alias("sentence", "s"))
    per_token = per_sentence.select(
        "review_id", "sentence",
        F.posexplode(F.regexp_extract_all(F.col("s"), F.lit(SENTENCE_TOKEN), 0))
        .alias("pos", "token"))
    return per_token.select(
        "review_id", F.col("sentence").cast("int"), F.col("pos").cast("int"), "token",
        F.lower(F.col("token")).isin(list(stop_words)).alias("is_stop"))


# ------------------------------------------------------------ sentiment

def sentiment_label():
    """1 for four or five stars, 0 for one or two, null otherwise."""
    stars = F.col("stars")
    return (F.when(stars >= 4, 1).when(stars <= 2, 0)).cast("int")


def sentiment_pipeline(num_features: int = 1 << 18, reg: float = 0.02,
                       max_iter: int = 50) -> Pipeline:
    """Words -> stop-word removal -> hashed counts -> IDF -> logistic regression."""
    tokenizer = RegexTokenizer(inputCol="text", outputCol="_words", gaps=False,
                               pattern=r"[\p{L}\p{N}_']{2,}", toLowercase=True)
    stops = StopWordsRemover(inputCol="_words", outputCol="_kept")
    tf = HashingTF(inputCol="_kept", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            maxIter=max_iter, elasticNetParam=0.0)
    return Pipeline(stages=[tokenizer, stops, tf, idf, lr])


def sentiment_rows(reviews: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Distinct reviews with text, their label and a seeded test flag, and the
    review columns named in ``keep``."""
    rows = distinct_reviews(reviews.where(F.col("text").isNotNull()), ["stars", "text", *keep])
    return rows.select("review_id", *keep, "text", sentiment_label().alias("label"),
                       (seeded_uniform(seed, F.col("review_id")) < test_fraction)
                       .alias("in_test"))


def fit_sentiment(rows: DataFrame, **params) -> PipelineModel:
    train = rows.where(~F.col("in_test") & F.col("label").isNotNull() & (F.col("text") != ""))
    return sentiment_pipeline(**params).fit(train.withColumn("label", F.col("label").cast("double")))


def predict_sentiment(reviews: DataFrame, model_dir: str | None = None,
                      test_fraction: float = 0.2, seed: int = 42,
                      keep: Sequence[str] = ()) -> DataFrame:
    """(review_id, label, prediction, score, in_test) for every review with
    text, after the review columns named in ``keep``.

    Trained on labelled training rows with non-empty text. When ``model_dir``
    is given the fitted pipeline is saved there. The distinct rows are stored
    once, since word weights, the regression and the scoring each read them.
    """
    rows = cut_lineage(sentiment_rows(reviews, test_fraction, seed, keep))
    model = fit_sentiment(rows)
    if model_dir:
        model.write().save(model_dir)
    scored = model.transform(rows)
    return scored.select(
        "review_id", *keep, "label", F.col("prediction").cast("int").alias("prediction"),
        vector_to_array(F.col("probability"))[1].alias("score"), "in_test")


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support on labelled test rows,
    with macro and support-weighted averages; a zero divisor gives 0."""
    rows = predictions.where(F.col("in_test") & F.col("label").isNotNull())
    cells = rows.agg(*[
        F.count(F.when((F.col("label") == a) & (F.col("prediction") == b), 1)).alias(f"n{a}{b}")
        for a in (0, 1) for b in (0, 1)])

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    per = []
    for c in (0, 1):
        o = 1 - c
        hit, support, predicted = F.col(f"n{c}{c}"), F.col(f"n{c}{c}") + F.col(f"n{c}{o}"), \
            F.col(f"n{c}{c}") + F.col(f"n{o}{c}")
        p, r = ratio(hit, predicted), ratio(hit, support)
        per += [p.alias(f"p{c}"), r.alias(f"r{c}"),
                ratio(2 * p * r, p + r).alias(f"f{c}"), support.alias(f"s{c}")]
    m = cells.select(*per)
    total = F.col("s0") + F.col("s1")

    def weighted(x):
        return ratio(F.col(f"{x}0") * F.col("s0") + F.col(f"{x}1") * F.col("s1"), total)

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    c = F.col
    out = m.select(F.explode(F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2,
            (c("f0") + c("f1")) / 2, total),
        row("weighted avg", weighted("p"), weighted("r"), weighted("f"), total),
    )).alias("row")).select("row.*")
    return out.select("class", F.col("precision").cast("double"), F.col("recall").cast("double"),
                      F.col("f1").cast("double"), F.col("support").cast("long"))


# ---------------------------------------------------------------- jobs

def top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return top_words(t.reviews, english_stop_words(), k=100)


def category_term_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return category_term_weights(t.businesses, english_stop_words(), k=200)


def tokenize_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return tokenize_reviews(t.reviews, english_stop_words())


def predict_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits, stores the model and the test report, returns the stored labels."""
    t = load_tables(spark, data_dir)
    out = output_dir(spark, "sentiment")
    predicted = predict_sentiment(t.reviews, model_dir=f"{out}/model")
    predicted.write.mode("errorifexists").parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    classification_report(stored).write.mode("errorifexists").parquet(f"{out}/report")
    return stored


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(predict_sentiment_job(spark, data_dir))


# ----------------------------------------------------- reference SQL (DuckDB)

def _stop_list_sql() -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in english_stop_words())


_WORDS_SQL = "regexp_extract_all(lower({col}), '[\\p{{L}}\\p{{N}}_]{{2,}}')"

TOP_WORDS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (review_id) review_id, text FROM reviews WHERE text IS NOT NULL),
w AS (SELECT unnest({_WORDS_SQL.format(col='text')}) AS token FROM t)
SELECT token, count(*) AS count FROM w WHERE token NOT IN ({_stop_list_sql()})
GROUP BY token ORDER BY count DESC, token ASC LIMIT 100
"""

CATEGORY_TERM_WEIGHTS_SQL = f"""
WITH w AS (SELECT unnest({_WORDS_SQL.format(col='categories')}) AS token
           FROM businesses WHERE categories IS NOT NULL),
c AS (SELECT token, count(*) AS count FROM w WHERE token NOT IN ({_stop_list_sql()})
      GROUP BY token ORDER BY count DESC, token ASC LIMIT 200)
SELECT token, count, count / max(count) OVER () AS weight FROM c
"""
