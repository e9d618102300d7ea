"""Quality rules whose cutoffs come with a guarantee for good documents.

Each rule rejects documents whose value of one measure lies above a cutoff.
For every language and rule, documents labelled as good are the holdout: going
from lax to strict, a cutoff is accepted as long as the exact binomial test
shows that it rejects at most the rule's equal part of ``MAX_REJECTED`` of the
good documents, so that all rules together stay within that limit. The
tests of all rules and languages share the error probability equally
(Bonferroni), and stopping at the first cutoff that fails keeps the tests
along one rule at the same level. Where labels are too few to prove anything,
the rule rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import shingles
from starlens.llm.batches import bound_text_batches, map_frames
from starlens.session import cut_lineage
from starlens.sources.tables import table_path

SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The share of a language's good documents that all rules together may reject.
MAX_REJECTED = 0.02
ERROR = 0.05

# Rules in the order of a cutoff list; a higher value is worse.
RULES = {
    "symbols_per_word": lambda s: s["n_symbols"] / s["n_words"],
    "marks_per_word": lambda s: s["n_marks"] / s["n_words"],
    "capital_share": lambda s: s["n_capitals"] / s["word_chars"],
    "repeated_lines": lambda s: s["n_dup_lines"] / s["n_lines"],
    "repeated_words": lambda s: s["n_repeat_words"] / s["n_words"],
}
CUTOFFS = np.array([2.0, 1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1])

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "n_marks", "n_capitals", "n_lines"]


def repeated_words(words: np.ndarray) -> int:
    """Words inside a three-word window that occurs more than once."""
    if len(words) < 4:
        return 0
    windows = shingles.combine(words, 3)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(len(words), dtype=bool)
    for k in range(3):
        inside[k:len(windows) + k] |= twice
    return int(inside.sum())


def text_stats(texts: pd.Series) -> pd.DataFrame:
    """The counts of :data:`STATS` for each text; a null text has none."""
    rows = []
    for text, words in zip(texts, shingles.word_runs(texts, fold=False)):
        text = text or ""
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        capitals = int(((raw >= 65) & (raw <= 90)).sum())
        rows.append((len(words), len(text) - sum(map(text.count, SPACE)),
                     sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                     repeated_words(words), text.count("!") + text.count("?"), capitals, len(lines)))
    return pd.DataFrame(rows, columns=STATS, dtype="int64")


def base_failed(stats: pd.DataFrame) -> pd.Series:
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]))


def cutoffs_passed(stats: pd.DataFrame) -> pd.DataFrame:
    """Per rule, how many cutoffs of the list, from the laxest, a text stays
    within; a text without words stays within all."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return pd.DataFrame({
            rule: np.where(stats["n_words"] > 0, (np.nan_to_num(value(stats).to_numpy(float))[:, None]
                                                  <= CUTOFFS).sum(axis=1), len(CUTOFFS))
            for rule, value in RULES.items()}).astype("int32")


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p)."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    while k > 0 and term > 0 and (k > n * p or term > 1e-17 * total):
        term *= k * (1 - p) / ((n - k + 1) * p)
        total += term
        k -= 1
    return min(total, 1.0)


def choose_cutoffs(counts: pd.DataFrame, max_rejected: float = MAX_REJECTED,
                   error: float = ERROR) -> dict[tuple[str | None, str], int]:
    """{(stratum, rule): number of accepted cutoffs} from the good documents'
    counts by (stratum, rule, passed). All rules of a stratum together reject at
    most ``max_rejected`` of them, but for the chance ``error``."""
    chosen = {}
    tests = counts.groupby(["stratum", "rule"], dropna=False)
    for (stratum, rule), own in tests:
        n, accepted = int(own["n"].sum()), 0
        for at in range(1, len(CUTOFFS) + 1):
            rejected = int(own.loc[own["passed"] < at, "n"].sum())
            if binomial_tail(rejected, n, max_rejected / len(RULES)) > error / tests.ngroups:
                break
            accepted = at
        chosen[None if pd.isna(stratum) else stratum, rule] = accepted
    return chosen


def verdict(stats: pd.DataFrame, strata: pd.Series, chosen: dict) -> pd.Series:
    """True where a text fails neither the base rules nor a chosen cutoff."""
    passed = cutoffs_passed(stats)
    kept = ~base_failed(stats)
    names = [None if pd.isna(s) else s for s in strata]
    for rule in RULES:
        kept &= passed[rule].to_numpy() >= np.array([chosen.get((s, rule), 0) for s in names], dtype=int)
    return kept


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, counts...) of every row of ``docs``."""
    bound_text_batches(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.concat([pdf[["doc_id", "lang"]], text_stats(pdf["text"])], axis=1)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                       F.col("text").cast("string").alias("text"))
    return map_frames(rows, run, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in STATS))


def fit_cutoffs(measured: DataFrame, labels: DataFrame) -> dict[tuple[str | None, str], int]:
    """Cutoffs per language and rule from the documents labelled quality 1.

    Only counts by language, rule and cutoff reach Spark's driver.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            long = cutoffs_passed(pdf).assign(stratum=pdf["lang"]).melt(
                "stratum", var_name="rule", value_name="passed")
            yield (long.groupby(["stratum", "rule", "passed"], dropna=False).size()
                   .reset_index(name="n")[["stratum", "rule", "passed", "n"]])
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    counts = (measured.join(good, "doc_id", "left_semi")
              .mapInPandas(run, "stratum string, rule string, passed int, n long")
              .groupBy("stratum", "rule", "passed").agg(F.sum("n").alias("n")).toPandas())
    return choose_cutoffs(counts)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of every row of ``docs`` with base_failed and kept.

    Null and empty texts have no words and fail. A null language is a language
    of its own. Rows that repeat a doc_id are judged each.
    """
    measured = cut_lineage(measure(docs))
    chosen = fit_cutoffs(measured, labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(base_failed=base_failed(pdf), kept=verdict(pdf, pdf["lang"], chosen))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in measured.schema)
    return map_frames(measured, run, schema + ", base_failed boolean, kept boolean")


def judge_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    return (judge_documents(read("documents"), read("labels"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the rows that fail a rule. Cutoffs come from the labels
    in ``data_dir``; each row is judged where it lies, so no text moves."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    chosen = fit_cutoffs(measure(docs), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, lang = (batch.column(name).to_pandas() for name in ("text", "lang"))
            yield batch.filter(pa.array(verdict(text_stats(text), lang, chosen).to_numpy()))
    return docs.mapInArrow(run, docs.schema)
