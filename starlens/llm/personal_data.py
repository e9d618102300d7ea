"""Personal data in whole texts, and terms that give protected values away.

Identifiers (e-mail and IP addresses, payment cards, phone numbers) are found
by their written form. A word can reveal such a value even when the value
itself is masked, if the corpus shows the two together and hardly ever the
word alone. Pointwise mutual information between word and value measures this:
it reaches the value's whole information content when the word occurs only in
documents with that value. Words beyond a set share of it are marked too, in
every document that holds the value. All counts are of documents, and a word
counts wherever in a document it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.session import cut_lineage
from starlens.sources.tables import table_path

# Written forms, in order of rank. Possessive repeats and look-behinds only
# keep the search linear on long runs; they change no match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this sign holds no match of the kind.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": "forall(split(m.value, '[.]'), p -> length(ltrim('0', p)) < 3 OR "
          "(length(ltrim('0', p)) = 3 AND ltrim('0', p) <= '255'))",
    "card": f"aggregate(transform(split(reverse({_DIGITS}), ''), (c, i) -> "
            "if(i % 2 = 0, int(c), if(int(c) > 4, 2 * int(c) - 9, 2 * int(c)))), 0, "
            "(s, d) -> s + d) % 10 = 0",
    "phone": f"length({_DIGITS}) BETWEEN 10 AND 15",
}

# A word and a value must share this many documents.
MIN_DOCUMENTS = 3
# Share of a value's information content that a word may carry.
MAX_DISCLOSURE = 0.8

_WORD = r"[\p{L}\p{N}_]+"


def _matches(text: str, pattern: str) -> str:
    """SQL for the matches of a pattern as (start, end, value), in code points."""
    return (
        f"aggregate(arrays_zip(split({text}, {pattern}, -1), "
        f"regexp_extract_all({text}, {pattern}, 0)), "
        "named_struct('at', 0, 'found', cast(array() AS array<struct<start:int,end:int,value:string>>)), "
        "(s, x) -> if(x['1'] IS NULL, s, named_struct("
        "'at', s.at + length(x['0']) + length(x['1']), "
        "'found', concat(s.found, array(named_struct('start', s.at + length(x['0']), "
        "'end', s.at + length(x['0']) + length(x['1']), 'value', x['1']))))), s -> s.found)")


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def identifiers(text: str) -> Column:
    """Array of (start, rank, end, kind, value) of a text column, in order."""
    kinds = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        p = _quoted(pattern)
        sign = f"contains({text}, '{SIGNS[kind]}') AND " if SIGNS[kind] else ""
        kinds.append(
            f"if({sign}{text} rlike {p}, transform(filter({_matches(text, p)}, m -> {VALID[kind]}), "
            f"m -> named_struct('start', m.start, 'rank', {rank}, 'end', m.end, "
            f"'kind', '{kind}', 'value', m.value)), "
            "cast(array() AS array<struct<start:int,rank:int,end:int,kind:string,value:string>>))")
    return F.expr(f"array_sort(concat({', '.join(kinds)}))")


def revealing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(value, term): words that give protected values away.

    ``texts`` has the text of every document, ``found`` the doc_id, text and
    identifiers ``base`` of those that hold any. Words inside identifiers do
    not count.
    """
    words = lambda c: F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit(_WORD), F.lit(0)))
    outside = mask("text", "transform(base, b -> named_struct('start', b.start, 'end', b.end, 'label', ' '))")
    found = cut_lineage(found.withColumn("outside", outside).select(
        "doc_id", words("text").alias("words"), words("outside").alias("outside"),
        F.expr("array_distinct(transform(base, b -> lower(b.value)))").alias("values")))
    held = found.select("doc_id", F.explode("values").alias("value"))
    often = (held.groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
             .where(F.col("n_value") >= MIN_DOCUMENTS))
    values = held.join(often, "value").groupBy("doc_id").agg(F.collect_set("value").alias("values"))
    together = (found.select("doc_id", "outside").join(values, "doc_id")
                .select("values", F.explode("outside").alias("term"))
                .select("term", F.explode("values").alias("value"))
                .groupBy("value", "term").agg(F.count(F.lit(1)).alias("n_both"))
                .where(F.col("n_both") >= MIN_DOCUMENTS))
    # Words are counted in all texts as they stand, then put right for those inside identifiers.
    counted = lambda rows, column, n: rows.select(F.explode(column).alias("term"), F.lit(n).alias("n"))
    counts = (counted(texts, words("text"), 1)
              .unionByName(counted(found, F.array_except("words", "outside"), -1))
              .unionByName(counted(found, F.array_except("outside", "words"), 1))
              .groupBy("term").agg(F.sum("n").alias("n_term")))
    total = texts.agg(F.count(F.lit(1)).alias("n_docs"))
    # log2(p(t,v) / (p(t) p(v))) against log2(1 / p(v)); times the documents
    # shared it must also exceed what chance gives among so many words.
    return (together.join(often, "value").join(counts, "term").join(F.broadcast(total))
            .withColumn("bits", F.log2(F.expr("double(n_both) * n_docs / (double(n_term) * n_value)")))
            .where(F.col("bits") >= MAX_DISCLOSURE * F.log2(F.expr("double(n_docs) / n_value")))
            .where("n_docs > n_value AND n_both * bits >= 2 * log2(n_docs)").select("value", "term"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its text, base and terms.

    ``base`` holds the identifiers as (start, rank, end, kind, value) in order
    of start and rank, offsets in code points, end exclusive. ``terms`` holds
    (start, end) of revealing words outside the identifiers. A null text
    counts as empty and has neither.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    marked = rows.withColumn("base", identifiers("text"))
    found = cut_lineage(marked.where("size(base) > 0").select("doc_id", "text", "base"))
    hidden = (found.select("doc_id", F.explode(F.expr("array_distinct(transform(base, b -> lower(b.value)))"))
                           .alias("value"))
              .join(revealing_terms(rows, found), "value").groupBy("doc_id")
              .agg(F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}_])(?:"),
                            F.array_join(F.array_sort(F.collect_set("term")), "|"),
                            F.lit(r")(?![\p{L}\p{N}_])")).alias("pattern")))
    return marked.join(hidden, "doc_id", "left").select("row", "text", "base", F.expr(
        "if(pattern IS NULL, cast(array() AS array<struct<start:int,end:int>>), transform(filter("
        f"{_matches('text', 'pattern')}, m -> NOT exists(base, b -> b.start < m.end AND m.start < b.end)), "
        "m -> named_struct('start', m.start, 'end', m.end)))").alias("terms"))


def mask(text: str, spans: str) -> Column:
    """``text`` with each span of (start, end, label) replaced by its label;
    spans that overlap are replaced as one, under the first one's label."""
    return F.expr(
        f"aggregate({spans}, named_struct('at', 0, 'out', ''), (s, m) -> if(m.start >= s.at, "
        f"named_struct('at', m.end, 'out', concat(s.out, substring({text}, s.at + 1, m.start - s.at), "
        "m.label)), named_struct('at', greatest(s.at, m.end), 'out', s.out)), "
        f"s -> concat(s.out, substring({text}, s.at + 1)))")


_ALL_SPANS = ("array_sort(concat(transform(base, b -> named_struct('start', b.start, 'rank', b.rank, "
              "'end', b.end, 'kind', b.kind)), transform(terms, t -> named_struct('start', t.start, "
              "'rank', 4, 'end', t.end, 'kind', 'term'))))")


def _joined(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    counts = [F.expr(f"size(filter(base, b -> b.kind = '{k}'))").cast("long").alias(f"n_{k}")
              for k in PATTERNS]
    return found.select("row.doc_id", *counts, F.sha2(F.expr(_joined("base")), 256).alias("base_sha256"),
                        F.expr(_joined(_ALL_SPANS)).alias("spans"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with identifiers generalised to their kind, as in ``[EMAIL]``,
    and revealing words removed to ``[...]``. Null texts stay null."""
    spans = (f"transform({_ALL_SPANS}, s -> named_struct('start', s.start, 'end', s.end, 'label', "
             "if(s.kind = 'term', '[...]', concat('[', upper(s.kind), ']'))))")
    masked = find_personal_data(docs).withColumn(
        "text", F.when(F.col("row.text").isNotNull(), mask("text", spans)))
    return masked.select(*[F.col("text") if c == "text" else F.length("text").cast("long").alias(c)
                           if c == "n_chars" else F.col(f"row.`{c}`") for c in docs.columns])
