"""The language of each text, by how likely its words are in every language.

Each language is a unigram model over the pieces of one public vocabulary: a
word can be cut into pieces in many ways, and its probability is the sum over
all of them, which a forward pass over the word's bytes adds up. The piece
probabilities of a language are learned from labelled texts by expectation
maximisation, so that every way to cut a word counts by its probability. No
piece crosses a word's edge, so a text's probability is the product of its
words', and each distinct word is worked out once per task.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import seeded_uniform
from starlens.llm.batches import bound_text_batches
from starlens.session import cut_lineage
from starlens.sources.tables import table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"

# Letters in a row; longer words are scored in parts.
WORD = re.compile(r"[^\W\d_]{1,32}")

# Labelled texts that a language's model is learned from, drawn by a seeded
# hash of the text, and the number of languages told apart, the largest ones.
LEARN_TEXTS = 4000
MOST_LANGUAGES = 200
ROUNDS = 4
SEED = 29

# Pieces that every language is taken to have shown, shared out as in all languages.
SHARED = 1000.0

LONGEST_PIECE = 1 << 16
WORDS_AT_ONCE = 20_000
CACHED_WORDS = 500_000


def read_pieces(path: str | None = None) -> list[str]:
    """The vocabulary's pieces that can stand in a word: bytes, written as
    Latin-1 characters, with a space at the start at most.

    ``path`` is a ``.tiktoken`` file, by default the multilingual one in the
    folder that ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).decode("latin-1") for line in lines if line.strip()}
    pieces |= {chr(b) for b in range(256)}
    return sorted(p for p in pieces if not re.search(r"^\n|.[\x00-\x20]", p, re.S))


def _automaton(pieces: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, piece in enumerate(pieces):
        found.add_word(piece, number * LONGEST_PIECE + len(piece))
    found.make_automaton()
    return found


def _letters(word: str) -> str:
    """The word as the vocabulary writes it; empty without letters."""
    letters = "".join(filter(str.isalpha, word))
    return (" " + letters).encode("utf-8", "surrogatepass").decode("latin-1") if letters else ""


class _Cuts:
    """Every way to cut some words into pieces: arcs from byte to byte."""

    def __init__(self, words: Sequence[str], automaton: ahocorasick.Automaton):
        sizes = np.array([len(w) for w in words])
        self.begin = np.cumsum(np.append(0, sizes[:-1] + 1))
        self.finish = self.begin + sizes
        arcs = np.fromiter(chain.from_iterable(automaton.iter("\n".join(words))), np.int64)
        self.end, self.piece = arcs[::2] + 1, arcs[1::2] // LONGEST_PIECE
        self.start = self.end - arcs[1::2] % LONGEST_PIECE
        self.word = np.searchsorted(self.begin, self.start, "right") - 1

    def _sum_paths(self, weights: np.ndarray, from_: np.ndarray, to: np.ndarray, depth: np.ndarray,
                   first: np.ndarray) -> np.ndarray:
        """Log of the summed weight of all paths that lead from ``first`` to each byte."""
        total = np.full((int(self.finish[-1]) + 1, weights.shape[1]), -np.inf)
        total[first] = 0.0
        order = np.lexsort((to, depth))
        for arcs in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            value = total[from_[arcs]] + weights[arcs]
            goal = to[arcs]
            new = np.flatnonzero(np.append(True, goal[1:] != goal[:-1]))
            most = np.maximum.reduceat(value, new)
            many = np.diff(np.append(new, len(goal)))
            total[goal[new]] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, many, axis=0)), new))
        return total

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Per byte, from its word's first; ``weights`` has a row per arc."""
        return self._sum_paths(weights, self.start, self.end, self.end - self.begin[self.word], self.begin)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Per byte, on to its word's last."""
        return self._sum_paths(weights, self.end, self.start, self.finish[self.word] - self.start, self.finish)


@dataclass
class LanguageModel:
    """Log probabilities of pieces (rows) in languages (columns)."""

    languages: list[str]
    log_share: np.ndarray
    pieces: list[str]
    log_pieces: np.ndarray

    def word_scores(self, words: Sequence[str], automaton: ahocorasick.Automaton) -> np.ndarray:
        """Log probability of each word in each language, over all its cuts."""
        scores = np.zeros((len(words), len(self.languages)))
        forms = [_letters(w) for w in words]
        used = [i for i, form in enumerate(forms) if form]
        for at in range(0, len(used), WORDS_AT_ONCE):
            own = used[at:at + WORDS_AT_ONCE]
            cuts = _Cuts([forms[i] for i in own], automaton)
            scores[own] = cuts.forward(self.log_pieces[cuts.piece])[cuts.finish]
        return scores


def _labelled_words(languages: Sequence[str]):
    """(language, word, n) of labelled texts, counted within the task."""
    number = {name: i for i, name in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter() for _ in languages]
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                counts[number[lang]].update(WORD.findall(text.lower()))
            rows = [(i, word, n) for i, own in enumerate(counts) for word, n in own.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.string(), pa.int64()))],
                ["language", "word", "n"])
    return run


def _expected_pieces(pieces: Sequence[str], log_pieces: np.ndarray):
    """(language, piece, n): how often each piece is expected to stand in the
    given words, every cut counting by its probability."""
    languages = log_pieces.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, total = _automaton(pieces), np.zeros(len(pieces) * languages)
        for batch in batches:
            forms = [_letters(w) for w in batch.column("word").to_pylist()]
            many, language = (batch.column(c).to_numpy() for c in ("n", "language"))
            used = np.array([i for i, form in enumerate(forms) if form], dtype=np.int64)
            for own in np.split(used, range(WORDS_AT_ONCE, len(used), WORDS_AT_ONCE)):
                if len(own) == 0:
                    continue
                cuts = _Cuts([forms[i] for i in own], automaton)
                column = language[own][cuts.word]
                weights = log_pieces[cuts.piece, column][:, None]
                ahead, back = cuts.forward(weights)[:, 0], cuts.backward(weights)[:, 0]
                share = np.exp(ahead[cuts.start] + weights[:, 0] + back[cuts.end] - ahead[cuts.finish][cuts.word])
                total += np.bincount(cuts.piece * languages + column, many[own][cuts.word] * share, len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array((at % languages).astype(np.int32)), pa.array((at // languages).astype(np.int32)),
             pa.array(total[at])], ["language", "piece", "n"])
    return run


def learn_languages(labelled: DataFrame, vocabulary: str | None = None, texts: int = LEARN_TEXTS,
                    rounds: int = ROUNDS) -> LanguageModel:
    """A model of the languages in ``labelled`` (text, lang).

    Rows without text or language teach nothing. About ``texts`` texts a
    language are used, drawn by a hash of the text; the model's size depends
    only on the vocabulary and the number of languages. Without any labelled
    text the model knows no language.
    """
    rows = (labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
            .where("text IS NOT NULL AND lang IS NOT NULL"))
    sizes = (rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect())
    sizes.sort(key=lambda r: r.lang)
    languages = [r.lang for r in sizes]
    pieces = read_pieces(vocabulary)
    log_pieces = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    if not languages:
        return LanguageModel([], np.empty(0), pieces, log_pieces)

    shares = labelled.sparkSession.createDataFrame(
        [(r.lang, min(1.0, texts / r.n)) for r in sizes], "lang string, share double")
    drawn = (rows.join(F.broadcast(shares), "lang")
             .where(seeded_uniform(SEED, F.col("text")) < F.col("share")).select("text", "lang"))
    words = cut_lineage(drawn.mapInArrow(_labelled_words(languages), "language int, word string, n long")
                        .groupBy("language", "word").agg(F.sum("n").alias("n")))
    for _ in range(rounds):
        # One row per piece and language, whatever the number of texts.
        expected = (words.mapInArrow(_expected_pieces(pieces, log_pieces), "language int, piece int, n double")
                    .groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas())
        seen = np.zeros_like(log_pieces)
        seen[expected["piece"], expected["language"]] = expected["n"]
        common = seen.sum(axis=1, keepdims=True) + 0.1
        log_pieces = np.log((seen + SHARED * common / common.sum()) / (seen.sum(axis=0) + SHARED))
    count = np.array([r.n for r in sizes], dtype=np.float64)
    return LanguageModel(languages, np.log(count / count.sum()), pieces, log_pieces)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``.

    ``score`` is the probability of the predicted language among those that
    the model knows; of equally likely ones the first by name is taken. A text
    that is null or has no letters is ``und`` with score 0, as are all texts
    when the model knows no language. Repeated rows are judged each, and
    columns other than doc_id and text are ignored.
    """
    bound_text_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model.pieces)
        known: dict[str, int] = {}
        scores = np.empty((0, len(model.languages)))
        for batch in batches:
            if len(known) > CACHED_WORDS:
                known, scores = {}, scores[:0]
            texts = [WORD.findall((text or "").lower()) for text in batch.column("text").to_pylist()]
            new = list({word for text in texts for word in text}.difference(known))
            known.update(zip(new, range(len(known), len(known) + len(new))))
            scores = np.concatenate((scores, model.word_scores(new, automaton)))
            names, values = [], []
            for text in texts:
                total = scores[np.fromiter(map(known.__getitem__, text), np.int64, len(text))].sum(axis=0)
                if model.languages and total.any():
                    total += model.log_share
                    best = int(total.argmax())
                    names.append(model.languages[best])
                    values.append(1.0 / np.exp(total - total[best]).sum())
                else:
                    names.append(UNKNOWN)
                    values.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(values, pa.float64())],
                ["doc_id", "lang_pred", "score"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored document, by a model that has never seen
    the third of them marked as held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
