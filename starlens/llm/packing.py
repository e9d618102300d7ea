"""Packing tokenised documents into fixed-size training sequences.

Documents are cut into pieces of at most one sequence. How pieces share
sequences is settled on the histogram of piece lengths, which has one entry
per length whatever the corpus size: vector best-fit places the longest
lengths first, each into the fullest kind of bin that still has room in every
capacity (tokens, documents, attention cost). The plan then says, for the
n-th piece of each length, in which sequence and where it lies.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.batches import bound_text_batches, map_frames
from starlens.llm.ranks import group_ranks
from starlens.session import cut_lineage
from starlens.sources.tables import table_path

TOKENS = 1024
END_OF_TEXT = 2
# The tokenizer, and its vocabulary in the form that the faster encoder reads.
TOKENIZER = "byte_bpe_50k.json"
VOCABULARY = "byte_bpe_50k.tiktoken"
# The faster encoder fails on about a million blanks in a row, so it gets only
# texts of at most this many characters.
MOST_FAST = 500_000

# Pieces of one length are numbered in blocks of about so many rows.
BLOCK_ROWS = 1_000_000

# The split of a text into pre-tokens that belongs to the vocabulary.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds: tokens, documents, and attention cost, the sum
    of squared piece lengths. The defaults for the last two never bind."""
    tokens: int = TOKENS
    documents: int = TOKENS
    attention: int = TOKENS * TOKENS

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], dtype=np.int64)


@lru_cache(maxsize=1)
def _encoder(tokenizer: bytes, ranks: bytes) -> Callable[[str], list[int]]:
    """Gives the tokenizer's ids of a text, in which the name of a special
    token is ordinary text: a document cannot write control marks."""
    import tiktoken
    from tokenizers import Tokenizer

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    whole = Tokenizer.from_buffer(tokenizer)
    whole.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if len(text) > MOST_FAST:
            return whole.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)
    return encode


def _read_files(folder: str) -> tuple[bytes, ...]:
    return tuple(Path(folder, name).read_bytes() for name in (TOKENIZER, VOCABULARY))


def _cut(files, most: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(*files.value)
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                ids = np.array(encode(text) + [END_OF_TEXT], dtype="<u4")
                start, stop = 0, (len(ids) - 1) % most + 1
                piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, stop - start,
                                 zlib.crc32(ids[start:stop].tobytes())))
                    start, stop, piece = stop, stop + most, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def cut_pieces(docs: DataFrame, vocabulary_dir: str, most: int = TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's token ids
    and an end mark, cut into pieces of ``most`` ids, the first one shorter.
    A null text counts as empty and gives one piece, the end mark."""
    spark = docs.sparkSession
    bound_text_batches(spark)
    files = spark.sparkContext.broadcast(_read_files(vocabulary_dir))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return map_frames(rows, _cut(files, most), "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(histogram: dict[int, int], capacity: Capacity = Capacity()) -> pd.DataFrame:
    """(length, first_rank, first_sequence, offset, n): pieces ``first_rank``
    to ``first_rank + n - 1`` of that length lie in as many sequences from
    ``first_sequence`` on, each at ``offset``.

    Runs of sequences with equal contents are kept as one entry, so the plan's
    size follows the number of lengths, not of pieces.
    """
    full = capacity.room()
    first, count, room = [], np.empty(0, np.int64), np.empty((0, 3), np.int64)
    first = np.empty(0, np.int64)
    sequences, plan = 0, []
    for length in sorted(histogram, reverse=True):
        need = np.array([length, 1, length * length], dtype=np.int64)
        left, rank = histogram[length], 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacity")
        while left:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if len(fits) == 0:
                at, n = len(count), left if (2 * need > full).any() else \
                    -(-left // int((full // need).min()))
                first = np.append(first, sequences)
                count = np.append(count, n)
                room = np.vstack([room, full])
                sequences += n
            else:
                rest = (room[fits] - need) / full
                at = fits[np.argmin((rest * rest).sum(axis=1))]
            n = min(left, int(count[at]))
            if n < count[at]:
                first = np.append(first, first[at] + n)
                count = np.append(count, count[at] - n)
                room = np.vstack([room, room[at]])
                count[at] = n
            plan.append((length, rank, int(first[at]), int(full[0] - room[at][0]), n))
            room[at] = room[at] - need
            left, rank = left - n, rank + n
        keep = room[:, 0] > 0
        first, count, room = first[keep], count[keep], room[keep]
    return pd.DataFrame(plan, columns=["length", "first_rank", "first_sequence", "offset", "n"])


def _place(plan) -> object:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = plan.value
        shift = np.int64(1) << 45
        starts = table["length"].to_numpy() * shift + table["first_rank"].to_numpy()
        order = np.argsort(starts)
        for pdf in batches:
            rank = pdf["rank"].to_numpy(dtype=np.int64)
            key = pdf["length"].to_numpy(dtype=np.int64) * shift + rank
            at = table.iloc[order[np.searchsorted(starts[order], key, side="right") - 1]]
            pdf["sequence_id"] = at["first_sequence"].to_numpy() + rank - at["first_rank"].to_numpy()
            pdf["offset"] = at["offset"].to_numpy()
            yield pdf.drop(columns=["rank"])
    return run


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` of :func:`cut_pieces` with sequence_id and offset.

    The histogram (one row per length) and the plan made from it are the only
    data that pass through Spark's driver. Repeated rows are pieces of their
    own; an empty table gives an empty one.
    """
    stored = cut_lineage(pieces)
    histogram = {r.length: r.n for r in stored.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = stored.sparkSession.sparkContext.broadcast(plan_sequences(histogram, capacity))
    blocks = max(64, max(histogram.values(), default=0) // BLOCK_ROWS)
    ranked = group_ranks(stored.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))),
                         ["length"], ["_block"], ["doc_id", "piece"])
    fields = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return map_frames(ranked.select(*fields, "rank"), _place(plan),
                      "doc_id long, piece int, start long, length long, ids_crc32 long, "
                      "sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """The place of every piece of ``docs``. The vocabulary's folder defaults
    to the environment variable TOKENIZER_DIR."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return pack(cut_pieces(docs, folder))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The packed sequences of ``docs``, one row per piece."""
    return pack_documents(docs)
