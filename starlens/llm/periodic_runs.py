"""Periodic runs of words: stretches in which a phrase repeats back to back.

A run of period q looks the same q words further on. Long periods are found by
multi-scale minimizers: at the scale of periods from Q to 2Q, the least hash of
the Q/2-word phrases in every window of Q/2 places is marked. Two windows that
lie q apart in a run have the same content, so their marks lie q apart as well,
and pairs of equal marks name every period to try. Each pair is extended to
both sides as far as the text repeats. Periods below ``SCANNED`` are too short
for windows and are found by comparing the text with itself, lag by lag.

Many texts are searched at once: they are laid end to end, the longest first,
with a word of its own between them that no run can cross.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import bound_text_batches

LEAST_WORDS = 12
SCANNED = 16  # a power of two
SLICE_BYTES = 1 << 21

RUNS = "array<struct<start:long,length:long,period:long>>"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Phrases:
    """Hashes of all phrases of 1, 2, 4, ... words of texts laid end to end.

    ``ends[j]`` is where the texts of at least 2**j words end; the longest
    texts come first, so longer phrases need only be hashed up to there.
    """

    def __init__(self, words: np.ndarray, ends: Sequence[int]):
        self.hashes = [_mix(words.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))]
        for j, end in enumerate(ends[1:]):
            last, half = self.hashes[-1], 1 << j
            n = max(min(len(last), end) - half, 0)
            self.hashes.append(_mix(last[:n] * np.uint64(0xD6E8FEB86659FD93) + last[half:half + n]))

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on (b > a)."""
        done = np.zeros(len(a), dtype=np.int64)
        for j in range(len(self.hashes) - 1, -1, -1):
            done += self._equal(j, a + done, b + done) << j
        return done

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b`` (b > a)."""
        done = np.zeros(len(a), dtype=np.int64)
        for j in range(len(self.hashes) - 1, -1, -1):
            done += self._equal(j, a - done - (1 << j), b - done - (1 << j)) << j
        return done

    def _equal(self, j: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        hashes, same = self.hashes[j], np.zeros(len(a), dtype=np.int64)
        inside = np.flatnonzero((a >= 0) & (b < len(hashes)))
        same[inside] = hashes[a[inside]] == hashes[b[inside]]
        return same


def _slide(values: np.ndarray, steps: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every window of 2**steps values."""
    for j in range(steps):
        values = pick(values[:-(1 << j)], values[1 << j:])
    return values


def _marks(hashes: np.ndarray, steps: int) -> np.ndarray:
    """Places whose hash is the least of some window of 2**steps places."""
    if len(hashes) < 1 << steps:
        return np.empty(0, dtype=np.int64)
    edge = np.zeros((1 << steps) - 1, dtype=np.uint64)
    least = np.concatenate((edge, _slide(hashes, steps, np.minimum), edge))
    return np.flatnonzero(_slide(least, steps, np.maximum) == hashes)


def _pairs(hashes: np.ndarray, marks: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of equal marks that lie ``shortest`` to twice as far apart.

    Inside a run of a much shorter period the same phrase is marked again and
    again. A pair whose two marks each have an equal neighbour at that period
    before them says the same as the pair of those neighbours, and is left
    out. This keeps the number of pairs in proportion to the text.
    """
    order = np.argsort(hashes[marks], kind="stable")
    place, value = marks[order], hashes[marks][order]
    new = np.concatenate(([True], value[1:] != value[:-1]))
    several = ~(new & np.append(new[1:], True))
    place, new = place[several], new[several]
    if len(place) == 0:
        return place, place
    gap = np.where(new, np.iinfo(np.int64).max, np.diff(place, prepend=0))
    group = np.cumsum(new) - 1
    period = np.minimum.reduceat(gap, np.flatnonzero(new))[group]
    first = np.flatnonzero((gap != period) | (gap > shortest // 2))

    key = group * (len(hashes) + 2 * shortest) + place
    own, found = [], []
    for low, high in ((shortest, 2 * shortest), (1 - 2 * shortest, 1 - shortest)):
        start, stop = np.searchsorted(key, key[first] + low), np.searchsorted(key, key[first] + high)
        many = stop - start
        own.append(np.repeat(first, many))
        found.append(np.arange(many.sum()) + np.repeat(start - np.cumsum(many) + many, many))
    a, b = place[np.concatenate(own)], place[np.concatenate(found)]
    return np.minimum(a, b), np.abs(a - b)


def find_runs(words: np.ndarray, sizes: Sequence[int], least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.

    ``words`` holds one number per word: texts of the given ``sizes``, longest
    first, each followed by a number that occurs nowhere else. A run is a
    stretch of smallest period q and at least ``max(least, 2 * q)`` words that
    no neighbouring word extends.
    """
    found = [np.empty((0, 3), dtype=np.int64)]
    longest = max(sizes, default=0)
    for lag in range(1, min(SCANNED, longest // 2 + 1)):
        same = np.concatenate(([False], words[lag:] == words[:-lag], [False]))
        edge = np.flatnonzero(same[1:] != same[:-1])
        start, length = edge[::2], edge[1::2] - edge[::2] + lag
        long = length >= max(least, 2 * lag)
        found.append(np.stack((start[long], length[long], np.full(int(long.sum()), lag)), axis=1))
    if longest >= 2 * SCANNED:
        ends = np.cumsum(np.asarray(sizes) + 1)
        beyond = np.searchsorted(-np.asarray(sizes), [-(1 << j) for j in range(longest.bit_length())], "right")
        phrases = _Phrases(words, [int(ends[i - 1]) for i in beyond])
        shortest = SCANNED
        while 2 * shortest <= longest:
            scale = shortest.bit_length() - 2  # phrases and windows of half the shortest period
            end = int(ends[np.searchsorted(-np.asarray(sizes), -2 * shortest, "right") - 1])
            hashes = phrases.hashes[scale][:end]
            place, lag = _pairs(hashes, _marks(hashes, scale), shortest)
            text = np.searchsorted(ends, place, "right")
            inside = place + lag < ends[text]
            place, lag = place[inside], lag[inside]
            start = place - phrases.equal_before(place, place + lag)
            length = place + phrases.equal_after(place, place + lag) - start + lag
            long = length >= np.maximum(least, 2 * lag)
            found.append(np.stack((start[long], length[long], lag[long]), axis=1))
            shortest *= 2
    runs = np.concatenate(found)
    # The same stretch also repeats at multiples of its period: the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: Sequence[bytes], least: int) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text and the text without the repeats."""
    numbers = defaultdict(count().__next__)
    words = [text.split() for text in texts]  # at ASCII white space only, as these are bytes
    order = sorted(range(len(texts)), key=lambda i: -len(words[i]))
    parts = []
    for i in order:
        parts.append(np.fromiter(map(numbers.__getitem__, words[i]), dtype=np.int64, count=len(words[i])))
        parts.append(np.array([-1 - i]))
    sizes = [len(words[i]) for i in order]
    runs = find_runs(np.concatenate(parts), sizes, least)

    begins = np.cumsum([0] + [n + 1 for n in sizes])
    bounds = np.searchsorted(runs[:, 0], begins)
    own_runs, kept = [runs[:0]] * len(texts), [b""] * len(texts)
    for at, i in enumerate(order):
        own = runs[bounds[at]:bounds[at + 1]] - np.array([begins[at], 0, 0])
        if len(own):
            own_runs[i] = own
            change = np.zeros(sizes[at] + 1, dtype=np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            kept[i] = b" ".join(compress(words[i], (np.cumsum(change) == 0).tolist()))
        else:
            kept[i] = b" ".join(words[i])
    return own_runs, kept


def _slices(texts: Sequence[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in turn, in groups of about ``SLICE_BYTES``."""
    own, held = [], 0
    for text in texts:
        own.append(text or b"")
        held += len(own[-1])
        if held >= SLICE_BYTES:
            yield own
            own, held = [], 0
    if own:
        yield own


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``.

    Words are runs of anything but ASCII white space, numbered from 0. ``runs``
    lists (start, length, period) of every periodic run by start, then period;
    ``collapsed`` joins the words that remain, by single spaces, when each run
    keeps only its first period. A null or word-free text has no runs and an
    empty rest. Repeated rows are searched each, a null doc_id stays null, and
    columns other than doc_id and text are ignored. A text takes about eight
    bytes of memory a word for every doubling of its length.
    """
    bound_text_batches(docs.sparkSession)
    fields = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for texts in _slices(batch.column("text").cast(pa.binary()).to_pylist()):
                own_runs, own_kept = _search(texts, least)
                runs += own_runs
                kept += own_kept
            rows = np.concatenate([np.empty((0, 3), dtype=np.int64), *runs])
            offsets = np.cumsum([0] + [len(r) for r in runs]).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], fields=fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), structs),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string"))


def digest_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (of equal ones the
    first, then the shortest period) with its exponent in thousandths, and
    checksums of all runs and of the collapsed text."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    size, start, period = -longest["order"], longest["start"], longest["period"]
    none = F.size("runs") == 0
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        *[F.when(~none, value).alias(name) for name, value in (
            ("start", start), ("length", size), ("period", period),
            ("exponent_milli", F.floor(1000 * size / period)))],
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(none, "").otherwise("\n")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
