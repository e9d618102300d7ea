"""Column expressions shared by operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it: ASCII controls, separators, NEL.
WHITE = r"\s\x0B\x1C-\x1F\x85\p{Z}"
TRIM_PATTERN = rf"^[{WHITE}]+|[{WHITE}]+$"

# Words: maximal runs of two or more Unicode letters, digits or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip(col: Column) -> Column:
    """Remove white space at both ends (``trim`` leaves tabs and line breaks)."""
    return F.regexp_replace(col, TRIM_PATTERN, "")


def category_pieces(col: Column) -> Column:
    """A packed category string as an array of trimmed pieces; empties stay."""
    return F.transform(F.split(col, ","), strip)


def words(text: Column) -> Column:
    """Lower-cased words of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(ts.cast("date"), "month")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, whatever the
    session time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts_ntz)


def from_epoch_micros(micros: Column) -> Column:
    """Zone-less timestamp from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", micros.cast("long"), _epoch())


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int | Column) -> Column:
    """Bin number 1..bins of x on [lo, hi]; the last bin is closed on the right.

    A constant range is widened by 0.5 each way, as histogram tools do. Bin i
    starts at lo + (i - 1) * width; where the division rounds across that
    edge, the value is moved to the bin whose edges hold it.
    """
    bins_c = bins if isinstance(bins, Column) else F.lit(bins)
    lo_w = F.when(lo == hi, lo - 0.5).otherwise(lo)
    hi_w = F.when(lo == hi, hi + 0.5).otherwise(hi)
    width = (hi_w - lo_w) / bins_c
    near = F.floor((x - lo_w) / width) + 1
    raw = (near - (x < lo_w + (near - 1) * width).cast("int")
           + (x >= lo_w + near * width).cast("int"))
    return F.least(F.greatest(raw, F.lit(1)), bins_c).cast("int")


def widened_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    return (F.when(lo == hi, lo - 0.5).otherwise(lo),
            F.when(lo == hi, hi + 0.5).otherwise(hi))


def seeded_uniform(seed: int, *cols: Column) -> Column:
    """A uniform draw in (0, 1) from a hash of the seed and key columns.

    Depends only on the seed and the keys, so every cluster draws alike.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    # 53 low bits as a fraction, shifted off zero
    return ((F.pmod(h, F.lit(1 << 53)) + 0.5) / float(1 << 53))


def seeded_order(seed: int, *cols: Column) -> Column:
    """A 64-bit pseudo-random sort key from the seed and key columns."""
    return F.xxhash64(F.lit(seed), *cols)


def normal_density(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list (StopWordsRemover, "english")."""
    path = Path(__file__).with_name("english_stop_words.txt")
    return [w for w in path.read_text(encoding="utf-8").split("\n") if w]
