"""How texts and ids travel between Spark and its Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def bound_text_batches(spark: SparkSession) -> None:
    """Lowers the session's rows per Arrow batch to at most
    ``TEXTS_PER_BATCH``: Spark's default of 10,000 is meant for short rows and
    makes each worker hold tens of megabytes of text several times over."""
    rows = int(spark.conf.get(ROWS_KEY))
    if rows <= 0 or rows > TEXTS_PER_BATCH:
        spark.conf.set(ROWS_KEY, str(TEXTS_PER_BATCH))


def map_frames(rows: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
               schema: str) -> DataFrame:
    """``rows.mapInPandas(run, schema)`` with ids kept whole.

    Plain pandas columns turn whole numbers into doubles beside a null, which
    changes those beyond 2**53; here they are nullable integers.
    """
    target = to_arrow_schema(T.DataType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (b.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get) for b in batches)
        for pdf in run(frames):
            yield pa.RecordBatch.from_pandas(pdf, schema=target, preserve_index=False)
    return rows.mapInArrow(convert, schema)
