"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents so far and the folder of the
other tables, and returns the documents that go on. Stages are stored between
runs, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.llm.mixing import mix_stage
from starlens.llm.near_duplicates import drop_near_duplicates
from starlens.llm.packing import pack_stage
from starlens.llm.personal_data import mask_personal_data
from starlens.llm.quality_rules import drop_low_quality
from starlens.session import output_dir
from starlens.sources.tables import table_path

STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    root = output_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
