"""Session helpers: a tuned local session, and shared folders for checkpoints
and stored results.

On a cluster the checkpoint folder must be shared storage named by the
``spark.checkpoint.dir`` setting. Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "starlens.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starlens", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI.

    A local session also puts this package on the Python workers' path, so
    pandas functions defined here can be unpickled; a cluster ships it with
    ``--py-files``.
    """
    if master.startswith("local"):
        root = str(Path(__file__).resolve().parent.parent)
        paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
        if root not in paths:
            os.environ["PYTHONPATH"] = os.pathsep.join([root, *paths])
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, taken from the session.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``; a
    local session with neither gets a fresh temporary folder. A cluster
    session with neither is an error, since executors need shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starlens-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run, for the tables a job stores.

    Its parent is the ``starlens.output.dir`` setting, else the checkpoint
    root. Jobs write into it with error-if-exists, so nothing is replaced.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    Used in loops and before global numbering, so a lost executor recomputes
    from stored rows rather than the whole history.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
