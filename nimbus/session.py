"""Session helpers: table loading and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` or the SparkContext checkpoint folder. Jobs that
    write tables or stream checkpoints put them below it, so that they survive the loss
    of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared work folder: set spark.checkpoint.dir or call "
                "spark.sparkContext.setCheckpointDir(...)"
            )
        # A single-machine session may use a private temporary folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nimbus-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of ``job``."""
    return f"{work_root(spark)}/nimbus/{job}/{uuid.uuid4().hex}"
