"""Where jobs keep the tables, checkpoints and exports they write.

Everything a job writes goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run. Only a local session without
that setting gets a private temporary folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever storage it names; storage errors are raised."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/jobsift/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to ``folder`` once and read back, so that later steps do not compute it again."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
