"""Input tables and the shared folder for checkpoints and stored outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts go there so that they
    survive the loss of an executor. A local session without the setting gets
    a fresh folder of its own; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="pizarra-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/pizarra-runs/{name}-{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared folder for a persistent store."""
    return f"{shared_dir(spark)}/pizarra-store/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder (reliable checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def source_tag(base_dir: str) -> str:
    """A short stable name for a table folder, to keep stores of different sources apart."""
    place = base_dir.rstrip("/") if "://" in base_dir else f"file://{os.path.abspath(base_dir)}"
    return hashlib.sha1(place.encode()).hexdigest()[:16]
