"""Session helpers: shared storage for job outputs and a local session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and job tables.

    The folder is the one named by ``spark.checkpoint.dir`` (or set earlier
    with ``SparkContext.setCheckpointDir``). When the session has none, a
    local session (``local[...]`` master, as in tests) gets a fresh local
    folder; any other session must name shared storage, since executors on
    other machines cannot reach a driver-local folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="dxflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/dxflow/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
