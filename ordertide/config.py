"""Session settings and working folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Strict JSON parsing must keep the last value of a repeated name, as
# Python's ``json`` module does; Spark rejects such objects unless told.
SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the parsers rely on (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that stage data, keep streaming checkpoints or write result tables
    put them under this folder so that every executor (and a restarted
    driver) can reach them.  A local session without the setting gets a
    fresh temporary folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordertide-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
    )


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created under ``work_dir`` in this run.

    Only paths under the shared root are accepted, never a caller's path.
    """
    root = shared_root(spark).rstrip("/")
    if not path.startswith(root + "/"):
        raise ValueError(f"refusing to remove {path!r}: not a working folder of this job")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
