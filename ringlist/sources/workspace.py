"""Where a job writes its own files: under the cluster's shared checkpoint folder.

``spark.checkpoint.dir`` names a folder every executor can reach. Jobs create a fresh
sub-folder there per run. Only in local mode, when it is unset, a temporary folder is made
instead (local mode has a single machine, so a local folder is shared by definition)."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# The folder made for a local session without a setting, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder; in local mode one temporary folder per session
    when unset (the setting itself cannot change once the session runs)."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if _is_local(spark):
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="ringlist-")
        return _LOCAL_ROOTS[app]
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")


def finished_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` whose Spark write finished (they hold the
    ``_SUCCESS`` marker); empty when ``path`` is absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            names.append(child.getName())
    return names


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run's outputs under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared root if it is not set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (``checkpoint``, never ``localCheckpoint``) so a lost
    executor does not replay the whole plan and later stages read a short lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a folder of this run) and read it back.

    Used where a result feeds more than one later step (a rank reads its input twice, the
    deal reads its queues twice): the plan after the stage starts from a short, durable
    table instead of repeating the whole upstream plan, and a lost executor recomputes
    from the table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
