"""Session helpers: shared scratch locations and recommended settings."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings a cleaning job benefits from: adaptive execution re-plans joins and partition
# counts from runtime sizes (broadcasting a side only once its real size is known to be
# small), splits skewed join partitions, and UTC keeps dates and timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # PySpark otherwise captures a Python call stack on every column function call, which
    # makes building the wide typed-row expressions several times slower than running them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Methods above HotSpot's 8000-byte JIT limit are never compiled; past this size Spark
    # falls back to interpreted evaluation for the stage, which is faster than running an
    # uncompiled giant method.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def apply_recommended_conf(builder):
    """Add the recommended settings to a ``SparkSession.builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. Jobs that need
    scratch space or must cut lineage write there, never to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir for this session"
        )
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's own files."""
    return f"{checkpoint_root(spark)}/orderwash/{purpose}-{uuid.uuid4().hex}"


def run_together(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run jobs that don't need each other at the same time, and return when all have ended.

    A small job leaves most of the cluster idle while it is planned and its files are committed.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for job in started:
        job.result()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def written_numbers(spark: SparkSession, root: str, prefix: str = "", marker: str = "_SUCCESS") -> list[int]:
    """Numbers n, ascending, of the folders ``<root>/<prefix><n>`` that hold ``marker``.

    Spark leaves ``_SUCCESS`` behind a complete write, so a dataset counts even when it has no row.
    """
    fs, p = _hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    numbers = [n[len(prefix):] for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()]
    return sorted(int(n) for n in numbers if path_exists(spark, f"{root}/{prefix}{n}/{marker}"))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (staging data)."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
