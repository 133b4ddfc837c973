"""What jobs need of the running session: a shared folder for intermediate output,
and this package on the executors."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    The library never invents a machine-local folder: executors on other hosts
    must see what is written here.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return str(value).rstrip("/")


_own_paths: set[str] = set()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/chartlake/{purpose}-{uuid.uuid4().hex[:12]}"
    _own_paths.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate output once nothing reads it any more.

    Only paths that ``scratch_path`` gave to this process are accepted.
    """
    if path not in _own_paths:
        raise ValueError(f"not a scratch folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _own_paths.remove(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's RDD checkpoints at the shared folder when unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably and drop its lineage.

    Uses a reliable checkpoint in the shared folder so that a lost executor
    does not force recomputation from the start of an iterative job.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark lists many given files by a few tasks for each core, not by one task for each file."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in RocksDB, on the executors' disks, not in the JVM's memory."""
    prefix = "spark.sql.streaming.stateStore."
    settings = {
        f"{prefix}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}rocksdb.trackTotalNumberOfRows": "false",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def in_few_tasks(df: DataFrame) -> DataFrame:
    """``df`` by at most a few tasks for each core, without a shuffle: for rows of very many small files."""
    return df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism)


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once for each Spark context.

    Jobs with Python steps then run without the package being installed there.
    """
    context = spark.sparkContext
    name = f"{__package__}.zip"
    if any(os.path.basename(path) == name for path in context._python_includes):
        return
    root = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="package-")) / name
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive))
