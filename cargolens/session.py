"""Spark session defaults and the shared working folder.

Jobs that persist state (streaming checkpoints, trained models, sink tables) write
under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting names
shared storage; it is only filled in here when a local session leaves it unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.sql.ui.retainedExecutions": "50",
}


def build_session(master: str = "local[*]", app_name: str = "cargolens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="cargolens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder (not created; writers create it)."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "cargolens", *parts)


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of a job."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries in this block leave no shuffle files, which otherwise stay until the driver collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Tables that :func:`materialise` writes in this block go when it ends; results must not read them later.

    The block gets a function that writes a table to outlive it.
    """
    paths, around = [], _written.get()
    token = _written.set(paths)
    try:
        yield lambda df, name: _write(df, name, around)
    finally:
        _written.reset(token)
        for name in paths:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, so a lost executor costs
    only its running tasks, and joins see the table's true size.
    """
    return _write(df, name, _written.get())


def _write(df: DataFrame, name: str, written: list[str] | None) -> DataFrame:
    path = fresh_work_dir(df.sparkSession, name)
    if written is not None:
        written.append(path)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``cargolens`` importable in Python workers (Pandas UDFs, ``mapInPandas``).

    When the package is not on the workers' path already (e.g. installed, or shipped
    with ``--py-files``), it is zipped once per application under the shared folder and
    added with ``addPyFile``, the standard way to distribute job code.
    """
    sc = spark.sparkContext
    if getattr(sc, "_cargolens_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    on_path = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in [os.path.abspath(p) for p in on_path]:
        target = work_dir(spark, "pyfiles", sc.applicationId)
        if "://" in target:
            # a remote shared folder: build the archive on the driver, Spark ships it
            target = tempfile.mkdtemp(prefix="cargolens-pyfiles-")
        os.makedirs(target, exist_ok=True)
        archive = os.path.join(target, "cargolens.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
    sc._cargolens_shipped = True


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
