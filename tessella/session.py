"""Session helpers: the shared scratch folder and small configuration checks."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Iterative operators checkpoint into it and jobs stage scratch tables under it, so on a
    cluster it must be a folder every executor can reach.  When the setting is missing and
    Spark runs in local mode, a fresh temporary folder is used instead; on a cluster a
    missing setting is an error rather than a silent machine-local fallback.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tessella-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for one job's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tessella/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be used with Python file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXT_ROWS = 1000
"""So many rows with whole texts go to a Python worker at a time, instead of Spark's default of 10,000."""

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tessella`` importable in Python workers (for Arrow UDFs defined here).

    The package is zipped once per SparkContext and registered with ``addPyFile``, which
    copies it to every executor; installing the package on the cluster or passing it with
    ``--py-files`` works just as well and makes this a no-op apart from the zip.  Where the
    session keeps Spark's default batch size, batches are made smaller, which bounds the memory
    of executors and workers that handle long texts.
    """
    import zipfile

    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, TEXT_ROWS)
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    fd, zpath = tempfile.mkstemp(prefix="tessella-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def sized_tasks(spark: SparkSession, partitions: int, split_bytes: int = 16 << 20) -> Iterator[None]:
    """Settings for queries that run inside: at least so many shuffle partitions and, where the
    session keeps Spark's default, smaller file splits.  A task's memory then stays the same as the input grows."""
    before = {k: spark.conf.get(k) for k in (PARTITIONS, SPLIT_BYTES)}
    spark.conf.set(PARTITIONS, max(int(before[PARTITIONS]), partitions))
    if before[SPLIT_BYTES] in ("134217728b", "134217728", "128MB"):
        spark.conf.set(SPLIT_BYTES, split_bytes)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()``, but the new relation carries no constraints or
    statistics from the plan that produced it, which keeps per-round planning cost flat in
    long loops whose columns are rewritten every round.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
