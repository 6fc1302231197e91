"""Results that are replaced as a whole, without removing what a folder holds.

Every run writes a version of its own below the result folder and then adds one row to the
folder's ``log``.  The row comes last, so readers see either the older result or the whole new
one, also when a run is lost half-way.  Older versions stay until whoever owns the folder
removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tessella.sources.csv import read_csv, write_csv

LOG_SCHEMA = "number bigint, version string"


def versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of all versions in ``folder``, the newest last; none where nothing was published yet."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(f"{folder}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [row.version for row in log.orderBy("number", "version").collect()]


def log_version(spark: SparkSession, folder: str, version: str) -> None:
    """Make a version that was written below ``folder`` the newest one."""
    number = len(versions(spark, folder)) + 1
    spark.createDataFrame([(number, version)], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{folder}/log")


def publish_csv(result: DataFrame, folder: str) -> None:
    """Make ``result`` the content of ``folder``, as CSV with a header; text is kept as it is."""
    version = f"version-{uuid.uuid4().hex}"
    write_csv(result, f"{folder}/{version}")
    log_version(result.sparkSession, folder, version)


def read_published_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest result in ``folder``."""
    known = versions(spark, folder)
    if not known:
        raise FileNotFoundError(f"nothing was published in {folder}")
    return read_csv(spark, f"{folder}/{known[-1]}", schema=schema, multi_line=True, escape='"')
