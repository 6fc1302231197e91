"""Line files with their positions.

Spark tables have no row order, but the workloads key lines by their position in the file
(``line_id``).  ``read_lines`` recovers it without a single-partition window: each input
split's rows keep their order inside the split, so a line's position is the number of
lines in earlier splits plus its offset inside its own split.  Only one row per split --
never one per line -- is ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """Read text files as ``(line_id, value)``; ``line_id`` is the 0-based position of the
    line across the files in path-name order.

    ``line_sep`` defaults to ``\\n`` so that a carriage return before it stays in the value.
    With None, a line feed, a carriage return or both together end a line.
    Partition columns of a partitioned folder (``key=value`` sub-folders) are kept.
    """
    text = spark.read.text(path, lineSep=line_sep)
    extra = [c for c in text.columns if c != "value"]
    raw = (
        text.select(
            "value", *extra,
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    splits = raw.groupBy("_file", "_start").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_start", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    return (
        raw.join(offsets, ["_file", "_start"])
        .select((F.col("_before") + F.col("_mono") - F.col("_first")).alias("line_id"), "value", *extra)
    )


def write_lines(df: DataFrame, path: str, order_by: str = "line_id", value: str = "value") -> None:
    """Write ``value`` as text lines in ``order_by`` order: range-partitioned, sorted
    within each part, parts named in order."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, order_by).sortWithinPartitions(order_by)
        .select(value).write.option("lineSep", "\n").text(path)
    )
