"""Relational building blocks: dense row numbering, running totals, top-k, line joining.

None of these funnels input-sized data through one task.  Dense numbering and running
totals use a two-level prefix sum: rows are cut into ordered buckets, each bucket is
summed locally, and only the small table of bucket totals is ordered globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def quantile_buckets(df: DataFrame, key: str, out: str, n_buckets: int | None = None) -> DataFrame:
    """Add ``out``: a bucket number that never decreases as ``key`` grows.

    Bucket bounds are approximate quantiles of ``key`` (one pass, bounded memory), so
    buckets are of similar size for any key distribution except a single value repeated
    very often, which always stays in one bucket.
    """
    n = n_buckets or max(_shuffle_partitions(df), 1)
    probs = [i / n for i in range(1, n)]
    bounds = sorted({float(b) for b in df.approxQuantile(key, probs, 0.001)}) if probs else []
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    tmp = f"__{out}_key"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(key).cast("double"))).drop(tmp)


def running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: str,
    sums: dict[str, Column | str],
) -> DataFrame:
    """Inclusive running sums within ``partition_by`` in ``order_by`` order.

    ``bucket`` must be a column that never decreases along ``order_by`` within a
    partition; each bucket is summed by its own task, and only the per-bucket totals are
    ordered across buckets.  ``sums`` maps output column names to the summed expressions.
    """
    parts = list(partition_by)
    base = df.withColumns({f"__v_{k}": (F.col(v) if isinstance(v, str) else v) for k, v in sums.items()})
    w_local = (
        Window.partitionBy(*parts, bucket).orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = base.withColumns({f"__c_{k}": F.sum(f"__v_{k}").over(w_local) for k in sums})
    totals = base.groupBy(*parts, bucket).agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in sums])
    w_prev = Window.partitionBy(*parts).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, bucket,
        *[F.coalesce(F.sum(f"__t_{k}").over(w_prev), F.lit(0)).alias(f"__o_{k}") for k in sums],
    )
    joined = local.join(offsets, [*parts, bucket], "inner")
    out = joined.withColumns({k: F.col(f"__c_{k}") + F.col(f"__o_{k}") for k in sums})
    return out.drop(*[f"__{p}_{k}" for k in sums for p in ("v", "c", "o")])


def assign_row_ids(df: DataFrame, order_by: str, out: str = "row_id", start: int = 1) -> DataFrame:
    """Dense numbers ``start``, ``start``+1, ... in ascending ``order_by`` (a unique key).

    Replaces ``row_number()`` over an unpartitioned window, which moves every row into a
    single task.
    """
    bucketed = quantile_buckets(df, order_by, "__bucket")
    numbered = running_totals(bucketed, [], [F.col(order_by)], "__bucket", {"__n": F.lit(1).cast("bigint")})
    return numbered.withColumn(out, F.col("__n") + F.lit(start - 1)).drop("__n", "__bucket")


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (which must end with a unique key),
    numbered 1..k.  Planned as a partial top-k per partition, then one merge of at most
    k rows per partition."""
    limited = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return limited.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame, k: int, partition_by: Sequence[str], order_by: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group.  Spark plans this with a group limit before the
    shuffle, so at most k rows per group leave each map task."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def concat_lines(
    lines: DataFrame, group: str, order: str, value: str = "value", sep: str = " ", out: str = "text"
) -> DataFrame:
    """Join each group's lines in ``order`` with ``sep``; also counts the lines."""
    return lines.groupBy(group).agg(
        F.count("*").alias("n_lines"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))),
                        lambda s: s["v"]),
            sep,
        ).alias(out),
    )


def ordered_row_numbers(df: DataFrame, order_by: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order_by`` order (which should end with a unique key).

    The frame is range-partitioned and sorted, each row gets its offset inside its
    partition, and the partitioned rows are checkpointed so that the per-partition counts
    and the rows they number come from the same materialisation, even if a task is rerun.
    Only one row per partition is ordered globally.
    """
    from tessella.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    n = _shuffle_partitions(df)
    ranged = (
        df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
        .withColumn("__p", F.spark_partition_id())
        .withColumn("__i", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    ).checkpoint(eager=True)
    counts = ranged.groupBy("__p").agg(F.count("*").alias("__c"))
    w = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.coalesce(F.sum("__c").over(w), F.lit(0)).alias("__o"))
    return (
        ranged.join(F.broadcast(offsets), "__p")
        .withColumn(out, F.col("__o") + F.col("__i") + F.lit(1))
        .drop("__p", "__i", "__o")
    )
