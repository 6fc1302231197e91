"""Per-group label statistics: Shannon entropy and majority label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_counts(df: DataFrame, group_cols: Sequence[str], label: str) -> DataFrame:
    return df.groupBy(*group_cols, label).agg(F.count("*").alias("__n"))


def label_entropy(df: DataFrame, group_cols: Sequence[str], label: str) -> DataFrame:
    """``(*group_cols, n, n_classes, entropy)`` with entropy in bits (0 for one class).

    A partial aggregate per (group, label) first, so later steps see at most one row per
    group and class; null is a group of its own.
    """
    counts = label_counts(df, group_cols, label)
    w = Window.partitionBy(*group_cols)
    with_p = counts.withColumn("n", F.sum("__n").over(w)).withColumn("n_classes", F.count("*").over(w))
    with_p = with_p.withColumn("__p", F.col("__n") / F.col("n"))
    ent = with_p.groupBy(*group_cols).agg(
        F.first("n").alias("n"), F.first("n_classes").alias("n_classes"),
        (-F.sum(F.col("__p") * F.log2(F.col("__p")))).alias("entropy"),
    )
    return ent.withColumn("entropy", F.when(F.col("n_classes") <= 1, F.lit(0.0)).otherwise(F.col("entropy")))


def majority_label(df: DataFrame, group_cols: Sequence[str], label: str) -> DataFrame:
    """``(*group_cols, majority, share)``: most frequent label, the lowest winning a tie."""
    counts = label_counts(df, group_cols, label)
    best = counts.groupBy(*group_cols).agg(
        F.max(F.struct(F.col("__n"), (-F.col(label)).alias("__neg"))).alias("__b"),
        F.sum("__n").alias("__total"),
    )
    return best.select(
        *group_cols, (-F.col("__b.__neg")).cast("int").alias("majority"),
        (F.col("__b.__n") / F.col("__total")).alias("share"),
    )
