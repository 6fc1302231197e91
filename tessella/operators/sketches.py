"""Bounded-memory frequent items (Misra-Gries, in the mergeable form of Agarwal et al.,
2012).

Each partition keeps at most ``k`` counters.  A batch of items is counted exactly and added
to the counters; whenever more than ``k`` remain, the (k+1)-th largest count is subtracted
from all and non-positive counters are dropped.  Summaries of partitions are added up.
Every estimate undercounts by at most ``N / (k + 1)`` for N items in total, so an item
with frequency ``f`` always has an estimate in ``[f - N/(k+1), f]``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.session import ship_package


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def frequent_items(df: DataFrame, col: str, k: int) -> DataFrame:
    """``(item, estimate)`` from per-partition summaries of at most ``k`` counters."""
    ship_package(df.sparkSession)
    item_type = df.schema[col].dataType
    schema = T.StructType([T.StructField("item", item_type), T.StructField("count", T.LongType())])

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf[col].dropna().value_counts()
            if counts.empty:
                counts = batch.astype("int64")
            else:
                counts = counts.add(batch, fill_value=0).astype("int64")
            counts = _prune(counts, k)
        if not counts.empty:
            yield pd.DataFrame({"item": counts.index, "count": counts.to_numpy(dtype="int64")})

    summaries = df.select(col).mapInPandas(summarise, schema)
    return summaries.groupBy("item").agg(F.sum("count").alias("estimate"))
