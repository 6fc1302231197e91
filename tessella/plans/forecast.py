"""Forecast each ticker's next trend from today's bar, tested on later dates than it learned from.

Labels come from the next bar in time, so no feature holds the prices that decide its own label,
and rows are split by date, so no training label lies in the test period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.functions.trend import trend
from tessella.operators import tree
from tessella.plans.bars import FEATURES, TEST_SHARE, fit_trend_tree
from tessella.session import materialize, scratch_path
from tessella.sources.tables import read_table


def next_bar_labels(bars: DataFrame) -> DataFrame:
    """``(name, date, open, close, next_date, label)``: every bar with the trend of the same name's next one.

    Bars without a name or with an unusable price are left out.  Of several bars of a name and
    date the one delivered first counts.  The last bar of a name has no label and is dropped.
    """
    usable = bars.where("name is not null and open is not null and close is not null and not isnan(open) and not isnan(close)")
    # One bar for each name and date is left before the window, so its size is bounded by the calendar.
    daily = usable.groupBy("name", "date").agg(F.min(F.struct("file_no", "open", "close")).alias("bar")).select("name", "date", "bar.open", "bar.close")
    order = Window.partitionBy("name").orderBy("date")
    following = daily.withColumn("next", F.lead(F.struct("date", trend("open", "close").alias("trend"))).over(order))
    return following.where("next is not null").select("name", "date", "open", "close", F.col("next.date").alias("next_date"), F.col("next.trend").alias("label"))


def split_by_date(rows: DataFrame, date: str = "next_date", test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``is_test``: whether ``date`` is among the latest ``ceil(test_share * d)`` of the ``d`` distinct dates."""
    dates = rows.select(date).distinct()
    n_test = dates.select(F.ceil(F.round(F.count("*") * F.lit(test_share), 6)).alias("n")).first().n
    first = dates.orderBy(F.col(date).desc()).limit(n_test).agg(F.min(date)).first()[0]
    return rows.withColumn("is_test", F.col(date) >= F.lit(first))


def run_forecast(bars: DataFrame, out_dir: str) -> DataFrame:
    """Whole job: ``(n_train, n_test, accuracy, baseline)`` of a tree that forecasts the next trend.

    ``baseline`` is the accuracy of always naming the commonest training label.  The fitted tree is
    kept in ``<out_dir>/tree`` and the result in ``<out_dir>/accuracy``.  Without test rows both shares are null.
    """
    spark = bars.sparkSession
    rows = materialize(split_by_date(next_bar_labels(bars)), "next-bars")
    train, test = rows.where("not is_test"), rows.where("is_test")
    fit_trend_tree(train.select(*FEATURES, "label")).write.parquet(f"{out_dir}/tree")
    majority = train.groupBy("label").agg(F.count("*").alias("n")).agg(F.max_by("label", F.struct("n", -F.col("label")))).first()[0]
    n_train = train.count()
    scored = test.select(*FEATURES, "label")
    if n_train:
        scored = tree.predict(scored, spark.read.parquet(f"{out_dir}/tree"), FEATURES)
    else:
        scored = scored.withColumn("prediction", F.lit(None).cast("int"))
    share = lambda guess: F.avg((guess == F.col("label")).cast("double"))
    scored.agg(
        F.lit(n_train).cast("bigint").alias("n_train"), F.count("*").alias("n_test"),
        share(F.col("prediction")).alias("accuracy"), share(F.lit(majority).cast("int")).alias("baseline"),
    ).write.parquet(f"{out_dir}/accuracy")
    return spark.read.parquet(f"{out_dir}/accuracy")


def next_bar_forecast(spark: SparkSession, base: str) -> DataFrame:
    return run_forecast(read_table(spark, base, "price_bars"), scratch_path(spark, "forecast"))
