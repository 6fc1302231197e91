"""Streaming jobs over a folder of price-bar CSV files that arrive one at a time.

* ``run_trend_labelling`` -- label every bar with ``trends(open, close)`` through SQL on a
  view of the stream and append headerless CSV to a sink folder.
* ``run_rising_counts`` -- running per-ticker counts kept as streaming state; each batch
  writes a complete snapshot, and the newest snapshot is the current answer.
* ``run_distinct_bars`` -- emit each distinct bar once, on first arrival; the set of bars
  already seen lives in the checkpoint, so a late copy is dropped however late it is.

* ``run_monthly_bars`` -- monthly bars per ticker, kept up to date as files arrive: the
  distinct bars of each month are state, so late and repeated deliveries correct their month.

All read with a declared schema and one file per trigger, keep their progress in a
checkpoint folder (a restart neither repeats nor loses a file), and either run on a
processing-time trigger or drain the available files and stop.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessella.functions.trend import register_trend_function

BAR_SCHEMA = "date string, open double, high double, low double, close double, volume double, name string"
NUMBERED_BAR_SCHEMA = "file_no bigint, " + BAR_SCHEMA
LABELLED_SCHEMA = BAR_SCHEMA + ", trend int"
TRIGGER = "5 seconds"
PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
"""Keeps state on disk and saves only what a batch changes, so a batch costs no more as the state grows."""


def read_bar_stream(spark: SparkSession, in_dir: str, schema: str = BAR_SCHEMA, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schema).option("header", True).option("maxFilesPerTrigger", files_per_trigger)
        .csv(in_dir)
    )


def label_with_sql(spark: SparkSession, bars: DataFrame) -> DataFrame:
    """``SELECT *, trends(open, close) AS trend`` over a temporary view of the stream."""
    register_trend_function(spark)
    view = f"bar_stream_{uuid.uuid4().hex[:8]}"
    bars.createOrReplaceTempView(view)
    return spark.sql(f"SELECT *, trends(open, close) AS trend FROM {view}")


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=TRIGGER).start()


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Session settings for starting a query with state; a query keeps those that it starts with.

    Every batch opens and saves the state of every partition, however few rows it brings, so
    there is one partition for each core and no more.  A query that goes on from a checkpoint
    keeps the number and the kind of store that the checkpoint was made with."""
    wanted = STATE_STORE | {PARTITIONS: str(min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism))}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _finish(query: StreamingQuery, available_now: bool, timeout_s: int | None) -> None:
    if available_now:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} did not drain its input in {timeout_s}s")
        if query.exception() is not None:
            raise query.exception()


def run_trend_labelling(spark: SparkSession, in_dir: str, sink_dir: str, checkpoint: str,
                        available_now: bool = True, timeout_s: int | None = None) -> DataFrame | StreamingQuery:
    """Label the bar files in ``in_dir`` and append them to ``sink_dir`` as headerless CSV.

    With ``available_now`` the call drains the folder and returns the whole sink as a
    typed batch frame; otherwise it returns the running query (5-second trigger)."""
    labelled = label_with_sql(spark, read_bar_stream(spark, in_dir))
    writer = (
        labelled.writeStream.format("csv").option("header", False).option("path", sink_dir)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    query = _start(writer, available_now)
    if not available_now:
        return query
    _finish(query, available_now, timeout_s)
    return spark.read.schema(LABELLED_SCHEMA).option("header", False).csv(sink_dir)


def run_rising_counts(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                      available_now: bool = True, timeout_s: int | None = None) -> DataFrame | StreamingQuery:
    """Running ``(name, bars, rising, not_rising, unlabelled)`` per ticker (null name is a
    group of its own), kept in streaming state; each batch overwrites its own snapshot
    folder ``<out_dir>/batch=<id>``."""
    labelled = label_with_sql(spark, read_bar_stream(spark, in_dir))
    counts = labelled.groupBy("name").agg(
        F.count("*").alias("bars"),
        F.sum(F.when(F.col("trend") == 1, 1).otherwise(0)).cast("bigint").alias("rising"),
        F.sum(F.when(F.col("trend") == 0, 1).otherwise(0)).cast("bigint").alias("not_rising"),
        F.sum(F.when(F.col("trend").isNull(), 1).otherwise(0)).cast("bigint").alias("unlabelled"),
    )

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(snapshot)
    with state_settings(spark):
        query = _start(writer, available_now)
    if not available_now:
        return query
    _finish(query, available_now, timeout_s)
    return latest_snapshot(spark, out_dir)


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    snaps = spark.read.parquet(out_dir)
    newest = snaps.select(F.max("batch")).scalar()
    return snaps.where(F.col("batch") == newest).drop("batch").select(
        "name", "bars", "rising", "not_rising", "unlabelled")


def run_distinct_bars(spark: SparkSession, in_dir: str, sink_dir: str, checkpoint: str,
                      available_now: bool = True, timeout_s: int | None = None) -> DataFrame | StreamingQuery:
    """Append each distinct bar once, with the ``file_no`` of its first arrival.

    Input files carry ``file_no`` as their first column.  Without a watermark the seen
    set is kept for good, as required when copies may arrive arbitrarily late; its size
    grows with the number of distinct bars, not with the number of deliveries."""
    bars = read_bar_stream(spark, in_dir, NUMBERED_BAR_SCHEMA)
    first = bars.dropDuplicates(["date", "open", "high", "low", "close", "volume", "name"])
    writer = (
        first.writeStream.format("csv").option("header", False).option("path", sink_dir)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    with state_settings(spark):
        query = _start(writer, available_now)
    if not available_now:
        return query
    _finish(query, available_now, timeout_s)
    return spark.read.schema(NUMBERED_BAR_SCHEMA).option("header", False).csv(sink_dir)


def run_monthly_bars(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                     available_now: bool = True, timeout_s: int | None = None) -> DataFrame | StreamingQuery:
    """Keep ``(name, month, open, high, low, close, volume, n_bars)`` up to date in ``out_dir``.

    A month's state is the set of its distinct bars, which is small however often they are
    delivered; it never expires, so a bar may come at any time.  Each file appends new versions
    of only the months that it changes, and ``monthly_bars`` reads the newest version of each.
    A batch that runs again after a failure appends equal versions.  Bars without a name are left out."""
    bars = read_bar_stream(spark, in_dir).where("name is not null")
    bar = F.struct("date", "open", "high", "low", "close", "volume")
    months = bars.groupBy("name", F.substring("date", 1, 7).alias("month")).agg(F.collect_set(bar).alias("bars"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        summarised_months(batch).withColumn("version", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_dir)

    writer = months.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    with state_settings(spark):
        query = _start(writer, available_now)
    if not available_now:
        return query
    _finish(query, available_now, timeout_s)
    return monthly_bars(spark, out_dir)


def summarised_months(months: DataFrame) -> DataFrame:
    """Monthly values from each month's set of ``bars``; null and NaN values are skipped one by one.

    ``open`` is that of the first day that has one and ``close`` that of the last; of several
    bars on that day the lowest value counts."""
    def values(column: str):
        kept = F.filter("bars", lambda b: b[column].isNotNull() & ~F.isnan(b[column]))
        return F.transform(kept, lambda b: F.struct(b["date"].alias("date"), b[column].alias("value")))

    def value(found, column: str):
        return F.transform(found, lambda b: b["value"]).alias(column)

    last = F.array_max(F.transform(values("close"), lambda b: b["date"]))
    return months.select(
        "name", "month", F.array_min(values("open"))["value"].alias("open"), F.array_max(value(values("high"), "high")).alias("high"),
        F.array_min(value(values("low"), "low")).alias("low"),
        F.array_min(value(F.filter(values("close"), lambda b: b["date"] == last), "close")).alias("close"),
        F.when(F.size(values("volume")) > 0, F.aggregate(F.array_sort(value(values("volume"), "volume")), F.lit(0.0), lambda a, v: a + v)).alias("volume"),
        F.size("bars").cast("bigint").alias("n_bars"))


def monthly_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of every month that ``run_monthly_bars`` has written."""
    columns = ["open", "high", "low", "close", "volume", "n_bars"]
    newest = spark.read.parquet(out_dir).groupBy("name", "month").agg(F.max_by(F.struct(*columns), "version").alias("newest"))
    return newest.select("name", "month", "newest.*")
