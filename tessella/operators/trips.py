"""Trips with the fewest steps from every vertex to some target vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import scratch_path


def fewest_steps(routes: DataFrame, targets: DataFrame) -> DataFrame:
    """``(id, target, steps, length, path)`` for every vertex and each target that it can reach.

    ``routes`` has distinct ``(src, dst)`` with a ``length`` of at least 0, ``targets`` an ``id``.
    ``steps`` is the smallest number of routes that lead to the target, ``length`` the smallest
    total over trips of so many routes, and ``path`` the vertices of such a trip, both ends
    included.  A target reaches itself in no steps.

    The search goes backwards from all targets at once.  Each round writes the vertices that
    are one step farther away as a folder of its own, so a round reads only what it needs, and
    there are as many rounds as the longest trip has steps.
    """
    spark = routes.sparkSession
    folder = scratch_path(spark, "trips")
    schema = targets.select("id", F.col("id").alias("target"), F.lit(0.0).alias("length"), F.array("id").alias("path"))
    schema.distinct().write.parquet(f"{folder}/steps=0")
    steps = 0
    while True:
        reached = spark.read.parquet(folder)
        last = reached.where(F.col("steps") == steps)
        if last.isEmpty():
            return reached.select("id", "target", "steps", "length", "path")
        onward = last.select(F.col("id").alias("dst"), "target", F.col("length").alias("so_far"), "path")
        trips = routes.join(onward, "dst").join(reached.select(F.col("id").alias("src"), "target"), ["src", "target"], "left_anti")
        best = trips.groupBy("src", "target").agg(F.min(F.struct((F.col("length") + F.col("so_far")).alias("length"), "path")).alias("best"))
        steps += 1
        best.select(F.col("src").alias("id"), "target", "best.length", F.concat(F.array("src"), "best.path").alias("path")).write.parquet(f"{folder}/steps={steps}")
