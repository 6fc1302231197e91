"""Tab-separated records inside line files: plot summaries and movie metadata.

The parsers split on tabs without quoting, as the source files are written.  Lines that
cannot be parsed are kept apart (``*_rejects``) with their ``line_id`` and text instead of
being dropped silently, and out-of-range fields read as null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An external id: one to eighteen ASCII digits and nothing else (fits in a signed bigint).
WIKI_ID_PATTERN = "\\A[0-9]{1,18}\\z"


def _tab_pos(value: Column) -> Column:
    return F.instr(value, "\t")


def _plot_valid(value: Column) -> Column:
    pos = _tab_pos(value)
    return (pos > 0) & F.substring_index(value, "\t", 1).rlike(WIKI_ID_PATTERN)


def plot_records(lines: DataFrame) -> DataFrame:
    """``(line_id, wiki_id, summary)`` for lines ``WIKI_ID<TAB>SUMMARY``.

    The summary is everything after the first tab, later tabs included; an empty summary
    is valid.  One row per valid line: repeated lines and repeated ids stay separate.
    """
    v = F.col("value")
    return lines.where(_plot_valid(v)).select(
        "line_id",
        F.substring_index(v, "\t", 1).cast("bigint").alias("wiki_id"),
        F.expr("substr(value, instr(value, '\t') + 1)").alias("summary"),
    )


def plot_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not ``WIKI_ID<TAB>SUMMARY``, with their position and text."""
    return lines.where(~F.coalesce(_plot_valid(F.col("value")), F.lit(False))).select("line_id", "value")


def _metadata_fields(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "value", F.split(F.col("value"), "\t", -1).alias("f"))


def _metadata_valid(f: Column) -> Column:
    return (F.size(f) >= 3) & F.get(f, 0).rlike(WIKI_ID_PATTERN)


def movie_titles(lines: DataFrame, only_ids: DataFrame | None = None) -> DataFrame:
    """One ``(wiki_id, title, line_id)`` per id: field 2 of its earliest valid line.

    A valid line has at least three tab-separated fields and an all-digit field 0.
    Aggregated with a partial (map-side) minimum, so a repeated id costs one row per task.
    ``only_ids`` (a frame with ``wiki_id``) restricts parsing to those ids before the
    aggregation shuffles anything.
    """
    fields = _metadata_fields(lines).where(_metadata_valid(F.col("f")))
    fields = fields.withColumn("wiki_id", F.get("f", 0).cast("bigint"))
    if only_ids is not None:
        fields = fields.join(only_ids.select("wiki_id"), "wiki_id", "left_semi")
    firsts = fields.groupBy("wiki_id").agg(
        F.min(F.struct(F.col("line_id"), F.get("f", 2).alias("title"))).alias("m")
    )
    return firsts.select("wiki_id", F.col("m.title").alias("title"), F.col("m.line_id").alias("line_id"))


def metadata_rejects(lines: DataFrame) -> DataFrame:
    fields = _metadata_fields(lines)
    return fields.where(~F.coalesce(_metadata_valid(F.col("f")), F.lit(False))).select("line_id", "value")
