"""Find the license of every file in a tree of paths.

Whole license files, header blocks and single statements are compared with license templates by
the cosine of sparse TF-IDF vectors.  A file without a license of its own inherits from the
license file in its nearest ancestor folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.license_texts import TEMPLATES
from tessella.session import materialize

SIMILARITY = 0.5
CUE = r"(?i)licen[sc]|copyright|public domain|warrant|redistribut|permission"
LICENSE_FILE = r"(?i)^(un)?(licen[sc]e|copying|notice)([.-][^/]*)?$"
BLANK_LINE = r"\n[ \t\r]*\n"
WORD = r"([\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*)"


def templates(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """``(license, statement)``: the built-in templates and, with a ``folder``, one for each text
    file in it, which holds a whole license and is named for it."""
    known = spark.createDataFrame(TEMPLATES, "license string, statement string")
    if folder is None:
        return known
    name = F.regexp_replace(F.substring_index(F.col("_metadata.file_path"), "/", -1), r"\.txt$", "")
    return known.unionByName(spark.read.text(folder, wholetext=True).select(name.alias("license"), F.col("value").alias("statement")))


def _terms(rows: DataFrame, *keys: str) -> DataFrame:
    """How often each word and each pair of neighbouring words stands in a statement."""
    words = F.regexp_extract_all(F.lower("statement"), F.lit(WORD))
    worded = rows.withColumn("words", words)
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))
    terms = worded.select(*keys, F.explode(F.concat("words", pairs)).alias("term")).where("term is not null")
    return terms.groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def matched_statements(statements: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """``(key, license, similarity)`` for the distinct statements ``(key, statement)`` that are near
    enough to a template.

    A term's weight is its count times ``ln((n + 1) / (df + 1)) + 1`` over the ``n`` templates, so what
    a file says is judged alike whatever other files there are.  All terms of a statement are made,
    weighed and summed in the task that holds its text."""
    known = known.distinct().withColumn("template", F.sha2(F.concat_ws("\n", "license", "statement"), 256))
    theirs = materialize(_terms(known, "template"), "template-terms")
    total = theirs.select("template").distinct().count()
    weights = theirs.groupBy("term").agg((F.log(F.lit(total + 1.0) / (F.count("*") + 1)) + 1).alias("idf"))
    weighed = theirs.join(weights, "term").withColumn("v", F.col("tf") * F.col("idf"))
    others = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("other"))
    holders = materialize(weighed.groupBy("term", "idf").agg(F.collect_list(F.struct("template", "v")).alias("holders")), "template-weights")

    tasks = int(statements.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ours = _terms(statements.repartition(tasks, "key"), "key").join(holders, "term", "left").withColumn(
        "w", F.col("tf") * F.coalesce("idf", F.lit(math.log(total + 1.0) + 1)))
    itself = F.array(F.struct(F.lit("").alias("template"), F.col("w").alias("v")))
    pairs = ours.select("key", "w", F.inline(F.when(F.col("holders").isNull(), itself).otherwise(F.concat(itself, "holders"))))
    dots = materialize(pairs.groupBy("key", "template").agg(F.sum(F.col("w") * F.col("v")).alias("dot")), "statement-products")
    lengths = dots.where("template = ''").select("key", F.sqrt("dot").alias("length"))
    scored = dots.join(others, "template").join(lengths, "key").join(known.select("template", "license"), "template").withColumn(
        "similarity", F.col("dot") / (F.col("length") * F.col("other")))
    best = scored.groupBy("key").agg(F.min(F.struct((-F.round("similarity", 9)).alias("s"), "license")).alias("best"))
    return best.select("key", "best.license", (-F.col("best.s")).alias("similarity")).where(F.col("similarity") >= similarity)


def _statements(rows: DataFrame) -> DataFrame:
    """``(path, key, statement)``: what each file says of its license.

    These are the whole text of a license file and, in any file, each block between blank lines
    and each single line that speaks of a license.  A commented header is one block, as
    its empty lines still hold the comment sign."""
    spoken = rows.where(F.col("text").rlike(CUE))
    parts = F.array_distinct(F.concat(F.split("text", BLANK_LINE), F.split("text", "\n")))
    found = spoken.select("path", F.explode(parts).alias("statement")).where(F.col("statement").rlike(CUE))
    whole = rows.where(F.substring_index("path", "/", -1).rlike(LICENSE_FILE) & (F.col("text") != "")).select("path", F.col("text").alias("statement"))
    trimmed = found.unionByName(whole).select("path", F.trim("statement").alias("statement"))
    return trimmed.select("path", F.sha2("statement", 256).alias("key"), "statement")


def file_licenses(files: DataFrame, known: DataFrame, path_col: str = "path", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per path: ``license``, ``similarity`` and ``from_path``, all null if none applies.

    The whole text of a license file, and every block and line of any file that speaks of a license,
    are compared with the templates.  The nearest template decides, the first license by name
    of equals.  ``from_path`` is the file itself or the license file
    that it inherits from; of several in a folder, the first by name.  Null and empty texts
    have no statement; rows that repeat a path count as one file; null paths are left out.
    """
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).where("path is not null")
    stated = materialize(_statements(rows), "statements")
    matched = matched_statements(stated.select("key", "statement").dropDuplicates(["key"]), known, similarity)
    own = materialize(stated.select("path", "key").join(matched, "key").groupBy("path").agg(
        F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best")).select("path", "best.license", (-F.col("best.s")).alias("similarity")), "own")

    folder, name = F.regexp_extract("path", r"^(.*/)?[^/]*$", 1), F.substring_index("path", "/", -1)
    given = own.where(name.rlike(LICENSE_FILE)).select(folder.alias("folder"), F.struct(F.col("path").alias("from_path"), "license", "similarity").alias("given"))
    given = given.groupBy("folder").agg(F.min("given").alias("given"))
    paths = rows.select("path").distinct().join(own, "path", "left")
    folders = paths.where("license is null").select(folder.alias("of")).distinct().select("of", F.explode(_ancestors("of")).alias("folder"))
    nearest = folders.join(given, "folder").groupBy("of").agg(F.max_by("given", F.length("folder")).alias("given"))
    return paths.withColumn("of", folder).join(nearest, "of", "left").select(
        F.col("path").alias(path_col), F.coalesce("license", "given.license").alias("license"), F.coalesce("similarity", "given.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.from_path")).alias("from_path"))


def _ancestors(folder: str):
    """The folder, those above it, and the root, which is empty; each ends with a slash."""
    steps = F.split(folder, "/")
    return F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, F.lit(1), n), "/"), F.lit("/"))))
