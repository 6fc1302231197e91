"""Named-entity mentions by a capitalisation rule, and their counts.

Default rule, over one text:

* a word is a maximal run of Unicode letters and combining marks;
* a word is capitalised if its first character is upper or title case and it contains a
  lower-case letter (so ``I`` and ``CHAPTER`` are not);
* a candidate is a maximal sequence of capitalised words with only whitespace between
  consecutive words -- any other character ends it;
* leading words whose lower-case form is a stop word are dropped (``Then Boris`` becomes
  ``Boris``); a candidate of stop words only is no mention.

The whole rule runs inside the JVM: one regex pass finds candidates, a split on the same
regex gives the text between them, and a bucketed running sum turns lengths into character
offsets without sending a text's mentions through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.functions.text import stop_word_array
from tessella.operators.relational import running_totals
from tessella.session import materialize

_LETTERS = "[\\p{L}\\p{M}]"
_SPACE = "[\\p{IsWhite_Space}]"
# One capitalised word: starts a letter run, opens with Lu/Lt, holds an Ll somewhere.
CAPITALISED_WORD = f"(?<!{_LETTERS})[\\p{{Lu}}\\p{{Lt}}](?={_LETTERS}*\\p{{Ll}}){_LETTERS}*+"
CANDIDATE = f"{CAPITALISED_WORD}(?:{_SPACE}+{CAPITALISED_WORD})*+"

_BLANK = f"^{_SPACE}*$"

MENTIONS_PER_BUCKET = 4096
LINES_PER_BUCKET = 1024


def _candidates(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``(*keys, start, opens, closes, pos, kept, whole)``: every candidate with its offset, whether only
    white space lies between it and the text's begin or end, its words, and, if any of them is
    no stop word, the words from that one on and its offset."""
    gaps, found = F.split(F.col(text), CANDIDATE, -1), F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), 0)
    zipped = texts.select(*keys, F.arrays_zip(gaps.alias("gap"), found.alias("cand")).alias("z"), F.element_at(gaps, -1).rlike(_BLANK).alias("ends_blank"), F.size(found).alias("m"))
    rows = zipped.select(*keys, "ends_blank", "m", F.posexplode("z").alias("idx", "p")).where(F.col("p.cand").isNotNull())
    rows = rows.select(
        *keys, "idx", F.col("p.cand").alias("cand"),
        ((F.col("idx") == 0) & F.col("p.gap").rlike(_BLANK)).alias("opens"), ((F.col("idx") == F.col("m") - 1) & F.col("ends_blank")).alias("closes"),
        (F.length("p.gap") + F.length("p.cand")).cast("bigint").alias("step"),
        (F.col("idx") / F.lit(MENTIONS_PER_BUCKET)).cast("bigint").alias("bucket"),
    )
    placed = running_totals(rows, keys, [F.col("idx")], "bucket", {"end": F.col("step")})
    placed = placed.withColumn("start", F.col("end") - F.length("cand"))

    words = F.split(F.col("cand"), f"{_SPACE}+", -1)
    chunks = F.regexp_extract_all(F.col("cand"), F.lit(f"[^\\p{{IsWhite_Space}}]+{_SPACE}*"), 0)
    stops = stop_word_array()
    first_kept = F.array_position(F.transform(words, lambda w: ~F.array_contains(stops, F.lower(w))), True)
    with_k = placed.select(*keys, "start", "opens", "closes", words.alias("words"), chunks.alias("chunks"), first_kept.cast("int").alias("k"))
    skipped = F.aggregate(
        F.slice("chunks", 1, F.greatest(F.col("k") - 1, F.lit(0))), F.lit(0).cast("bigint"),
        lambda acc, c: acc + F.length(c).cast("bigint"),
    )
    kept = F.array_join(F.slice("words", F.greatest("k", F.lit(1)), F.size("words")), " ")
    return with_k.select(*keys, "start", "opens", "closes", (F.col("start") + skipped).alias("pos"), F.when(F.col("k") > 0, kept).alias("kept"), F.array_join("words", " ").alias("whole"))


def extract_entities(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, pos, entity)``: every mention, with the 0-based character offset of its
    first kept word in the text."""
    return _candidates(texts, [key], text).where("kept is not null").select(key, "pos", F.col("kept").alias("entity"))


def extract_entities_from_lines(lines: DataFrame, key: str, order: str, value: str = "value") -> DataFrame:
    """The mentions, ``(key, pos, entity)``, of the texts that each key's lines form when joined in
    ``order`` (unique whole numbers) by single spaces, without forming the texts.

    Runs of ``LINES_PER_BUCKET`` lines are placed and scanned by separate tasks.  A word never
    crosses a line break, but a name may: candidates that meet over a break, or over
    blank lines, are put together again before leading stop words are dropped."""
    rows = lines.select(key, F.col(order).alias("line"), F.col(value).alias("value"), F.floor(F.col(order) / LINES_PER_BUCKET).alias("bucket"))
    placed = running_totals(rows, [key], ["line"], "bucket", {
        "after": F.length("value").cast("bigint") + 1, "filled": F.when(F.col("value").rlike(_BLANK), 0).otherwise(1).cast("bigint")})
    found = _candidates(placed.withColumn("begin", F.col("after") - F.length("value") - 1), [key, "line", "begin", "filled"], "value")
    found = materialize(found.withColumns({"start": F.col("begin") + F.col("start"), "pos": F.col("begin") + F.col("pos")}), "candidates")

    opening = found.where("opens").select(key, "filled")
    closing = found.where("closes").select(key, (F.col("filled") + 1).alias("filled"))
    breaks = opening.join(closing, [key, "filled"])
    linked = found.join(breaks.withColumn("continues", F.lit(True)), [key, "filled"], "left").join(
        breaks.select(key, (F.col("filled") - 1).alias("filled"), F.lit(True).alias("goes_on")), [key, "filled"], "left")
    continues, goes_on = (F.coalesce(F.col(flag) & F.col(side), F.lit(False)) for flag, side in (("continues", "opens"), ("goes_on", "closes")))
    linked = linked.select(key, "line", "start", "pos", "kept", "whole", continues.alias("continues"), goes_on.alias("goes_on"))
    alone = linked.where("not continues and not goes_on and kept is not null").select(key, "pos", F.col("kept").alias("entity"))

    parts = linked.where("continues or goes_on").withColumn("bucket", F.floor(F.col("line") / LINES_PER_BUCKET))
    numbered = running_totals(parts, [key], ["start"], "bucket", {"chain": F.when(F.col("continues"), 0).otherwise(1).cast("bigint")})
    chains = numbered.groupBy(key, "chain").agg(F.array_sort(F.collect_list(F.struct("start", "pos", "kept", "whole"))).alias("parts"))
    first = F.array_position(F.transform("parts", lambda p: p["kept"].isNotNull()), True).cast("int")
    chains = chains.withColumn("first", first).where("first > 0")
    rest = F.transform(F.slice("parts", F.col("first") + 1, F.size("parts")), lambda p: p["whole"])
    head = F.get("parts", F.col("first") - 1)  # no error where a caller's filter is tried before the one above
    return alone.unionByName(chains.select(key, head["pos"].alias("pos"), F.array_join(F.concat(F.array(head["kept"]), rest), " ").alias("entity")))


def entity_frequency(mentions: DataFrame) -> DataFrame:
    """``(entity, n)``: mentions per exact spelling, counted with a partial aggregate."""
    return mentions.groupBy("entity").agg(F.count("entity").alias("n"))
