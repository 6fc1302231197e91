"""Format conversations as training texts of a bounded size, with DataFrame functions only.

Prefix sums of turn sizes place every turn in one window.  A window begins with the system
turn of the conversation and the last turns before it, and only assistant turns that are new
in it count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = (r"\|im_start\|>", r"\|im_end\|>", r"s>", r"/s>", r"<SYS>>", r"</SYS>>", r"INST\]", r"/INST\]")
"""What follows the ``<`` or ``[`` of each string that tokenizers or chat templates may read as a control."""
MARKUP_TOKENS = 4
TURNS_PER_BLOCK = 1024


def escape(text: str | Column) -> Column:
    """Double each backslash and put one into control strings, after their first character."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])({'|'.join(CONTROL)})", r"$1\\$2")


def unescape(text: str | Column) -> Column:
    return F.replace(F.regexp_replace(text, rf"([<\[])\\({'|'.join(CONTROL)})", "$1$2"), F.lit("\\\\"), F.lit("\\"))


def token_count(text: str | Column) -> Column:
    """Words and single symbols; a tokenizer's own counts can be given as a column instead."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")).cast("long")


def _with_offsets(turns: DataFrame) -> DataFrame:
    """Add ``start``, the size of all turns before each one.  Runs of turns are summed on their
    own first, so a conversation of any length is spread over many tasks."""
    turns = turns.withColumn("block", F.floor(F.col("turn") / TURNS_PER_BLOCK))
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    inner = Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy("conv").orderBy(F.col("block").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv", "block").agg(F.sum("size").alias("total"))
    bases = totals.select("conv", F.col("block").alias("of"), F.coalesce(F.sum("total").over(outer), F.lit(0)).alias("base"))
    summed = turns.withColumn("within", F.coalesce(F.sum("size").over(inner), F.lit(0)))
    return summed.join(bases.withColumnRenamed("conv", "c"), F.col("conv").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("of"))).withColumn(
        "start", F.col("base") + F.col("within")).drop("c", "of", "base", "within", "block")


def chat_windows(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 tokens_col: str | None = None, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per window: the conversation, ``window`` (ascending), ``text``, ``n_tokens``,
    ``turns`` and ``loss``.

    ``turns`` has for each turn the first character (from 1) and length of its role and of its
    text, and whether it repeats; ``loss`` has those of the new assistant texts.  Roles and
    texts are escaped: ``unescape`` gives them back.

    A window keeps to ``budget`` tokens unless a single turn is longer than its share; such a
    turn has a window of its own.  A long system turn takes room from the history and the new
    turns of its conversation; only one that fills the budget by itself is not repeated.  A null role or text is an empty one.  Turns go by number, null last, then by
    role and text; repeated rows are turns of their own.
    """
    least_system = budget // 4
    if not 0 <= history <= (budget - history - least_system) // 2:
        raise ValueError("history may be a fifth of the budget at most")
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
        *([F.coalesce(tokens_col, F.lit(0)).alias("tokens")] if tokens_col else []))
    size = (F.col("tokens") if tokens_col else token_count("text")) + MARKUP_TOKENS
    sized = rows.withColumn("size", size)
    repeatable = (F.col("role") == "system") & (F.col("size") <= budget - 3)
    kept = sized.where(repeatable).groupBy("conv").agg(F.min_by("size", F.struct(F.col("turn").isNull(), "turn", "text")).alias("kept"))
    room = budget - F.greatest(F.coalesce("kept", F.lit(0)), F.lit(least_system))
    shared = _with_offsets(sized).join(kept, "conv", "left").withColumn("back", F.least(F.lit(history), F.floor(room / 3))).withColumn(
        "share", F.floor((room - F.col("back")) / 2))
    placed = shared.withColumn("cell", F.floor(F.col("start") / F.col("share"))).select(
        "conv", "start", "size", "back", "share", "cell", (2 * F.col("cell") + (F.col("size") > F.col("share")).cast("int")).alias("window"),
        escape("role").alias("role"), escape("text").alias("text"))
    own = placed.select("conv", "window", F.lit(2).alias("part"), "start", "size", "role", "text")
    windows = placed.groupBy("conv", "cell", "window").agg(F.min("start").alias("from"))

    system = placed.where(repeatable).groupBy("conv").agg(
        F.min(F.struct("start", "size", "role", "text")).alias("first"))
    first = windows.join(system, "conv").where("from > first.start").select("conv", "window", F.lit(0).alias("part"), "first.*")
    reach = F.sequence(F.col("cell"), F.floor((F.col("start") + F.col("back")) / F.col("share")))
    earlier = (
        placed.where((F.col("role") != "system") & (F.col("size") <= F.col("back"))).drop("window").withColumn("cell", F.explode(reach))
        .join(windows, ["conv", "cell"]).where((F.col("from") > F.col("start")) & (F.col("from") <= F.col("start") + F.col("back")))
        .select("conv", "window", F.lit(1).alias("part"), "start", "size", "role", "text")
    )
    head, tail = len(START), len(END) + 1
    line = F.length("role") + F.length("text") + head + 1 + tail
    before = Window.partitionBy("conv", "window").orderBy("part", "start").rowsBetween(Window.unboundedPreceding, -1)
    role_at = F.coalesce(F.sum(line).over(before), F.lit(0)) + head + 1
    spans = own.unionByName(first).unionByName(earlier).withColumn("role_begin", role_at).select(
        "conv", "window", F.struct(
            "role_begin", F.length("role").alias("role_chars"), (F.col("role_begin") + F.length("role") + 1).alias("text_begin"),
            F.length("text").alias("text_chars"), (F.col("part") < 2).alias("repeated"), (F.col("role") == "assistant").alias("answer"),
            "size", F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(END + "\n")).alias("line")).alias("t"))
    grouped = spans.groupBy("conv", "window").agg(F.array_sort(F.collect_list("t")).alias("t"), F.sum("t.size").alias("n_tokens"))
    return grouped.select(
        F.col("conv").alias(conv_col), "window", F.array_join("t.line", "").alias("text"), "n_tokens",
        F.transform("t", lambda t: F.struct(t.role_begin.alias("role_begin"), t.role_chars.alias("role_chars"), t.text_begin.alias("text_begin"),
                                            t.text_chars.alias("text_chars"), t.repeated.alias("repeated"))).alias("turns"),
        F.transform(F.filter("t", lambda t: t.answer & ~t.repeated), lambda t: F.struct(t.text_begin.alias("begin"), t.text_chars.alias("chars"))).alias("loss"))


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Read conversations back from their windows: turn count, size and SHA-256 of all turns
    (role and text, a line break after each) and of the text under the loss mask."""
    def part(begin: Column, chars: Column) -> Column:
        return unescape(F.substring(F.col("text"), begin, chars))

    new = F.filter("turns", lambda t: ~t.repeated)
    read = windows.select(
        conv_col, F.struct(
            "window", F.array_join(F.transform(new, lambda t: F.concat(part(t.role_begin, t.role_chars), F.lit("\n"), part(t.text_begin, t.text_chars), F.lit("\n"))), "").alias("said"),
            F.array_join(F.transform("loss", lambda s: part(s.begin, s.chars)), "").alias("learned")).alias("w"),
        F.size(new).alias("n"), F.length("text").cast("long").alias("chars"))
    whole = read.groupBy(conv_col).agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    learned = F.array_join("w.learned", "")
    return whole.select(
        conv_col, "n_turns", F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
