"""Book texts and entity mentions, checked against a plain Python scan of the same rule."""

from __future__ import annotations

import itertools
import os
import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessella.functions.stop_words import english_stop_words
from tessella.operators import entities
from tessella.operators.entities import extract_entities, extract_entities_from_lines
from tessella.plans import books, books_sql
from tests.conftest import assert_same, data_root

# Code points with the Unicode White_Space property.
WHITE_SPACE = set(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                            0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _is_letter(ch):
    return unicodedata.category(ch)[0] in "LM"


def brute_mentions(text):
    """Scan words left to right and group capitalised ones separated only by whitespace."""
    words, i = [], 0
    while i < len(text):
        if _is_letter(text[i]):
            j = i
            while j < len(text) and _is_letter(text[j]):
                j += 1
            words.append((i, text[i:j]))
            i = j
        else:
            i += 1

    def cap(w):
        return unicodedata.category(w[0]) in ("Lu", "Lt") and any(unicodedata.category(c) == "Ll" for c in w)

    stops = set(english_stop_words())
    out, run = [], []
    prev_end = None
    for start, w in words:
        if cap(w) and run and all(c in WHITE_SPACE for c in text[prev_end:start]) and prev_end < start:
            run.append((start, w))
        else:
            if run:
                out.append(run)
            run = [(start, w)] if cap(w) else []
        prev_end = start + len(w)
    if run:
        out.append(run)
    result = []
    for run in out:
        while run and run[0][1].lower() in stops:
            run = run[1:]
        if run:
            result.append((run[0][0], " ".join(w for _, w in run)))
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_book_texts_match_sql(spark, scale):
    base = os.path.join(data_root(), scale)
    assert_same(books.book_texts(spark, base), base, books_sql.BOOK_TEXTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mentions_match_scan(spark, scale):
    base = os.path.join(data_root(), scale)
    texts = {r.book_id: r.text for r in books.book_texts(spark, base).collect()}
    want = sorted((b, p, e) for b, t in texts.items() for p, e in brute_mentions(t))
    got = sorted(tuple(r) for r in books.entity_mentions(spark, base).collect())
    assert got == want
    counts = Counter(e for _, _, e in want)
    ranked = books.entity_counts_from_table(spark, base).orderBy("rank").collect()
    expect = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [(r.entity, r.n) for r in ranked] == expect
    assert [r.rank for r in ranked] == list(range(1, len(expect) + 1))
    sql_counts = sorted(tuple(r) for r in books.entity_counts_sql(spark, base).collect())
    assert sql_counts == sorted(expect)


def _write_book(spark, tmp_path, rows):
    base = tmp_path / "books"
    spark.createDataFrame(rows, "line_id bigint, book_id bigint, line_no bigint, value string").write.parquet(
        str(base / "book_lines.parquet"))
    return str(base)


def test_worked_example_and_line_breaks(spark, tmp_path):
    # Made-up book lines and names, for the test only.
    rows = [
        (0, 1, 1, "Anna Petrova met Boris in Kazan."),
        (1, 1, 2, "Then Boris left Kazan."),
        (2, 2, 2, "Petrova"),
        (3, 2, 1, "CHAPTER I met Anna"),
        (4, 2, 3, "The And"),
        (5, 2, 4, "Mrs. Ève\r"),
    ]
    base = _write_book(spark, tmp_path, rows)
    got = sorted(tuple(r) for r in books.entity_mentions(spark, base).collect())
    text2 = "CHAPTER I met Anna Petrova The And Mrs. Ève\r"
    assert got == [(1, 0, "Anna Petrova"), (1, 17, "Boris"), (1, 26, "Kazan"), (1, 38, "Boris"), (1, 49, "Kazan"),
                   (2, 14, "Anna Petrova The And Mrs"), (2, text2.index("Ève"), "Ève")]
    assert sorted(books.entity_mentions(spark, base).where("book_id = 2").select("pos", "entity").collect()) == \
        sorted((p, e) for p, e in brute_mentions(text2))
    counts = {r.entity: r.n for r in books.entity_counts_from_table(spark, base).collect()}
    assert counts["Boris"] == 2 and counts["Kazan"] == 2 and counts["Anna Petrova"] == 1


def test_entity_job_reads_text_lines(spark, tmp_path):
    # Made-up book lines, for the test only.
    rows = [(0, 7, 1, "Anna Petrova met Boris in Kazan."), (1, 7, 2, "Then Boris left Kazan.\r")]
    lines = spark.createDataFrame(rows, "line_id bigint, book_id bigint, line_no bigint, value string")
    path = str(tmp_path / "book_text")
    lines.orderBy("line_no").coalesce(1).select("book_id", "value").write.partitionBy("book_id").option(
        "lineSep", "\n").text(path)
    out = books.run_entity_counts(spark, path, str(tmp_path / "out")).orderBy("rank").collect()
    assert [(r.rank, r.entity, r.n) for r in out] == [(1, "Boris", 2), (2, "Kazan", 2), (3, "Anna Petrova", 1)]


def test_very_long_run_of_names(spark):
    text = " ".join(["Anna"] * 30_000)
    found = extract_entities(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [r.entity for r in found] == [text]


def test_names_over_line_breaks(spark, monkeypatch):
    """Scanning lines in many small buckets equals scanning the joined text."""
    monkeypatch.setattr(entities, "LINES_PER_BUCKET", 3)
    rng = random.Random(7)  # made-up lines of names, stop words, blanks and other signs
    parts = ["Anna", "Boris", "The", "And", "Ève", "went", "I", ".", "Mrs.", "\r", "\xa0", "X", "", " "]
    rows = [(b, 5 * n + 2, " ".join(rng.choices(parts, weights=[6, 6, 4, 2, 2] + [1] * 9, k=rng.choice([0, 1, 1, 2, 5])))) for b in range(40) for n in range(40)]
    rows += [(40, n, "Anna") for n in range(5000)]
    lines = spark.createDataFrame(rows, "book_id long, line_no long, value string").repartition(5)
    got = sorted(map(tuple, extract_entities_from_lines(lines, "book_id", "line_no").collect()))
    texts = [" ".join(v for x, _, v in rows if x == b) for b in range(41)]
    assert got == sorted((b, p, e) for b, t in enumerate(texts) for p, e in brute_mentions(t))
    assert got == sorted(map(tuple, extract_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()))


def test_listed_names_only(spark):
    # Made-up mentions and names.
    mentions = spark.createDataFrame([(1, "Anna Kazan"), (1, "Kazan"), (2, "Kazan"), (2, "Omsk"), (2, "Then")], "book_id bigint, entity string")
    names = spark.createDataFrame([("Kazan",), ("Kazan",), ("Omsk",), ("Perm",), (None,)], "entity string")
    assert [tuple(r) for r in books.listed_counts(mentions, names).orderBy("rank").collect()] == [(1, "Kazan", 2, 2), (2, "Omsk", 1, 1)]


def test_name_network(spark):
    """Made-up mentions against all pairs, with names exactly at the limit and two books."""
    rng = random.Random(8)
    rows = [(b, pos, rng.choice(["Anna", "Anna Petrova", "Boris", "Élise"])) for b in (1, 2) for pos in rng.sample(range(3000), 120)] + [(3, 0, "Anna"), (3, 200, "Boris"), (3, 401, "Anna")]
    want = Counter((a[0], *sorted((a[2], b[2]))) for a, b in itertools.combinations(rows, 2) if a[0] == b[0] and a[2] != b[2] and abs(a[1] - b[1]) <= 200)
    got = books.name_network(spark.createDataFrame(rows, "book_id long, pos long, entity string")).collect()
    assert {(r.book_id, r.entity_a, r.entity_b): r.n for r in got} == want and len(got) == len(want)
