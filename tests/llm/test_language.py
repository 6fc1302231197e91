"""Letter models equal a plain Kneser-Ney computation, and texts get their language."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessella.llm.language import ORDER, fit, identify, train, word_scores

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"first": ["ka", "lo", "mi", "tun"], "second": ["ost", "erk", "ul", "ni"], "third": ["ço", "lam", "ti", "ré"]}


def _grams(word, size):
    padded = "\0" * (ORDER - 1) + word + "\0"
    return [padded[i + 1 - size:i + 1] for i in range(ORDER - 1, len(padded))]


def _plain_chances(words: dict[str, int]):
    """A function of an n-gram and the chance of unknown letters, straight from the definition."""
    tables = {}
    for size in range(ORDER, 0, -1):
        count = Counter()
        if size == ORDER:
            for word, n in words.items():
                for g in _grams(word, size):
                    count[g] += n
        else:
            for g in {g for word in words for g in _grams(word, size + 1)}:
                count[g[1:]] += 1
        once, twice = (sum(c == n for c in count.values()) for n in (1, 2))
        followed = defaultdict(list)
        for g, c in count.items():
            followed[g[:-1]].append(c)
        tables[size] = count, followed, once / (once + 2 * twice) if once and twice else 0.5

    def chance(gram, unknown):
        if not gram:
            return unknown
        count, followed, discount = tables[len(gram)]
        lower, after = chance(gram[1:], unknown), followed.get(gram[:-1])
        if not after:
            return lower
        return max(count[gram] - discount, 0) / sum(after) + discount * len(after) / sum(after) * lower

    return chance


def test_chances_equal_the_definition():
    counts = {"a": {"abab": 3, "abba": 1, "bab": 2, "b": 5}, "b": {"aab": 1, "ccb": 4, "abcabcabc": 1}}
    model = fit((name, list(c), np.array(list(c.values()), float)) for name, c in counts.items())
    wanted = ["abba", "cab", "zz", "abcabcab", "b"]
    got, sizes = word_scores(model, wanted)
    letters = {x for c in counts.values() for word in c for x in word + "\0"}
    for j, c in enumerate(counts.values()):
        chance = _plain_chances(c)
        plain = [sum(math.log(chance(g, 1 / (len(letters) + 1))) for g in _grams(word, ORDER)) for word in wanted]
        assert got[:, j] == pytest.approx(plain, rel=1e-5)
    assert sizes.tolist() == [len(word) + 1 for word in wanted]


def test_texts_not_learned_from_get_their_language(spark):
    rng = random.Random(3)

    def text(lang, n):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n))

    known = [(i, text(lang, 40), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 40)]
    model = train(spark.createDataFrame([*known, (900, None, "first", "x"), (901, "kalo", None, "x"), (902, "", "second", "x")], SCHEMA))
    asked = [(1000 + i, text(lang, 12), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 10)]
    odd = [(1, None, None, "x"), (2, "", None, "x"), (3, "12 345 !?", None, "x"), (4, text("third", 30_000), "third", "x"), (4, "kalomi tunka", "first", "x")]
    rows = identify(spark.createDataFrame([*asked, *odd], SCHEMA), model).collect()
    assert len(rows) == len(asked) + len(odd)
    for r in rows:
        assert r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1
        assert r.accepted == (r.lang is not None)


def test_other_scripts_are_rejected(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices(SYLLABLES["first"], k=3)) for _ in range(30)), "first", "x") for i in range(60)]
    model = train(spark.createDataFrame(rows, SCHEMA))
    strange = " ".join("".join(rng.choices("жщюэыъё", k=6)) for _ in range(60))
    assert not identify(spark.createDataFrame([(1, strange, None, "x")], SCHEMA), model).first().accepted


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert identify(none, train(none)).count() == 0
    model = train(spark.createDataFrame([(1, "kalo", "first", "x"), (2, "kalo mi", "first", "x")], SCHEMA))
    assert identify(none, model).count() == 0


def test_signs_that_are_no_letters_and_nothing_to_learn_from(spark):
    labelled = spark.createDataFrame([(i, "some words in a text", "en") for i in range(40)], "doc_id long, text string, lang string")
    rows = spark.createDataFrame([(1, "½ ² Ⅷ 7 _"), (2, None), (3, "words")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify(rows, train(labelled)).collect()}
    assert got == {1: "und", 2: "und", 3: "en"}
    for nothing in (labelled.limit(0), spark.createDataFrame([(1, "12", "en")], labelled.schema)):
        assert {(r.lang_pred, r.score, r.accepted) for r in identify(rows, train(nothing)).collect()} == {("und", 0.0, False)}
