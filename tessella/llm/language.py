"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the letters of its words.  The models share sorted arrays of
n-gram hashes, so one binary search finds an n-gram for all languages.  A text gets the
language whose model has the lowest cross-entropy per letter, and is rejected when even that
is far higher than for labelled texts of the language that the models have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.chunks import KEPT, chunks
from tessella.llm.words import mix, slices
from tessella.session import ship_package

ORDER = 5
SAMPLED_TEXTS = 2000
"""About so many labelled texts of each language are learned from, and a quarter as many more set the limits."""
UNKNOWN = "und"
SHARPNESS = 10.0
WORDS_AT_A_TIME = 20_000
"""Keeps the arrays that have a row for each letter small."""

_RUNS = regex.compile(r"\p{L}+")
_PLACES = mix(np.arange(1, ORDER + 1, dtype=np.uint64)) | np.uint64(1)


class Table(NamedTuple):
    """Log probabilities of n-grams and log weights of their contexts, a column per language."""

    grams: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    orders: list[Table]
    unseen: float
    limits: np.ndarray


NOTHING = Model([], [], 0.0, np.zeros(0))
"""Learned where no text with a language has a letter: every text is of an unknown language."""


class Letters(NamedTuple):
    """Hashes of the n-grams that end at each letter or word end, by order; word numbers."""

    grams: list[np.ndarray]
    contexts: list[np.ndarray]
    word: np.ndarray


def letters(words: list[str]) -> Letters:
    gap = "\0" * (ORDER - 1)
    codes = np.frombuffer((gap + gap.join([*words, ""])).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    spoken = codes > 0
    ends = np.zeros_like(spoken)
    ends[1:] = spoken[:-1] & ~spoken[1:]
    at = np.flatnonzero(spoken | ends)
    word = np.cumsum(ends)[at] - ends[at]
    grams, contexts = [], []
    before, whole = np.zeros(len(at), np.uint64), codes[at] * _PLACES[0]
    for k in range(ORDER):
        if k:
            before = before + codes[at - k] * _PLACES[k]
        grams.append(mix(before + whole + np.uint64(k)))
        contexts.append(mix(before ^ np.uint64(k + 101)))
    return Letters(grams, contexts, word)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def distinct_letters(words: list[str], counts: np.ndarray) -> tuple[Letters, np.ndarray]:
    """One letter for each different longest n-gram, in the order of their hashes, and how often
    it occurs.  Every shorter n-gram ends at one of these letters too."""
    found, times = [], []
    for a in range(0, len(words), WORDS_AT_A_TIME):
        s = letters(words[a:a + WORDS_AT_A_TIME])
        _, first, place = np.unique(s.grams[-1], return_index=True, return_inverse=True)
        times.append(np.bincount(place, counts[a:a + WORDS_AT_A_TIME][s.word]))
        found.append([x[first] for x in (*s.grams, *s.contexts)])
    columns = [np.concatenate(x) for x in zip(*found)]
    _, first, place = np.unique(columns[ORDER - 1], return_index=True, return_inverse=True)
    columns = [x[first] for x in columns]
    return Letters(columns[:ORDER], columns[ORDER:], first), np.bincount(place, np.concatenate(times))


def fit(counts: Iterable[tuple[str, list[str], np.ndarray]]) -> Model:
    """Models from the words of each language and their counts; languages come in order of name."""
    seen, times = {}, {}
    for name, words, n in counts:
        seen[name], times[name] = distinct_letters(words, n)
    languages = list(seen)
    unseen = -math.log(len(np.unique(np.concatenate([seen[n].grams[0] for n in languages]))) + 1)
    orders: list[Table] = []
    for k in range(ORDER):
        own = []
        for name in languages:
            s = seen[name]
            if k == ORDER - 1:
                weight, part = times[name], slice(None)
            else:  # how many different letters come before the n-gram
                _, part = np.unique(s.grams[k + 1], return_index=True)
                weight = np.ones(len(part))
            grams, first, place = np.unique(s.grams[k][part], return_index=True, return_inverse=True)
            count = np.bincount(place, weight)
            contexts, of = np.unique(s.contexts[k][part][first], return_inverse=True)
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total, kinds = np.bincount(of, count), np.bincount(of)
            own.append((grams, (count - discount) / total[of], contexts, discount * kinds / total))
        grams = np.unique(np.concatenate([o[0] for o in own]))
        contexts = np.unique(np.concatenate([o[2] for o in own]))
        weights = np.ones((len(contexts), len(languages)))
        chances = np.zeros((len(grams), len(languages)))
        for j, (g, p, c, w) in enumerate(own):
            weights[np.searchsorted(contexts, c), j] = w
            chances[np.searchsorted(grams, g), j] = p
        every = np.concatenate([seen[n].grams[k] for n in languages])
        _, first = np.unique(every, return_index=True)
        all_seen = Letters([np.concatenate([seen[n].grams[i] for n in languages])[first] for i in range(k + 1)],
                           [np.concatenate([seen[n].contexts[i] for n in languages])[first] for i in range(k + 1)], first)
        lower = np.exp(_log_chances(all_seen, orders, unseen, k, len(languages)))
        chances += weights[np.searchsorted(contexts, all_seen.contexts[k])] * lower
        orders.append(Table(grams, np.log(chances).astype(np.float32), contexts, np.log(weights).astype(np.float32)))
    return Model(languages, orders, unseen, np.full(len(languages), np.inf))


def _log_chances(found: Letters, orders: list[Table], unseen: float, top: int, languages: int) -> np.ndarray:
    """Log probability of each letter after those before it, by the lowest ``top`` orders."""
    out = np.zeros((len(found.grams[0]), languages))
    left = np.arange(len(out))
    for k in range(top - 1, -1, -1):
        at, known = _find(orders[k].grams, found.grams[k][left])
        out[left[known]] += orders[k].chances[at[known]]
        left = left[~known]
        at, known = _find(orders[k].contexts, found.contexts[k][left])
        out[left[known]] += orders[k].weights[at[known]]
    out[left] += unseen
    return out


def word_scores(model: Model, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Summed log probabilities of each word by language, and its letters with the word end."""
    sums, sizes = np.zeros((len(words), len(model.languages))), np.zeros(len(words), np.int64)
    for a in range(0, len(words), WORDS_AT_A_TIME):
        found, part = letters(words[a:a + WORDS_AT_A_TIME]), slice(a, a + WORDS_AT_A_TIME)
        chance = _log_chances(found, model.orders, model.unseen, ORDER, len(model.languages))
        sizes[part] = np.bincount(found.word, minlength=len(sizes[part]))
        for j in range(chance.shape[1]):
            sums[part, j] = np.bincount(found.word, chance[:, j], minlength=len(sizes[part]))
    return sums, sizes


def _runs(chunk: str) -> list[str]:
    """Runs of letters in a lower-case chunk."""
    word = chunk.strip(" .,")
    return [word] if word.isalpha() else _RUNS.findall(word)


class Scorer:
    """Scores texts; keeps the results of the last chunks seen, as most come again."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, int] = {}
        self.kept = np.zeros((0, len(model.languages) + 1))

    def chunk_scores(self, distinct: list[str]) -> np.ndarray:
        """Summed log probabilities by language and, last, the number of letters of each chunk."""
        new = [c for c in distinct if c not in self.known]
        if len(self.known) + len(new) > KEPT:
            self.known, self.kept, new = {}, self.kept[:0], distinct
        runs = [_runs(c) for c in new]
        owner = np.repeat(np.arange(len(runs)), np.fromiter(map(len, runs), np.int64, len(runs)))
        sums, sizes = word_scores(self.model, [r for rs in runs for r in rs])
        made = [np.bincount(owner, x, minlength=len(runs)) for x in (*sums.T, sizes)]
        self.known.update(zip(new, range(len(self.kept), len(self.kept) + len(new))))
        self.kept = np.concatenate([self.kept, np.stack(made, axis=1)])
        return self.kept[np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))]

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of each whole text by language, and how many letters it has."""
        found = chunks(pc.utf8_lower(texts))
        scores = self.chunk_scores(found.distinct)
        text = np.repeat(np.arange(len(texts)), np.diff(found.first))
        *sums, n = (np.bincount(text, x[found.codes], minlength=len(texts)) for x in scores.T)
        return np.stack([-x / np.maximum(n, 1) for x in sums], axis=1), n


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = chunks(pc.utf8_lower(part.column("text")))
            owner = np.repeat(np.arange(part.num_rows), np.diff(found.first))
            names = part.column("lang").to_pylist()
            for name in set(names):
                mine = np.fromiter((x == name for x in names), bool, len(names))
                counts = np.bincount(found.codes[mine[owner]], minlength=len(found.distinct))
                rows = [(r, n) for c, n in zip(found.distinct, counts.tolist()) if n for r in _runs(c)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(rows), pa.string()), pa.array([r for r, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())],
                    ["lang", "word", "n"])


def _by_language(table: pa.Table) -> Iterator[tuple[str, list[str], np.ndarray]]:
    for name in sorted(pc.unique(table["lang"]).to_pylist()):
        own = table.filter(pc.equal(table["lang"], name))
        yield name, own["word"].to_pylist(), own["n"].to_numpy().astype(np.float64)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sampled_texts: int = SAMPLED_TEXTS) -> Model:
    """Models of all languages in ``labelled``, from about ``sampled_texts`` texts of each.

    Rows without a text or language are left out.  Texts are drawn by a hash of their id, so
    the same table gives the same models.  What is collected is bounded by the sample.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                           (F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / (1 << 30)).alias("draw")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return NOTHING
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(0.8, sampled_texts / n))]), F.col("lang"))
    counted = rows.where(F.col("draw") < share).select("lang", "text").mapInArrow(_count_words, "lang string, word string, n bigint")
    words = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow()
    if not words.num_rows:
        return NOTHING
    model = fit(_by_language(words))
    held = rows.where((F.col("draw") >= share) & (F.col("draw") < 1.25 * share)).select("lang", "text")
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def own_entropy(texts: pa.Array, langs: pa.Array) -> pa.Array:
        found, n = Scorer(shared.value).entropies(texts)
        place = [shared.value.languages.index(x) if x in shared.value.languages else 0 for x in langs.to_pylist()]
        return pa.array(np.where(n > 0, found[np.arange(len(place)), place], np.nan))

    limits = {r["lang"]: r["top"] for r in held.select("lang", F.arrow_udf(own_entropy, "double")("text", "lang").alias("x")).where("not isnan(x)")
              .groupBy("lang").agg(F.max("x").alias("top")).collect()}
    return model._replace(limits=np.array([limits.get(x, np.inf) for x in model.languages]))


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to every row.

    The score is the share of the chosen language when those of all languages fall off
    exponentially with cross-entropy.  A text is accepted unless its cross-entropy exceeds the
    highest of unseen labelled texts by a quarter, plus an allowance for short texts.  A null
    text or one without a letter is ``und`` with score 0, and not accepted; ties go to the
    first language by name.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        scorer = Scorer(shared.value)
        made = [_judged(scorer, part.column("text")) for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        return pa.concat_arrays(made) if made else _judged(scorer, texts)

    found = F.arrow_udf(judge, "lang_pred string, score double, accepted boolean")(F.col(text_col))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    return docs.withColumn("__found", found).select(*kept, "__found.*")


def _judged(scorer: Scorer, texts: pa.Array) -> pa.Array:
    if not scorer.model.languages:
        return pa.array([{"lang_pred": UNKNOWN, "score": 0.0, "accepted": False}] * len(texts), pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))
    model, (found, n) = scorer.model, scorer.entropies(texts)
    best = found.argmin(axis=1)
    low = found[np.arange(len(best)), best]
    score = np.where(n > 0, 1 / np.exp(-SHARPNESS * (found - low[:, None])).sum(axis=1), 0.0)
    accepted = (n > 0) & (low <= 1.25 * model.limits[best] + 4 / np.sqrt(np.maximum(n, 1)))
    names = pa.array([*model.languages, UNKNOWN]).take(pa.array(np.where(n > 0, best, len(model.languages))))
    return pa.StructArray.from_arrays([names, pa.array(score), pa.array(accepted)], ["lang_pred", "score", "accepted"])
