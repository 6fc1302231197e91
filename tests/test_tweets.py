"""Tweet sentiment: SQL-stated tables, metric formulas on a worked example, model laws."""

from __future__ import annotations

import math
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tessella.operators import classify
from tessella.plans import tweets, tweets_sql
from tests.conftest import assert_same, data_root

CASES = [
    (tweets.tweet_corpus, tweets_sql.TWEET_CORPUS_SQL),
    (tweets.tweet_tokens, tweets_sql.TWEET_TOKENS_SQL),
    (tweets.sentiment_label_index, tweets_sql.SENTIMENT_LABEL_INDEX_SQL),
    (tweets.airline_sentiment_counts, tweets_sql.AIRLINE_SENTIMENT_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    base = os.path.join(data_root(), scale)
    assert_same(query(spark, base), base, sql)


def test_metrics_worked_example(spark):
    pairs = spark.createDataFrame([(0, 0), (1, 0), (1, 0), (1, 1), (2, 1)], "prediction int, label int")
    m = classify.accuracy_and_weighted_f1(pairs).first()
    assert m.n == 5 and math.isclose(m.accuracy, 0.4) and math.isclose(m.weighted_f1, 0.46)
    rows = {r.label: (r.c0, r.c1, r.c2) for r in classify.confusion_counts(pairs).collect()}
    assert rows == {0: (1, 2, 0), 1: (0, 1, 1), 2: (0, 0, 0)}


def test_split_is_by_tweet_and_near_80_20(spark, sf001):
    split = tweets.tweet_train_test_split(spark, sf001)
    per_id = split.groupBy("tweet_id").agg(F.count_distinct("split").alias("k"))
    assert per_id.where("k > 1").count() == 0
    ids = split.dropDuplicates(["tweet_id"])
    n = ids.count()
    test = ids.where("split = 'test'").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)


def test_single_model_laws(spark, sf001):
    scored = tweets.sentiment_logistic_regression(spark, sf001)
    bad = scored.where(F.abs(F.col("p0") + F.col("p1") + F.col("p2") - 1) > 1e-9)
    assert bad.count() == 0
    labels = tweets.sentiment_label_index(spark, sf001).select("airline_sentiment", "label")
    test = tweets._test_rows(spark, sf001, tweets.SPLIT_SEED).join(labels, "airline_sentiment")
    joined = scored.join(test.select("tweet_id", F.col("label").alias("truth")).dropDuplicates(["tweet_id"]), "tweet_id")
    acc = joined.agg(F.avg((F.col("prediction") == F.col("truth")).cast("double"))).first()[0]
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority


def test_term_coefficients_explain_the_probabilities(spark, sf001):
    terms = tweets.tweet_terms_by_class(spark, sf001).collect()
    names = [r.airline_sentiment for r in tweets.sentiment_label_index(spark, sf001).orderBy("label").collect()]
    weight = {(r.airline_sentiment, r.term): r.coefficient for r in terms}
    assert len(weight) == len(terms) and len({(r.term, r.n, r.bucket) for r in terms}) * len(names) == len(terms)
    for name in names:
        values = sorted({w for (c, _), w in weight.items() if c == name}, reverse=True)
        assert all(r.rank == values.index(r.coefficient) + 1 for r in terms if r.airline_sentiment == name)
    tokens = {r.tweet_id: r.tokens for r in tweets.tweet_tokens(spark, sf001).collect()}
    rest = [math.log(r.p0 / r.p1) - sum(weight[names[0], t] - weight[names[1], t] for t in tokens[r.tweet_id])
            for r in tweets.sentiment_logistic_regression(spark, sf001).collect()]
    assert max(rest) - min(rest) < 1e-3


def test_csv_job_reads_quoted_multiline_text(spark, tmp_path):
    # Made-up tweets; one has a quoted newline and an embedded quote, one has no text.
    rows = []
    for i in range(60):
        label = ["negative", "neutral", "positive"][i % 3]
        word = {"negative": "late lost", "neutral": "question when", "positive": "thanks great"}[label]
        text = f'@air {word} "ok",\nline two' if i == 0 else f"@air {word} {i}"
        rows.append((i, label, 0.9, None, "Air", "u", 0, None if i == 1 else text, None, None, None))
    df = spark.createDataFrame(rows, tweets.TWEET_SCHEMA)
    df.write.option("header", True).option("escape", '"').csv(str(tmp_path / "tweets"))
    grid = tweets.run_sentiment_tuning(spark, str(tmp_path / "tweets"), str(tmp_path / "model")).collect()
    assert len(grid) == 6 and sum(r.chosen for r in grid) == 1
    back = tweets.usable(spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                         .schema(tweets.TWEET_SCHEMA).csv(str(tmp_path / "tweets")))
    assert back.count() == 59 and back.where("tweet_id = 0").first().text.startswith('@air late lost "ok",\n')


def test_confusion_counts_every_class(spark):
    rows = spark.createDataFrame([(0, 3), (3, 3), (1, 0)], "label int, prediction int")
    got = {tuple(r) for r in classify.confusion_counts(rows, n_columns=4).collect()}
    assert got == {(0, 0, 0, 0, 1), (1, 1, 0, 0, 0), (3, 0, 0, 0, 1)}
    with pytest.raises(Exception, match="no column for class 3"):
        classify.confusion_counts(rows, n_columns=3).collect()
