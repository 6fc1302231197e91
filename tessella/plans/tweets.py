"""Airline-tweet sentiment: usable-tweet corpus, a seeded 80/20 split, a hashed-term
logistic regression tuned by 3-fold cross-validation over a 3 x 2 grid, held-out scores,
confusion matrix and metrics, and scoring of new tweets.

One job tunes the model and saves it to a folder; every query and job that scores tweets takes
that folder and loads the model from it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.sampling import unit_hash
from tessella.functions.text import whitespace_terms
from tessella.operators import classify
from tessella.sources.csv import read_csv
from tessella.sources.published import publish_csv, read_published_csv
from tessella.sources.tables import read_table

SPLIT_SEED = 11
CV_SEED = 5
TRAIN_SHARE = 0.8
TWEET_SCHEMA = (
    "tweet_id bigint, airline_sentiment string, airline_sentiment_confidence double, negativereason string, "
    "airline string, name string, retweet_count int, text string, tweet_created timestamp, "
    "tweet_location string, user_timezone string"
)


def usable(tweets: DataFrame) -> DataFrame:
    """Rows with text and a label (empty text is kept), projected to id, text, label."""
    return tweets.where(F.col("text").isNotNull() & F.col("airline_sentiment").isNotNull()).select(
        "tweet_id", "text", "airline_sentiment"
    )


def with_split(corpus: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """'train' or 'test' from a hash of the seed and tweet id: copies of a tweet land on
    the same side, and reruns agree."""
    return corpus.withColumn(
        "split", F.when(unit_hash(seed, "tweet_id") < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("test"))
    )


def ordered_labels(corpus: DataFrame) -> list[str]:
    return [r["airline_sentiment"] for r in
            classify.label_index(corpus, "airline_sentiment").orderBy("label").collect()]


def run_sentiment_tuning(spark: SparkSession, tweets_csv: str, model_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Whole job: read tweets as header CSV (quoted multi-line text), drop rows without
    text or label, split 80/20, tune over the grid, refit the best and save it to
    ``model_dir``; returns the grid table.  Copies of a tweet fall into one fold."""
    corpus = usable(read_csv(spark, tweets_csv, schema=TWEET_SCHEMA, header=True, multi_line=True, escape='"'))
    fold = F.floor(unit_hash(CV_SEED, "tweet_id") * classify.FOLDS).cast("int")
    train = with_split(corpus, seed).where("split = 'train'").withColumn("fold", fold)
    model, grid = classify.tune(train, ordered_labels(corpus), "text", "airline_sentiment", "fold")
    model.write().save(model_dir)
    return classify.grid_table(spark, grid)


def scored_tweets(tweets: DataFrame, model_dir: str) -> DataFrame:
    """``(tweet_id, text, sentiment, probability)`` by the saved model; labels are not used.

    Tweets without text are left out, empty text is scored, repeated rows stay."""
    model = PipelineModel.load(model_dir)
    scored = classify.probability_columns(model.transform(tweets.where("text is not null").select("tweet_id", "text")))
    names = F.array(*[F.lit(name) for name in classify.class_names(model)])
    return scored.select("tweet_id", "text", F.get(names, F.col("prediction")).alias("sentiment"), F.array_max("probability").alias("probability"))


def run_tweet_scoring(spark: SparkSession, tweets_csv: str, model_dir: str, out_dir: str) -> DataFrame:
    """Whole job: score a CSV file of new tweets (``tweet_id``, ``text``) with the model that
    ``run_sentiment_tuning`` saved, and replace the result in ``out_dir``."""
    tweets = read_csv(spark, tweets_csv, schema="tweet_id bigint, text string", header=True, multi_line=True, escape='"')
    publish_csv(scored_tweets(tweets, model_dir), out_dir)
    return read_published_csv(spark, out_dir, "tweet_id bigint, text string, sentiment string, probability double")


# ---------------------------------------------------------------- table-bound queries

def _tweets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tweets")


def tweet_corpus(spark: SparkSession, base: str) -> DataFrame:
    return usable(_tweets(spark, base))


def tweet_tokens(spark: SparkSession, base: str) -> DataFrame:
    return tweet_corpus(spark, base).select("tweet_id", whitespace_terms("text").alias("tokens"))


def sentiment_label_index(spark: SparkSession, base: str) -> DataFrame:
    return classify.label_index(tweet_corpus(spark, base), "airline_sentiment")


def tweet_train_test_split(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    return with_split(tweet_corpus(spark, base), seed).select("tweet_id", "split")


def tweet_hashed_features(spark: SparkSession, base: str, num_features: int = 1000) -> DataFrame:
    """``(tweet_id, num_features, terms)``: non-zero hashed counts as (index, count) pairs."""
    tokens = tweet_tokens(spark, base)
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features).transform(tokens)
    dense = vector_to_array("features")
    pairs = F.filter(F.transform(dense, lambda x, i: F.struct(i.alias("index"), x.alias("count"))),
                     lambda s: s["count"] != 0)
    return hashed.select("tweet_id", F.lit(num_features).alias("num_features"), pairs.alias("terms"))


def _single_model(corpus: DataFrame, seed: int) -> PipelineModel:
    pipeline, _, _ = classify.text_pipeline(ordered_labels(corpus), "text", "airline_sentiment", 1000, 0.01)
    return pipeline.fit(with_split(corpus, seed).where("split = 'train'"))


def sentiment_logistic_regression(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    scored = classify.probability_columns(_single_model(tweet_corpus(spark, base), seed).transform(_test_rows(spark, base, seed)))
    return scored.select(
        "tweet_id", *[F.get(F.col("probability"), i).alias(f"p{i}") for i in range(3)], "prediction"
    )


def tweet_terms_by_class(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    """How strongly the fitted model ties each term of the tweets to each class: the coefficient of
    the hashed feature that the term shares, its rank within the class, and the tweets with the term."""
    terms = tweet_tokens(spark, base).select(F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    tied = classify.term_coefficients(_single_model(tweet_corpus(spark, base), seed), terms)
    return tied.select(F.col("class").alias("airline_sentiment"), "term", "n", "bucket", "coefficient", "rank")


def _test_rows(spark, base, seed):
    corpus = tweet_corpus(spark, base)
    return with_split(corpus, seed).where(F.col("split") == "test").drop("split")


def sentiment_predictions(spark: SparkSession, base: str, model_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Held-out tweets scored by the tuned model that ``model_dir`` holds."""
    scored = classify.probability_columns(PipelineModel.load(model_dir).transform(_test_rows(spark, base, seed)))
    return scored.select("tweet_id", "text", "probability", "prediction", F.col("label").cast("int").alias("label"))


def sentiment_confusion_matrix(spark: SparkSession, base: str, model_dir: str, out_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Counts of true against predicted class; they replace the result in ``out_dir``, as CSV with a header."""
    matrix = classify.confusion_counts(sentiment_predictions(spark, base, model_dir, seed))
    publish_csv(matrix.coalesce(1), out_dir)
    return read_published_csv(spark, out_dir, "label int, c0 bigint, c1 bigint, c2 bigint")


def sentiment_test_metrics(spark: SparkSession, base: str, model_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    return classify.accuracy_and_weighted_f1(sentiment_predictions(spark, base, model_dir, seed))


def airline_sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    s = F.col("airline_sentiment")
    return _tweets(spark, base).groupBy("airline").agg(
        F.sum(F.when(s == "negative", 1).otherwise(0)).cast("bigint").alias("negative"),
        F.sum(F.when(s == "neutral", 1).otherwise(0)).cast("bigint").alias("neutral"),
        F.sum(F.when(s == "positive", 1).otherwise(0)).cast("bigint").alias("positive"),
        F.sum(F.when(s.isin("negative", "neutral", "positive"), 0).otherwise(1)).cast("bigint").alias("unlabelled"),
        F.count("*").alias("total"),
    )
