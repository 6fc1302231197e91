"""Text classification with MLlib: tokenizer, stop words, hashed term counts, label index
and multinomial logistic regression, tuned by cross-validation; plus evaluation tables.

Labels are indexed from counts over the whole usable corpus (most frequent first, ties by
label text), and the fitted indexer is built from that order, so training subsets and
folds all share one label numbering.  Metrics are DataFrame aggregations over
``(label, prediction)`` -- every class seen in either column gets a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.text import ASCII_WHITESPACE
from tessella.session import materialize

NUM_FEATURES_GRID = [10, 100, 1000]
REG_PARAM_GRID = [0.1, 0.01]
FOLDS = 3
MAX_ITER = 10


def label_index(corpus: DataFrame, label_col: str) -> DataFrame:
    """``(label_col, n, label)``: 0 for the most frequent class, ties by label text.

    The window orders one row per class, never the corpus."""
    counts = corpus.groupBy(label_col).agg(F.count("*").alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(label_col).asc())
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("int"))


def text_pipeline(labels: Sequence[str], text_col: str, label_col: str, num_features: int = 1000,
                  reg_param: float = 0.01, max_iter: int = MAX_ITER) -> tuple[Pipeline, HashingTF, LogisticRegression]:
    tokenizer = RegexTokenizer(inputCol=text_col, outputCol="tokens", pattern=ASCII_WHITESPACE, gaps=True,
                               toLowercase=True, minTokenLength=1)
    stops = StopWordsRemover(inputCol="tokens", outputCol="terms")
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
    indexer = StringIndexerModel.from_labels(list(labels), inputCol=label_col, outputCol="label", handleInvalid="error")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                            family="multinomial")
    return Pipeline(stages=[tokenizer, stops, hashing, indexer, lr]), hashing, lr


def tune(train: DataFrame, labels: Sequence[str], text_col: str, label_col: str, fold_col: str,
         parallelism: int = 2) -> tuple[PipelineModel, CrossValidatorModel]:
    """Grid over hashed width and L2 penalty, scored by mean support-weighted F1 over the folds
    that ``fold_col`` numbers from 0; the best point (first in grid order on a tie) is refitted
    on all rows.

    Texts are split into terms once, before the grid.  Returns the model that scores texts, and
    the cross-validation with the metrics of the grid."""
    pipeline, hashing, lr = text_pipeline(labels, text_col, label_col)
    tokenizer, stops, *fitted = pipeline.getStages()
    wording = PipelineModel([tokenizer, stops])
    terms = materialize(wording.transform(train).select(stops.getOutputCol(), label_col, fold_col), "training-terms")
    grid = ParamGridBuilder().addGrid(hashing.numFeatures, NUM_FEATURES_GRID).addGrid(
        lr.regParam, REG_PARAM_GRID).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    cv = CrossValidator(estimator=Pipeline(stages=fitted), estimatorParamMaps=grid, evaluator=evaluator, numFolds=FOLDS,
                        foldCol=fold_col, parallelism=parallelism)
    found = cv.fit(terms)
    return PipelineModel([*wording.stages, *found.bestModel.stages]), found


def grid_table(spark, model: CrossValidatorModel) -> DataFrame:
    """One row per grid point: ``(num_features, reg_param, mean_f1, chosen)``."""
    rows = []
    best = max(range(len(model.avgMetrics)), key=lambda i: (model.avgMetrics[i], -i))
    for i, (pm, metric) in enumerate(zip(model.getEstimatorParamMaps(), model.avgMetrics)):
        values = {p.name: v for p, v in pm.items()}
        rows.append((int(values["numFeatures"]), float(values["regParam"]), float(metric), i == best))
    return spark.createDataFrame(rows, "num_features int, reg_param double, mean_f1 double, chosen boolean")


def probability_columns(scored: DataFrame) -> DataFrame:
    """``probability`` as an array and ``prediction`` as its largest entry's place, the first of equals."""
    return scored.withColumn("probability", vector_to_array("probability")).withColumn(
        "prediction", (F.array_position("probability", F.array_max("probability")) - 1).cast("int"))


def class_names(model: PipelineModel) -> list[str]:
    """The classes of a fitted text model, in the order of their probabilities."""
    return next(list(stage.labels) for stage in model.stages if isinstance(stage, StringIndexerModel))


def term_coefficients(model: PipelineModel, terms: DataFrame, term_col: str = "term") -> DataFrame:
    """``terms`` with the hashed feature (``bucket``) of each term, and one row per class with the
    feature's ``coefficient`` and its ``rank`` among the terms of that class (equal values share one).

    Ranks are taken over features, whose number the model bounds, not over terms."""
    hashing = next(stage for stage in model.stages if isinstance(stage, HashingTF))
    one = HashingTF(inputCol="__term", outputCol="__feature", numFeatures=hashing.getNumFeatures())
    placed = one.transform(terms.withColumn("__term", F.array(term_col)))
    bucket = (F.array_position(vector_to_array("__feature"), F.lit(1.0)) - 1).cast("int")
    hashed = materialize(placed.withColumn("bucket", bucket).drop("__term", "__feature"), "hashed-terms")
    weights = model.stages[-1].coefficientMatrix.toArray()
    cells = [(name, b, float(w)) for name, row in zip(class_names(model), weights) for b, w in enumerate(row)]
    table = terms.sparkSession.createDataFrame(cells, "class string, bucket int, coefficient double")
    order = Window.partitionBy("class").orderBy(F.col("coefficient").desc())
    used = table.join(hashed.select("bucket").distinct(), "bucket").withColumn("rank", F.dense_rank().over(order))
    return hashed.join(used, "bucket")


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                     n_columns: int = 3) -> DataFrame:
    """``(label, c0..c{n-1})``: one row per class seen as a label or a prediction.

    A prediction without a column is an error, so no row is left out of the counts."""
    known = F.col(prediction).isNull() | F.col(prediction).between(0, n_columns - 1)
    pred = pred.withColumn(prediction, F.when(known, F.col(prediction)).otherwise(
        F.raise_error(F.concat(F.lit("no column for class "), F.col(prediction).cast("string"))).cast("int")))
    counts = pred.groupBy(label, prediction).agg(F.count("*").alias("__n"))
    classes = pred.select(F.col(label).alias("label")).unionByName(pred.select(F.col(prediction).alias("label"))).distinct()
    wide = counts.groupBy(F.col(label).alias("label")).agg(
        *[F.sum(F.when(F.col(prediction) == c, F.col("__n")).otherwise(0)).cast("bigint").alias(f"c{c}")
          for c in range(n_columns)]
    )
    return classes.join(wide, "label", "left").select(
        F.col("label").cast("int").alias("label"),
        *[F.coalesce(F.col(f"c{c}"), F.lit(0)).cast("bigint").alias(f"c{c}") for c in range(n_columns)],
    )


def accuracy_and_weighted_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``(n, accuracy, weighted_f1)``; F1 is 0 for a class with P + R = 0."""
    counts = pred.groupBy(label, prediction).agg(F.count("*").alias("k"))
    support = counts.groupBy(F.col(label).alias("c")).agg(F.sum("k").alias("support"))
    predicted = counts.groupBy(F.col(prediction).alias("c")).agg(F.sum("k").alias("predicted"))
    tp = counts.where(F.col(label) == F.col(prediction)).select(F.col(label).alias("c"), F.col("k").alias("tp"))
    per = support.join(predicted, "c", "left").join(tp, "c", "left").fillna(0, ["predicted", "tp"])
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    r = F.col("tp") / F.col("support")
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
    per = per.withColumn("f1", f1)
    return per.agg(
        F.sum("support").cast("bigint").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"),
    )
