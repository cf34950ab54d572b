"""Shared classifier helpers for fitting on the train split and scoring all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlake.runtime.scratch import materialize_with_metrics, new_scratch_path

# Floating-point sums across partitions vary slightly between runs; rounding removes that noise.
SCORE_DIGITS = 6


def with_probabilities(
    df: DataFrame,
    label_col: str,
    tokens: str | None = None,
    numbers: Sequence[str] = (),
    penalty: float = 1e-3,
    iterations: int = 25,
) -> DataFrame:
    """Add ``chances``, a map from each training label (as a string) to its predicted probability.

    Fits a logistic regression only on rows whose ``split`` is 'train'. The features are the array
    column ``tokens`` and the ``numbers`` columns, which must be non-null and of roughly unit scale.
    Each distinct training token gets its own coefficient. The label must have low cardinality.
    """
    train_label = f"if(split = 'train', cast({label_col} AS string), NULL)"
    df, observed = materialize_with_metrics(
        df, labels=F.expr(f"collect_set({train_label})")
    )
    labels = F.array(*map(F.lit, sorted(observed["labels"]))).cast("array<string>")
    if len(observed["labels"]) < 2:
        ones = F.array_repeat(F.lit(1.0), len(observed["labels"]))
        return df.withColumn("chances", F.map_from_arrays(labels, ones))

    features = _with_features(df, tokens, numbers)
    train = features.filter("split = 'train'").select(
        "features", (F.array_position(labels, F.expr(train_label)) - 1).alias("class")
    )
    model = LogisticRegression(
        labelCol="class",
        regParam=penalty,
        standardization=False,
        maxIter=iterations,
        tol=1e-4,
    ).fit(train)
    if model.numClasses == 2:
        model = _strip_training_summary(df.sparkSession, model)
    probabilities = F.map_from_arrays(labels, vector_to_array(F.col("probability")))
    return model.transform(features).select(*df.columns, probabilities.alias("chances"))


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence``; both are null without training data."""
    top_class = (
        "array_max(transform(map_entries(chances), e -> struct(e.value, e.key)))"
    )
    return scored.selectExpr(
        "*",
        f"{top_class}.key AS predicted",
        f"round({top_class}.value, {SCORE_DIGITS}) AS confidence",
    )


def _with_features(
    df: DataFrame, tokens: str | None, numbers: Sequence[str]
) -> DataFrame:
    feature_cols = list(numbers)
    if tokens:
        train = df.filter("split = 'train'")
        vocab_size = max(train.select(F.explode(tokens)).distinct().count(), 1)
        vectorizer = CountVectorizer(
            vocabSize=vocab_size, binary=True, inputCol=tokens, outputCol="bag"
        )
        vectorizer_model = vectorizer.fit(train)
        df = vectorizer_model.transform(df)
        feature_cols = [*feature_cols, "bag"]
    return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload a binary model to drop its summary, which holds the non-serializable session."""
    path = new_scratch_path(spark, "model")
    model.save(path)
    return LogisticRegressionModel.load(path)
