"""Quality filtering with two fixed thresholds and interpretable rules learned from labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.llm.columns import evaluate_once, text_or_empty, with_struct_fields
from factlake.llm.decision_list import DecisionList, learn_decision_list
from factlake.llm.sampling import sample_labelled_documents, lot
from factlake.llm.text_statistics import quality_measures, text_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that identify documents whose ``quality`` in ``labels`` is 0.

    Collects about a dozen metrics per document for at most ``max_examples`` labelled documents.
    Documents that fail the fixed thresholds are excluded, so the rules target the remaining
    low-quality ones. If either class is missing, the list is empty and only the thresholds apply.
    """
    sample_df = _with_statistics(
        sample_labelled_documents(documents, labels, "quality", max_examples)
    )
    metric_names, metric_cols = zip(*quality_measures().items(), strict=True)
    example = F.struct("base_failed", "label", F.array(*metric_cols).alias("values"))
    deduplicated_df = sample_df.groupBy("doc_id").agg(F.min(example).alias("example"))
    rows = sorted(
        deduplicated_df.select(lot(), "doc_id", "example.*")
        .filter("NOT base_failed")
        .collect()
    )
    features = np.array([row["values"] for row in rows]).reshape(
        len(rows), len(metric_names)
    )
    is_low_quality = np.array([row["label"] == 0 for row in rows], bool)
    return learn_decision_list(
        dict(zip(metric_names, features.T)), is_low_quality, min_precision, min_support
    )


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``text_statistics`` counts and quality check results to every row, without a shuffle.

    ``base_failed``  the text has fewer than 50 words, or over half are in repeated windows
    ``rejected_by``  the first matching learned rule, or null
    ``kept``         the row passes the base checks and matches no rule

    A null text has no words, so it fails the base checks. Duplicate rows get the same result.
    """
    evaluated_df = _with_statistics(documents).withColumn(
        "rejected_by", rules.first_match(quality_measures())
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    nested_df = documents.select("text", F.struct("*").alias("row"))
    return evaluate_quality(nested_df, rules).filter("kept").select("row.*")


def _with_statistics(documents: DataFrame) -> DataFrame:
    stats_df = with_struct_fields(
        documents, evaluate_once(text_statistics(text_or_empty()))
    )
    word_count = F.col("n_words")
    repeated_count = F.col("n_repeat_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeated_count > MAX_REPEATED_PERCENT * word_count
    )
    return stats_df.withColumn("base_failed", base_failed)
