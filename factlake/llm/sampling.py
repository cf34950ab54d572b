"""Deterministic, size-limited sampling of labelled documents and holdout fold assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlake.llm.columns import text_or_empty

_SAMPLING_HASH_RANGE = 1 << 52


def assign_fold(num_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its id string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def lot() -> Column:
    """Hash ``doc_id`` to a deterministic sampling key, uniformly distributed in [0, 1)."""
    return (
        F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the ``size`` labelled ids that hash lowest.

    Null ids and null labels are ignored. An id with multiple labels gets their median, rounded
    down. The sampled ids (at most ``size``) are broadcast to avoid shuffling the text.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).dropna()
    # Pre-filter so the single task that applies the limit does not receive tasks x size rows.
    approx_id_count = valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0]
    sampled_labels = (
        valid_labels.filter(lot() * approx_id_count <= 2 * size + 100)
        .groupBy("doc_id")
        .agg(F.floor(F.median("label")).cast("int").alias("label"))
        .orderBy(lot(), "doc_id")
        .limit(size)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id")
