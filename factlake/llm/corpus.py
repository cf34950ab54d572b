"""Corpus tables, each stored as ``<name>.parquet`` in a single folder.

``documents``  ``doc_id``, ``text``, ``lang`` and any other columns
``labels``     ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset of the documents
``benchmark``  ``item_id`` and ``text`` of the test items that must be excluded from training
``pages``      ``page_id``, ``url`` and ``html`` of fetched web pages
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlake.runtime.sizing import spread_if_small

_SMALL_BYTES_PER_CORE = 3 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition a corpus small enough to be read by one task; return a larger one unchanged."""
    return spread_if_small(documents, "doc_id", bytes_per_core=_SMALL_BYTES_PER_CORE)
