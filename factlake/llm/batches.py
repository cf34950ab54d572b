"""Apply NumPy functions to a text column in chunks to bound worker memory usage."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from factlake.llm.arrays import iter_chunk_slices
from factlake.llm.columns import text_or_empty, with_struct_fields
from factlake.runtime.shipping import ship_library

CHUNK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * CHUNK_BYTES

TextFunction = Callable[[list[str]], Mapping[str, Any]]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and cap the Arrow batch size unless already set.

    A worker and its executor each hold several copies of a batch and its result, and do not release
    that memory afterwards. At Spark's default of 64 MB, this uses hundreds of megabytes per core.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def annotate(documents_df: DataFrame, func: TextFunction, schema: str) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func`` from a list of full document texts."""
    return with_struct_fields(
        documents_df, apply_text_udf(documents_df.sparkSession, func, schema)
    )


def apply_text_udf(spark: SparkSession, func: TextFunction, schema: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF and return a struct column.

    ``func`` is broadcast along with any model it holds, whose size must not depend on the corpus.
    It receives texts of similar length in chunks of about ``CHUNK_BYTES``. Nulls become empty
    strings, and invalid UTF-8 bytes become replacement characters.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        order = np.argsort(sizes, kind="stable")
        result_chunks = [pa.array([], pa.struct(fields))]
        for chunk_slice in iter_chunk_slices(sizes[order], CHUNK_BYTES):
            result = broadcast_func.value(texts.take(order[chunk_slice]).to_pylist())
            columns = [pa.array(result[field.name], field.type) for field in fields]
            result_chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(result_chunks).take(np.argsort(order))

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    text_udf = F.arrow_udf(process_batch, result_type).asNondeterministic()
    return text_udf(F.make_valid_utf8(text_or_empty()))
