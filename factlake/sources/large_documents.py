"""Python fallback parser for the few payloads that may exceed the limits of Spark's JSON parser."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from factlake.functions.json_shapes import Shape, ShapeMismatchError
from factlake.runtime.shipping import ship_library


def parse_large_documents(payloads: DataFrame, shape: Shape) -> DataFrame:
    """Parse each payload into either a typed ``document``, or a ``reason`` and the rejected ``body``."""
    ship_library(payloads.sparkSession)
    document_type = DataType.fromDDL(shape.data_type)
    passthrough_df = payloads.drop("body", "reason")
    schema = StructType(passthrough_df.schema.fields[:]).add("document", document_type)
    parse = partial(
        _parse_batches, shape, to_arrow_type(document_type), passthrough_df.columns
    )
    return payloads.mapInArrow(
        parse, schema.add("reason", "string").add("body", "string")
    )


def _parse_batches(
    shape: Shape,
    document_type: pa.DataType,
    others: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a single-row batch per document, since each one may be very large."""
    for batch in batches:
        for row_index, body in enumerate(batch["body"]):
            document, reason = _parse(shape, body.as_py())
            yield (
                batch.slice(row_index, 1)
                .select(others)
                .append_column("document", pa.array([document], document_type))
                .append_column("reason", pa.array([reason], pa.string()))
                .append_column(
                    "body", pa.array([body if reason else None], pa.string())
                )
            )


def _parse(shape: Shape, body: str) -> tuple[object, str | None]:
    try:
        value = json.loads(
            body,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=_reject_constant,
        )
        return shape.read(value, "$"), None
    except ShapeMismatchError as error:
        return None, str(error)
    except (ValueError, ArithmeticError):
        return None, "not one JSON value"
    except RecursionError:
        return None, "nested too deeply to be read"


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
