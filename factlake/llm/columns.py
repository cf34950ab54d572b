"""Column expressions for text processing that evaluate each expensive step once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters allowed in a term, for use inside a regex character class.
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("hash")
    )


def extract_terms(text: Column) -> Column:
    """Split a text into lowercase alphanumeric terms."""
    return F.array_remove(F.split(F.lower(text), f"[^{TERM_CHARACTERS}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced.

    An expression inside a ``transform`` or ``filter`` lambda is evaluated for every element, and
    the optimizer may inline a column's definition there. Lambda variables are never inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a ``select`` expression in a generator so downstream filters do not recompute it."""
    return F.explode(F.array(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names."""
    temp_name = unique_column_name(df, "result")
    df = df.select("*", struct_col.alias(temp_name))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the exclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n)
    elements.
    """

    def prefix_sums(values: Column, start: Column) -> Column:
        all_but_last = F.slice(values, 1, F.size(values) - 1)
        return F.aggregate(
            all_but_last,
            F.array(start).cast("array<int>"),
            lambda acc, value: F.concat(acc, F.array(F.element_at(acc, -1) + value)),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 8
        block_starts = F.sequence(F.lit(1), F.size(values), block_size)
        return F.transform(
            block_starts, lambda start: F.slice(values, start, block_size)
        )

    def blockwise_prefix_sums(blocks: Column) -> Column:
        sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        return let(
            let(sums, lambda values: prefix_sums(values, F.lit(0))),
            lambda offsets: F.flatten(F.zip_with(blocks, offsets, prefix_sums)),
        )

    return let(let(numbers, split_into_blocks), blockwise_prefix_sums)
