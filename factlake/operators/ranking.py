"""Select the top N rows per group.

Spark plans a ``row_number`` filter as a window group limit on both sides of the shuffle, so each
map task emits at most N rows per group. A skewed group is therefore never sent to one task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    ``partition_by`` takes SQL expressions and ``order_by`` takes SQL sort expressions. Nulls sort
    lowest.
    """
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {int(n)}")


def first_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, partition_by, order_by, 1, "_place").drop("_place")
