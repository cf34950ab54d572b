"""Join and union helpers that complement the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.runtime.scratch import materialize_with_metrics
from factlake.runtime.sizing import broadcast_if_small

TILE_ROWS = 512


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which is not the case for a lookup just aggregated on the join keys. Null-safe keys
    force a separate shuffle. Null keys still match nothing, and a small lookup is still broadcast.
    """
    return join_null_safe(df, lookup.dropna(subset=list(keys)), keys, how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute the output evenly.

    AQE detects skew from input bytes, so it misses keys that are small on both sides but have a
    huge cross product. This join hashes each key's left rows into salt buckets (tiles) of about
    ``tile_rows`` rows and replicates its right rows to every tile.

    The sides are joined on the key's hash, and the key itself is compared afterwards. Otherwise
    Spark would reshuffle keys with a floating-point field and then coalesce the small tiles.
    """
    tile_counts = left.groupBy(key).agg(
        F.expr(f"ceil(count(*) / {tile_rows}) AS _tiles")
    )
    hot_keys, metrics = materialize_with_metrics(
        tile_counts.filter("_tiles > 1"), keys=F.count("*")
    )
    if not metrics["keys"]:
        return left.join(right, key)

    left_salt_sql = f"pmod(xxhash64({', '.join(left.columns)}), coalesce(_tiles, 1))"
    right_salt_sql = "explode(sequence(0L, coalesce(_tiles, 1) - 1))"
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        with_counts = lookup_join(df, broadcast_if_small(hot_keys), [key], "left")
        salted = with_counts.selectExpr(
            *df.columns, f"xxhash64({key}) AS _hash", f"{salt_sql} AS _tile"
        )
        return salted.repartition(num_partitions, "_hash", "_tile")

    salted_right = salt_and_repartition(right, right_salt_sql).withColumnRenamed(
        key, "_other"
    )
    joined = salt_and_repartition(left, left_salt_sql).join(
        salted_right, ["_hash", "_tile"]
    )
    return joined.filter(f"{key} BETWEEN _other AND _other").drop(
        "_hash", "_tile", "_other"
    )
