"""Bloom filters for pruning non-matching rows before a shuffle, for key sets of any size.

The filter is stored as a table in which each key sets three bits in one 64-bit word. The number of
words is fixed, so it can always be broadcast. There are no false negatives; adding keys only lets
more false positives through to the exact comparison that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIEVE_WORDS = 1 << 20

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (40, 48, 56)
)


def build_bloom_filter(keys: DataFrame, hash_sql: str) -> DataFrame:
    """Build a Bloom filter over ``hash_sql``, a SQL expression that yields a 64-bit key hash."""
    hashes = keys.selectExpr(f"{hash_sql} AS _hash")
    word_index = F.pmod("_hash", F.lit(SIEVE_WORDS)).alias("_word")
    return hashes.groupBy(word_index).agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))


def with_may_match(
    rows: DataFrame, bloom_filter: DataFrame, hash_sql: str
) -> DataFrame:
    """Add ``may_match``, which is false only if the row's hash is definitely not in the filter."""
    same_word = F.pmod("_hash", F.lit(SIEVE_WORDS)) == F.col("_word")
    probed = rows.withColumn("_hash", F.expr(hash_sql)).join(
        F.broadcast(bloom_filter), same_word, "left"
    )
    return probed.selectExpr(
        *rows.columns, f"((_bits | {_BIT_MASK_SQL}) = _bits) IS TRUE AS may_match"
    )
