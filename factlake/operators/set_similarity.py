"""Exact Jaccard similarity self-join that uses prefix filtering on rare tokens.

Each set's tokens are sorted by global frequency, rarest first. Similar sets overlap enough that
their first two shared tokens fall within a short prefix of both (Chaudhuri, Ganti and Kaushik,
ICDE 2006; Wang, Li and Feng, SIGMOD 2012). Pairs of prefix tokens can therefore serve as join keys
with no false negatives. Candidates are then verified against the full sets. Identical sets are
deduplicated before the search.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.errors import InvalidArgumentError
from factlake.operators.joins import lookup_join, tiled_join
from factlake.runtime.scratch import materialize
from factlake.runtime.sizing import broadcast_aggregate_if_small

# The number of token pairs is quadratic in set size, so larger sets are joined on single tokens.
LARGE_SET_THRESHOLD = 64


def find_similar_pairs(
    items: DataFrame, threshold: Fraction, large_set: int = LARGE_SET_THRESHOLD
) -> DataFrame:
    """Return all pairs (``id_a`` < ``id_b``) with a Jaccard ``similarity`` of at least ``threshold``.

    ``threshold`` must be in (1/2, 1]. ``items`` must have a unique ``id`` and sorted, distinct
    ``tokens``. Empty sets match nothing.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise InvalidArgumentError(
            f"threshold must lie above 0.5 and up to 1, got {threshold}"
        )
    hashed_items = materialize(
        items.selectExpr("id", "tokens", "unhex(md5(to_json(tokens))) AS set_id")
    ).filter("size(tokens) > 0")
    sets = materialize(_sort_tokens_by_frequency(hashed_items))

    def alias_sets(suffix: str) -> DataFrame:
        return sets.selectExpr(f"set_id AS set_{suffix}", f"tokens AS tokens_{suffix}")

    similar_pairs = (
        _generate_candidates(sets, threshold, large_set)
        .join(alias_sets("a"), "set_a")
        .join(alias_sets("b"), "set_b")
        .withColumn("shared", F.expr("size(array_intersect(tokens_a, tokens_b))"))
        .withColumn("either", F.expr("size(tokens_a) + size(tokens_b) - shared"))
        .filter(f"shared * {threshold.denominator}L >= either * {threshold.numerator}L")
        .selectExpr("set_a", "set_b", "shared / either AS similarity")
    )
    identical_pairs = sets.filter("copies > 1").selectExpr(
        "set_id set_a", "set_id set_b", "1D similarity"
    )
    pairs_with_left_id = materialize(
        similar_pairs.unionByName(identical_pairs).join(
            hashed_items.selectExpr("set_id set_a", "id a"), "set_a"
        )
    )
    return (
        tiled_join(
            pairs_with_left_id, hashed_items.selectExpr("set_id set_b", "id b"), "set_b"
        )
        .filter("set_a != set_b OR a < b")
        .selectExpr("least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity")
    )


def _sort_tokens_by_frequency(hashed_items: DataFrame) -> DataFrame:
    """Deduplicate sets, counting their ``copies``, and sort their tokens by ascending frequency."""
    set_tokens = (
        hashed_items.groupBy("set_id", "tokens")
        .agg(F.count("*").alias("copies"))
        .selectExpr("set_id", "copies", "explode(tokens) AS token")
    )
    frequencies = set_tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    return (
        lookup_join(set_tokens, broadcast_aggregate_if_small(frequencies), ["token"])
        .groupBy("set_id", "copies")
        .agg(
            F.expr("sort_array(collect_list(struct(frequency, token))).token AS tokens")
        )
    )


def _generate_candidates(
    sets: DataFrame, threshold: Fraction, large_set: int
) -> DataFrame:
    """Return the pairs of sets that pass the prefix, positional and bitmap filters.

    A key's ``room`` is an upper bound on the overlap of two sets for which it is the first shared
    key. ``bits`` is a 64-bit signature in which each token flips one bit, so the Hamming distance
    between signatures is a lower bound on the number of differing tokens. This prunes nearly all
    false positives before they are shuffled.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    pair_keys_sql = """flatten(transform(sequence(1, least(spare + 1, size - 1)), second ->
        transform(sequence(0, second - 1), first ->
            struct(xxhash64(tokens[first], tokens[second]) AS key, size - second + 1 AS room))))"""
    single_keys_sql = """transform(sequence(0, spare), first ->
        struct(xxhash64(tokens[first]) AS key, size - first AS room))"""
    signature_sql = "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, pmod(hash(token), 64)))"
    prefix_keys = materialize(
        sets.selectExpr(
            "set_id", "tokens", "size(tokens) AS size", f"{signature_sql} AS bits"
        )
        .selectExpr(
            "*", f"int(size * {denominator - numerator}L div {denominator}) AS spare"
        )
        .selectExpr(
            "set_id",
            "size",
            "bits",
            f"""inline(concat(
                if(size BETWEEN 2 AND {int(large_set / threshold)}, {pair_keys_sql}, array()),
                if(size > {large_set}, {single_keys_sql}, array())))""",
        )
    )

    def alias_keys(suffix: str) -> DataFrame:
        return prefix_keys.toDF(
            f"set_{suffix}", f"size_{suffix}", f"bits_{suffix}", "key", f"room_{suffix}"
        )

    max_overlap_sql = (
        "least(room_a, room_b, (size_a + size_b - bit_count(bits_a ^ bits_b)) div 2)"
    )
    overlap_filter = f"{max_overlap_sql} * {numerator + denominator} >= (size_a + size_b) * {numerator}L"
    candidates = tiled_join(alias_keys("a"), alias_keys("b"), "key").filter(
        f"{overlap_filter} AND set_a < set_b"
    )
    return candidates.select("set_a", "set_b").distinct()
