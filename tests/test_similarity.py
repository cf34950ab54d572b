"""Tests comparing nearest-neighbour search and set similarity with brute-force results."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from numpy.linalg import norm

from factlake.errors import InvalidArgumentError
from factlake.functions.text import normalize_alphanumeric, trigrams
from factlake.operators.neighbours import nearest_neighbours
from factlake.operators.set_similarity import find_similar_pairs
from tests.support import to_sorted_tuples


@pytest.mark.usefixtures("many_partitions")
def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    groups = [
        np.vstack(
            [
                rng.normal(size=(200, 3)),
                np.zeros((100, 3)),
                rng.normal(2, 1e-6, (40, 3)),
                rng.normal(0, 1e4, (5, 3)),
            ]
        ),
        rng.integers(0, 3, (50, 3)).astype(float),
        rng.normal(size=(3, 3)),
        np.ones((1, 3)),
    ]
    rows = [
        (g, key, *p)
        for g, group in enumerate(groups)
        for key, p in enumerate(group.tolist())
    ]
    points_df = spark.createDataFrame(
        rows, "year int, id int, x double, y double, z double"
    )
    actual = to_sorted_tuples(
        nearest_neighbours(points_df, "year", "id", "xyz", 4, block_points=6, fan_out=3)
    )

    expected = {
        (key, year, rank): distance
        for year, members in enumerate(groups)
        for key, point in enumerate(members)
        for rank, distance in enumerate(sorted(norm(members - point, axis=1))[1:5], 1)
    }
    assert {row[:3]: row[4] for row in actual} == pytest.approx(expected)
    distinct_pairs = {
        (key, year, neighbour)
        for key, year, _, neighbour, _ in actual
        if key != neighbour
    }
    assert len(distinct_pairs) == len(actual)
    for key, year, _, neighbour, distance in actual:
        assert distance == pytest.approx(
            norm(groups[year][key] - groups[year][neighbour])
        )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(5, 9)])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = Random(7)
    vocabulary = [f"t{i}" for i in range(60)]
    token_sets = [set(rng.sample(vocabulary, size)) for size in range(30)]
    for _ in range(220):
        token_sets.append(
            rng.choice(token_sets) ^ set(rng.sample(vocabulary, rng.randrange(4)))
        )
    items_df = spark.createDataFrame(
        enumerate(map(sorted, token_sets)), "id int, tokens array<string>"
    )

    expected = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(token_sets), 2)
        if left and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    assert (
        to_sorted_tuples(find_similar_pairs(items_df, threshold, large_set=12))
        == expected
    )


def test_trigrams_split_on_unicode_code_points(spark):
    names_df = spark.sql(
        "VALUES (1, 'A-b'), (2, 'É𠀀 x, 1!'), (3, 'aaaa') AS t(id, name)"
    )
    normalized_df = names_df.withColumn("bare", normalize_alphanumeric("name"))
    actual = to_sorted_tuples(normalized_df.select("id", trigrams("bare")))
    assert actual == [(1, []), (2, ["é𠀀x", "𠀀x1"]), (3, ["aaa"])]


def test_similarity_threshold_of_one_half_is_rejected(spark):
    with pytest.raises(InvalidArgumentError):
        find_similar_pairs(spark.range(0), Fraction(1, 2))
