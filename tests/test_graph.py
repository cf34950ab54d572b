"""Tests that compare graph traversals with results computed in plain Python."""

from itertools import pairwise
from random import Random

from factlake.operators.graph import connected_components, find_roots
from tests.support import to_sorted_tuples


def test_find_roots_resolves_long_chains(spark):
    edges = [(node, node + 1) for node in range(150)] + [(-1, 150), (-2, 0), (500, 501)]
    roots_df = find_roots(spark.createDataFrame(edges, "node long, parent long"))
    expected_chain = [(node, 150, 150 - node) for node in range(150)]
    assert to_sorted_tuples(roots_df) == [
        (-2, 150, 151),
        (-1, 150, 1),
        *expected_chain,
        (500, 501, 1),
    ]


def test_connected_components_on_shuffled_chain_star_and_random_edges(spark):
    rng = Random(3)
    chain_edges = list(pairwise(rng.sample(range(60), 60)))
    star_edges = [(199, leaf) for leaf in range(100, 199)]
    random_edges = [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges[:5], (300, 300)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )

    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_sorted_tuples(components_df, "node", "component") == expected
