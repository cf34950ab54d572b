"""Check SimHash fingerprints, BK-tree search and near-duplicate groups against brute force."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factlake.errors import InvalidArgumentError
from factlake.llm import bk_tree
from factlake.llm.hamming_links import hamming_components
from factlake.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from factlake.runtime import sizing
from tests.llm import plain
from tests.llm.corpora import (
    with_extra_columns,
    documents,
    has_clutter,
    generate_text,
    records,
    create_dataframe,
)


def generate_clustered_fingerprints(seed):
    """Return distinct int64 fingerprints forming a dense cluster, a long chain and outliers."""
    rng = Random(seed)

    def sample_bitmask(bits, count):
        return sum(1 << bit for bit in rng.sample(bits, count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(chain[-1] ^ sample_bitmask(range(64), rng.choice([3, 3, 3, 3, 4])))
    cluster = [
        centre ^ sample_bitmask(range(0, 64, 3), rng.randint(1, 7)) for _ in range(500)
    ]
    outliers = [rng.getrandbits(64) for _ in range(50)]
    return np.array(sorted({*chain, *cluster, *outliers}), np.uint64).view(np.int64)


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\x85\xa0😀"))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text) % (1 << 64) == plain.simhash(text)


def test_bk_tree_search_finds_all_matches_without_visiting_all_nodes(monkeypatch):
    values = generate_clustered_fingerprints(1)
    tree_sizes = np.array([len(values)])
    tree_ids = np.zeros(len(values), int)
    parents = bk_tree.build_trees(values, tree_sizes)
    edges = set(
        zip(parents[1:], bk_tree.hamming(values[1:], values[parents[1:]]), strict=True)
    )
    assert len(edges) == len(values) - 1
    expected = {
        tuple(pair)
        for pair in np.argwhere(bk_tree.hamming(values[:, None], values) <= 3)
    }

    comparison_counts, hamming = [], bk_tree.hamming
    monkeypatch.setattr(bk_tree, "_FRONTIER", 500)
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    matches = bk_tree.search_trees(values, parents, tree_sizes, values, tree_ids, 3)
    assert {
        pair for probes, nodes in matches for pair in zip(probes, nodes, strict=True)
    } == expected
    assert sum(comparison_counts) < len(values) ** 2 / 2


@pytest.mark.parametrize(
    ("radius", "shard_size", "broadcast"), [(3, 4, True), (2, 2, False)]
)
def test_bucket_sharding_preserves_connected_components(
    spark, monkeypatch, configure, radius, shard_size, broadcast
):
    if not broadcast:
        monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    values = generate_clustered_fingerprints(radius).tolist()
    df = create_dataframe(spark, [(value,) for value in values], "fingerprint long")
    result = (
        hamming_components(df, radius, 1, shard_size)
        .select("node", "component")
        .collect()
    )
    expected = plain.connected_components({value: value for value in values}, radius)
    assert sorted(result) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


LONG_TEXT = generate_text(1, 50_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, LONG_TEXT),
    (5, f"{LONG_TEXT} and a little more"),
    (6, "Two Words"),
    (6, "Two Words"),
    (7, "two\twords"),
    (8, generate_text(2)),
    (None, generate_text(2)),
    (None, generate_text(3)),
]


def test_groups_edge_case_rows(spark):
    result = records(
        group_near_duplicates(
            with_extra_columns(create_dataframe(spark, EDGE_CASE_ROWS), "component_id")
        )
    )
    assert [row["component_id"] for row in result[:9]] == [1, 1, 1, 4, 4, 6, 6, 6, 8]
    assert {row["component_id"] for row in result[9:]} == {8, None}
    assert [row["fingerprint"] for row in result[:3]] == [0, 0, 0]


def test_deduplication_keeps_one_row_per_group(spark):
    df = with_extra_columns(create_dataframe(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(df)
    result = records(deduplicated_df)
    assert deduplicated_df.columns == df.columns
    assert [(row["doc_id"], row["text"]) for row in result] == [
        EDGE_CASE_ROWS[n] for n in (0, 3, 5, 8, 10)
    ]
    assert all(map(has_clutter, result))


def test_empty_input_produces_no_groups(spark):
    assert records(group_near_duplicates(documents(spark, []))) == []


def test_rejects_invalid_config():
    with pytest.raises(InvalidArgumentError):
        SimHashConfig(max_distance=63)
