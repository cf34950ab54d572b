"""Tests that the containment search matches a brute-force comparison of all documents and items."""

from random import Random

import pytest

from factlake.definitions import load_definition
from factlake.errors import InvalidArgumentError
from factlake.llm.decontamination import (
    _sketch_benchmark_items,
    drop_contaminated,
    find_leaks,
)
from factlake.llm.queries import benchmark_leaks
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
from tests.support import assert_same_rows, run_sql

BENCHMARK_ITEM = generate_text(1, 24)


def benchmark(spark, rows):
    return create_dataframe(spark, rows, "item_id long, text string")


def leaks_of(row):
    return [(leak["item_id"], leak["containment"]) for leak in row["leaks"]]


@pytest.mark.parametrize(("threshold", "broadcast"), [(0.8, True), (0.5, False)])
def test_matches_brute_force(spark, configure, monkeypatch, threshold, broadcast):
    if not broadcast:
        monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(1)
    items = [
        f"Which of the following is true? {generate_text(i, rng.randint(1, 90))}"
        for i in range(30)
    ]
    texts = []
    for i in range(150):
        words = rng.choice(items).upper().split()
        excerpt = " , ".join(words[: round(len(words) * rng.uniform(0.4, 1.1))])
        texts.append(
            f"{generate_text(1000 + i, rng.randint(0, 300))} {excerpt} {generate_text(i + 2000, 9)}"
        )

    benchmark_df = benchmark(spark, list(enumerate(items)))
    results = records(
        find_leaks(documents(spark, texts), benchmark_df, threshold=threshold)
    )
    scores = [[plain.containment(item, text) for item in items] for text in texts]
    expected = [
        [pair for pair in enumerate(row) if pair[1] >= threshold] for row in scores
    ]
    assert list(map(leaks_of, results)) == expected
    assert (
        sum(threshold <= score < threshold + 0.1 for row in scores for score in row) > 5
    )


def test_sketches_exclude_shared_template(spark):
    template = "Read the passage and say which of the following statements is true"
    items = [
        (item_id, f"{template} {generate_text(item_id, 20)}") for item_id in range(200)
    ]
    benchmark_df = benchmark(spark, items)
    sketch_hashes = [
        value
        for row in _sketch_benchmark_items(benchmark_df, 5, 0.8).collect()
        for value in row.sketch
    ]
    assert len(sketch_hashes) == len(set(sketch_hashes))
    results = records(
        find_leaks(
            documents(spark, [f"{template} {generate_text(999)}", items[7][1]]),
            benchmark_df,
        )
    )
    assert list(map(leaks_of, results)) == [[], [(7, 1.0)]]


def test_finds_short_items_in_longer_documents(spark, tmp_path):
    # The questions are synthetic test data.
    items = [
        "Zyxa",
        "Name it",
        "Who wrote that?",
        "What is two squared?",
        "天很蓝，为什么？",
        BENCHMARK_ITEM,
    ]
    texts = [
        f"{generate_text(2)} {item} {generate_text(3)}"
        for item in [*items, "What is two cubed? It name"]
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark, list(enumerate(items))).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = benchmark_leaks(spark, str(tmp_path))
    assert [row["item_ids"] for row in records(result_df)] == [*"012345", ""]
    assert_same_rows(
        result_df, run_sql(str(tmp_path), load_definition("benchmark_leaks"))
    )


def test_handles_edge_case_rows(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM.upper()),
        (3, None),
        (4, "?!"),
        (5, "Yes"),
        (None, "No"),
    ]
    at_threshold, below_threshold = (
        " ".join(BENCHMARK_ITEM.split()[:count]) for count in (20, 19)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(2, 100_000)} {BENCHMARK_ITEM}"),
        (4, at_threshold),
        (4, at_threshold),
        (4, below_threshold),
        (5, "yes."),
        (6, "Yes or no"),
        (None, "no"),
    ]
    docs_df = with_extra_columns(create_dataframe(spark, rows), "leaks")
    benchmark_df = with_extra_columns(benchmark(spark, items))
    results = records(find_leaks(docs_df, benchmark_df))
    assert len(results) == len(rows)
    assert {row["text"]: leaks_of(row) for row in results if row["contaminated"]} == {
        rows[2][1]: [(1, 1.0), (2, 1.0)],
        at_threshold: [(1, 0.8), (2, 0.8)],
        "yes.": [(5, 1.0)],
        "Yes or no": [(None, 1.0), (5, 1.0)],
        "no": [(None, 1.0)],
    }
    assert all(map(has_clutter, results))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row["text"] for row in records(clean_df)] == [None, "", below_threshold]


def test_handles_empty_tables(spark):
    assert (
        records(
            find_leaks(documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)]))
        )
        == []
    )
    (row,) = records(
        find_leaks(documents(spark, [BENCHMARK_ITEM]), benchmark(spark, []))
    )
    assert (row["contaminated"], row["leaks"]) == (False, [])


def test_rejects_zero_threshold(spark):
    with pytest.raises(InvalidArgumentError):
        find_leaks(documents(spark, []), benchmark(spark, []), threshold=0)
