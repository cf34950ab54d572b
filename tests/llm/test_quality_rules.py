"""Tests for text quality metrics and learned rules that filter out low-quality documents."""

from random import Random

import numpy as np
from pyspark.sql import functions as F

from factlake.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from factlake.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm import plain
from tests.llm.corpora import (
    with_extra_columns,
    documents,
    has_clutter,
    generate_text,
    records,
    create_dataframe,
)
from tests.support import get_physical_plan

HIGH_UPPERCASE_RULES = DecisionList((Rule((Condition("capital_share", True, 0.5),)),))


def labels(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, quality int")


def test_counts_match_reference_implementation(spark):
    rng = Random(1)
    fragments = (
        "a ",
        "a ",
        "b ",
        "A",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "#",
        "<|",
        "😀",
        "a b\n",
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(600)]
    for row in records(evaluate_quality(documents(spark, texts), DecisionList())):
        expected = plain.base_counts(row["text"])
        assert {name: row[name] for name in expected} == expected


def test_counts_character_classes_and_lines(spark):
    (row,) = records(
        evaluate_quality(
            documents(spark, ['Él dijo "42."\n\n世界 #x\n']), DecisionList()
        )
    )
    columns = ("n_capitals", "n_digits", "n_punctuation", "n_lines", "n_sentence_lines")
    assert [row[column] for column in columns] == [1, 2, 4, 2, 1]


def test_base_rule_threshold_boundaries(spark):
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        "x " * 30 + generate_text(1, 30),
        "x " * 31 + generate_text(1, 30),
    ]
    result = records(evaluate_quality(documents(spark, texts), DecisionList()))
    assert [row["base_failed"] for row in result] == [True, False, False, True]
    assert [row["kept"] for row in result] == [False, True, True, False]


def test_sequential_covering_learns_conjunction_despite_label_noise():
    rng = np.random.default_rng(1)
    features = {name: rng.random(4000) for name in "abcd"}
    is_low_quality = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    decision_list = learn_decision_list(
        features, is_low_quality ^ (rng.random(4000) < 0.03), 0.8, 10
    )
    rules = [
        {(c.measure, c.above, round(c.threshold, 1)) for c in rule.conditions}
        for rule in decision_list.rules
    ]
    assert rules == [{("a", True, 0.8)}, {("b", False, 0.3), ("c", True, 0.6)}]


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(1)
    features = {"a": rng.random(2000), "constant": np.ones(2000)}
    assert learn_decision_list(features, rng.random(2000) < 0.2, 0.8, 3).rules == ()


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        tuple(Rule((Condition("id", True, threshold),)) for threshold in (1, 0))
    )
    result = spark.range(3).select(rules.first_match({"id": F.col("id")})).collect()
    assert [row[0] for row in result] == [None, "id > 0", "id > 1"]


def test_learned_rules_generalise_to_held_out_documents(spark):
    def make_text(seed):
        corruptions = {0: str.upper, 1: lambda text: text.replace(" ", " 1999 ")}
        return corruptions.get(seed % 5, str)(generate_text(seed, 60 + seed % 37))

    rows = [(n, make_text(n)) for n in range(200)] + [
        (0, make_text(0)),
        (200, None),
        (None, make_text(2)),
    ]
    label_rows = [(n, int(n % 5 > 1)) for n in range(201)] + [
        (3, 1),
        (4, None),
        (None, 0),
    ]
    documents_df = with_extra_columns(create_dataframe(spark, rows), "quality")
    labels_df = with_extra_columns(labels(spark, label_rows), "text")
    rules = learn_quality_rules(documents_df, labels_df, max_examples=150)
    result = records(
        drop_low_quality(documents(spark, map(make_text, range(1000, 1100))), rules)
    )
    assert [row["doc_id"] for row in result] == [n for n in range(100) if n % 5 > 1]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 100_000),
        (4, generate_text(1).upper()),
        (5, generate_text(1, 100_000)),
    ]
    df = with_extra_columns(
        create_dataframe(
            spark, [*rows, *[(6, generate_text(2))] * 2, (None, generate_text(3))]
        ),
        "kept",
        "n_words",
    )
    evaluated_rows = records(evaluate_quality(df, HIGH_UPPERCASE_RULES))
    assert [row["kept"] for row in evaluated_rows] == [False] * 4 + [True] * 4
    filtered_rows = records(drop_low_quality(df, HIGH_UPPERCASE_RULES))
    assert [row["doc_id"] for row in filtered_rows] == [5, 6, 6, None]
    assert list(filtered_rows[0]) == df.columns
    assert all(has_clutter(row) and row["kept"] == "kept" for row in filtered_rows)


def test_handles_empty_input(spark):
    rules = learn_quality_rules(documents(spark, []), labels(spark, []))
    assert rules == DecisionList()
    assert records(evaluate_quality(documents(spark, []), rules)) == []


def test_filter_plan_computes_counts_once_without_python_udf_or_shuffle(
    spark, data_root
):
    df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = get_physical_plan(drop_low_quality(df, HIGH_UPPERCASE_RULES))
    assert plan.count("sort_array(") == 1
    assert "Exchange" not in plan and "Python" not in plan
