"""Tests for fitting the ordinal quality model and grading held-out documents."""

import numpy as np
import pytest

from factlake.llm.linear import minimise
from factlake.llm.ordinal_quality import fit_ordinal_model, grade_documents
from tests.llm.corpora import (
    with_extra_columns,
    documents,
    has_clutter,
    generate_text,
    records,
    create_dataframe,
)

GRADES = (1, 2, 4, 5)


def graded_text(number):
    """Generate text in which lower grades have more uppercase words ending in "!!"."""
    words = generate_text(number, 60).split()
    n_uppercase = 18 * (3 - number % 4)
    return " ".join(
        [*(f"{word.upper()}!!" for word in words[:n_uppercase]), *words[n_uppercase:]]
    )


def create_ratings_df(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, graded_text(n)) for n in range(200)] + [
        (0, graded_text(0)),
        (200, None),
        (None, "x"),
    ]
    rating_rows = [(n, GRADES[n % 4]) for n in range(201)] + [
        (1, 2),
        (1, 5),
        (2, None),
        (None, 9),
    ]
    return fit_ordinal_model(
        with_extra_columns(create_dataframe(spark, rows), "grade"),
        with_extra_columns(create_ratings_df(spark, rating_rows), "text"),
    )


def test_predicts_grades_of_held_out_documents(spark, model):
    assert model.grades.tolist() == list(GRADES)
    assert (np.diff(model.thresholds) > 0).all()
    held_out_df = documents(spark, map(graded_text, range(1000, 1100)))
    for row in records(grade_documents(held_out_df, model, min_grade=3)):
        grade = GRADES[row["doc_id"] % 4]
        assert row["expected_grade"] == pytest.approx(grade, abs=0.5)
        assert row["selected"] == (row["tail_probability"] >= 0.5) == (grade >= 3)


def test_tail_probabilities_decrease_from_one_to_zero(model):
    tail_probs = model.tails([graded_text(n) for n in range(8)])
    assert (tail_probs[:, 0] == 1).all() and (tail_probs[:, -1] == 0).all()
    assert (np.diff(tail_probs) < 0).all()


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text(1, 150_000)),
        (5, generate_text(2)),
        (5, generate_text(2)),
    ]
    df = with_extra_columns(
        create_dataframe(spark, [*rows, (None, generate_text(2))]), "selected"
    )
    result = records(grade_documents(df, model, min_grade=3))
    assert [row["selected"] for row in result] == [False] * 3 + [True] * 4
    assert [row["expected_grade"] for row in result[:3]] == [1, 1, 1]
    assert len({row["expected_grade"] for row in result[4:]}) == 1
    assert all(map(has_clutter, result))
    assert records(grade_documents(documents(spark, []), model, 3)) == []


@pytest.mark.parametrize(("rated", "grade"), [([], 0), ([(0, 7), (1, 7)], 7)])
def test_predicts_constant_with_fewer_than_two_distinct_grades(spark, rated, grade):
    df = documents(spark, [generate_text(1), generate_text(2)])
    result = records(
        grade_documents(
            df, fit_ordinal_model(df, create_ratings_df(spark, rated)), min_grade=1
        )
    )
    assert {(row["expected_grade"], row["selected"]) for row in result} == {
        (grade, grade >= 1)
    }


def test_minimise_solves_least_squares():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 10))
    solution = rng.normal(size=10)

    def objective(x):
        residuals = matrix @ (x - solution)
        return residuals @ residuals, 2 * matrix.T @ residuals

    assert minimise(objective, np.zeros(10)) == pytest.approx(solution, abs=1e-2)
