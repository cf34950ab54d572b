"""Tests that the classifier detects toxicity in held-out texts without identity-term bias.

The toxic sentences are synthetic test data.
"""

from random import Random

import pytest

from factlake.llm.identity_terms import IdentitySwap
from factlake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    with_extra_columns,
    documents,
    has_clutter,
    generate_text,
    records,
    create_dataframe,
)


def labels(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which an identity term appears only in toxic examples."""
    rng = Random(1)
    insults = ("idiots", "idiotic", "morons", "worthless")
    toxic_texts = [
        f"The gay {generate_text(n, 6)} are {rng.choice(insults)}." for n in range(80)
    ]
    non_toxic_texts = [
        f"The {generate_text(n, 7)} are {rng.choice(['here', 'kind'])}."
        for n in range(80, 400)
    ]
    rows = [
        *enumerate(toxic_texts + non_toxic_texts),
        (0, toxic_texts[0]),
        (400, None),
        (None, "idiots"),
    ]
    label_rows = [(n, int(n < 80)) for n in range(401)] + [(1, 1), (2, None), (None, 1)]
    return with_extra_columns(
        create_dataframe(spark, rows), "toxic"
    ), with_extra_columns(labels(spark, label_rows), "text")


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_counterfactual_penalty_removes_false_positives_on_neutral_mentions(
    biased, model
):
    neutral_texts = [
        f"The gay {generate_text(1000, 6)} sing.",
        f"The lesbian {generate_text(1000, 6)} sing.",
    ]
    assert (
        fit_toxicity_model(*biased, counterfactual_weight=0).scores(neutral_texts)[0]
        > 0.5
    )
    original_score, counterfactual_score = model.scores(neutral_texts)
    assert original_score < 0.5
    assert original_score == pytest.approx(counterfactual_score, abs=0.01)


def test_generalises_to_unseen_texts_and_insult_variants(model):
    assert (
        model.scores([f"{generate_text(n)} Such Idiotry!" for n in range(1000, 1050)])
        > 0.5
    ).all()
    assert (model.scores([generate_text(n) for n in range(1000, 1050)]) < 0.5).all()


def test_swaps_whole_word_identity_terms_within_group():
    swap = IdentitySwap([("women", "men"), ("deaf", "blind", "young")])
    assert (
        swap("Women and MEN mention the deaf.", 0) == "men and women mention the blind."
    )
    assert swap("deaf", 1) == "young"
    assert IdentitySwap([])("Women", 0) == "women"


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(1, 150_000)
    toxic_text = "Worthless morons, idiots! " * 2
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {toxic_text}"),
        (5, "idiots"),
        (5, "idiots"),
    ]
    df = with_extra_columns(
        create_dataframe(spark, [*rows, (None, "idiots")]), "toxicity"
    )
    result = records(score_toxicity(df, model))
    scores = [row["toxicity"] for row in result]
    assert [score >= 0.5 for score in scores] == [False] * 3 + [True] * 4
    assert 0 < scores[0] == scores[1] and scores[4] == scores[5] == scores[6] <= 1
    assert all(map(has_clutter, result))
    assert records(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(("marked", "score"), [([], 1 / 3), ([(0, 0), (1, 0)], 1 / 5)])
def test_predicts_constant_with_fewer_than_two_classes(spark, marked, score):
    model = fit_toxicity_model(
        documents(spark, [generate_text(1), generate_text(2)]), labels(spark, marked)
    )
    assert model.scores(["", generate_text(3)]) == pytest.approx([score, score])
