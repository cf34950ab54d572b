"""Document quality grading with cumulative-link ordinal regression on hashed text features.

    P(grade >= k) = sigmoid(weights . features - threshold_k)

All grades share the weights and the thresholds increase, so the probabilities of successive grades
never cross (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from factlake.llm.batches import annotate
from factlake.llm.linear import SparseRows, collect_examples, minimise, sigmoid
from factlake.llm.sampling import sample_labelled_documents
from factlake.llm.words import CAPITAL, DIGIT, Words, hashes_to_buckets, mix_hash

HASH_BITS = 17

# Lookback window, in words, for finding a word's previous occurrence.
_MAX_REPEAT_DISTANCE = 32
_MAX_SHAPE_LENGTH = 20


@dataclass(frozen=True)
class OrdinalModel:
    """Ascending ``grades``, the thresholds between adjacent grades, and the shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: list[str]) -> np.ndarray:
        """Return P(grade >= k) for each text and grade k, followed by a column of zeros."""
        scores = _extract_features(texts).times(self.weights)
        return sigmoid(scores[:, None] - _pad_thresholds(self.thresholds))


def fit_ordinal_model(
    documents: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 10_000,
    max_entries: int = 4_000_000,
    l2: float = 0.1,
) -> OrdinalModel:
    """Fit the model to ``ratings`` (``doc_id``, integer ``grade``) by maximum likelihood.

    The sample contains at most ``max_examples`` full documents, or fewer if their total feature
    count exceeds ``max_entries``. The model only predicts grades present in the sample. With a
    single grade it always predicts that grade, and with an empty sample it predicts 0.
    """
    sample_df = sample_labelled_documents(documents, ratings, "grade", max_examples)
    features_df = annotate(
        sample_df, _feature_columns, SparseRows.schema("feature")
    ).drop("text")
    examples = collect_examples(features_df, max_entries)
    grades, ranks = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            np.array([grades.sum()]), np.empty(0), np.zeros(1 << HASH_BITS)
        )
    return OrdinalModel(
        grades, *_fit(SparseRows.from_arrow(examples, "feature"), ranks, l2)
    )


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the model's predictions for each document's full text, without a shuffle.

    ``expected_grade``    the mean of the predicted grade distribution
    ``tail_probability``  the probability that the grade is at least ``min_grade``
    ``selected``          whether that probability is at least ``min_probability``

    Null texts and texts without words get the lowest grade with probability 1. Duplicate rows get
    the same result.
    """
    grade_fn = partial(_grade_batch, model, min_grade, min_probability)
    schema = "expected_grade double, tail_probability double, selected boolean"
    return annotate(documents, grade_fn, schema)


def _grade_batch(
    model: OrdinalModel, min_grade: int, min_probability: float, texts: list[str]
) -> dict:
    tail_probs = model.tails(texts)
    tail_probs[[not any(map(str.isalnum, text)) for text in texts], 1:] = 0
    min_grade_probs = tail_probs[:, np.searchsorted(model.grades, min_grade)]
    return {
        "expected_grade": ((tail_probs[:, :-1] - tail_probs[:, 1:]) * model.grades).sum(
            axis=1
        ),
        "tail_probability": min_grade_probs,
        "selected": min_grade_probs >= min_probability,
    }


def _fit(
    features: SparseRows, ranks: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights. Threshold gaps are fitted in log space to preserve ordering."""
    num_thresholds = int(ranks.max())
    num_features = 1 << HASH_BITS

    def get_increments(parameters: np.ndarray) -> np.ndarray:
        return np.concatenate(
            (parameters[:1], np.exp(np.minimum(parameters[1:num_thresholds], 20)))
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[num_thresholds:]
        increments = get_increments(parameters)
        thresholds = _pad_thresholds(np.cumsum(increments))
        scores = features.times(weights)
        p_at_least = sigmoid(scores - thresholds[ranks])
        p_above = sigmoid(scores - thresholds[ranks + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower_term = p_at_least * (1 - p_at_least) / likelihood
        upper_term = p_above * (1 - p_above) / likelihood
        threshold_grad = np.bincount(
            ranks, lower_term, num_thresholds + 2
        ) - np.bincount(ranks + 1, upper_term, num_thresholds + 2)
        increment_grad = np.cumsum(threshold_grad[num_thresholds:0:-1])[
            ::-1
        ] * np.concatenate(([1], increments[1:]))
        weight_grad = (
            features.transposed_times(upper_term - lower_term, num_features)
            + l2 * weights
        )
        loss = -np.log(likelihood).sum() + l2 / 2 * np.square(weights).sum()
        return loss, np.concatenate((increment_grad, weight_grad))

    empirical_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    initial_thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
    initial_params = np.concatenate(
        (
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
            np.zeros(num_features),
        )
    )
    fitted_params = minimise(objective, initial_params)
    return np.cumsum(get_increments(fitted_params)), fitted_params[num_thresholds:]


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate(([-np.inf], thresholds, [np.inf]))


def _feature_columns(texts: list[str]) -> dict:
    return _extract_features(texts).to_arrow("feature")


def _extract_features(texts: list[str]) -> SparseRows:
    """Hash four features per word: the word, its shape, trailing separator and repeat distance.

    Values are square roots of relative frequencies, so each feature group has unit L2 norm.
    """
    words = Words(texts)
    text_ends = words.origins[words.rows + 1] - 1
    separator_ends = np.minimum(np.append(words.starts[1:], text_ends[-1:]), text_ends)
    feature_groups = (
        words.hashes,
        _word_shapes(words),
        words.hash_between(words.ends, separator_ends),
        _repeat_distances(words),
    )
    columns = [
        hashes_to_buckets(mix_hash(group, salt), HASH_BITS)
        for salt, group in enumerate(feature_groups)
    ]
    rows = np.tile(words.rows, len(feature_groups))
    counts = SparseRows.counting(len(texts), rows, np.concatenate(columns))
    return replace(counts, values=np.sqrt(counts.values / words.counts[counts.rows]))


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each word's length, uppercase count (0, 1 or more) and whether it has a digit."""
    lengths = np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH)
    uppercase_counts = np.minimum(words.count_in_words(CAPITAL), 2)
    return (lengths * 3 + uppercase_counts) * 2 + (words.count_in_words(DIGIT) > 0)


def _repeat_distances(words: Words) -> np.ndarray:
    """Return each word's distance to its previous occurrence in its text, or 0 if none in range."""
    word_keys = words.hashes + words.rows.astype(np.uint64)
    distances = np.zeros(len(word_keys), np.int64)
    for distance in range(_MAX_REPEAT_DISTANCE, 0, -1):
        distances[distance:][word_keys[distance:] == word_keys[:-distance]] = distance
    return distances
