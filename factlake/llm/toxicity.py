"""Toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Abusive text often names its target, so a naive classifier learns to treat identity terms as toxic.
To counter this, each labelled text is paired with a counterfactual in which the identity terms in
its sentences are swapped, and the squared difference of the two logits is added to the loss (Garg
et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.llm.batches import annotate
from factlake.llm.identity_terms import IDENTITY_TERMS, IdentitySwap
from factlake.llm.linear import SparseRows, collect_examples, minimise, sigmoid
from factlake.llm.sampling import sample_labelled_documents
from factlake.llm.words import Words, hashes_to_buckets, mix_hash
from factlake.runtime.scratch import staged

HASH_BITS = 24

# Word prefixes are also used as features, so that inflected and compound insults are recognised.
_STEM_LENGTHS = (4, 5, 6, 7)

# Term counts are scaled by about 2x in a text of this many words, and by up to 11x in shorter ones.
_SHORT_TEXT_WORDS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over a sorted ``vocabulary`` of hashed words and stems."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(
            _extract_features(self.vocabulary, texts).times(self.weights) + self.bias
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    counterfactual_weight: float = 5.0,
    min_association: float = 10.83,
    l2: float = 1.0,
    max_examples: int = 20_000,
    max_entries: int = 4_000_000,
) -> ToxicityModel:
    """Fit the classifier on the ``toxic`` column (0 or 1) of ``labels``.

    Up to ``max_examples`` full documents are sampled and deduplicated by text and label. Feature
    selection runs in Spark and keeps features whose chi-squared statistic against the label is at
    least ``min_association`` (p = 0.001 by default). The weights are then trained on as many
    examples as fit within a total of ``max_entries`` feature entries. Unless both classes are
    present, the model predicts a constant: the smoothed fraction of toxic examples, or 1/3 if
    there are no examples.
    """
    sample = sample_labelled_documents(documents, labels, "toxic", max_examples)
    binary_label = (F.col("label") > 0).cast("int").alias("label")
    deduplicated = sample.groupBy("text", binary_label).agg(
        F.min("doc_id").alias("doc_id")
    )
    with staged(deduplicated) as staged_sample:
        vocabulary = _select_features(staged_sample, min_association)
        feature_fn = partial(
            _extract_counterfactual_features, vocabulary, IdentitySwap(identity_terms)
        )
        schema = f"{SparseRows.schema('feature')}, {SparseRows.schema('change')}"
        examples = collect_examples(
            annotate(staged_sample, feature_fn, schema).drop("text"), max_entries
        )

    targets = examples["label"].to_numpy()
    prior_logit = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 2))
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.empty(0), float(prior_logit))
    features = SparseRows.from_arrow(examples, "feature")
    feature_deltas = SparseRows.from_arrow(examples, "change")

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[1:]
        n_features = len(vocabulary)
        logits = features.times(weights) + parameters[0]
        logit_deltas = feature_deltas.times(weights)
        errors = sigmoid(logits) - targets
        loss = (np.logaddexp(0, logits) - targets * logits).sum()
        loss += (
            counterfactual_weight * np.square(logit_deltas).sum()
            + l2 / 2 * np.square(weights).sum()
        )
        gradient = features.transposed_times(errors, n_features) + l2 * weights
        gradient += feature_deltas.transposed_times(
            2 * counterfactual_weight * logit_deltas, n_features
        )
        return loss, np.concatenate(([errors.sum()], gradient))

    fitted = minimise(
        objective, np.concatenate(([prior_logit], np.zeros(len(vocabulary))))
    )
    return ToxicityModel(vocabulary, fitted[1:], float(fitted[0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1], computed per row from the full text without a shuffle.

    Null and empty texts are scored like a text with no in-vocabulary words. Duplicate rows get
    identical scores.
    """
    return annotate(documents, partial(_score_batch, model), "toxicity double")


def _score_batch(model: ToxicityModel, texts: list[str]) -> dict:
    return {"toxicity": model.scores(texts)}


def _select_features(examples: DataFrame, min_association: float) -> np.ndarray:
    """Select hash buckets that occur in at least three texts and meet the chi-squared threshold.

    At most ``2 ** HASH_BITS`` buckets are collected to the driver.
    """
    n_total, n_toxic = map(
        float, examples.agg(F.count("*"), F.count_if(F.expr("label = 1"))).first()
    )
    counts = (
        annotate(examples, _extract_feature_buckets, "bucket_columns array<int>")
        .select("label", F.explode("bucket_columns").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic_texts"))
    )
    n_texts = F.col("texts")
    deviation = F.col("toxic_texts") * n_total - n_texts * n_toxic
    chi_squared = F.try_divide(
        deviation * deviation * n_total,
        n_texts * (n_total - n_texts) * n_toxic * (n_total - n_toxic),
    )
    selected = counts.filter((n_texts >= 3) & (chi_squared >= min_association)).select(
        "bucket"
    )
    return np.sort(selected.toArrow()["bucket"].to_numpy())


def _extract_feature_buckets(texts: list[str]) -> dict:
    return SparseRows.counting(
        len(texts), *_hash_words_and_stems(Words(texts))
    ).to_arrow("bucket")


def _extract_counterfactual_features(
    vocabulary: np.ndarray, swap: IdentitySwap, texts: list[str]
) -> dict:
    """Return each text's features and their difference from its counterfactual's features."""
    original = _extract_features(vocabulary, texts)
    swapped = _extract_features(
        vocabulary, [swap(text, zlib.crc32(text.encode())) for text in texts]
    )
    cell_keys = np.concatenate(
        [matrix.rows << 32 | matrix.columns for matrix in (original, swapped)]
    )
    cell_keys, inverse_indices = np.unique(cell_keys, return_inverse=True)
    deltas = np.bincount(
        inverse_indices, np.concatenate((original.values, -swapped.values))
    )
    changed_keys = cell_keys[deltas != 0]
    feature_deltas = SparseRows(
        len(texts), changed_keys >> 32, changed_keys & 0xFFFFFFFF, deltas[deltas != 0]
    )
    return original.to_arrow("feature") | feature_deltas.to_arrow("change")


def _extract_features(vocabulary: np.ndarray, texts: list[str]) -> SparseRows:
    """Return log-scaled vocabulary counts, weighted about 1x in long texts and more in short ones."""
    words = Words(texts)
    rows, buckets = _hash_words_and_stems(words)
    vocabulary_mask = np.zeros(1 << HASH_BITS, bool)
    vocabulary_mask[vocabulary] = True
    in_vocabulary = vocabulary_mask[buckets]
    counts = SparseRows.counting(
        len(texts),
        rows[in_vocabulary],
        np.searchsorted(vocabulary, buckets[in_vocabulary]),
    )
    length_weights = 1 + 1 / (words.counts / _SHORT_TEXT_WORDS + 0.1)
    return replace(counts, values=np.log1p(counts.values * length_weights[counts.rows]))


def _hash_words_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every word and each of its stems."""
    rows = [words.rows]
    hashes = [mix_hash(words.hashes)]
    for length in _STEM_LENGTHS:
        long_enough = words.ends - words.starts >= length
        starts = words.starts[long_enough]
        rows.append(words.rows[long_enough])
        hashes.append(words.hash_between(starts, starts + length))
    return np.concatenate(rows), hashes_to_buckets(np.concatenate(hashes), HASH_BITS)
