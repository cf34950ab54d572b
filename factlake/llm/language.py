"""Span-level language identification.

Each word's script excludes the languages that do not use it. The remaining languages are scored on
the word's character n-grams, and Viterbi decoding selects the best language sequence. A switch
penalty prevents a single name or loanword from starting a new span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.errors import InvalidInputError
from factlake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    iter_chunk_slices,
    ranges,
    find_run_starts,
    to_list_array,
)
from factlake.llm.batches import CHUNK_BYTES, annotate, prepare_workers
from factlake.llm.columns import text_or_empty
from factlake.llm.sampling import lot
from factlake.llm.scripts import SCRIPTS, lookup_script_ids
from factlake.llm.viterbi import viterbi_decode
from factlake.llm.words import LETTER, MARK, Words, hashes_to_buckets, mix_hash

UNDETERMINED = "und"
HASH_BITS = 16
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
# Weight of the uniform distribution mixed into each language to handle unseen n-grams.
_SMOOTHING = 0.01
# Minimum fraction of a language's words in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.01
# Maximum penalty, in nats, that one word in an allowed script can apply to a language.
_MAX_WORD_EVIDENCE = 6.0

_RESULT_SCHEMA = (
    "language string, language_score double, "
    "language_spans array<struct<start int, end int, language string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and a script usage mask, with one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray


def fit_language_model(
    documents: DataFrame, *, examples_per_language: int = 5_000
) -> LanguageModel:
    """Fit a model on texts labelled by ``lang``, ignoring rows with a missing label or text.

    Languages with more than ``examples_per_language`` documents are downsampled to about that size.
    N-grams are counted in Spark; ``MAX_LANGUAGES`` and ``HASH_BITS`` bound the collected result.
    """
    labelled_df = documents.select(
        F.col("lang").cast("string").alias("lang"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        lot().alias("lot"),
    ).dropna(subset="lang")
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise InvalidInputError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(sorted(doc_counts))
    counts = np.zeros(((1 << HASH_BITS) + len(SCRIPTS), len(languages)))
    if languages:
        prepare_workers(documents.sparkSession)
        language_id = (
            F.array_position(F.lit(list(languages)), F.col("lang")) - 1
        ).cast("int")
        rate = F.lit([examples_per_language / doc_counts[name] for name in languages])[
            language_id
        ]
        sample_df = labelled_df.where(F.col("lot") <= rate).select(
            language_id.alias("language"), "text"
        )
        partial_counts_df = sample_df.mapInArrow(
            _count_features, "language int, feature int, n double"
        )
        totals = (
            partial_counts_df.groupBy("language", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
            "n"
        ].to_numpy()

    has_features = counts.any(axis=0)
    ngram_probs, script_shares = (
        _normalize_columns(part)
        for part in np.split(counts[:, has_features], [1 << HASH_BITS])
    )
    written_in = script_shares >= _MIN_SCRIPT_SHARE
    written_in[~written_in.any(axis=1)] = True
    log_probs = np.log(
        (1 - _SMOOTHING) * ngram_probs + _SMOOTHING / len(ngram_probs)
    ).astype(np.float32)
    return LanguageModel(
        tuple(compress(languages, has_features)), log_probs, written_in
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, switch_penalty: float = 10.0
) -> DataFrame:
    """Add language columns computed from each document's full text, without a shuffle.

    ``language_spans``  ``start``, ``end`` (code points, exclusive) and ``language`` of each span
    ``language``        the language covering the most letters, with ties broken by name
    ``language_score``  its fraction of the letters times its probability on them, from 0 to 1

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. A script that no known language uses is allowed for every language.
    Duplicate rows get the same result.
    """
    return annotate(
        documents, partial(_identify_batch, model, switch_penalty), _RESULT_SCHEMA
    )


class _Vocabulary:
    """Distinct words in a batch of texts. ``entry_of[i]`` is the vocabulary index of word ``i``."""

    def __init__(self, words: Words) -> None:
        self.entry_of, unique_hashes = pd.factorize(words.hashes)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[self.entry_of] = np.arange(len(self.entry_of))
        starts = words.starts[word_indices]
        self.scripts = lookup_script_ids(words.points[starts])
        self._sizes = words.ends[word_indices] - starts + 2
        self._padded = words.points[ranges(starts - 1, self._sizes)].astype(np.uint64)
        offsets = sizes_to_offsets(self._sizes)
        self._padded[offsets[:-1]] = self._padded[offsets[1:] - 1] = ord(" ")

    def __len__(self) -> int:
        return len(self._sizes)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield entry ids and hash buckets of the space-padded words' n-grams, for each length."""
        entry_ids = sizes_to_segment_ids(self._sizes)
        hashes = mix_hash(self._padded)
        yield entry_ids, hashes_to_buckets(hashes, HASH_BITS)
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = mix_hash(hashes[:-1] + self._padded[offset:])
            within_word = entry_ids[:-offset] == entry_ids[offset:]
            yield entry_ids[offset:][within_word], hashes_to_buckets(
                hashes[within_word], HASH_BITS
            )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language in one partition, indexed by n-gram bucket and then script."""
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in batches:
        for language_id in batch["language"].unique().to_pylist():
            counts = counts_by_language.setdefault(
                language_id, np.zeros((1 << HASH_BITS) + len(SCRIPTS))
            )
            ngram_counts, script_counts = np.split(counts, [1 << HASH_BITS])
            texts = batch["text"].filter(pc.equal(batch["language"], language_id))
            for chunk in iter_chunk_slices(
                pc.binary_length(texts).to_numpy(), CHUNK_BYTES
            ):
                vocabulary = _Vocabulary(Words(texts[chunk].to_pylist(), LETTER | MARK))
                word_counts = np.bincount(vocabulary.entry_of)
                script_counts += np.bincount(
                    vocabulary.scripts, word_counts, len(script_counts)
                )
                for entry_ids, buckets in vocabulary.grams():
                    ngram_counts += np.bincount(
                        buckets, word_counts[entry_ids], len(ngram_counts)
                    )
    for language_id, counts in counts_by_language.items():
        features = np.flatnonzero(counts).astype(np.int32)
        language_ids = np.full_like(features, language_id)
        yield pa.record_batch(
            {"language": language_ids, "feature": features, "n": counts[features]}
        )


def _identify_batch(
    model: LanguageModel, switch_penalty: float, texts: list[str]
) -> dict:
    num_texts = len(texts)
    num_languages = len(model.languages)
    names = pa.array([*model.languages, UNDETERMINED])
    words = Words(texts if num_languages else [""] * num_texts, LETTER | MARK)
    if not len(words.rows):
        return {
            "language": [UNDETERMINED] * num_texts,
            "language_score": [0.0] * num_texts,
            "language_spans": [[]] * num_texts,
        }
    letter_counts = words.count_in_words(LETTER)
    scores = _word_scores(model, words)
    labels = viterbi_decode(scores, words.counts, switch_penalty)

    coverage = np.bincount(
        words.rows * num_languages + labels, letter_counts, num_texts * num_languages
    ).reshape(num_texts, num_languages)
    dominant_ids = coverage.argmax(axis=1)
    has_letters = coverage.any(axis=1)
    is_dominant = labels == dominant_ids[words.rows]
    log_likelihoods = np.array(
        [
            np.bincount(words.rows[is_dominant], column, num_texts)
            for column in scores[is_dominant].T
        ]
    )
    confidence = _normalize_columns(coverage.T) * _normalize_columns(
        np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    )

    first_words = find_run_starts(words.rows * num_languages + labels)
    last_words = np.append(first_words[1:], len(labels)) - 1
    first_words, last_words = (
        indices[has_letters[words.rows[indices]]]
        for indices in (first_words, last_words)
    )
    text_offsets = words.origins[words.rows[first_words]]
    starts = words.starts[first_words] - text_offsets
    ends = words.ends[last_words] - text_offsets
    spans = pa.StructArray.from_arrays(
        [
            starts.astype(np.int32),
            ends.astype(np.int32),
            names.take(labels[first_words]),
        ],
        ["start", "end", "language"],
    )
    return {
        "language": names.take(np.where(has_letters, dominant_ids, num_languages)),
        "language_score": confidence[dominant_ids, np.arange(num_texts)],
        "language_spans": to_list_array(
            spans, np.bincount(words.rows[first_words], minlength=num_texts)
        ),
    }


def _word_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """Return each word's log-likelihood per language, relative to the best its script allows."""
    vocabulary = _Vocabulary(words)
    scores = np.zeros((len(vocabulary), len(model.languages)), np.float32)
    for entry_ids, buckets in vocabulary.grams():
        for language_id, log_probs in enumerate(model.log_probabilities.T):
            scores[:, language_id] += np.bincount(
                entry_ids, log_probs[buckets], len(vocabulary)
            )
    # N-grams of different lengths are highly correlated, so average their scores.
    scores /= _MAX_NGRAM_LENGTH
    is_allowed = model.written_in[vocabulary.scripts]
    scores -= scores.max(axis=1, where=is_allowed, initial=-np.inf, keepdims=True)
    scores = np.where(is_allowed, np.maximum(scores, -_MAX_WORD_EVIDENCE), -np.inf)
    return scores.take(vocabulary.entry_of, axis=0)


def _normalize_columns(counts: np.ndarray) -> np.ndarray:
    """Divide each column by its sum, leaving all-zero columns unchanged."""
    totals = counts.sum(axis=0)
    return counts / np.where(totals > 0, totals, 1)
