"""Fuzzy license detection that tolerates reflowed, shortened or edited text.

Template word trigrams are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) and
stored in an inverted index. Hits along one diagonal form a candidate, and a banded alignment around
that diagonal gives its location and template coverage. Long insertions and deletions put segments
on different diagonals, so segments are merged before coverage is evaluated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from factlake.errors import InvalidArgumentError
from factlake.llm.alignment import GAP, MATCH, align_banded
from factlake.llm.batches import annotate
from factlake.llm.license_templates import TEMPLATES, Template
from factlake.llm.words import Words, hashes_to_buckets

NGRAM_SIZE = 3
WINNOWING_WINDOW = 4
MAX_TEMPLATE_WORDS = 2_000_000

# Minimum fraction of a template's fingerprints that a candidate must match. If every fifth word is
# changed, two in five trigrams still match.
_MIN_HIT_SHARE = 0.2
_FILTER_BITS = 20

_RESULT_SCHEMA = (
    "licenses array<struct<license string, form string, coverage double, start int, end int>>, "
    "best_coverage double"
)

# The (template position, text position) of each matched word.
_Pairs = tuple[tuple[int, int], ...]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    band: int = 16,
) -> DataFrame:
    """Add ``licenses``, the matches in each full text ordered by position, without a shuffle.

    A match has its template's ``license`` and ``form``, the ``coverage`` of the template's words,
    and its ``start`` and ``end`` (code points, exclusive). Case, punctuation and line breaks are
    ignored. Insertions and deletions can be any length: the gap penalty is capped at ``band``
    words, and a gap is bridged if the words beyond it outweigh the penalty. Overlapping matches are
    resolved by highest alignment score, then highest coverage, then template order.

    ``best_coverage`` is the highest coverage of any match. If there is no match, it is the highest
    coverage below ``min_coverage`` among templates with all their keywords and at least a fifth of
    their fingerprints in the text, or 0 if there are none.

    Null and empty texts have no matches, and duplicate rows get the same result. The index is
    broadcast, and its size is bounded by ``MAX_TEMPLATE_WORDS``.
    """
    return annotate(
        documents, LicenseScanner(templates, min_coverage, band), _RESULT_SCHEMA
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's rightmost minimum hash."""
    offsets_from_right = sliding_window_view(hashes, window)[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(window - 1, len(hashes)) - offsets_from_right)


class _Hit(NamedTuple):
    in_text: int
    in_template: int

    @property
    def diagonal(self) -> int:
        return self.in_text - self.in_template


class _Run(NamedTuple):
    """Aligned segments that are in order in both template and text, with their text spans."""

    score: int = 0
    pairs: _Pairs = ()
    stretches: tuple[range, ...] = ()


class _Match(NamedTuple):
    score: int
    coverage: float
    template: int
    stretches: tuple[range, ...]

    @property
    def first(self) -> int:
        return self.stretches[0][0]

    @property
    def last(self) -> int:
        return self.stretches[-1][-1]


class _Pattern:
    """A template compiled to word hashes. The window and band scale down for short templates."""

    def __init__(self, template: Template, band: int) -> None:
        words = Words([template.text])
        _, ngrams = words.grams(NGRAM_SIZE)
        if not len(ngrams):
            raise InvalidArgumentError(f"a template of {template.license} is too short")
        positions = winnow(ngrams, min(WINNOWING_WINDOW, len(ngrams) // 8 + 1))
        self.template = template
        self.words = words.hashes.tolist()
        self.keywords = set(Words([template.keywords]).hashes.tolist())
        self.fingerprints = list(
            zip(ngrams[positions].tolist(), positions.tolist(), strict=True)
        )
        self.band = min(band, len(self.words) // 3)


class LicenseScanner:
    """Matches texts against an inverted index of license templates."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, band: int
    ) -> None:
        self._patterns = [_Pattern(template, band) for template in templates]
        if sum(len(pattern.words) for pattern in self._patterns) > MAX_TEMPLATE_WORDS:
            raise InvalidArgumentError(
                f"the templates have over {MAX_TEMPLATE_WORDS} words"
            )
        self._min_coverage = min_coverage
        self._band = band
        self._postings: dict[int, list[tuple[int, int]]] = {}
        for template_id, pattern in enumerate(self._patterns):
            for fingerprint, position in pattern.fingerprints:
                self._postings.setdefault(fingerprint, []).append(
                    (template_id, position)
                )
        self._may_be_indexed = np.zeros(1 << _FILTER_BITS, bool)
        fingerprints = np.fromiter(self._postings, np.uint64)
        self._may_be_indexed[hashes_to_buckets(fingerprints, _FILTER_BITS)] = True

    def __call__(self, texts: list[str]) -> dict:
        words = Words(texts)
        text_starts = np.cumsum(words.counts) - words.counts
        licenses: list[list[dict]] = [[] for _ in texts]
        best_coverage = [0.0] * len(texts)
        for row, hits in self._hits(words, text_starts).items():
            word_slice = slice(text_starts[row], text_starts[row] + words.counts[row])
            starts, ends = (
                offsets[word_slice] - words.origins[row]
                for offsets in (words.starts, words.ends)
            )
            candidates = list(self._matches(words.hashes[word_slice], hits))
            matches = _remove_overlaps(
                match for match in candidates if match.coverage >= self._min_coverage
            )
            best_coverage[row] = max(
                (match.coverage for match in matches or candidates), default=0.0
            )
            for match in matches:
                template = self._patterns[match.template].template
                licenses[row].append(
                    {
                        "license": template.license,
                        "form": template.form,
                        "coverage": match.coverage,
                        "start": int(starts[match.first]),
                        "end": int(ends[match.last]),
                    }
                )
        return {"licenses": licenses, "best_coverage": best_coverage}

    def _hits(
        self, words: Words, text_starts: np.ndarray
    ) -> dict[int, dict[int, list[_Hit]]]:
        """Return trigram index hits grouped by text and template, in text order."""
        ngram_starts, ngrams = words.grams(NGRAM_SIZE)
        passes_filter = self._may_be_indexed[hashes_to_buckets(ngrams, _FILTER_BITS)]
        rows = words.rows[ngram_starts[passes_filter]]
        positions = ngram_starts[passes_filter] - text_starts[rows]
        hits: dict[int, dict[int, list[_Hit]]] = defaultdict(lambda: defaultdict(list))
        for row, text_pos, ngram in zip(
            rows.tolist(), positions.tolist(), ngrams[passes_filter].tolist()
        ):
            for template_id, template_pos in self._postings.get(ngram, ()):
                hits[row][template_id].append(_Hit(text_pos, template_pos))
        return hits

    def _matches(
        self, word_hashes: np.ndarray, hits: dict[int, list[_Hit]]
    ) -> Iterator[_Match]:
        for template_id, template_hits in hits.items():
            pattern = self._patterns[template_id]
            hit_positions = {hit.in_template for hit in template_hits}
            if len(hit_positions) < _MIN_HIT_SHARE * len(pattern.fingerprints):
                continue
            if not all(keyword in word_hashes for keyword in pattern.keywords):
                continue
            for run in self._runs(
                self._pieces(word_hashes, template_hits, pattern), pattern
            ):
                if pattern.keywords.issubset(
                    pattern.words[template_pos] for template_pos, _ in run.pairs
                ):
                    coverage = len(run.pairs) / len(pattern.words)
                    yield _Match(run.score, coverage, template_id, run.stretches)

    def _pieces(
        self, word_hashes: np.ndarray, hits: list[_Hit], pattern: _Pattern
    ) -> list[_Pairs]:
        """Return the aligned segments for each hit chain, in text order.

        Includes each full alignment and its parts, split at gaps where another segment could fit.
        """
        segments: set[_Pairs] = set()
        for chain in _chain_hits(hits, pattern):
            for subchain in {tuple(chain), *_split_at_gaps(chain, self._band)}:
                if pairs := _align_chain(word_hashes, subchain, pattern):
                    segments.update([pairs, *_split_at_gaps(pairs, self._band)])
        return sorted(segments, key=lambda pairs: (pairs[0][1], pairs))

    def _runs(self, segments: list[_Pairs], pattern: _Pattern) -> Iterator[_Run]:
        """Yield the best run ending in each segment, breaking ties by latest start.

        Once a run is a match, runs that end before its last segment are discarded, so segments
        from two copies of a license are not mixed.
        """
        runs_by_end: dict[int, _Run] = {}

        def is_match(run: _Run) -> bool:
            return len(run.pairs) / len(pattern.words) >= self._min_coverage

        def rank_key(run: _Run) -> tuple[bool, int, int]:
            return is_match(run), run.score, run.stretches[0].start

        for segment in segments:
            best = standalone = _extend_run(_Run(), segment, self._band)
            for run in runs_by_end.values():
                extended = _extend_run(run, segment, self._band)
                if extended and extended.score > max(run.score, standalone.score):
                    best = max(best, extended, key=rank_key)
            yield best
            if is_match(best):
                runs_by_end = {
                    end_pos: candidate
                    for end_pos, candidate in runs_by_end.items()
                    if candidate.pairs[-1][1] >= segment[0][1]
                }
            end = best.pairs[-1][0]
            runs_by_end[end] = max(runs_by_end.get(end, best), best, key=rank_key)


def _align_chain(
    word_hashes: np.ndarray, chain: Sequence[_Hit], pattern: _Pattern
) -> _Pairs:
    diagonals = [hit.diagonal for hit in chain]
    min_diagonal = min(diagonals) - pattern.band
    max_diagonal = max(diagonals) + pattern.band
    offset = max(min_diagonal, 0)
    window = word_hashes[offset : max_diagonal + len(pattern.words)].tolist()
    _, pairs = align_banded(
        pattern.words, window, min_diagonal - offset, max_diagonal - offset
    )
    return tuple(
        (template_pos, offset + window_pos) for template_pos, window_pos in pairs
    )


def _gaps(pairs: Sequence[tuple[int, int]]) -> list[int]:
    """Return the larger of the template gap and text gap, in words, between adjacent pairs."""
    return [max(b[0] - a[0], b[1] - a[1]) - 1 for a, b in pairwise(pairs)]


def _split_at_gaps(pairs: Sequence[tuple[int, int]], band: int) -> list[tuple]:
    split_points = [index for index, gap in enumerate(_gaps(pairs), 1) if gap > band]
    return [
        tuple(pairs[start:end])
        for start, end in pairwise([0, *split_points, len(pairs)])
    ]


def _extend_run(run: _Run, segment: _Pairs, band: int) -> _Run | None:
    """Return the run extended with the segment's pairs that come after its end.

    Return None if there are none, or if the segment starts at least ``band`` template words before
    the end of the run.
    """
    template_end, text_end = run.pairs[-1] if run.pairs else (-1, -1)
    if segment[0][0] <= template_end - band:
        return None
    new_pairs = tuple(
        pair for pair in segment if pair[0] > template_end and pair[1] > text_end
    )
    if not new_pairs:
        return None
    gap_words = sum(min(gap, band) for gap in _gaps(run.pairs[-1:] + new_pairs))
    spans = (*run.stretches, range(new_pairs[0][1], new_pairs[-1][1] + 1))
    return _Run(
        run.score + MATCH * len(new_pairs) + GAP * gap_words,
        run.pairs + new_pairs,
        spans,
    )


def _chain_hits(hits: list[_Hit], pattern: _Pattern) -> list[list[_Hit]]:
    """Group hits that advance in both text and template and stay close to a diagonal."""
    chains: list[list[_Hit]] = []
    active_chains: list[list[_Hit]] = []
    for hit in hits:
        min_diagonal = hit.in_text - len(pattern.words) - pattern.band
        active_chains = [
            chain for chain in active_chains if chain[-1].diagonal >= min_diagonal
        ]
        distances = [
            (abs(hit.diagonal - chain[-1].diagonal), index)
            for index, chain in enumerate(active_chains)
            if chain[-1].in_text < hit.in_text
            and chain[-1].in_template < hit.in_template
        ]
        if distances and min(distances)[0] <= pattern.band:
            active_chains[min(distances)[1]].append(hit)
        else:
            chains.append([hit])
            active_chains.append(chains[-1])
    return chains


def _remove_overlaps(matches: Iterable[_Match]) -> list[_Match]:
    covered: set[int] = set()
    selected = []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.template, m.first)
    ):
        if covered.isdisjoint(
            positions := [pos for span in match.stretches for pos in span]
        ):
            covered.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
