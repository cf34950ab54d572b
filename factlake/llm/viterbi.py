"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

from factlake.llm.arrays import sizes_to_offsets, ranges


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return a label per step, maximising each sequence's total score minus ``penalty`` per switch.

    ``scores`` has one row per step, with sequences concatenated, and one column per label. Steps
    are rearranged into time-major order with the longest sequences first, so the sequences still
    active at any step form a prefix. Ties are broken in favour of the lower final label and the
    earlier switch.
    """
    if not len(scores):
        return np.empty(0, np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = sizes_to_offsets(active_counts)
    steps = ranges(np.zeros_like(lengths), lengths)
    packed_indices = offsets[steps] + np.repeat(np.argsort(longest_first), lengths)
    slices = list(
        zip(offsets[:-2].tolist(), offsets[1:-1].tolist(), active_counts[1:].tolist())
    )

    # Labels are the first axis of ``path_scores`` because numpy is slow to reduce a short last axis.
    path_scores = np.empty(scores.shape[::-1], np.float32)
    path_scores[:, packed_indices] = scores.T
    for prev_start, start, count in slices:
        prev_scores = path_scores[:, prev_start : prev_start + count]
        prev_scores -= prev_scores.max(axis=0)
        path_scores[:, start : start + count] += np.maximum(prev_scores, -penalty)

    labels = path_scores.argmax(axis=0)
    positions = np.arange(len(scores))
    can_keep_label = path_scores >= -penalty
    for prev_start, start, count in reversed(slices):
        next_labels = labels[start : start + count]
        keeps_label = can_keep_label[
            next_labels, positions[prev_start : prev_start + count]
        ]
        np.copyto(
            labels[prev_start : prev_start + count], next_labels, where=keeps_label
        )
    return labels[packed_indices]
