"""Banded local alignment of two word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

from collections.abc import Sequence

MATCH, MISMATCH, GAP = 2, -1, -1

_EMPTY_CELL = (0, None)


def align_banded(
    pattern: Sequence[int], text: Sequence[int], min_diagonal: int, max_diagonal: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the best alignment score and its matched (``pattern``, ``text``) position pairs.

    Only cells whose diagonal (text position minus pattern position) is in
    ``[min_diagonal, max_diagonal]`` are computed. Each cell stores its score and its traceback as a
    linked list of matches, so only two rows are kept in memory.
    """
    best_cell = _EMPTY_CELL
    prev_row: dict[int, tuple] = {}
    for row, token in enumerate(pattern):
        curr_row: dict[int, tuple] = {}
        for column in range(
            max(row + min_diagonal, 0), min(row + max_diagonal + 1, len(text))
        ):
            score, path = prev_row.get(column - 1, _EMPTY_CELL)
            if text[column] == token:
                score, path = score + MATCH, ((row, column), path)
            else:
                score += MISMATCH
            for neighbor_score, neighbor_path in (
                prev_row.get(column, _EMPTY_CELL),
                curr_row.get(column - 1, _EMPTY_CELL),
            ):
                if neighbor_score + GAP > score:
                    score, path = neighbor_score + GAP, neighbor_path
            if score > 0:
                curr_row[column] = (score, path)
                if score > best_cell[0]:
                    best_cell = curr_row[column]
        prev_row = curr_row

    pairs, path = [], best_cell[1]
    while path:
        pair, path = path
        pairs.append(pair)
    return best_cell[0], pairs[::-1]
