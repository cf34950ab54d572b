"""Sparse rows of hashed features, and the minimiser that fits linear models to them."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factlake.llm.arrays import (
    from_list_array,
    sizes_to_segment_ids,
    count_values,
    to_list_array,
)
from factlake.llm.sampling import lot
from factlake.runtime.scratch import staged

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A matrix of ``height`` rows, as the row, column and value of each entry."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, height: int, rows: np.ndarray, columns: np.ndarray) -> SparseRows:
        """How often each pair of row and column occurs."""
        cells, counts = count_values(rows << 32 | columns)
        return cls(height, cells >> 32, cells & 0xFFFFFFFF, counts.astype(np.float32))

    @classmethod
    def from_arrow(cls, table, name: str) -> SparseRows:
        columns, sizes = from_list_array(table[f"{name}_columns"])
        return cls(
            len(sizes),
            sizes_to_segment_ids(sizes),
            columns,
            from_list_array(table[f"{name}_values"])[0],
        )

    @staticmethod
    def schema(name: str) -> str:
        return f"{name}_columns array<int>, {name}_values array<float>"

    def to_arrow(self, name: str) -> dict:
        order = np.argsort(self.rows, kind="stable")
        sizes = np.bincount(self.rows, minlength=self.height)
        return {
            f"{name}_columns": to_list_array(
                self.columns[order].astype(np.int32), sizes
            ),
            f"{name}_values": to_list_array(
                self.values[order].astype(np.float32), sizes
            ),
        }

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, per_row: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * per_row[self.rows], width)


def collect_examples(examples: DataFrame, max_entries: int):
    """Collect, as an Arrow table, the first examples by lot that have ``max_entries`` in all.

    ``examples`` has ``doc_id``, ``label`` and sparse rows, and stems from a bounded sample of ids.
    An id counts once, however many rows it has.
    """
    lists = [name for name in examples.columns if name.endswith("_columns")]
    one_each = examples.groupBy("doc_id").agg(F.min(F.struct("*")).alias("example"))
    with staged(one_each.select("example.*")) as stored:
        sizes = stored.select("doc_id", sum(map(F.size, lists)).alias("entries"))
        so_far = F.sum("entries").over(Window.orderBy(lot(), "doc_id"))
        fitting = sizes.withColumn("so_far", so_far).filter(
            F.col("so_far") <= max_entries
        )
        chosen = stored.join(F.broadcast(fitting), "doc_id", "left_semi")
        return chosen.toArrow().sort_by("doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Objective, start: np.ndarray, max_steps: int = 200
) -> np.ndarray:
    """The minimum of a smooth function that returns its value and gradient, by L-BFGS."""
    point = start
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_inverse_hessian_times(gradient, history)
        for _ in range(40):
            next_value, next_gradient = objective(point + step)
            if next_value <= value + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        else:
            break
        change = next_gradient - gradient
        if _dot(step, change) > 0:
            history.append((step, change))
        settled = value - next_value <= 1e-5 * max(abs(value), 1)
        point = point + step
        value = next_value
        gradient = next_gradient
        if settled:
            break
    return point


def _inverse_hessian_times(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, weights = gradient.copy(), []
    for step, change in reversed(history):
        weights.append(_dot(step, direction) / _dot(step, change))
        direction -= weights[-1] * change
    step, change = history[-1]
    direction *= _dot(step, change) / _dot(change, change)
    for (step, change), weight in zip(history, reversed(weights), strict=True):
        direction += (weight - _dot(change, direction) / _dot(step, change)) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """On one thread: BLAS would compete with the tasks of a local session for every core."""
    return float(np.einsum("i,i", a, b))
