"""SQL expressions for clipping and log-scaling ratios. All propagate nulls."""

from __future__ import annotations


def clip(value: str, limit: float) -> str:
    """Build SQL that clips ``value`` to the range ``[-limit, limit]``."""
    return f"(sign({value}) * least(abs({value}), {float(limit)}D))"


def log_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for the natural log of a ratio; null unless both operands are positive."""
    return f"(ln({numerator}) - ln({denominator}))"
