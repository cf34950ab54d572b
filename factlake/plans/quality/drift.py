"""Distribution drift of each metric between consecutive fiscal years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.ordering import with_running_totals
from factlake.plans.marts.metrics import unpivot_metrics

# Emit each value twice: as "now" for its own year and as "before" for the following year.
_YEAR_PAIR_STACK_SQL = (
    "stack(2, fiscal_year, 1, 0, fiscal_year + 1, 0, 1) AS (fiscal_year, now, before)"
)


def compute_yearly_drift(mart: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic between consecutive years."""
    group_cols = ["metric", "fiscal_year"]
    value_counts = (
        unpivot_metrics(mart, ["fiscal_year"])
        .filter("value IS NOT NULL")
        .selectExpr("metric", "value", _YEAR_PAIR_STACK_SQL)
        .groupBy(*group_cols, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    return (
        with_running_totals(value_counts, group_cols, ["value"], ["now", "before"])
        .filter("now_total > 0 AND before_total > 0")
        .groupBy(*group_cols)
        .agg(
            F.expr("max(now_total) AS companies"),
            F.expr("max(before_total) AS previous_companies"),
            F.expr(
                "max(abs(now_so_far / now_total - before_so_far / before_total)) AS distance"
            ),
        )
    )
