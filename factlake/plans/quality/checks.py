"""Data tests for the models, and publication checks that validate a scheduled rebuild.

Each test returns a failure count. All tests run in one Spark job, even if some of them fail.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.joins import union_all
from factlake.plans.marts.metrics import CONCEPTS
from factlake.plans.quality.suspects import (
    MARGIN_OUT_OF_RANGE,
    find_orphan_rows,
    find_unmapped_revenue_tags,
)
from factlake.sources.tables import LANDED_TABLES, NamedTables

# A mart is fresh if its latest fiscal year is at most this many years old.
MAX_YEARS_BEHIND = 2

NOT_NULL = {
    "stg_companyfacts": ("cik", "raw_tag", "value", "taxonomy"),
    "stg_submissions": ("cik", "company_name"),
    "stg_ticker_map": ("cik", "ticker"),
    "dim_company": ("company_key", "cik", "is_current"),
    "fct_financials": ("financial_key", "cik", "standard_concept", "value"),
    "mart_fundamentals_annual": ("cik", "fiscal_year"),
}
UNIQUE = {
    "stg_submissions": ("cik",),
    "stg_ticker_map": ("ticker",),
    "dim_company": ("company_key",),
    "fct_financials": ("financial_key",),
    "mart_fundamentals_annual": ("cik", "fiscal_year"),
}
ACCEPTED_VALUES = {
    "dim_company": {"is_current": (True, False)},
    "fct_financials": {"standard_concept": CONCEPTS},
}
OUT_OF_RANGE = {"mart_fundamentals_annual": {"net_margin": MARGIN_OUT_OF_RANGE}}


class _Measure(NamedTuple):
    """A SQL aggregate for a test's failure count or, with severity ``info``, a model statistic."""

    test: str
    column_name: str
    observed: str = "count(*)"
    severity: str = "error"


_SIZE_MEASURES = (
    _Measure("row_count", "", "count(*)", "info"),
    _Measure("issuers", "cik", "count(DISTINCT cik)", "info"),
    _Measure(
        "latest_fiscal_year", "fiscal_year", "coalesce(max(fiscal_year), 0L)", "info"
    ),
)


def find_unique_key_violations(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Return duplicate keys with their row counts, ignoring keys that contain a null."""
    return (
        df.dropna(subset=list(key_cols)).groupBy(*key_cols).count().filter("count > 1")
    )


def measure_models(
    models: Mapping[str, DataFrame], landed_facts: DataFrame | None = None
) -> DataFrame:
    """Return one row per declared test and model size measure, with its ``observed`` value.

    If ``landed_facts`` is given, the tag coverage test reads from it to avoid the cost of
    deduplicating fact versions.
    """
    results = [
        _unpivot_measures(df, name, *_build_single_pass_measures(name, df))
        for name, df in models.items()
    ]
    results += [
        _unpivot_measures(
            find_unique_key_violations(models[name], key_cols),
            name,
            _Measure("unique", ",".join(key_cols)),
        )
        for name, key_cols in UNIQUE.items()
    ]
    orphan_rows = find_orphan_rows(
        models["fct_financials"].filter("cik IS NOT NULL"), models["dim_company"]
    )
    results.append(
        _unpivot_measures(
            orphan_rows, "fct_financials", _Measure("relationships", "cik")
        )
    )
    unmapped_tags = find_unmapped_revenue_tags(
        landed_facts or models["stg_companyfacts"], models["concept_map"]
    )
    coverage_measure = _Measure("revenue_tags_mapped", "raw_tag", severity="warn")
    results.append(
        _unpivot_measures(unmapped_tags, "stg_companyfacts", coverage_measure)
    )
    return union_all(results)


def evaluate_tests(measures: DataFrame) -> DataFrame:
    """Return one row per declared test with its ``severity``, ``failures`` and ``passed`` flag."""
    tests = measures.filter("severity != 'info'").withColumnRenamed(
        "observed", "failures"
    )
    return tests.selectExpr("*", "failures = 0 AS passed")


def summarize_model_sizes(measures: DataFrame, view_names: list[str]) -> DataFrame:
    """Return each model's kind (view or table), row count, issuer count and latest fiscal year.

    A measure is null if the model lacks the column it is computed from.
    """
    kind = (
        F.when(F.col("model").isin(view_names), "view").otherwise("table").alias("kind")
    )
    size_exprs = [
        F.expr(f"max(if(test = '{m.test}', observed, NULL)) AS {m.test}")
        for m in _SIZE_MEASURES
    ]
    summary = measures.groupBy("model", kind).agg(*size_exprs)
    return summary.withColumn("latest_fiscal_year", F.expr("int(latest_fiscal_year)"))


def run_publication_checks(
    models: Mapping[str, DataFrame], landed_tables: NamedTables, as_of_year: int
) -> DataFrame:
    """Run four checks on the rebuilt marts and report row counts for the mart and its inputs."""
    mart = models["mart_fundamentals_annual"]
    orphan_rows = find_orphan_rows(models["fct_financials"], models["dim_company"])
    is_fresh = f"observed >= {int(as_of_year) - MAX_YEARS_BEHIND}"
    tables_to_count = {"mart_rows": mart} | {
        f"bronze_{name}": landed_tables[name] for name in LANDED_TABLES
    }
    return union_all(
        [
            _build_check(
                "mart_grain_is_unique",
                "error",
                find_unique_key_violations(mart, ("cik", "fiscal_year")),
            ),
            _build_check("fact_referential_integrity", "error", orphan_rows),
            _build_check(
                "net_margin_within_bounds", "warn", mart.filter(MARGIN_OUT_OF_RANGE)
            ),
            _build_check(
                "fundamentals_are_fresh", "warn", mart, "max(fiscal_year)", is_fresh
            ),
            *[
                _build_check(name, "info", df, passes="true")
                for name, df in tables_to_count.items()
            ],
        ]
    )


def count_blocking_failures(results: DataFrame) -> int:
    """Count the failed tests or checks with severity ``error``. Warnings never block."""
    return results.filter("severity = 'error' AND NOT passed").count()


def _build_single_pass_measures(model_name: str, df: DataFrame) -> list[_Measure]:
    """Build a model's size measures and row-level tests, which share a single scan."""
    measures = [m for m in _SIZE_MEASURES if m.column_name in ("", *df.columns)]
    for column in NOT_NULL.get(model_name, ()):
        measures.append(_Measure("not_null", column, f"count_if({column} IS NULL)"))
    for column, values in ACCEPTED_VALUES.get(model_name, {}).items():
        invalid_value = (
            f"if({column} IN ({', '.join(map(repr, values))}), NULL, {column})"
        )
        measures.append(
            _Measure("accepted_values", column, f"count(DISTINCT {invalid_value})")
        )
    for column, is_out_of_range in OUT_OF_RANGE.get(model_name, {}).items():
        measures.append(
            _Measure("accepted_range", column, f"count_if({is_out_of_range})")
        )
    return measures


def _unpivot_measures(df: DataFrame, model_name: str, *measures: _Measure) -> DataFrame:
    structs_sql = ", ".join(
        f"struct('{m.test}' AS test, '{model_name}' AS model, '{m.column_name}' AS column_name, "
        f"'{m.severity}' AS severity, {m.observed} AS observed)"
        for m in measures
    )
    return df.selectExpr(f"array({structs_sql}) AS lines").selectExpr("inline(lines)")


def _build_check(
    name: str,
    severity: str,
    df: DataFrame,
    agg_expr: str = "count(*)",
    passes: str = "observed = 0",
) -> DataFrame:
    return df.selectExpr(
        f"cast(coalesce({agg_expr}, 0) AS bigint) AS observed"
    ).selectExpr(
        f"'{name}' AS check_name",
        f"'{severity}' AS severity",
        "observed",
        f"{passes} AS passed",
    )
