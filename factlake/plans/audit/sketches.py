"""Single-scan profiling of the landed tables that shuffles only mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.joins import union_all

# A HyperLogLog (HLL) sketch with 2**14 registers has a standard error of about 0.8%, and is nearly
# exact below a few thousand distinct values.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_tag_cardinality(facts: DataFrame) -> DataFrame:
    """Estimate distinct issuers and filings per tag, by fiscal year and merged across years."""
    yearly_sketches = facts.groupBy("taxonomy", "raw_tag", "fy").agg(
        F.expr("count(*) AS landed_rows"),
        F.expr(f"{_sketch_sql('cik')} AS issuers"),
        F.expr(f"{_sketch_sql('accn')} AS filings"),
    )
    scoped_sketches = yearly_sketches.selectExpr(
        "stack(2, 'year', fy, 'all', NULL) AS (scope, fy)",
        "taxonomy",
        "raw_tag",
        "landed_rows",
        "issuers",
        "filings",
    )
    return scoped_sketches.groupBy("scope", "taxonomy", "raw_tag", "fy").agg(
        F.expr("sum(landed_rows) AS landed_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(issuers)) AS issuers"),
        F.expr("hll_sketch_estimate(hll_union_agg(filings)) AS filings"),
    )


def estimate_value_quantiles(facts: DataFrame) -> DataFrame:
    """Return the exact min and max and the approximate p01, p50 and p99 per tag and unit."""
    group_keys = ("taxonomy", "raw_tag", "unit")
    quantiles_sql = (
        f"percentile_approx(value, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        facts.groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS landed_rows"),
            F.expr("min(value) AS min_value"),
            F.expr(f"{quantiles_sql} AS q"),
            F.expr("max(value) AS max_value"),
        )
        .selectExpr(
            *group_keys,
            "landed_rows",
            "min_value",
            "q[0] p01",
            "q[1] p50",
            "q[2] p99",
            "max_value",
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact null and empty-string counts and an approximate distinct count per column."""

    def build_stats_sql(name: str, dtype: str) -> str:
        empty_count_sql = f"count_if({name} = '')" if dtype == "string" else "0L"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count_if({name} IS NULL) AS null_count,
            {empty_count_sql} AS empty_count,
            hll_sketch_estimate({_sketch_sql(name)}) AS distinct_estimate)"""

    return union_all(
        df.selectExpr(
            f"array({', '.join(build_stats_sql(*c) for c in df.dtypes)}) AS columns"
        ).select(F.lit(table_name).alias("table_name"), F.inline("columns"))
        for table_name, df in tables.items()
    )


def _sketch_sql(column: str) -> str:
    """Return SQL for an HLL sketch of a column's non-null values.

    Values are hashed first to support every data type as well as empty strings.
    """
    return (
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
    )
