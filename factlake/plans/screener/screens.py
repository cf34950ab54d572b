"""Screening, ranking and lookup operations on the annual mart and the company dimension."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factlake.errors import InvalidArgumentError, MissingInputError
from factlake.operators.ordering import with_position
from factlake.operators.ranking import top_per_group
from factlake.plans.marts.metrics import (
    validate_metric,
    unpivot_metrics,
    explode_scopes,
)
from factlake.plans.marts.tables import ANNUAL_MART
from factlake.sources.warehouse import Table, Warehouse

_SCREEN_COLUMNS = (
    "cik",
    "ticker",
    "name",
    "industry",
    "fiscal_year",
    "revenue",
    "net_income",
    "net_margin",
    "roe",
    "debt_to_equity",
    "revenue_growth_yoy",
)
PEER_COLUMNS = (
    "cik",
    "ticker",
    "name",
    "fiscal_year",
    "revenue",
    "net_margin",
    "roe",
    "debt_to_equity",
)
PEER_ORDER = ("revenue DESC NULLS LAST", "ticker NULLS LAST", "cik")


def marts_available(warehouse: Warehouse) -> bool:
    """Return whether the annual mart has been published."""
    return warehouse.latest().has(ANNUAL_MART)


def published(warehouse: Warehouse, table: Table = ANNUAL_MART) -> DataFrame:
    """Read a published mart table. Raise ``MissingInputError`` if the marts are not built."""
    if not marts_available(warehouse):
        raise MissingInputError(
            f"the marts are not built in {warehouse.root}; run the transform"
        )
    return warehouse.read(table)


def screen(
    mart: DataFrame,
    metric: str = "revenue",
    industry: str | None = None,
    fiscal_year: int | None = None,
    limit: int = 50,
    ascending: bool = False,
) -> DataFrame:
    """Return the top ``limit`` company-years by ``metric``, or the bottom ones if ``ascending``.

    The optional industry and year filters are bound as literals. Each task keeps only its local
    top rows, so the final unpartitioned window processes at most ``limit`` rows.
    """
    rank_metric = F.col(validate_metric(metric))
    if limit < 0:
        raise InvalidArgumentError(f"limit must not be negative, got {limit}")
    candidates = mart.filter(rank_metric.isNotNull())
    for column, filter_value in (("industry", industry), ("fiscal_year", fiscal_year)):
        if filter_value is not None:
            candidates = candidates.filter(F.col(column) == F.lit(filter_value))
    metric_order = rank_metric.asc() if ascending else rank_metric.desc()
    sort_cols = [metric_order, F.asc_nulls_last("ticker"), "fiscal_year", "cik"]
    position = F.row_number().over(Window.orderBy(*sort_cols)).alias("position")
    top_rows = candidates.orderBy(*sort_cols).limit(limit)
    return top_rows.select(position, *_SCREEN_COLUMNS, rank_metric.alias("rank_metric"))


def build_leaderboards(mart: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the ``top_n`` companies per metric and year, both overall and by industry."""
    metric_values = unpivot_metrics(
        mart, ["cik", "ticker", "name", "industry", "fiscal_year"]
    )
    candidates = explode_scopes(metric_values.filter("value IS NOT NULL"))
    group_cols = ["metric", "fiscal_year", "scope", "industry"]
    top_companies = top_per_group(
        candidates, group_cols, ["value DESC", "ticker NULLS LAST", "cik"], top_n
    )
    return top_companies.selectExpr(
        *group_cols, "position", "cik", "ticker", "name", "value AS rank_metric"
    )


def get_filter_options(mart: DataFrame) -> DataFrame:
    """Return the mart's distinct industries (ascending) and fiscal years (descending)."""
    options = mart.selectExpr(
        """stack(2, 'industry', industry, NULL, 'fiscal_year', string(fiscal_year), fiscal_year)
           AS (filter_name, choice, year)"""
    )
    distinct_options = options.filter("choice IS NOT NULL").distinct()
    position_expr = "row_number() OVER (PARTITION BY filter_name ORDER BY year DESC, choice) AS position"
    return distinct_options.selectExpr("filter_name", "choice", position_expr)


def list_companies_by_ticker(dim_company: DataFrame) -> DataFrame:
    """List all current companies, numbered in ticker order."""
    current_companies = dim_company.filter("is_current").select("cik", "ticker", "name")
    numbered = with_position(current_companies, [], ["ticker NULLS LAST", "cik"])
    return numbered.select("position", "cik", "ticker", "name")


def get_all_series(mart: DataFrame) -> DataFrame:
    """Return the time series for every company and metric, including null values."""
    point_no_expr = (
        "row_number() OVER (PARTITION BY cik ORDER BY fiscal_year) AS point_no"
    )
    points = unpivot_metrics(
        mart.selectExpr("*", point_no_expr), ["cik", "fiscal_year", "point_no"]
    )
    return points.select("cik", "metric", "fiscal_year", "point_no", "value")


def get_company_series(mart: DataFrame, cik: int, metric: str = "revenue") -> DataFrame:
    """Return one company's time series for ``metric``, ordered by fiscal year."""
    value = F.col(validate_metric(metric)).alias("value")
    return (
        mart.filter(F.col("cik") == cik)
        .select("fiscal_year", value)
        .orderBy("fiscal_year")
    )


def peer_lists(
    mart: DataFrame, cik: int | None, year_by_basis: Mapping[str, int | None]
) -> DataFrame:
    """Rank a company's industry peers by revenue, once per ``basis`` label in ``year_by_basis``.

    A year of None selects the company's latest fiscal year. The company itself is included.
    """
    basis_structs = [
        F.struct(F.lit(basis).alias("basis"), F.lit(year).cast("int").alias("year"))
        for basis, year in year_by_basis.items()
    ]
    peer_group_keys = (
        mart.filter(F.col("cik") == F.lit(cik))
        .selectExpr(
            "max_by(industry, fiscal_year) AS industry", "max(fiscal_year) AS latest"
        )
        .select("*", F.inline(F.array(*basis_structs)))
        .selectExpr("basis", "industry", "coalesce(year, latest) AS fiscal_year")
    )
    peers = mart.join(F.broadcast(peer_group_keys), ["industry", "fiscal_year"])
    ranked = with_position(peers.select("basis", *PEER_COLUMNS), ["basis"], PEER_ORDER)
    return ranked.select("basis", "position", *PEER_COLUMNS)


def get_company_peers(
    mart: DataFrame, cik: int, fiscal_year: int | None = None
) -> DataFrame:
    """Rank a company's industry peers by revenue in ``fiscal_year`` (default: its latest year)."""
    return (
        peer_lists(mart, cik, {"chosen": fiscal_year}).drop("basis").orderBy("position")
    )
