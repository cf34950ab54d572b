"""Company pages precomputed as JSON documents, so a dashboard can serve them without a query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.ordering import with_position
from factlake.plans.marts.dimension import COMPANY_ATTRIBUTES
from factlake.plans.marts.metrics import LABELS, METRICS
from factlake.plans.screener.screens import PEER_COLUMNS, PEER_ORDER
from factlake.sources.warehouse import Table, Warehouse

COMPANY_PAGES = Table("pages", "companies", file_format="json")
# Industry size is unbounded, so write one JSON line per member instead of one document per list.
PEER_LISTS = Table("pages", "peer_lists", file_format="json")

_PEER_LIST_KEY = ["industry", "fiscal_year"]


def publish_pages(warehouse: Warehouse, dim_company: DataFrame, mart: DataFrame) -> int:
    """Atomically replace all pages and the peer lists they reference. Return the page count."""
    with warehouse.publishing() as transaction:
        mart, _ = transaction.stage(mart)
        transaction.replace(PEER_LISTS, _build_peer_lists(mart))
        return transaction.replace(
            COMPANY_PAGES, _build_pages(dim_company, mart, transaction.read(PEER_LISTS))
        )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return the non-null point count, latest value and peer position per company and metric."""
    latest_point = "get(known, size(known) - 1)"
    return (
        pages.selectExpr("cik", "profile", "peer_list", "inline(series)")
        .selectExpr("*", "filter(points, point -> point.value IS NOT NULL) AS known")
        .selectExpr(
            "cik",
            "metric",
            "label",
            "profile.ticker",
            "profile.name",
            "cast(size(known) AS bigint) AS points",
            f"{latest_point}.fiscal_year AS latest_year",
            f"{latest_point}.value AS latest_value",
            "coalesce(peer_list.peers, 0) AS peers",
            "peer_list.position AS peer_position",
        )
    )


def _build_peer_lists(mart: DataFrame) -> DataFrame:
    """Rank companies by industry and year, for years that are the latest of at least one member."""
    latest_years = mart.groupBy("cik", "industry").agg(
        F.max("fiscal_year").alias("fiscal_year")
    )
    peers = mart.join(
        latest_years.select(_PEER_LIST_KEY).distinct(), _PEER_LIST_KEY, "left_semi"
    )
    ranked = with_position(
        peers.select("industry", *PEER_COLUMNS), _PEER_LIST_KEY, PEER_ORDER
    )
    return ranked.withColumnRenamed("group_size", "peers")


def _build_pages(
    dim_company: DataFrame, mart: DataFrame, peer_lists: DataFrame
) -> DataFrame:
    metric_history = mart.groupBy("cik").agg(
        F.sort_array(F.collect_list(F.struct("fiscal_year", *METRICS))).alias("years"),
        F.max("fiscal_year").alias("fiscal_year"),
    )
    peer_list_struct = F.struct(*_PEER_LIST_KEY, "peers", "position").alias("peer_list")
    series_sql = ", ".join(
        f"""struct('{metric}' AS metric, '{label}' AS label, coalesce(
            transform(years, y -> struct(y.fiscal_year, y.{metric} AS value)), array()
        ) AS points)""" for metric, label in LABELS.items()
    )
    return (
        dim_company.filter("is_current")
        .select("cik", F.struct(*COMPANY_ATTRIBUTES).alias("profile"))
        .join(metric_history, "cik", "left")
        .join(
            peer_lists.select("cik", "fiscal_year", peer_list_struct),
            ["cik", "fiscal_year"],
            "left",
        )
        .selectExpr("cik", "profile", f"array({series_sql}) AS series", "peer_list")
    )
