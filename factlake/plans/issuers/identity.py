"""Link related issuers that have different CIKs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.text import normalize_alphanumeric, trigrams
from factlake.operators.graph import connected_components, find_roots
from factlake.operators.joins import lookup_join
from factlake.operators.ranking import first_per_group
from factlake.operators.set_similarity import find_similar_pairs
from factlake.plans.marts.financials import with_ratios
from factlake.plans.marts.metrics import CONCEPTS
from factlake.runtime.scratch import materialize


def compute_lineages(ticker_map: DataFrame) -> DataFrame:
    """Assign each issuer a lineage: its connected component in the graph of shared tickers.

    Each holder of a ticker is linked only to the holder with the lowest CIK, which gives the same
    components as linking every pair.
    """
    issuer_tickers = materialize(
        ticker_map.selectExpr("cik", "upper(ticker) AS ticker").distinct()
    )
    min_cik_by_ticker = issuer_tickers.groupBy("ticker").agg(
        F.min("cik").alias("first_holder")
    )
    edges = lookup_join(issuer_tickers, min_cik_by_ticker, ["ticker"])
    components = connected_components(edges.selectExpr("cik AS a", "first_holder AS b"))
    members = materialize(
        edges.groupBy("cik")
        .agg(F.expr("count_if(cik = first_holder) AS own_tickers"))
        .join(components.withColumnRenamed("node", "cik"), "cik", "left")
        .selectExpr("cik", "coalesce(component, cik) AS lineage_id", "own_tickers")
    )
    lineage_sizes = members.groupBy("lineage_id").agg(
        F.count("*").alias("issuers"), F.sum("own_tickers").alias("tickers")
    )
    return lookup_join(members.drop("own_tickers"), lineage_sizes, ["lineage_id"])


def find_successors(ticker_map: DataFrame) -> DataFrame:
    """Find when each issuer was last listed and which issuer first took over one of its last tickers.

    A ticker's successor in a snapshot is its lowest CIK there that is listed again later, or else
    its lowest CIK in the next snapshot containing it. The lookup has one row per ticker and snapshot.
    """
    snapshots = ticker_map.selectExpr(
        "cik", "upper(ticker) AS ticker", "loaded_at"
    ).distinct()
    last_seen = snapshots.groupBy("cik").agg(F.max("loaded_at").alias("last_seen"))
    listings = lookup_join(snapshots, last_seen, ["cik"])
    next_holder_sql = (
        "lead(struct(loaded_at, cik)) OVER (PARTITION BY ticker ORDER BY loaded_at)"
    )
    successors = (
        listings.groupBy("ticker", "loaded_at")
        .agg(
            F.expr("min(cik) AS cik"),
            F.expr("min(if(last_seen > loaded_at, cik, NULL)) stays"),
        )
        .selectExpr(
            "ticker",
            "loaded_at",
            f"if(stays IS NULL, {next_holder_sql}, struct(loaded_at, stays AS cik)) AS heir",
        )
    )
    return (
        lookup_join(
            listings.filter("loaded_at = last_seen"),
            successors,
            ["ticker", "loaded_at"],
        )
        .groupBy("cik", "last_seen")
        .agg(F.expr("min(heir).cik AS successor_cik"))
    )


def build_succession_chains(ticker_map: DataFrame) -> DataFrame:
    """Return each issuer's direct successor and the final issuer in its succession chain."""
    issuers = materialize(find_successors(ticker_map))
    edges = issuers.selectExpr("cik AS node", "successor_cik AS parent").filter(
        "parent IS NOT NULL"
    )
    roots = find_roots(edges).withColumnRenamed("node", "cik")
    return issuers.join(roots, "cik", "left").selectExpr(
        *issuers.columns,
        "coalesce(root, cik) AS final_cik",
        "coalesce(hops, 0) AS hops",
    )


def build_consolidated_history(metrics: DataFrame, chains: DataFrame) -> DataFrame:
    """Consolidate annual metrics under the surviving CIK, with growth across reorganisations.

    If several issuers in a chain report the same year, the one closest to the chain's end is kept.
    """
    remapped = metrics.join(chains, "cik", "left").selectExpr(
        "coalesce(final_cik, cik) AS cik",
        "fiscal_year",
        "cik AS filed_by_cik",
        *CONCEPTS,
        "hops",
    )
    deduplicated = first_per_group(
        remapped, ["cik", "fiscal_year"], ["hops", "filed_by_cik"]
    )
    return with_ratios(deduplicated).select(
        *deduplicated.drop("hops").columns, "revenue_growth_yoy"
    )


def find_similar_names(
    dimension: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all issuer pairs whose names have a trigram similarity of at least ``threshold``."""
    names = dimension.select("cik", normalize_alphanumeric("name").alias("bare_name"))
    tokenized = names.select(
        F.col("cik").alias("id"), trigrams("bare_name").alias("tokens")
    )
    return find_similar_pairs(tokenized, threshold).toDF("cik_a", "cik_b", "similarity")
