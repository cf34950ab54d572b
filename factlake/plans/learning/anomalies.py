"""Rank filings by how far their values deviate from company and industry baselines.

Each filing is described by a few signals that are sensitive to scale, sign, tag and currency errors.
Baselines are estimated from quartiles, which are robust to those errors. A company with few filings
has its baseline shrunk towards that of its industry, or of all companies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlake.functions.numbers import log_ratio
from factlake.operators.joins import lookup_join
from factlake.operators.ordering import with_position
from factlake.plans.marts.metrics import CONCEPTS, FLOW_CONCEPTS
from factlake.runtime.scratch import materialize
from factlake.runtime.sizing import broadcast_if_small, broadcast_aggregate_if_small

_MARGIN = "coalesce(try_divide(yearly_net_income, yearly_revenue), try_divide(net_income, revenue))"

# Signal name -> (SQL expression, minimum spread). The minimum keeps rounding noise from being flagged.
SIGNALS = {
    "size": ("asinh(total_assets)", 0.25),
    "turnover": (log_ratio("abs(yearly_revenue) + 1", "abs(total_assets) + 1"), 0.1),
    "margin": (f"asinh({_MARGIN})", 0.02),
    "return": ("asinh(try_divide(yearly_net_income, total_assets))", 0.02),
    "solvency": ("asinh(try_divide(total_equity, total_assets))", 0.02),
    "balance": (
        "asinh(try_divide(total_liabilities + total_equity, total_assets) - 1)",
        0.02,
    ),
}

# Minimum number of filings per company, or companies per industry, needed to estimate a spread.
MIN_SAMPLE_SIZE = 5

# Interquartile range of the standard normal distribution.
IQR_PER_SIGMA = 1.349

_FILING_KEY = ["cik", "accession_number"]
_DETAIL_COLUMNS = ["fiscal_year", "fiscal_period", "form", "filed_date"]


def rank_anomalous_filings(normalized: DataFrame, dimension: DataFrame) -> DataFrame:
    """Rank all filings with mapped facts by descending anomaly score.

    ``score`` is the L2 norm of the filing's robust z-scores. ``main_signal`` is the signal that
    deviates most and ``main_z`` is its z-score. A filing with too few values for any signal scores 0.
    """
    companies = broadcast_aggregate_if_small(
        dimension.select("cik", "ticker", "industry")
    )
    filings = materialize(
        lookup_join(compute_filing_signals(normalized), companies, ["cik"], "left")
    )
    # Quantile sketches depend on merge order, so materialize the baselines to keep task retries consistent.
    baselines = broadcast_if_small(
        materialize(_pivot_baselines(_compute_company_baselines(filings)))
    )
    z_scores = [
        f"if(accession_number IS NULL OR isnan({s}), NULL, ({s} - {s}_norm) / {s}_spread) AS {s}_z"
        for s in SIGNALS
    ]
    sum_of_squares = " + ".join(f"coalesce({s}_z * {s}_z, 0)" for s in SIGNALS)
    distances = ", ".join(
        f"if({s}_z IS NULL, NULL, struct(abs({s}_z) AS distance, '{s}' AS signal, {s}_z AS z))"
        for s in SIGNALS
    )
    with_scores = (
        lookup_join(filings, baselines, ["cik"], "left")
        .selectExpr("*", *z_scores)
        .selectExpr(
            "*",
            f"round(sqrt({sum_of_squares}), 6) AS score",
            f"greatest({distances}) AS main",
        )
    )
    scored = with_scores.selectExpr(
        *_FILING_KEY,
        "ticker",
        "industry",
        *_DETAIL_COLUMNS,
        "score",
        "main.signal AS main_signal",
        "main.z AS main_z",
    )
    return with_position(scored, [], ["score DESC", *_FILING_KEY]).select(
        "position", *scored.columns
    )


def compute_filing_signals(normalized: DataFrame) -> DataFrame:
    """Return one row per filing with the signals for its latest period, ignoring comparatives.

    Filings report flow concepts for both the quarter and the year to date, so each value is
    annualized using its own period length.
    """
    latest = "max(struct(unit = 'USD', period_end, period_start, raw_tag, value))"
    latest_facts = normalized.groupBy(_FILING_KEY).agg(
        *[
            F.expr(f"{latest} FILTER (WHERE standard_concept = '{c}') AS {c}")
            for c in CONCEPTS
        ],
        *[F.max(name).alias(name) for name in _DETAIL_COLUMNS],
    )

    def annualize(concept: str) -> str:
        days = f"datediff({concept}.period_end, {concept}.period_start)"
        return f"if({days} > 0, {concept}.value * 365.25D / ({days} + 1), NULL) AS yearly_{concept}"

    values = [f"{concept}.value AS {concept}" for concept in CONCEPTS]
    filing_values = latest_facts.selectExpr(
        *_FILING_KEY, *_DETAIL_COLUMNS, *map(annualize, FLOW_CONCEPTS), *values
    )
    signals = [f"{formula} AS {name}" for name, (formula, _) in SIGNALS.items()]
    return filing_values.selectExpr(*_FILING_KEY, *_DETAIL_COLUMNS, *signals)


def _compute_company_stats(filings: DataFrame) -> DataFrame:
    """Compute the filing count, median and spread for each company and observed signal."""

    def summarize(signal: str) -> Column:
        value = f"nanvl({signal}, NULL)"
        return F.expr(
            f"""struct(count({value}) AS filings, {_median_sql(value)} AS own_norm,
                if(count({value}) >= {MIN_SAMPLE_SIZE}, {_robust_sigma_sql(value)}, NULL) AS own_spread)"""
        ).alias(signal)

    companies = filings.groupBy("cik", "industry").agg(*map(summarize, SIGNALS))
    long_form = companies.unpivot(["cik", "industry"], list(SIGNALS), "signal", "own")
    return long_form.select("cik", "industry", "signal", "own.*").filter("filings > 0")


def _pivot_baselines(baselines: DataFrame) -> DataFrame:
    """Pivot baselines to one row per company, so filings can be joined without being unpivoted."""
    return baselines.groupBy("cik").agg(
        *[
            F.expr(f"max(if(signal = '{signal}', {name}, NULL)) AS {signal}_{name}")
            for signal in SIGNALS
            for name in ("norm", "spread")
        ]
    )


def _compute_company_baselines(filings: DataFrame) -> DataFrame:
    """Estimate the baseline (``norm``) and the ``spread`` around it for each company and signal.

    Shrinkage towards the industry baseline increases with the ratio of within-company to
    between-company variance. A company with a single filing uses only the industry baseline.
    """
    company_stats = materialize(_compute_company_stats(filings))
    peer_stats = F.expr(
        f"""struct(count(*) AS companies, {_median_sql("own_norm")} AS norm,
            {_robust_sigma_sql("own_norm")} AS between, {_median_sql("own_spread")} AS within)"""
    )
    industry_stats = company_stats.groupBy("industry", "signal").agg(
        peer_stats.alias("industry_peers")
    )
    global_stats = company_stats.groupBy("signal").agg(peer_stats.alias("all_peers"))
    floors = " ".join(
        f"WHEN '{name}' THEN {floor}D" for name, (_, floor) in SIGNALS.items()
    )
    return (
        lookup_join(company_stats, industry_stats, ["industry", "signal"], "left")
        .join(F.broadcast(global_stats), "signal")
        .selectExpr(
            "*",
            f"if(industry_peers.companies >= {MIN_SAMPLE_SIZE}, industry_peers, all_peers) AS peers",
        )
        .selectExpr(
            "*",
            f"greatest(own_spread, peers.within, CASE signal {floors} END) AS noise",
        )
        .selectExpr(
            "*",
            "1 / (1 + (filings - 1) * pow(peers.between / noise, 2)) AS peer_weight",
        )
        .selectExpr(
            "cik",
            "signal",
            "own_norm + peer_weight * (peers.norm - own_norm) AS norm",
            "sqrt(pow(noise, 2) + peer_weight * pow(peers.between, 2)) AS spread",
        )
    )


def _quartiles_sql(column: str) -> str:
    """Return SQL for approximate quartiles. Sketches merge across tasks, so no group is collected."""
    return f"percentile_approx({column}, array(0.25, 0.5, 0.75))"


def _median_sql(column: str) -> str:
    return f"{_quartiles_sql(column)}[1]"


def _robust_sigma_sql(column: str) -> str:
    return f"({_quartiles_sql(column)}[2] - {_quartiles_sql(column)}[0]) / {IQR_PER_SIGMA}D"
