"""Lineage of each authoritative value and the tiebreak rule that selected it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.keys import fact_id
from factlake.operators.ranking import first_per_group, top_per_group
from factlake.plans.marts.financials import (
    AUTHORITATIVE_ORDER,
    GRAIN,
    filter_with_fiscal_period,
)

# Maps the name of each step in AUTHORITATIVE_ORDER to the SQL expression it compares.
TIEBREAK_STEPS = {"usd": "unit = 'USD'"} | {
    name: name for name, *_ in map(str.split, AUTHORITATIVE_ORDER[1:])
}


def build_audit_trail(normalized: DataFrame, landed: DataFrame) -> DataFrame:
    """Return each authoritative value with its source fact, load times and runner-up.

    The runner-up is the highest-ranked candidate with a different unit or value, and
    ``decided_by`` is the first tiebreak step on which the two differ. Counting the candidates,
    deduplicating them by value and selecting the top two share one shuffle on issuer, period and
    concept. IDs are shuffled as binary, which sorts the same as hex at half the size.
    """
    partition_sql = f"PARTITION BY {', '.join(GRAIN)}"
    facts = filter_with_fiscal_period(normalized).withColumn(
        "fact_id", F.unhex("fact_id")
    )
    candidates = facts.selectExpr("*", f"count(*) OVER ({partition_sql}) AS candidates")
    order_by = [*AUTHORITATIVE_ORDER, "fact_id"]
    best_per_value = first_per_group(candidates, [*GRAIN, "unit", "value"], order_by)
    top_two = top_per_group(best_per_value, GRAIN, order_by, 2)
    fields = ", ".join(name for name in facts.columns if name not in GRAIN)
    runner_up_sql = (
        f"lead(struct({fields})) OVER ({partition_sql} ORDER BY {', '.join(order_by)})"
    )
    when_clauses = " ".join(
        f"WHEN NOT (({expr}) <=> (rival.{expr})) THEN '{name}'"
        for name, expr in TIEBREAK_STEPS.items()
    )
    fact_columns = ("raw_tag", "accession_number", "unit", "value")
    authoritative = (
        top_two.selectExpr("*", f"{runner_up_sql} AS rival")
        .filter("position = 1")
        .selectExpr(
            *GRAIN,
            "fact_id",
            *fact_columns,
            "candidates",
            *(f"rival.{name} AS rival_{name}" for name in ("fact_id", "unit", "value")),
            f"CASE WHEN rival IS NULL THEN NULL {when_clauses} END AS decided_by",
        )
    )
    load_times = landed.groupBy(F.unhex(fact_id()).alias("fact_id")).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return authoritative.join(load_times, "fact_id").selectExpr(
        *GRAIN,
        "lower(hex(fact_id)) AS fact_id",
        *fact_columns,
        "first_loaded_at",
        "last_loaded_at",
        "candidates",
        "lower(hex(rival_fact_id)) AS rival_fact_id",
        "rival_unit",
        "rival_value",
        "decided_by",
    )
