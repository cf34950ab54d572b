"""Propose concepts for unmapped tags based on other tags with matching reported values.

An observation (the ``reading`` column) is an issuer's value for a unit and period. Two tags are
joined by an edge if enough issuers have reported the same observation under both. Concepts
propagate from the mapped tags by breadth-first search. The full graph is never built: each
iteration pairs only the frontier tags with unvisited tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.joins import lookup_join, tiled_join
from factlake.plans.concepts.usage import TAG_KEY
from factlake.plans.ingest.versions import get_current_facts_for_keys
from factlake.runtime.scratch import RollingCheckpoint, materialize
from factlake.runtime.sizing import broadcast_if_small
from factlake.runtime.together import run_concurrently

# An edge requires at least MIN_AGREEING_ISSUERS issuers with matching values, who must make up at
# least 1 / MIN_AGREEMENT_DENOMINATOR of the less common tag's issuers.
MIN_AGREEING_ISSUERS = 2
MIN_AGREEMENT_DENOMINATOR = 20

# Number of an observation's unvisited tags to pair in a single task.
TAGS_PER_TILE = 64

_PERIOD_KEY_SQL = "cik, unit, start_date, end_date"


def propagate_concepts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return every reachable tag with its nearest mapped tag, concept and hop count."""
    tags, shared_observations = run_concurrently(
        facts.sparkSession,
        lambda: materialize(
            facts.groupBy(TAG_KEY).agg(F.count_distinct("cik").alias("issuers"))
        ),
        lambda: _find_shared_observations(facts),
    )
    observations = lookup_join(shared_observations, broadcast_if_small(tags), TAG_KEY)
    visited = tags.join(broadcast_if_small(concept_map), TAG_KEY).selectExpr(
        *TAG_KEY,
        "struct(raw_tag AS source_tag, standard_concept) AS source",
        "0 AS hops",
    )
    observation_checkpoint = RollingCheckpoint()
    visited_checkpoint = RollingCheckpoint()
    hops = 0
    while True:
        unresolved = observation_checkpoint.store(
            _filter_unresolved_observations(observations, visited, hops)
        )
        next_frontier = _expand_frontier(unresolved, hops)
        visited, metrics = visited_checkpoint.store_measuring(
            visited.unionByName(next_frontier), hops=F.max("hops")
        )
        if (metrics["hops"] or 0) == hops:
            observation_checkpoint.release()
            return visited.select(
                *TAG_KEY, "source.standard_concept", "source.source_tag", "hops"
            )
        observations = unresolved.drop("source", "hops")
        hops = hops + 1


def build_frontier_pairs(observations: DataFrame) -> DataFrame:
    """Pair each unvisited tag with each frontier tag of the same observation.

    One observation can have thousands of each, so a tiled join spreads its pairs across tasks.
    """
    frontier = observations.filter("hops IS NOT NULL").selectExpr(
        "reading",
        "struct(taxonomy, raw_tag) AS near_tag",
        "issuers AS near_issuers",
        "source",
    )
    unvisited = observations.filter("hops IS NULL").drop("source", "hops")
    return tiled_join(unvisited, frontier, "reading", TAGS_PER_TILE)


def _find_shared_observations(facts: DataFrame) -> DataFrame:
    """Return the current tags of each observation that may be reported under multiple tags.

    Few observations ever have more than one tag. A hash-based prefilter finds them across all
    versions, so only the facts for their periods need to be deduplicated.
    """
    dated_facts = facts.filter("end_date IS NOT NULL").selectExpr(
        "*", f"xxhash64({_PERIOD_KEY_SQL}) AS period"
    )
    tag_hash = F.xxhash64(*TAG_KEY)
    shared_keys = broadcast_if_small(
        materialize(
            dated_facts.filter("value != 0")
            .groupBy("period", "value")
            .agg((F.min(tag_hash) != F.max(tag_hash)).alias("is_shared"))
            .filter("is_shared")
        )
    )
    current_facts = get_current_facts_for_keys(
        dated_facts, broadcast_if_small(shared_keys.select("period").distinct())
    )
    matched = lookup_join(current_facts, shared_keys, ["period", "value"], "left_semi")
    return matched.selectExpr(
        f"struct({_PERIOD_KEY_SQL}, value) AS reading", *TAG_KEY
    ).distinct()


def _filter_unresolved_observations(
    observations: DataFrame, visited: DataFrame, hops: int
) -> DataFrame:
    """Return the unvisited and frontier tags of observations that still have an unvisited tag.

    Frontier tags are those at distance ``hops``, and include their source. Tags used by only one
    issuer are dropped because they cannot be part of an edge.
    """
    eligible = observations.filter(f"issuers >= {MIN_AGREEING_ISSUERS}")
    with_hops = lookup_join(eligible, broadcast_if_small(visited), TAG_KEY, "left")
    unresolved_keys = with_hops.filter("hops IS NULL").select("reading").distinct()
    candidates = with_hops.filter(f"hops IS NULL OR hops = {hops}")
    return lookup_join(candidates, unresolved_keys, ["reading"], "left_semi")


def _expand_frontier(observations: DataFrame, hops: int) -> DataFrame:
    """Return the unvisited neighbors of the tags at distance ``hops``, with source and distance."""
    return (
        build_frontier_pairs(observations)
        .groupBy(*TAG_KEY, "issuers", "near_tag", "near_issuers", "source")
        .agg(F.expr("count(DISTINCT reading.cik) AS agreeing"))
        .filter(f"agreeing >= {MIN_AGREEING_ISSUERS}")
        .filter(
            f"agreeing * {MIN_AGREEMENT_DENOMINATOR} >= least(issuers, near_issuers)"
        )
        .groupBy(TAG_KEY)
        .agg(F.expr("min(source) AS source"), F.expr(f"{hops + 1} AS hops"))
    )
