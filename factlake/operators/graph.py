"""Graph algorithms as iterative joins.

Each iteration is checkpointed, so losing an executor costs only one iteration of recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.joins import lookup_join
from factlake.runtime.scratch import RollingCheckpoint
from factlake.runtime.sizing import broadcast_if_small

JUMPS_PER_PASS = 4


def find_roots(
    edges: DataFrame, checkpoint: RollingCheckpoint | None = None
) -> DataFrame:
    """Return the ``root`` and the distance in ``hops`` for each (``node``, ``parent``) of a forest.

    Uses pointer jumping: each iteration multiplies the distance covered, so the iteration count is
    logarithmic in the maximum depth. Nodes that have reached their root are skipped in later
    iterations. The result is stored in ``checkpoint``, so the caller can release it.
    """
    checkpoint = checkpoint or RollingCheckpoint()
    paths = checkpoint.store(
        edges.selectExpr("node", "parent AS root", "1 AS hops", "true AS moved")
    )
    while True:
        ancestors = paths.selectExpr(
            "node AS root", "root AS next_root", "hops AS next_hops"
        )
        active = paths.filter("moved")
        for _ in range(JUMPS_PER_PASS):
            active = lookup_join(
                active, broadcast_if_small(ancestors), ["root"], "left"
            ).selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "hops + coalesce(next_hops, 0) AS hops",
                "next_root IS NOT NULL AS moved",
            )
        paths, metrics = checkpoint.store_measuring(
            active.unionByName(paths.filter("NOT moved")), moving=F.count_if("moved")
        )
        if not metrics["moving"]:
            return paths.drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given edges (``a``, ``b``).

    The smallest node of each component is omitted from the output. Each iteration links every node
    to its smallest neighbour, if smaller than itself, contracts the resulting trees, and carries
    over the edges between them. Every two iterations at least halve the number of nodes that still
    have an edge.
    """
    edge_checkpoint = RollingCheckpoint()
    root_checkpoint = RollingCheckpoint()
    component_checkpoint = RollingCheckpoint()
    components = edges.selectExpr("a AS node", "b AS component").limit(0)
    while True:
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = edge_checkpoint.store_measuring(
            canonical_edges.distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            edge_checkpoint.release()
            root_checkpoint.release()
            return components
        parents = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots = find_roots(parents, root_checkpoint)
        new_assignments = roots.selectExpr("node", "root AS component")
        components = component_checkpoint.store(
            _replace_with_root(components, "component", roots).unionByName(
                new_assignments
            )
        )
        edges = _replace_with_root(_replace_with_root(edges, "a", roots), "b", roots)


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(roots.selectExpr(f"node AS {column}", "root"))
    joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
