"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

1. Sort each group's points along a Z-order curve and split them into small, equal-sized blocks,
   regardless of density or duplicates.
2. Use the distance to a point's k-th nearest neighbour within its own block as its search radius.
3. Build a hierarchy of bounding boxes over consecutive blocks. One join per level prunes the boxes
   outside the search radius, and distances are computed only for points in the remaining blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlake.operators.ordering import with_position
from factlake.operators.ranking import top_per_group
from factlake.runtime.scratch import materialize, materialize_with_metrics
from factlake.runtime.sizing import broadcast_if_small, spread_if_small

BLOCK_POINTS = 32
DEFAULT_FAN_OUT = 32

# Z-order grid resolution. It affects how compact the blocks are, never which neighbours are found.
CURVE_STEPS_PER_UNIT = 1024


def nearest_neighbours(
    points: DataFrame,
    group_col: str,
    id_col: str,
    axes: Sequence[str],
    k: int,
    block_points: int = BLOCK_POINTS,
    fan_out: int = DEFAULT_FAN_OUT,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within its group, excluding the point itself.

    Each row has the rank (``position``), ``neighbour`` and ``distance``. Ties at the k-th distance
    are resolved in favour of points in the blocks that were searched.
    """
    blocks, metrics = materialize_with_metrics(
        _build_blocks(points, group_col, id_col, axes, max(block_points, k + 1)),
        last=F.max("block"),
    )
    sq_distance_sql = _sum_of_squares(f"me.{axis} - other.{axis}" for axis in axes)
    bound_sql = f"sort_array(transform(members, other -> {sq_distance_sql}))[least({k}, size(members) - 1)]"
    query_points = materialize(
        spread_if_small(blocks, group_col, "block")
        .selectExpr(group_col, "block", "members", "explode(members) AS me")
        .selectExpr(group_col, "block AS home", "me", f"{bound_sql} AS bound")
    )
    candidates = (
        _join_candidate_blocks(
            query_points, blocks, group_col, axes, metrics["last"] or 0, fan_out
        )
        .selectExpr(group_col, "me", "bound", "explode(members) AS other")
        .filter(f"{sq_distance_sql} <= bound AND me.{id_col} != other.{id_col}")
        .selectExpr(
            group_col,
            f"me.{id_col}",
            f"other.{id_col} AS neighbour",
            f"sqrt({sq_distance_sql}) AS distance",
        )
    )
    nearest = top_per_group(
        candidates, [id_col, group_col], ["distance", "neighbour"], k
    )
    return nearest.select(id_col, group_col, "position", "neighbour", "distance")


def _join_candidate_blocks(
    query_points: DataFrame,
    blocks: DataFrame,
    group_col: str,
    axes: Sequence[str],
    last_block: int,
    fan_out: int,
) -> DataFrame:
    """Join each query point to its own block and to blocks whose box is closer than its ``bound``.

    A bounding box covering ``span`` blocks has id ``block div span``. All distances are squared.
    """
    spans = [1]
    while spans[0] * fan_out <= last_block:
        spans.insert(0, spans[0] * fan_out)
    box_distance_sql = _sum_of_squares(
        f"greatest(low_{a} - me.{a}, me.{a} - high_{a}, 0D)" for a in axes
    )

    candidates = query_points.withColumn("box", F.lit(0))
    for span in spans:
        boxes = blocks.withColumn("box", F.expr(f"block div {span}"))
        if span > 1:
            boxes = materialize(
                boxes.groupBy(group_col, "box").agg(
                    *_bounding_box_aggregates(axes, "low_", "high_")
                )
            )
        child_boxes = broadcast_if_small(boxes).withColumn(
            "outer_box", F.expr(f"box div {fan_out}")
        )
        candidates = (
            candidates.selectExpr(*query_points.columns, "box AS outer_box")
            .join(child_boxes, [group_col, "outer_box"])
            .filter(f"box = home div {span} OR {box_distance_sql} < bound")
        )
    return candidates


def _sum_of_squares(terms: Iterable[str]) -> str:
    return " + ".join(f"({term}) * ({term})" for term in terms)


def _build_blocks(
    points: DataFrame, group_col: str, id_col: str, axes: Sequence[str], block_size: int
) -> DataFrame:
    """Split Z-ordered points into blocks of ``block_size``.

    The last block of each group also includes the remainder.
    """
    bits_per_axis = 62 // len(axes)
    midpoint = 1 << (bits_per_axis - 1)
    cell_exprs = [
        f"least(greatest(floor({a} * {CURVE_STEPS_PER_UNIT}), {-midpoint}), {midpoint - 1}) + {midpoint}"
        f" AS cell_{a}"
        for a in axes
    ]
    z_order_sql = " | ".join(
        f"shiftleft(cell_{a} & {1 << bit}L, {bit * (len(axes) - 1) + axis_index})"
        for bit in range(bits_per_axis)
        for axis_index, a in enumerate(axes)
    )
    with_z_order = points.selectExpr(group_col, id_col, *axes, *cell_exprs).selectExpr(
        group_col, id_col, *axes, f"{z_order_sql} AS curve"
    )
    block_sql = f"least((position - 1) div {block_size}, greatest(group_size div {block_size} - 1, 0)) AS block"
    return (
        with_position(with_z_order, [group_col], ["curve", *axes, id_col])
        .groupBy(group_col, F.expr(block_sql))
        .agg(
            F.collect_list(F.struct(id_col, *axes)).alias("members"),
            *_bounding_box_aggregates(axes),
        )
    )


def _bounding_box_aggregates(
    axes: Sequence[str], low_prefix: str = "", high_prefix: str = ""
) -> list[Column]:
    """Return bounding box aggregates over points, or over boxes given their corner column prefixes."""
    lower_bounds = [F.min(f"{low_prefix}{a}").alias(f"low_{a}") for a in axes]
    return lower_bounds + [F.max(f"{high_prefix}{a}").alias(f"high_{a}") for a in axes]
