"""Spatial joins as equi-joins on grid cells.

Catalyst can run a join on a geometric predicate only as a nested loop. This module explodes each
row to the cells its bounding box touches and joins on the cell (Patel and DeWitt, "Partition Based
Spatial-Merge Join", 1996). Five techniques keep this efficient on skewed data:

* A pair that shares several cells is kept only in the first of them, which avoids a second shuffle
  to deduplicate (Dittrich and Seeger, "Data Redundancy and Duplicate Detection in Spatial Join
  Processing", 2000).
* An oversized box is assigned to a coarser grid instead of exploding to millions of cells, and each
  pair is joined on the coarser grid of its two rows.
* A side that is measured to be small and free of hot cells, such as a batch of fires, is broadcast.
  The other side is then scanned once, without a shuffle.
* Otherwise, per-cell row counts identify all hot cells, which are salted into blocks for separate
  tasks. Adaptive execution alone would miss them: it measures bytes, while the cost is the product
  of the two row counts.
* If the counts show that the sides share few cells, those cell ids are broadcast to prune the other
  rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    pmod,
    xxhash64,
)

from firegrid.functions.grid import INDEX_BITS, cell_size_deg
from firegrid.functions.predicates import boxes_overlap
from firegrid.operators.frames import union_all
from firegrid.operators.hot_keys import BROADCAST_BYTES, lookup_join, row_bytes
from firegrid.sources.storage import (
    estimate_size_bytes,
    materialize,
    materialize_unless_scan,
)

MAX_SPAN_CELLS = 16
"""A box wider or taller than this many cells is assigned to the next coarser grid."""
COARSER_BY_LEVELS = 5

BLOCK_ROWS = 2_000
"""A cell is hot if either side has more than this many rows in it."""
BLOCKS_PER_TASK = 4
"""Blocks grow beyond ``BLOCK_ROWS`` if one cell would produce more than this many per task."""

MAX_BROADCAST_CELLS = 1_000_000
MIN_PRUNED_ROWS = 100_000

_OPPOSITE_SIDE = {"left": "right", "right": "left"}


class _Grid(NamedTuple):
    """Each side's box column, the levels from fine to coarse, the active lanes, and the join keys."""

    boxes: dict[str, str]
    levels: list[int]
    lanes: list[int]
    keys: Sequence[str]

    def place(self, side: str, df: DataFrame) -> DataFrame:
        """Explode rows to their cells and add ``_group``, a hash of the cell and the join keys."""
        exploded = _explode_to_cells(
            df, self.boxes[side], side, self.levels, self.lanes
        )
        return exploded.withColumn("_group", xxhash64("_cell", *self.keys))


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    left_box: str,
    right_box: str,
    level: int,
    keys: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each pair of rows with equal ``keys`` whose boxes overlap or touch, exactly once.

    The sides must share no column names except the keys, and ``left`` should be the smaller. Rows
    with a null box never match. ``level`` only affects performance: its cells should be about the
    size of a typical box on the side with larger boxes. Each side is computed once: a side that has
    to be measured is materialized eagerly, unless it is a plain scan. The join itself is lazy, and
    Catalyst pushes filters on its result down into the join.
    """
    levels = [*range(level, 0, -COARSER_BY_LEVELS), 0]
    lanes = [2 * z + parity for z in levels for parity in (0, 1)]
    grid = _Grid({"left": left_box, "right": right_box}, levels, lanes, keys)
    sides, broadcast_side, is_skewed = {"left": left, "right": right}, None, False
    for side in sides:
        sides[side] = materialize_unless_scan(sides[side], f"{side}-boxes")
        if not is_skewed and estimate_size_bytes(sides[side]) <= broadcast_bytes:
            max_cell_rows, size_bytes = _compute_side_stats(grid, side, sides[side])
            if (
                not (is_skewed := max_cell_rows > block_rows)
                and size_bytes <= broadcast_bytes
            ):
                broadcast_side = side
                break
    if broadcast_side:
        rows = {side: grid.place(side, df) for side, df in sides.items()}
    else:
        rows = _prepare_shuffle_join(grid, sides, block_rows)

    join_keys = [
        name for name in ("_cell", *keys, "_block") if name in rows["left"].columns
    ]
    # Without the hints, Catalyst would underestimate decoded shape sizes and broadcast too much.
    left_rows, right_rows = (
        rows[side]
        .select(*dict.fromkeys([*df.columns, *join_keys]), f"_{side}_starts")
        .hint("broadcast" if side == broadcast_side else "merge")
        for side, df in sides.items()
    )
    in_first_shared_cell = expr("(_left_starts | _right_starts) = 3")
    return (
        left_rows.join(right_rows, join_keys)
        .filter(in_first_shared_cell & boxes_overlap(left_box, right_box))
        .select(*dict.fromkeys([*left.columns, *right.columns]))
    )


def _explode_to_cells(
    df: DataFrame, box: str, side: str, levels: list[int], lanes: list[int]
) -> DataFrame:
    """Emit one row per cell that a box touches, in each lane that applies to the row.

    Lane ``2 * z`` joins left rows of level ``z`` to right rows of the same or a finer level;
    lane ``2 * z + 1`` joins right rows of level ``z`` to finer left rows. The two bits of
    ``_<side>_starts`` flag whether the cell is in the box's first grid column and first grid row.
    """
    span = f"greatest({box}.max_x - {box}.min_x, {box}.max_y - {box}.min_y)"
    level_cases = " ".join(
        f"WHEN {span} <= {MAX_SPAN_CELLS * cell_size_deg(z)!r}D THEN {z}"
        for z in levels
    )
    box_level = f"CASE {level_cases} WHEN {span} IS NOT NULL THEN 0 END"
    even_lane_op, odd_lane_op = ("=", ">") if side == "left" else (">=", "=")
    lane_structs = ", ".join(
        f"named_struct('_lane', {lane}, '_level', {lane // 2}, '_side', {cell_size_deg(lane // 2)!r}D)"
        for lane in lanes
    )

    def explode_axis(axis: str, limit: int) -> str:
        first, last = (
            f"floor((least(greatest({box}.{bound}_{axis}, -{limit}D), {limit}D) + {limit}D) / _side)"
            for bound in ("min", "max")
        )
        return f"posexplode(sequence({first}, {last})) AS (_{axis}_step, _{axis})"

    return (
        df.selectExpr("*", f"{box_level} AS _own", f"inline(array({lane_structs}))")
        .filter(
            f"if((_lane & 1) = 0, _own {even_lane_op} _level, _own {odd_lane_op} _level)"
        )
        .selectExpr("*", explode_axis("x", 180), explode_axis("y", 90))
        .selectExpr(
            *(f"`{name}`" for name in df.columns),
            "_lane",
            "_own = _level AS _on_own_grid",
            f"shiftleft(shiftleft(bigint(_lane), {INDEX_BITS}) | _x, {INDEX_BITS}) | _y AS _cell",
            f"if(_x_step = 0, 1, 0) | if(_y_step = 0, 2, 0) AS _{side}_starts",
        )
    )


def _compute_side_stats(grid: _Grid, side: str, df: DataFrame) -> tuple[int, int]:
    """Return a side's maximum row count per cell and its total size in bytes after exploding."""
    cells = grid.place(side, df.withColumn("_bytes", row_bytes("*"))).groupBy("_group")
    cells = cells.agg(
        count_if("_on_own_grid").alias("rows"), F.sum("_bytes").alias("bytes")
    )
    return cells.selectExpr("nvl(max(rows), 0)", "nvl(sum(bytes), 0)").first()


def _prepare_shuffle_join(
    grid: _Grid, sides: dict[str, DataFrame], block_rows: int
) -> dict[str, DataFrame]:
    """Explode both sides in the lanes with shared cells, prune unmatched cells and salt hot ones."""
    cell_counts = materialize(
        _count_rows_per_cell(
            {side: grid.place(side, df) for side, df in sides.items()}
        ),
        "census",
    )
    matched_lanes = (
        cell_counts.filter("lefts > 0 AND rights > 0").select("_lane").distinct()
    )
    grid = grid._replace(
        lanes=[lane for (lane,) in matched_lanes.collect()] or grid.lanes[:1]
    )
    cell_counts = cell_counts.filter(col("_lane").isin(grid.lanes))
    rows = _prune_unmatched_cells(
        {side: grid.place(side, df) for side, df in sides.items()}, cell_counts
    )
    hot_cells = cell_counts.filter(greatest("lefts", "rights") > block_rows)
    if hot_cells.isEmpty():
        return rows
    num_partitions = _num_join_partitions(cell_counts.sparkSession)
    plan = materialize(
        _parts(hot_cells, block_rows, BLOCKS_PER_TASK * num_partitions), "blocks"
    )
    # An explicit partition count keeps adaptive execution from coalescing the blocks.
    return {
        side: _in_blocks(df, side, plan).repartition(
            num_partitions, "_cell", *grid.keys, "_block"
        )
        for side, df in rows.items()
    }


def _count_rows_per_cell(rows: dict[str, DataFrame]) -> DataFrame:
    """Count each side's rows per occupied cell, as ``lefts`` and ``rights``."""
    tagged = union_all(
        df.selectExpr("_lane", "_group", f"'{s}' AS side") for s, df in rows.items()
    )
    counts = (expr(f"count_if(side = '{side}') AS {side}s") for side in rows)
    return tagged.groupBy("_lane", "_group").agg(*counts)


def _prune_unmatched_cells(
    rows: dict[str, DataFrame], cell_counts: DataFrame
) -> dict[str, DataFrame]:
    """Drop rows in cells that the other side lacks, if that substantially reduces the shuffle."""
    shared_cells = cell_counts.filter("lefts > 0 AND rights > 0").select("_group")
    unmatched_counts = (
        f"nvl(sum(if({other}s = 0, {side}s, 0)), 0) AS {side}"
        for side, other in _OPPOSITE_SIDE.items()
    )
    totals = cell_counts.selectExpr(
        "count_if(lefts > 0 AND rights > 0) AS shared", *unmatched_counts
    ).first()
    can_broadcast = totals.shared <= MAX_BROADCAST_CELLS
    return {
        side: (
            df.join(broadcast(shared_cells), "_group", "left_semi")
            if can_broadcast and totals[side] > max(MIN_PRUNED_ROWS, totals.shared)
            else df
        )
        for side, df in rows.items()
    }


def _num_join_partitions(spark: SparkSession) -> int:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, 2 * spark.sparkContext.defaultParallelism)


def _parts(hot_cells: DataFrame, block_rows: int, max_blocks: int) -> DataFrame:
    """Compute each side's number of salt buckets per hot cell, as ``_left`` and ``_right``."""
    rows_per_bucket = (
        f"greatest({block_rows}, sqrt(double(lefts) * rights / {max_blocks}))"
    )
    bucket_counts = (
        f"least(greatest(ceil({side}s / {rows_per_bucket}), 1), {max_blocks}) AS _{side}"
        for side in _OPPOSITE_SIDE
    )
    return hot_cells.selectExpr("_group", *bucket_counts)


def _in_blocks(rows: DataFrame, side: str, plan: DataFrame) -> DataFrame:
    """Salt and replicate rows in hot cells so each left/right bucket pair shares one ``_block``."""
    hashed = rows.withColumn("_ticket", xxhash64(*rows.columns))
    return (
        lookup_join(hashed, plan, ["_group"], "_ticket", "left")
        .fillna(1, ["_left", "_right"])
        .withColumn(f"_{side}_part", pmod("_ticket", col(f"_{side}")))
        .withColumn(
            f"_{_OPPOSITE_SIDE[side]}_part",
            expr(f"explode(sequence(0, _{_OPPOSITE_SIDE[side]} - 1))"),
        )
        .withColumn("_block", expr("_left_part * _right + _right_part"))
    )
