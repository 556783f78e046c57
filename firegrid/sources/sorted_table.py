"""Tables sorted by key so that reads skip Parquet pages without the requested keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from firegrid.functions import grid
from firegrid.sources.storage import (
    repartition_sorted_ranges,
    materialize,
    create_scratch_dir,
    short_lived_scratch,
)

MAX_RANGES = 64
SMALL_PAGE_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.row.count.limit": 500,
}
"""Writer options for data skipping; Parquet stores min/max statistics per page and row group."""
TILE_LEVEL = 13
"""Tiles about 4 kilometres wide: far larger than a building, roughly a cone's size in a storm."""
_OVERSIZED_TILE = 0


def build_range_filter(
    column: str,
    ranges: Sequence[tuple[int, int]],
    to_literal: Callable[[int], Column] = lit,
    max_ranges: int = MAX_RANGES,
) -> Column:
    """Build a pushdown filter that matches at least the values in the inclusive ranges.

    To keep the predicate small, only the widest gaps between ranges are excluded.
    """
    if not ranges:
        return lit(False)
    ranges, gaps = sorted(ranges), []
    end = ranges[0][1]
    for low, high in ranges:
        if low > end + 1:
            gaps.append((end, low))
        end = max(end, high)
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1])
    lows = [ranges[0][0], *(low for _, low in gaps)]
    highs = [*(high for high, _ in gaps), end]
    predicates = [
        col(column).between(to_literal(low), to_literal(high))
        for low, high in zip(lows, highs)
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


def build_block_filter(
    column: str, blocks: DataFrame, level: int, max_ranges: int = MAX_RANGES
) -> Column:
    """Like :func:`build_range_filter`, for blocks of cells given by their four boundary indices.

    Collects one range to the driver for each grid column that a block overlaps.
    """
    blocks = blocks.toDF("west", "south", "east", "north").filter(
        "west <= east AND south <= north"
    )
    grid_columns = blocks.withColumn("x", explode(sequence("west", "east"))).groupBy(
        "x"
    )
    bounds = (
        grid.pack_cell(col("x"), y, level) for y in (F.min("south"), F.max("north"))
    )
    return build_range_filter(
        column,
        [row[1:] for row in grid_columns.agg(*bounds).collect()],
        lit,
        max_ranges,
    )


class TiledTable(NamedTuple):
    """Materialized rows with a bounding ``box``, sorted by the tile of its south-west corner."""

    rows: DataFrame

    @classmethod
    def store(cls, df: DataFrame, label: str) -> TiledTable:
        """Materialize the DataFrame as a scratch table sorted by tile."""
        spark = df.sparkSession
        span = expr("greatest(box.max_x - box.min_x, box.max_y - box.min_y)")
        corner_tile = grid.pack_cell(
            *_tile(col("box.min_x"), col("box.min_y")), TILE_LEVEL
        )
        tile = when(span < grid.cell_size_deg(TILE_LEVEL) / 2, corner_tile).otherwise(
            _OVERSIZED_TILE
        )
        path = f"{create_scratch_dir(spark, label)}/rows"
        tiled_df = df.withColumn("_tile", tile)
        with short_lived_scratch():
            repartition_sorted_ranges(
                materialize(tiled_df, label), "_tile"
            ).write.options(**SMALL_PAGE_OPTIONS).parquet(path)
        return cls(spark.read.schema(tiled_df.schema).parquet(path))

    def near(self, query_df: DataFrame, box: Column) -> DataFrame:
        """Return a superset of the rows whose box intersects any ``box`` in ``query_df``."""
        margin_deg = grid.cell_size_deg(TILE_LEVEL) / 2
        blocks = query_df.select(box.alias("box")).select(
            *_tile(col("box.min_x") - margin_deg, col("box.min_y") - margin_deg),
            *_tile(col("box.max_x"), col("box.max_y")),
        )
        tile_filter = build_block_filter("_tile", blocks, TILE_LEVEL) | (
            col("_tile") == _OVERSIZED_TILE
        )
        return self.rows.filter(tile_filter).drop("_tile")


def _tile(lon: Column, lat: Column) -> list[Column]:
    """Return the tile indices of a position, clamping coordinates to the valid range."""
    clamped_coords = (
        greatest(least(coord, lit(limit)), lit(-limit))
        for coord, limit in ((lon, 180), (lat, 90))
    )
    return grid.cell_xy(*clamped_coords, TILE_LEVEL)
