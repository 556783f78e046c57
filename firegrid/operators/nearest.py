"""Exact nearest-neighbour join without a search radius.

Points and sites are summarised on a hierarchy of grids. From coarse to fine, each point cell keeps
only the site cells that could contain the nearest site of one of its points (the dual-tree method
of Gray and Moore, "N-Body Problems in Statistical Learning", 2000). The traversal uses only cell
summaries; the points themselves are joined once, to the few candidate sites left for their cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from firegrid.functions.grid import INDEX_BITS, cell_size_deg
from firegrid.functions.measures import planar_distance
from firegrid.operators.frames import first_per_key, union_all
from firegrid.operators.hot_keys import with_key_values
from firegrid.sources.storage import materialize

LEVELS = tuple(range(4, 29, 3))
SITES_PER_CELL = 8
"""Traversal stops at the first grid level where every cell has at most this many sites."""


def nearest_join(
    points: DataFrame, sites: DataFrame, point_id: str, site_id: str
) -> DataFrame:
    """Return the columns of each point's nearest site and the planar ``distance`` to it.

    Both inputs must have finite ``x`` and ``y`` and a unique id. Ties are broken by the lowest
    ``site_id``. The site columns are null only if ``sites`` is empty.
    """
    attribute_cols = [name for name in sites.columns if name not in ("x", "y", site_id)]
    sites = materialize(first_per_key(sites, ["x", "y"], [site_id]), "sites")
    levels = _select_grid_levels(sites)
    summaries = materialize(_cell_bounding_boxes(points, sites, levels), "site-grids")

    def get_cells(kind: str, level: int) -> DataFrame:
        return summaries.filter(f"kind = '{kind}' AND level = {level}").selectExpr(
            f"parent AS {kind}_cell", f"cell AS {kind}_child", f"box AS {kind}"
        )

    # On the coarsest grid, 16 by 8 cells, every cell's parent is the whole map.
    candidates = get_cells("point", levels[0]).selectExpr(
        "point_cell", "point_cell AS site_cell"
    )
    candidates = candidates.distinct()
    for level in levels:
        pairs = candidates.join(get_cells("point", level), "point_cell")
        pairs = _prune_candidate_cells(
            pairs.join(get_cells("site", level), "site_cell")
        )
        candidates = pairs.selectExpr(
            "point_child AS point_cell", "site_child AS site_cell"
        )

    leaf_cell = _cell("x", "y", levels[-1])
    candidate_sites = candidates.join(
        sites.select(
            leaf_cell.alias("site_cell"), struct(*sites.columns).alias("site")
        ),
        "site_cell",
    )
    distance = planar_distance("x", "y", "site.x", "site.y").alias("distance")
    site_match = struct(
        distance, *(f"site.{name}" for name in (site_id, *attribute_cols))
    )
    indexed_points = points.select(point_id, "x", "y", leaf_cell.alias("point_cell"))
    return (
        with_key_values(indexed_points, "point_cell", point_id, candidate_sites)
        .groupBy(point_id)
        .agg(F.min(site_match).alias("best"))
        .select(
            point_id,
            *(f"best.{name}" for name in (site_id, *attribute_cols, "distance")),
        )
    )


def _cell(x: str, y: str, level: int) -> Column:
    """Return the cell id within ``level``, clamping out-of-range coordinates to border cells."""
    column, row = (
        f"floor((least(greatest({value}, -{limit}), {limit}) + {limit}) / {cell_size_deg(level)!r}D)"
        for value, limit in ((x, 180), (y, 90))
    )
    return expr(f"shiftleft({column}, {INDEX_BITS}) | {row}")


def _select_grid_levels(sites: DataFrame) -> tuple[int, ...]:
    """Return the levels where some cell exceeds ``SITES_PER_CELL``, plus the next finer level."""
    cells = sites.select(
        posexplode(array(*(_cell("x", "y", level) for level in LEVELS)))
    )
    dense_cells = (
        cells.groupBy("pos", "col").count().filter(col("count") > SITES_PER_CELL)
    )
    (last_dense_idx,) = dense_cells.agg(coalesce(F.max("pos"), lit(-1))).first()
    return LEVELS[: last_dense_idx + 2]


def _cell_bounding_boxes(
    points: DataFrame, sites: DataFrame, levels: tuple[int, ...]
) -> DataFrame:
    """Compute separate bounding boxes for the points and sites in each occupied cell per level."""
    bounds = {f"{agg}_{axis}": (agg, axis) for agg in ("min", "max") for axis in "xy"}
    leaf_boxes = (
        union_all(
            df.select(lit(kind).alias("kind"), "x", "y")
            for kind, df in (("point", points), ("site", sites))
        )
        .groupBy("kind", _cell("x", "y", levels[-1]))
        .agg(
            *(expr(f"{agg}({axis}) AS {name}") for name, (agg, axis) in bounds.items())
        )
    )
    cells = [_cell("min_x", "min_y", level) for level in levels]
    ancestors = [
        struct(lit(level).alias("level"), parent.alias("parent"), cell.alias("cell"))
        for level, parent, cell in zip(levels, [lit(0).cast("bigint"), *cells], cells)
    ]
    box = struct(
        *(expr(f"{agg}({name})").alias(name) for name, (agg, _) in bounds.items())
    )
    return (
        leaf_boxes.select("kind", *bounds, inline(array(*ancestors)))
        .groupBy("kind", "level", "parent", "cell")
        .agg(box.alias("box"))
    )


def _prune_candidate_cells(pairs: DataFrame) -> DataFrame:
    """Drop site cells whose minimum distance to the point cell exceeds another's maximum."""

    def squared_distance(delta_sql: str) -> Column:
        return expr(" + ".join(f"pow({delta_sql.format(axis)}, 2)" for axis in "xy"))

    min_dist_sq = squared_distance(
        "greatest(0D, site.min_{0} - point.max_{0}, point.min_{0} - site.max_{0})"
    )
    max_dist_sq = squared_distance(
        "greatest(site.max_{0} - point.min_{0}, point.max_{0} - site.min_{0})"
    )
    upper_bound = F.min(max_dist_sq).over(Window.partitionBy("point_child"))
    return pairs.withColumn("_enough", upper_bound).filter(
        min_dist_sq <= col("_enough") * (1 + 1e-12)
    )
