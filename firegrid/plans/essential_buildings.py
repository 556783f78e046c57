"""Build the static facility table by labelling footprints with points of interest (POIs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct, to_json, xxhash64

from firegrid.functions.grid import point_to_cell
from firegrid.functions.wkb import shape_to_wkb
from firegrid.operators.frames import repeat_rows
from firegrid.operators.geometry import join_contained, readable_shapes
from firegrid.plans.deliveries import ingest_footprints
from firegrid.plans.pois import extract_pois, read_pois
from firegrid.sources.buildings import read_footprints, overwrite_partitioned_by_cell
from firegrid.sources.files import export_csv, table_path
from firegrid.sources.storage import require_path, create_scratch_dir

_LABEL_COLUMNS = [
    "poi_id",
    "building_type",
    "building_name",
    "centroid_lon",
    "centroid_lat",
    "cell",
]


def label_footprints(footprints: DataFrame, pois: DataFrame) -> DataFrame:
    """Return one facility for each pair of a footprint and a POI strictly inside it.

    ``facility_id`` hashes the pair and the POI's index among its duplicates, so it is unique and
    stable across builds.
    """
    distinct_pois = pois.groupBy(*pois.columns).agg(count("*").alias("copies"))
    pairs = join_contained(distinct_pois, readable_shapes(footprints), "lon", "lat")
    poi_json = to_json(struct(*pois.columns))
    return (
        repeat_rows(pairs, "copies", "copy_no")
        .withColumns(
            {
                "facility_id": xxhash64("footprint_id", poi_json, "copy_no"),
                "geometry": shape_to_wkb("shape", lit(False)),
                "cell": point_to_cell("centroid_lon", "centroid_lat"),
            }
        )
        .withColumnsRenamed(
            {"id": "poi_id", "type": "building_type", "name": "building_name"}
        )
        .drop("lat", "lon", "shape", "box", "area_deg2", "copy_no")
    )


def build_essential_buildings(
    spark: SparkSession, footprints: str, pois: str, output: str
) -> DataFrame:
    """Write the facility table by cell from a footprint table and a CSV extract of points."""
    facilities = label_footprints(
        read_footprints(spark, footprints), read_pois(spark, pois)
    )
    return overwrite_partitioned_by_cell(facilities, output)


def build_from_raw(
    spark: SparkSession, deliveries: str, responses: str, output: str
) -> DataFrame:
    """Write ``footprints``, ``pois`` and ``facilities`` under ``output``; return the facilities.

    Each stage overwrites its existing output and logs its row count.
    """
    require_path(spark, responses, "map answers")
    ingest_footprints(spark, deliveries, f"{output}/footprints")
    pois = extract_pois(spark, responses, f"{output}/pois")
    facilities = label_footprints(read_footprints(spark, f"{output}/footprints"), pois)
    return overwrite_partitioned_by_cell(facilities, f"{output}/facilities")


def essential_buildings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility table built from the stored footprints and the extract of points."""
    facilities = build_essential_buildings(
        spark,
        table_path(data_dir, "footprints"),
        export_csv(spark, data_dir, "pois"),
        f"{create_scratch_dir(spark, 'facilities')}/table",
    )
    return facilities.select("footprint_id", *_LABEL_COLUMNS)


def essential_buildings_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility table built from raw deliveries and map answers, with each row's origin."""
    facilities = build_from_raw(
        spark,
        table_path(data_dir, "footprint_lines"),
        table_path(data_dir, "poi_responses"),
        create_scratch_dir(spark, "static-build"),
    )
    return facilities.selectExpr(
        "footprint_id AS line_no", "response_no", "element_no", *_LABEL_COLUMNS
    )
