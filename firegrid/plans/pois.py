"""Extract points of interest (POIs) from map service responses to CSV and check data quality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    struct,
    translate,
    when,
)

from firegrid.functions.text import is_known_label, fill_unknown, title_case
from firegrid.functions.values import Region
from firegrid.operators.frames import union_all
from firegrid.operators.geometry import distinct_shapes, join_contained
from firegrid.operators.json_objects import decode_object
from firegrid.schemas import POI_SCHEMA
from firegrid.sources.buildings import load_footprint_table
from firegrid.sources.files import (
    export_csv,
    read_csv,
    read_map_responses,
    read_table,
    table_path,
    write_csv,
)
from firegrid.sources.storage import materialize, create_scratch_dir

log = logging.getLogger(__name__)

STATE_REGION = Region(west=-124.5, south=32.5, east=-114.1, north=42.1)

# Tag -> (regex, element types), in order of precedence. An element is essential if its tag value
# contains a match for the regex and its type is listed.
ESSENTIAL_TAGS = {
    "amenity": (
        "hospital|clinic|doctors|school|college|university|fire_station|police|pharmacy",
        ["node", "way", "relation"],
    ),
    "emergency": ("hospital|ambulance_station|fire_station", ["node", "way"]),
    "building": (
        "hospital|school|university|college|clinic|fire_station",
        ["node", "way"],
    ),
}

_POSITION_FIELDS = {"lat": "double", "lon": "double"}
ELEMENT_FIELDS = {
    "type": "string",
    "id": "bigint",
    **_POSITION_FIELDS,
    "center": _POSITION_FIELDS,
    "tags": {
        "amenity": "string",
        "building": "string",
        "emergency": "string",
        "name": "string",
    },
}


def _explode_elements(responses: DataFrame) -> DataFrame:
    """Explode responses into elements; a response with none keeps a row for its ``usable`` flag."""
    response_bodies = responses.withColumn(
        "body", expr("if(http_status = 200, body, NULL)")
    )
    entries = decode_object(
        response_bodies, "body", {"elements": "array<string>"}, "answer"
    ).selectExpr(
        "response_no",
        "answer IS NOT NULL AS usable",
        "posexplode_outer(answer.elements) AS (position, entry)",
    )
    return decode_object(entries, "entry", ELEMENT_FIELDS, "element").selectExpr(
        "response_no",
        "position + 1 AS element_no",
        "element.type AS element_type",
        "element.id",
        "if(element.type = 'node', element.lat, element.center.lat) AS lat",
        "if(element.type = 'node', element.lon, element.center.lon) AS lon",
        "element.tags.*",
        "usable",
    )


def map_elements(responses: DataFrame) -> DataFrame:
    """Return one row per element in successful, parseable responses, with coordinates and tags.

    Nodes use their own coordinates; ways and relations use their centre.
    """
    return _explode_elements(responses).filter("element_no IS NOT NULL").drop("usable")


def to_pois(elements: DataFrame) -> DataFrame:
    """Convert map elements to POI records with a string ID, human-readable type and name."""
    tag = coalesce("amenity", "building", "emergency")
    return elements.select(
        "response_no",
        "element_no",
        col("id").cast("string"),
        "lat",
        "lon",
        fill_unknown(title_case(translate(tag, "_", " "))).alias("type"),
        fill_unknown("name").alias("name"),
    )


def filter_essential_elements(
    elements: DataFrame, region: Region = STATE_REGION
) -> DataFrame:
    """Return the essential map elements in the region, with the first matching tag as ``rule``."""
    rules = [
        when(col(tag).rlike(pattern) & col("element_type").isin(element_types), tag)
        for tag, (pattern, element_types) in ESSENTIAL_TAGS.items()
    ]
    return (
        elements.filter(region.holds("lat", "lon"))
        .withColumn("rule", coalesce(*rules))
        .filter("rule IS NOT NULL")
        .select("response_no", "element_no", "element_type", "id", "lat", "lon", "rule")
    )


def read_pois(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV extract, which has a header row, using the five-column POI schema."""
    return read_csv(spark, path, POI_SCHEMA, "extract of points of interest")


def deduplicate_pois(pois: DataFrame) -> DataFrame:
    """Deduplicate POIs by ID and coordinates, preferring rows with a known name."""
    sort_key = struct(
        ~is_known_label("name"), isnull("name"), "name", isnull("type"), "type"
    )
    return (
        pois.dropna(subset=["lat", "lon"])
        .groupBy("id", "lat", "lon")
        .agg(F.min(sort_key).alias("best"), count("*").alias("copies"))
        .select("id", "lat", "lon", "best.type", "best.name", "copies")
    )


def compute_match_coverage(pois: DataFrame, footprints: DataFrame) -> DataFrame:
    """Count the POIs of each type that fall within zero, at least one, or multiple footprints."""
    pois = pois.select(fill_unknown("type").alias("type"), "lat", "lon")
    point_counts = (
        pois.dropna().groupBy("type", "lat", "lon").agg(count("*").alias("rows"))
    )
    shapes = distinct_shapes(
        footprints, F.min("footprint_id").alias("shape_id"), count("*").alias("copies")
    )
    point_keys = ["type", "lat", "lon", "rows"]
    shape_keys = ["type", "shape_id"]
    match_counts = (
        join_contained(point_counts, shapes, "lon", "lat")
        .groupingSets([point_keys, shape_keys], *point_keys, "shape_id")
        .agg(F.sum("copies").alias("holders"), F.max("copies").alias("copies"))
        .selectExpr(
            "type",
            "rows AS matched",
            "if(holders > 1, rows, NULL) AS in_several",
            "if(shape_id IS NOT NULL, copies, NULL) AS buildings",
        )
    )
    input_counts = pois.selectExpr(
        "type", "1 AS points", "int(lat IS NULL OR lon IS NULL) AS no_position"
    )
    count_cols = ("points", "no_position", "matched", "in_several", "buildings")
    return (
        union_all([input_counts, match_counts])
        .groupBy("type")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .selectExpr(
            "type",
            "points",
            "no_position",
            "matched",
            "points - no_position - matched AS unmatched",
            "in_several",
            "buildings",
            "matched / points AS match_rate",
        )
    )


def extract_pois(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Overwrite the CSV extract and return its rows with source response and element numbers."""
    elements = materialize(
        _explode_elements(read_map_responses(spark, responses)), "map-elements"
    )
    pois = to_pois(elements.filter("element_no IS NOT NULL"))
    write_csv(pois.select(*POI_SCHEMA), output)
    poi_count, skipped_count = elements.selectExpr(
        "count(element_no)", "count_if(NOT usable)"
    ).first()
    log.info(
        "wrote %d points to %s; skipped %d bad answers",
        poi_count,
        output,
        skipped_count,
    )
    return pois


def poi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every element in the map responses as a POI, as written to the CSV extract."""
    output = f"{create_scratch_dir(spark, 'pois')}/csv"
    return extract_pois(spark, table_path(data_dir, "poi_responses"), output)


def poi_essential_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw map elements to the state's hospitals, schools and emergency services."""
    responses = read_map_responses(spark, table_path(data_dir, "poi_responses"))
    return filter_essential_elements(map_elements(responses))


def poi_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POI extract without the duplicates caused by overlapping download chunks."""
    return deduplicate_pois(read_pois(spark, export_csv(spark, data_dir, "pois")))


def poi_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the POIs of each type that the join to building footprints drops or duplicates."""
    return compute_match_coverage(
        read_table(spark, data_dir, "pois"), load_footprint_table(spark, data_dir)
    )
