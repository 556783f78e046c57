"""What-if risk scenarios: simulated ignitions, wind shifts, fire spread and weather severity."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    count,
    current_timestamp,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    radians,
    row_number,
    sort_array,
    struct,
    unix_micros,
    when,
)

from firegrid.functions import zones
from firegrid.functions.text import category, is_ground_sensor
from firegrid.functions.values import is_valid_position
from firegrid.operators.frames import compute_once, last_per_key, totals_per_key
from firegrid.operators.geometry import (
    distinct_shapes,
    join_cones,
    join_zones,
    readable_shapes,
    sum_in_zones,
)
from firegrid.plans.events import fires_in, filter_located_fires
from firegrid.plans.sensors import with_celsius
from firegrid.plans.weather import DEFAULT_WEATHER, Weather, with_current_weather
from firegrid.sources.buildings import load_facility_table
from firegrid.sources.files import read_table
from firegrid.sources.storage import materialize

WHAT_IF_SENSOR = "dashboard_sim"

SWEEP_WIND_MPH = 25.0
SWEEP_DIRECTIONS_DEG = tuple(range(0, 360, 45))

PROJECTION_MINUTES = 10
METRES_PER_MILE = 1609.344
SPREAD_PER_WIND = 0.1
"""A fire front advances at about a tenth of the wind speed (Cruz and Alexander, 2019)."""

# Chandler Burning Index grades, as (minimum index, cone half-angle in degrees).
SEVERITY_GRADES = {
    "extreme": (97.5, 50.0),
    "very high": (90.0, 45.0),
    "high": (75.0, 40.0),
    "moderate": (50.0, 35.0),
    "low": (-math.inf, zones.HALF_ANGLE_DEG),
}


def ignitions(
    cities: DataFrame, responses: DataFrame, defaults: Weather = DEFAULT_WEATHER
) -> DataFrame:
    """Simulate a fire at each city centre using the latest weather for that location."""
    centres = cities.filter(is_valid_position()).select(
        "city_id", "latitude", "longitude"
    )
    fires = with_current_weather(centres, responses, defaults).drop(
        "response_no", "fetched_at"
    )
    return fires.withColumnRenamed("temperature_f", "temperature")


def build_what_if_events(fires: DataFrame) -> DataFrame:
    """Convert :func:`ignitions` to publishable simulated events with the current timestamp."""
    return fires.withColumns(
        {
            "arrival_no": unix_micros(current_timestamp()) + col("city_id"),
            "received_at": current_timestamp(),
            "event_time": current_timestamp(),
            "event_id": concat(lit(f"sim_{uuid.uuid4()}_"), "city_id"),
            "sensor_id": lit(WHAT_IF_SENSOR),
            "is_fire": lit(True),
        }
    )


def compute_ignition_impact(fires: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return each fire from :func:`ignitions` with its weather and the facilities in its cone."""
    fires = materialize(fires, "ignitions")
    cones = fires.select("city_id", zones.wind_cone().alias("cone"))
    facilities_by_city = (
        join_cones(cones, readable_shapes(facilities))
        .groupBy("city_id")
        .agg(sort_array(collect_list("facility_id")).alias("ids"))
    )
    return fires.join(facilities_by_city, "city_id", "left").selectExpr(
        *fires.drop("latitude", "longitude").columns,
        "bigint(size(coalesce(ids, array()))) AS facilities_at_risk",
        "coalesce(ids, array()) AS facility_ids",
    )


def simulate_wind_shifts(
    fires: DataFrame, facilities: DataFrame, wind_mph: float = SWEEP_WIND_MPH
) -> DataFrame:
    """Count at-risk facilities per wind direction for each ground sensor's latest fire."""
    sensor_fires = fires.filter(is_ground_sensor() & isnotnull("event_time")).select(
        "sensor_id", "event_time", "arrival_no", "latitude", "longitude"
    )
    latest_fires = last_per_key(
        sensor_fires, ["sensor_id"], ["event_time", "arrival_no"]
    )
    scenarios = materialize(latest_fires, "latest-fires").withColumn(
        "wind_from_deg", explode(lit(list(SWEEP_DIRECTIONS_DEG)))
    )
    cone = zones.wind_cone(wind_mph=lit(wind_mph), wind_from_deg="wind_from_deg")
    shapes = distinct_shapes(facilities, count("*").alias("facilities"))
    key_cols = ["sensor_id", "wind_from_deg", "arrival_no"]
    matches = join_cones(scenarios.withColumn("cone", cone), shapes).select(
        *key_cols, "facilities"
    )
    rank_window = Window.partitionBy("sensor_id").orderBy(
        desc("facilities"), "wind_from_deg"
    )
    counts = totals_per_key(scenarios.select(*key_cols), matches)
    return counts.withColumn("worst", row_number().over(rank_window) == 1)


def project_threats(
    fires: DataFrame, facilities: DataFrame, minutes: float = PROJECTION_MINUTES
) -> DataFrame:
    """Return the facilities that each located fire's cone intersects within the next ``minutes``.

    The cone moves downwind with the fire front by ``advance_m``. The swept area is a pentagon that
    contains the current cone; ``newly_at_risk`` flags facilities outside the current cone.
    """
    wind_mph = greatest("wind_speed_mph", lit(0.0))
    advance_m = wind_mph * (SPREAD_PER_WIND * METRES_PER_MILE * minutes / 60)
    dx, dy = zones.displacement(advance_m, zones.travel_deg(), col("latitude"))
    cones = compute_once(
        fires.withColumn("advance_m", advance_m), "cone", zones.wind_cone()
    )
    far_corners = [
        (col(f"cone.{side}_{axis}") + offset).alias(f"{side}_{axis}")
        for side in ("right", "left")
        for axis, offset in (("x", dx), ("y", dy))
    ]
    cones = compute_once(cones, "moved", struct(*far_corners))

    (apex, right, left), (_, *projected_corners) = (
        zones.cone_corners(),
        zones.cone_corners("moved"),
    )
    shapes = readable_shapes(facilities).withColumn("category", category())
    current_zone = zones.cone_zone()
    swept_zone = zones.polygon_zone([apex, right, *projected_corners, left])
    return join_zones(cones, swept_zone.around(current_zone), shapes).select(
        "arrival_no",
        "facility_id",
        "event_id",
        "building_name",
        "category",
        "advance_m",
        (~current_zone.touches).alias("newly_at_risk"),
    )


def burning_index(celsius: Column, humidity_percent: Column) -> Column:
    """Compute the Chandler Burning Index (Chandler et al., "Fire in Forestry", 1983)."""
    dryness = (110 - 1.373 * humidity_percent) - 0.54 * (10.20 - celsius)
    return dryness * 124 * F.pow(10.0, -0.0142 * humidity_percent) / 60


def grade_fire_severity(events: DataFrame) -> DataFrame:
    """Return located fires with ``burning_index``, ``severity`` and ``half_angle_deg`` added.

    Missing or invalid temperature and humidity values fall back to the default weather.
    """
    humidity = col("humidity_percent")
    defaults = {
        "temperature_c": (DEFAULT_WEATHER.temperature_f - 32) / 1.8,
        "humidity_percent": DEFAULT_WEATHER.humidity_percent,
    }
    grades = [
        when(
            col("burning_index") >= min_index,
            struct(
                lit(severity).alias("severity"), lit(half_angle).alias("half_angle_deg")
            ),
        )
        for severity, (min_index, half_angle) in SEVERITY_GRADES.items()
    ]
    return (
        filter_located_fires(with_celsius(events))
        .withColumn("humidity_percent", when(humidity.between(0, 100), humidity))
        .fillna(defaults)
        .withColumn("burning_index", burning_index(col("temperature_c"), humidity))
        .withColumn("grade", coalesce(*grades))
        .select(*events.columns, "temperature_c", "burning_index", "grade.*")
    )


def compare_severity_cones(events: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return each located fire's severity and facility counts for its baseline and widened cones.

    The widened cone extends as far downwind as the baseline cone and therefore contains it.
    """
    half_angle = col("half_angle_deg")
    length_scale = cos(radians(lit(zones.HALF_ANGLE_DEG))) / cos(radians(half_angle))
    length_m = zones.cone_length_m() * length_scale
    widened_cone = zones.cone_from_bearing(
        length_m, zones.travel_deg(), half_angle_deg=half_angle
    )
    report_cols = [
        "temperature_c",
        "humidity_percent",
        "burning_index",
        "severity",
        "half_angle_deg",
    ]
    cones = grade_fire_severity(events).select(
        "arrival_no",
        *report_cols,
        zones.wind_cone().alias("usual"),
        widened_cone.alias("cone"),
    )
    baseline_zone = zones.cone_zone("usual")
    facility_count = col("copies")
    shapes = distinct_shapes(facilities, count("*").alias("copies"))
    metrics = {
        "usual_facilities": when(baseline_zone.touches, facility_count),
        "facilities": facility_count,
    }
    counts = sum_in_zones(
        cones, "arrival_no", zones.cone_zone().around(baseline_zone), shapes, metrics
    )
    return counts.drop("usual", "cone")


def what_if_ignitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities at risk from a simulated fire starting now at each city centre."""
    tables = (
        read_table(spark, data_dir, name) for name in ("cities", "weather_responses")
    )
    return compute_ignition_impact(
        ignitions(*tables), load_facility_table(spark, data_dir)
    )


def wind_shift_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the worst of eight strong-wind directions for each ground sensor's latest fire."""
    return simulate_wind_shifts(
        fires_in(spark, data_dir), load_facility_table(spark, data_dir)
    )


def projected_risk_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities that each fire's risk zone will reach within ten minutes."""
    return project_threats(
        fires_in(spark, data_dir), load_facility_table(spark, data_dir)
    )


def weather_severity_cones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each fire by temperature and humidity, and compare its baseline and widened cones."""
    events = read_table(spark, data_dir, "fire_events")
    return compare_severity_cones(events, load_facility_table(spark, data_dir))
