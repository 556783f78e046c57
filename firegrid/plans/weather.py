"""Parse weather observations and join them to fire events."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, isnotnull, isnull, lit

from firegrid.functions.grid import WEATHER_LEVEL, point_to_cell
from firegrid.functions.timestamps import add_seconds, parse_iso, seconds_between
from firegrid.functions.values import finite_or_null, is_valid_position
from firegrid.operators.frames import last_per_key
from firegrid.operators.json_objects import decode_object
from firegrid.operators.running import asof_join
from firegrid.plans.events import fires_in
from firegrid.sources.files import read_table, repartition_small_scan


class Weather(NamedTuple):
    """Weather measurements. All four defaults apply if an observation is missing or incomplete."""

    temperature_f: float = 85.0
    humidity_percent: float = 30.0
    wind_speed_mph: float = 0.0
    wind_direction_deg: float = 0.0


DEFAULT_WEATHER = Weather()

# Weather API field names for the four measurements.
API_FIELDS = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "wind_direction_10m",
)
RESPONSE_FIELDS = {
    "utc_offset_seconds": "double",
    "current": {"time": "string", **dict.fromkeys(API_FIELDS, "double")},
}
RESPONSE_ORDER = ["fetched_at", "response_no"]


def weather_cell() -> Column:
    """Return the weather grid cell that contains ``latitude`` and ``longitude``."""
    return point_to_cell("longitude", "latitude", WEATHER_LEVEL)


def flatten_weather(responses: DataFrame) -> DataFrame:
    """Flatten ``body`` into ``complete``, four measurements, ``local_time`` and ``observed_at``.

    If a response is missing any measurement, all six parsed values are null.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    is_complete = " AND ".join(
        f"answer.current.{name} IS NOT NULL" for name in API_FIELDS
    )
    local_as_utc = parse_iso(concat("answer.current.time", lit(":00Z")))
    return (
        decode_object(responses, "body", RESPONSE_FIELDS, "answer")
        .withColumn("answer", expr(f"if({is_complete}, answer, NULL)"))
        .select(
            *passthrough_cols,
            isnotnull("answer").alias("complete"),
            *(
                col(f"answer.current.{field}").alias(name)
                for field, name in zip(API_FIELDS, Weather._fields)
            ),
            col("answer.current.time").alias("local_time"),
            add_seconds(local_as_utc, -col("answer.utc_offset_seconds")).alias(
                "observed_at"
            ),
        )
    )


def parse_weather_by_cell(responses: DataFrame) -> DataFrame:
    """Parse responses into observations keyed by ``_cell``, dropping ``body`` in the scan stage."""
    flattened = flatten_weather(responses.filter(is_valid_position()))
    return flattened.select(
        weather_cell().alias("_cell"), "response_no", "fetched_at", *Weather._fields
    )


def with_weather_as_of(
    points: DataFrame,
    time_col: str,
    observations: DataFrame,
    defaults: Weather = DEFAULT_WEATHER,
) -> DataFrame:
    """Join each point to the latest weather fetched for its cell at or before ``time_col``.

    ``observations`` is the output of :func:`parse_weather_by_cell`. Adds ``response_no``,
    ``fetched_at``, the four measurements and ``used_defaults``. If the latest observation is
    incomplete, the defaults are used rather than an older observation.
    """
    keyed_points = points.withColumn("_cell", weather_cell())
    joined = asof_join(keyed_points, observations, ["_cell"], time_col, RESPONSE_ORDER)
    return _fill_weather_defaults(joined.select(*points.columns, "latest.*"), defaults)


def with_current_weather(
    points: DataFrame, responses: DataFrame, defaults: Weather = DEFAULT_WEATHER
) -> DataFrame:
    """Like :func:`with_weather_as_of`, but use the latest response for each point's cell."""
    keyed_points = points.withColumn("_cell", weather_cell())
    latest = last_per_key(parse_weather_by_cell(responses), ["_cell"], RESPONSE_ORDER)
    return _fill_weather_defaults(
        keyed_points.join(latest, "_cell", "left").drop("_cell"), defaults
    )


def _fill_weather_defaults(df: DataFrame, defaults: Weather) -> DataFrame:
    used_defaults = isnull(Weather._fields[0])
    return df.withColumn("used_defaults", used_defaults).fillna(defaults._asdict())


def get_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw weather response into a typed observation."""
    responses = repartition_small_scan(read_table(spark, data_dir, "weather_responses"))
    coordinate_cols = (
        finite_or_null(name).alias(name) for name in ("latitude", "longitude")
    )
    return flatten_weather(responses.select("response_no", *coordinate_cols, "body"))


def enrich_fires_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather at each fire's location as of its event time, with the response's age."""
    fires = fires_in(spark, data_dir).select(
        "arrival_no", "event_time", "latitude", "longitude"
    )
    observations = parse_weather_by_cell(
        read_table(spark, data_dir, "weather_responses")
    )
    return with_weather_as_of(
        fires.filter("event_time IS NOT NULL"), "event_time", observations
    ).select(
        "arrival_no",
        "response_no",
        seconds_between("fetched_at", "event_time").alias("age_s"),
        *Weather._fields,
        "used_defaults",
    )
