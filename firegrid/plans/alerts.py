"""Dashboard queries over the alert store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc_nulls_last,
    explode,
    expr,
    first,
    lit,
    row_number,
)

from firegrid.functions import zones
from firegrid.functions.text import (
    category,
    matches_source,
    is_simulated,
    get_event_source,
)
from firegrid.functions.timestamps import utc_date
from firegrid.functions.values import is_valid_position
from firegrid.operators.frames import union_all
from firegrid.schemas import ALERT_KEY
from firegrid.sources.alert_store import read_alerts
from firegrid.sources.files import table_path

LATEST_ALERTS_LIMIT = 500
PANEL_ACTIVE_ALERTS = 100
PANEL_ROWS = 5


def load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current alerts in ``data_dir``, or an empty DataFrame if it has no alert store."""
    return read_alerts(spark, table_path(data_dir, "alerts_live"))


def _latest_first_order() -> list[Column | str]:
    return [desc_nulls_last("event_time"), *ALERT_KEY]


def get_latest_alerts(
    alerts: DataFrame, limit: int = LATEST_ALERTS_LIMIT, source: str = "all"
) -> DataFrame:
    """Return a source's latest ``limit`` alerts by event time, breaking ties by alert key."""
    return (
        alerts.filter(matches_source(source))
        .orderBy(*_latest_first_order())
        .limit(limit)
    )


def get_latest_per_source(
    alerts: DataFrame, limit: int = LATEST_ALERTS_LIMIT
) -> DataFrame:
    """Return the latest alerts per ``source`` (``live``, ``sim``, ``all``), with rank in ``place``.

    The overall top N is a subset of the per-source top Ns, so only two small result sets need to
    be ranked.
    """
    candidates = union_all(
        get_latest_alerts(alerts, limit, source).withColumn(
            "source", explode(lit([source, "all"]))
        )
        for source in ("live", "sim")
    )
    rank = row_number().over(
        Window.partitionBy("source").orderBy(*_latest_first_order())
    )
    ranked = candidates.select("source", rank.alias("place"), *alerts.columns)
    return ranked.filter(col("place") <= limit)


def count_by_source(alerts: DataFrame) -> DataFrame:
    """Count alerts, distinct events and distinct non-empty names per source, including empty sources.

    Ids and names are unpivoted into one column so that all six distinct counts share one shuffle.
    """
    count_exprs = {"all": "live + sim", "live": "live", "sim": "sim"}
    source_structs = ", ".join(
        f"""struct(
            '{source}' AS source,
            coalesce(sum({count}) FILTER (WHERE is_id), 0) AS alerts,
            count_if(is_id AND {count} > 0) AS events,
            count_if(NOT is_id AND value != '' AND {count} > 0) AS building_names)"""
        for source, count in count_exprs.items()
    )
    return (
        alerts.withColumn("simulated", is_simulated())
        .selectExpr(
            "simulated",
            "stack(2, true, event_id, false, building_name) AS (is_id, value)",
        )
        .groupBy("is_id", "value")
        .agg(
            expr("count_if(NOT simulated) AS live"), expr("count_if(simulated) AS sim")
        )
        .selectExpr(f"array({source_structs}) AS feeds")
        .selectExpr("inline(feeds)")
    )


def build_alert_panel(alerts: DataFrame) -> DataFrame:
    """Return each source's latest alerts with its capped active alert count and latest weather."""
    source_window = (
        Window.partitionBy("source")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weather_columns = (
        "temperature",
        "humidity_percent",
        "wind_speed_mph",
        "wind_direction_deg",
    )
    return (
        get_latest_per_source(alerts, PANEL_ACTIVE_ALERTS)
        .select(
            "source",
            "place",
            *ALERT_KEY,
            "building_type",
            F.max("place").over(source_window).alias("active_alerts"),
            *(first(name).over(source_window).alias(name) for name in weather_columns),
        )
        .filter(col("place") <= PANEL_ROWS)
    )


def get_map_cones(alerts: DataFrame, source: str = "all") -> DataFrame:
    """Return fire origins and cones for a source's latest alerts; a 0 coordinate counts as missing."""
    has_origin = is_valid_position("fire_lat", "fire_lon") & expr(
        "fire_lat != 0 AND fire_lon != 0"
    )
    return (
        get_latest_alerts(alerts, source=source)
        .filter(has_origin)
        .withColumn("cone", zones.wind_cone("fire_lat", "fire_lon"))
        .select(
            *ALERT_KEY,
            "fire_lat",
            "fire_lon",
            *zones.far_corner_columns(),
            zones.cone_ring().alias("ring"),
        )
    )


def rollup_history(alerts: DataFrame) -> DataFrame:
    """Roll up alerts by ingestion day, source and category; ``all`` marks subtotals and the total."""
    dimensions = {
        "day": utc_date("ingestion_ts").cast("string"),
        "source": get_event_source(),
        "category": category(),
    }
    return (
        alerts.withColumns(dimensions)
        .rollup(*dimensions)
        .agg(
            F.count("*").alias("alerts"),
            count_distinct("event_id").alias("events"),
            F.max("wind_speed_mph").alias("max_wind_mph"),
        )
        .fillna("all", list(dimensions))
    )


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 alerts per source."""
    return get_latest_per_source(load_alerts(spark, data_dir))


def alert_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored alerts per source."""
    return count_by_source(load_alerts(spark, data_dir))


def live_alert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live panel for each source, reading the store's current state on every call."""
    return build_alert_panel(load_alerts(spark, data_dir))


def alert_map_cones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fire origins and wind cones that the map draws for the latest alerts."""
    return get_map_cones(load_alerts(spark, data_dir))


def alert_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored alerts by day, source and facility category, with subtotals."""
    return rollup_history(load_alerts(spark, data_dir))
