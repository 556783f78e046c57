"""CLI commands: functions that take a Spark session, data locations and scalar parameters."""

from __future__ import annotations

import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firegrid import models, plans, schemas, streaming
from firegrid.plans import (
    alert_topic,
    cities,
    deliveries,
    essential_buildings,
    footprint_merge,
    footprints,
    hexagon_maps,
    hotspots,
    maintenance,
    monitoring,
    pois,
    risk,
    scenarios,
)
from firegrid.plans.alerts import build_alert_panel
from firegrid.plans.events import publish_events, typed_events, validate_messages
from firegrid.plans.facilities import compute_density_overview, search_facilities
from firegrid.plans.weather import DEFAULT_WEATHER
from firegrid.sources.alert_store import AlertStore, read_alerts
from firegrid.sources.buildings import read_facilities
from firegrid.sources.files import read_parquet
from firegrid.sources.keyed_table import KeyedTable
from firegrid.sources.topics import open_topic
from firegrid.streaming import (
    aggregates,
    confirmation,
    dedup,
    episodes,
    live,
    notifications,
    satellite,
    tiers,
)
from firegrid.streaming.runtime import StreamSettings

log = logging.getLogger(__name__)


def publish_history(spark: SparkSession, history: str, events: str) -> None:
    """Publish a table of typed fire events to an event topic, in arrival order."""
    history_df = read_parquet(
        spark, history, schemas.FIRE_EVENT_SCHEMA, "event history"
    )
    publish_events(history_df, open_topic(spark, events))


def validate_topic(
    spark: SparkSession, events: str, accepted: str, quarantine: str
) -> None:
    """Write an event topic's valid messages to a typed table; quarantine the rest with reasons."""
    validated_df = validate_messages(
        open_topic(spark, events).replay(), accepted, quarantine
    )
    counts = validated_df.selectExpr(
        "count_if(accepted)", "count_if(NOT accepted)"
    ).first()
    log.info("accepted %d messages and set %d aside", *counts)


def merge_topic(spark: SparkSession, alerts: str, store: str) -> None:
    """Merge all messages from an alert topic into the store in a single batch."""
    changes_df = maintenance.merge_alerts(
        open_topic(spark, alerts).replay(), AlertStore(spark, store)
    )
    log.info("merged alerts: %s", dict(changes_df.groupBy("action").count().collect()))


def clear_store(spark: SparkSession, store: str) -> None:
    """Delete all alerts from the store."""
    AlertStore(spark, store).clear()


def obsolete_files(spark: SparkSession, store: str) -> None:
    """List a store's unreferenced directories, which are safe to delete while no job is running."""
    for path in KeyedTable.open(spark, store).unused_paths():
        print(path)


def start_confirmation(
    spark: SparkSession, events: str, polls: str, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Match ground-sensor fires from an event topic with detections from satellite polls."""
    fires_df = typed_events(open_topic(spark, events).stream(settings.limit))
    polls_df = satellite.stream_polls(spark, polls, settings.limit)
    return confirmation.start_confirmation(fires_df, polls_df, output, settings)


def _make_stream_command(
    start_stream: Callable, decode: Callable[[DataFrame], DataFrame] | None = None
) -> Callable:
    """Wrap a single-topic, single-sink stream as a command that exposes its optional parameters."""

    def command(
        spark: SparkSession,
        topic: str,
        output: str,
        settings: StreamSettings,
        **options,
    ):
        messages_df = open_topic(spark, topic).stream(settings.limit)
        return start_stream(
            decode(messages_df) if decode else messages_df, output, settings, **options
        )

    *common_params, _ = inspect.signature(command).parameters.values()
    optional_params = [
        p
        for p in inspect.signature(start_stream).parameters.values()
        if p.default is not p.empty
    ]
    command.__signature__, command.__doc__ = (
        inspect.Signature([*common_params, *optional_params]),
        start_stream.__doc__,
    )
    return command


def panel(spark: SparkSession, store: str) -> DataFrame:
    """Show each feed's active alerts, latest weather and five most recent risks."""
    return build_alert_panel(read_alerts(spark, store)).orderBy("source", "place")


def watch_panel(
    spark: SparkSession, stop: Event, store: str, refresh_s: float = 5
) -> None:
    """Refresh the alert panel periodically until stopped."""
    while True:
        panel(spark, store).show(truncate=False)
        if stop.wait(refresh_s):
            return


def overview(spark: SparkSession, facilities: str) -> DataFrame:
    """Show facility counts per cell of the statewide heat map, in descending order."""
    counts_df = compute_density_overview(read_facilities(spark, facilities))
    return counts_df.orderBy(counts_df.building_count.desc())


def city(
    spark: SparkSession,
    place: str,
    facilities: str,
    store: str,
    source: str = "all",
    margin: float = cities.CITY_MARGIN_DEG,
) -> DataFrame:
    """Show facilities near a named place or "lat,lon", with at-risk facilities first."""
    indexed_df = cities.with_cell(read_facilities(spark, facilities))
    nearby_df = cities.facilities_near(
        cities.create_single_city_registry(spark, place), indexed_df, margin
    )
    flagged_df = cities.flag_at_risk(nearby_df, read_alerts(spark, store), source)
    return flagged_df.drop("city_id").orderBy(
        flagged_df.at_risk.desc(), "building_name"
    )


def search(
    spark: SparkSession, facilities: str, term: str, category: str | None = None
) -> DataFrame:
    """Show facilities whose name contains the search term."""
    return search_facilities(
        read_facilities(spark, facilities), {term: category}
    ).orderBy("place")


def what_if(
    spark: SparkSession,
    place: str,
    weather: str,
    facilities: str,
    temperature: float = DEFAULT_WEATHER.temperature_f,
    publish_to: str | None = None,
) -> DataFrame:
    """Show the impact of a simulated fire at a named place or "lat,lon"; optionally publish it.

    The temperature is a fallback, used only if the location has no complete weather observation.
    """
    weather_df = read_parquet(
        spark, weather, schemas.WEATHER_RESPONSE_SCHEMA, "weather table"
    )
    defaults = DEFAULT_WEATHER._replace(temperature_f=temperature)
    fires_df = scenarios.ignitions(
        cities.create_single_city_registry(spark, place), weather_df, defaults
    )
    if publish_to:
        publish_events(
            scenarios.build_what_if_events(fires_df), open_topic(spark, publish_to)
        )
    return scenarios.compute_ignition_impact(
        fires_df, read_facilities(spark, facilities)
    ).drop("city_id")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find all ``(spark, data_dir) -> DataFrame`` functions, excluding ``*_in`` table readers."""
    queries = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: function for name, function in functions if _is_query(function)
            }
    return dict(sorted(queries.items()))


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    returns_dataframe = signature.return_annotation == "DataFrame"
    is_reader = function.__name__.endswith("_in")
    return (
        required_params == ["spark", "data_dir"] and returns_dataframe and not is_reader
    )


def list_queries() -> None:
    """List the named queries and their descriptions."""
    for name, function in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preview a named query on a data directory; optionally write all rows to a new directory."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"no query is named {name}; there are: {', '.join(queries)}")
    result_df = queries[name](spark, data_dir)
    if not output:
        return result_df
    result_df.write.parquet(output)
    return spark.read.schema(result_df.schema).parquet(output)


JOBS = {
    "extract-features": deliveries.extract_features,
    "ingest-footprints": deliveries.ingest_footprints,
    "merge-footprints": footprint_merge.merge_deliveries,
    "extract-pois": pois.extract_pois,
    "build-facilities": essential_buildings.build_essential_buildings,
    "build-from-raw": essential_buildings.build_from_raw,
    "export-hexagons": hexagon_maps.export_by_hexagon,
    "extract-viewport": footprints.extract_viewport,
    "land-poll": hotspots.land_poll,
    "publish-events": publish_history,
    "validate-events": validate_topic,
    "backfill-alerts": risk.backfill_alerts,
    "merge-alerts": merge_topic,
    "retention": maintenance.archive_old_alerts,
    "purge-simulations": maintenance.purge_simulations,
    "clear-alerts": clear_store,
}
STREAMS = {
    "live": live.run_live_system,
    "risk-alerts": live.start_risk_alerts,
    "alert-sink": live.start_alert_sink,
    "catch-up": tiers.catch_up,
    "hotspot-ingest": satellite.start_hotspot_ingest,
    "satellite-alerts": satellite.start_satellite_alerts,
    "confirm-fires": start_confirmation,
    "dedup-events": _make_stream_command(dedup.start_event_dedup, typed_events),
    "fire-activity": _make_stream_command(aggregates.start_fire_activity, typed_events),
    "sensor-status": _make_stream_command(aggregates.start_sensor_status, typed_events),
    "fire-episodes": _make_stream_command(episodes.start_fire_episodes, typed_events),
    "alert-rates": _make_stream_command(aggregates.start_alert_rates),
    "notify": _make_stream_command(notifications.start_notifications),
}
REPORTS = {
    "panel": panel,
    "watch-panel": watch_panel,
    "overview": overview,
    "city": city,
    "hexagon-overview": hexagon_maps.load_overview,
    "hexagon-map": hexagon_maps.load_map,
    "search": search,
    "what-if": what_if,
    "history": tiers.alert_history,
    "latency": monitoring.check_latency,
    "replay-alerts": alert_topic.replay_alerts,
    "obsolete-files": obsolete_files,
    "list-queries": list_queries,
    "query": query,
}
