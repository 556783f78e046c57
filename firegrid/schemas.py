"""Explicit schemas for messages, feeds and tables. No job relies on schema inference."""

from __future__ import annotations

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


MESSAGE_SCHEMA = {
    "msg_no": "bigint",
    "received_at": "timestamp",
    "msg_key": "string",
    "payload": "string",
}

EVENT_PAYLOAD_SCHEMA = {
    "event_time": "string",
    "event_id": "string",
    "sensor_id": "string",
    "latitude": "double",
    "longitude": "double",
    "temperature": "double",
    "is_fire": "boolean",
    "wind_speed_mph": "double",
    "wind_direction_deg": "double",
    "humidity_percent": "double",
}

FIRE_EVENT_SCHEMA = {
    "arrival_no": "bigint",
    "received_at": "timestamp",
    **EVENT_PAYLOAD_SCHEMA,
    "event_time": "timestamp",
}

ALERT_PAYLOAD_SCHEMA = {
    "event_id": "string",
    "event_time": "string",
    "fire_lat": "double",
    "fire_lon": "double",
    "temperature": "double",
    "wind_speed_mph": "double",
    "wind_direction_deg": "double",
    "humidity_percent": "double",
    "building_name": "string",
    "building_type": "string",
    "building_geom": "string",
}

STORED_ALERT_SCHEMA = {
    **ALERT_PAYLOAD_SCHEMA,
    "event_time": "timestamp",
    "ingestion_ts": "timestamp",
}
ALERT_KEY = ["event_id", "building_name"]

HOTSPOT_ROW_SCHEMA = {
    "row_no": "bigint",
    "polled_at": "timestamp",
    "latitude": "string",
    "longitude": "string",
    "brightness": "string",
    "acq_date": "string",
    "acq_time": "string",
    "confidence": "string",
    "frp": "string",
    "daynight": "string",
}

WEATHER_RESPONSE_SCHEMA = {
    "response_no": "bigint",
    "fetched_at": "timestamp",
    "latitude": "double",
    "longitude": "double",
    "body": "string",
}

DELIVERY_LINE_SCHEMA = {
    "line_no": "bigint",
    "file_name": "string",
    "line_text": "string",
}

FOOTPRINT_SCHEMA = {"footprint_id": "bigint", "geometry": "binary", "wkt": "string"}
BOUNDS_SCHEMA = {
    "min_lon": "double",
    "min_lat": "double",
    "max_lon": "double",
    "max_lat": "double",
}

POI_RESPONSE_SCHEMA = {
    "response_no": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

POI_SCHEMA = {
    "id": "string",
    "lat": "double",
    "lon": "double",
    "type": "string",
    "name": "string",
}

FACILITY_SCHEMA = {
    "facility_id": "bigint",
    "geometry": "binary",
    "building_type": "string",
    "building_name": "string",
}

CITY_SCHEMA = {
    "city_id": "bigint",
    "city_name": "string",
    "latitude": "double",
    "longitude": "double",
}

TABLE_SCHEMAS = {
    "fire_events": FIRE_EVENT_SCHEMA,
    "fire_messages": MESSAGE_SCHEMA,
    "hotspot_rows": HOTSPOT_ROW_SCHEMA,
    "weather_responses": WEATHER_RESPONSE_SCHEMA,
    "footprint_lines": DELIVERY_LINE_SCHEMA,
    "footprints": FOOTPRINT_SCHEMA,
    "poi_responses": POI_RESPONSE_SCHEMA,
    "pois": POI_SCHEMA,
    "facilities": FACILITY_SCHEMA,
    "alerts_live": STORED_ALERT_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "cities": CITY_SCHEMA,
}
"""Schemas by table name. Each table is stored in the data directory as ``<name>.parquet``."""
