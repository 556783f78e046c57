"""Builders for synthetic rows, geometries and tables.

Positions are given in *steps* of about six metres from a fixed origin. A step is a power of two in
degrees, so a point that is meant to lie on a boundary does so exactly.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from firegrid.schemas import TABLE_SCHEMAS, ColumnTypes

START = datetime(2026, 8, 10, tzinfo=UTC)
HOME_LON = -117.375
HOME_LAT = 33.9375
STEP = 2**-14

Point = tuple[float, float]
Shape = list[list[list[Point]]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return ``START`` plus the given offset, e.g. ``at(hours=2)``."""
    return START + timedelta(**offset)


def spot(east: float, north: float) -> Point:
    """Return the longitude and latitude at the given offset, in steps, from the origin."""
    return HOME_LON + east * STEP, HOME_LAT + north * STEP


def ring(*vertices: Point) -> list[Point]:
    """Build a closed ring from vertices given in steps."""
    return [spot(*vertex) for vertex in (*vertices, vertices[0])]


def square(east: float, north: float, side: float = 4) -> list[Point]:
    """Build a square ring with the given south-west corner."""
    max_east, max_north = east + side, north + side
    return ring(
        (east, north), (max_east, north), (max_east, max_north), (east, max_north)
    )


def wkb(shape: Shape, byte_order: str = "<", multi: bool = False) -> bytes:
    """Encode the shape as WKB. ``byte_order`` is a ``struct`` byte order character."""

    def pack_header(type_code: int, count: int) -> bytes:
        return struct.pack(f"{byte_order}BII", byte_order == "<", type_code, count)

    def pack_ring(points: list[Point]) -> bytes:
        coords = [value for point in points for value in point]
        return struct.pack(f"{byte_order}I{len(coords)}d", len(points), *coords)

    polygons = b"".join(
        pack_header(3, len(rings)) + b"".join(map(pack_ring, rings)) for rings in shape
    )
    return (
        pack_header(6, len(shape)) + polygons if multi or len(shape) != 1 else polygons
    )


def wkt(shape: Shape) -> str:
    """Encode the shape as WKT."""

    def format_coords(coords) -> str:
        if isinstance(coords, tuple):
            return "{!r} {!r}".format(*coords)
        return f"({', '.join(map(format_coords, coords))})"

    return (
        f"POLYGON {format_coords(shape[0])}"
        if len(shape) == 1
        else f"MULTIPOLYGON {format_coords(shape)}"
    )


def feature(shape: Shape, **extra) -> str:
    """Encode the shape as one feature line of a GeoJSON delivery, without the trailing comma."""
    geom_type, coordinates = (
        ("Polygon", shape[0]) if len(shape) == 1 else ("MultiPolygon", shape)
    )
    body = {
        "type": "Feature",
        "geometry": {"type": geom_type, "coordinates": coordinates},
    }
    return json.dumps({**body, "properties": {}, **extra}, separators=(",", ":"))


def fire(east: float = 0, north: float = 0, **fields) -> dict:
    """Build a ground sensor fire event with no wind, so its cone extends 70 steps south."""
    lon, lat = spot(east, north)
    event = {
        "event_time": START,
        "event_id": "e",
        "sensor_id": "sensor_1",
        "is_fire": True,
    }
    event |= {"longitude": lon, "latitude": lat, "temperature": 60.0, **fields}
    return {"received_at": event["event_time"] or START, **event}


def facility(
    shape: Shape, name: str | None = "Oak School", kind: str | None = "School"
) -> dict:
    """A row of the facility table."""
    return {"geometry": wkb(shape), "building_name": name, "building_type": kind}


def message(payload: dict | str | None, received_at: datetime = START) -> dict:
    """Build a message row. Dict payloads are serialized as JSON; others are used unchanged."""
    if isinstance(payload, dict):
        fields = {
            name: value for name, value in payload.items() if name != "received_at"
        }
        payload = json.dumps(fields, default=datetime.isoformat)
    return {"received_at": received_at, "payload": payload}


def make_hotspot_row(east: float = 0, north: float = 0, **fields) -> dict:
    """Build a satellite feed row acquired at ``START``."""
    lon, lat = spot(east, north)
    row = {
        "polled_at": START,
        "longitude": f"{lon:.5f}",
        "latitude": f"{lat:.5f}",
        "frp": "5.5",
    }
    return {
        **row,
        "acq_date": "2026-08-10",
        "acq_time": "0000",
        "confidence": "high",
        **fields,
    }


def weather(
    fetched_at: datetime = START, mph: object = 10, from_deg: object = 0, **fields
) -> dict:
    """Build a weather API response row for the origin."""
    current = {
        "time": "2026-08-09T17:00",
        "temperature_2m": 90.5,
        "relative_humidity_2m": 12,
    }
    current |= {"wind_speed_10m": mph, "wind_direction_10m": from_deg}
    body = json.dumps({"utc_offset_seconds": -25200, "current": current})
    location = {"longitude": HOME_LON, "latitude": HOME_LAT}
    return {"fetched_at": fetched_at, "body": body, **location, **fields}


def make_arrow_table(
    column_types: ColumnTypes, rows: Iterable[dict], start_id: int = 1
) -> pa.Table:
    """Build an Arrow table. Missing fields are null, but a leading ``bigint`` auto-increments."""
    key, key_type = next(iter(column_types.items()))
    records = [
        {key: row_id, **row} if key_type == "bigint" else row
        for row_id, row in enumerate(rows, start_id)
    ]
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, column_types: ColumnTypes, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the same defaults as :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(column_types, rows))


def write_data_dir(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the given tables to a data directory as Parquet; all others are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_stream_input(input_dir: Path, table: pa.Table) -> str:
    """Add a Parquet file to a stream's input directory, with the latest modification time."""
    input_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(table, path := input_dir / f"part-{file_index}.parquet")
    os.utime(path, (START.timestamp() + file_index,) * 2)
    return str(input_dir)
