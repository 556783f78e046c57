"""A small edge-case dataset for tests. All rows and malformed values are synthetic."""

from __future__ import annotations

import json
import math
import struct

from tests.support.rows import (
    HOME_LAT,
    HOME_LON,
    START,
    at,
    feature,
    fire,
    message,
    ring,
    make_hotspot_row,
    spot,
    square,
    weather,
    wkb,
    wkt,
)

HOUSE = [[square(-2, -30)]]
COURTYARD = [[square(-40, -40, 80), square(-36, -36, 72)]]
VALID_SHAPES = [
    HOUSE,
    HOUSE,
    [[square(-2, -30)[::-1]]],
    [[square(2, -26)]],
    [[square(-1, -29, 1)]],
    COURTYARD,
    [[square(-2, -2)], [square(300, 300), square(301, 301, 2)]],
    [[ring((8, -60), (16, -52), (16, -60), (8, -52))]],
    [[ring((-8, -50), (0, -50), (8, -50))]],
    [[ring((3, -45), (3, -45), (3, -45))]],
    [[ring((100, 0), (110, 0), (110, 2), (102, 2), (102, 10), (100, 10))]],
    [[square(104, 4)]],
    [[square(-9000, -9000, 18000), square(-8000, -8000, 16000)]],
    [
        [
            [
                (-130.0, 20.0),
                (-100.0, 20.0),
                (-100.0, 35.0),
                (-130.0, 35.0),
                (-130.0, 20.0),
            ]
        ]
    ],
    [[[(179.9996, 0.0), (180.0, 0.0), (180.0, 0.0004), (179.9996, 0.0)]]],
    [[[(-179.9996, 0.0), (-180.0, 0.0), (-180.0, 0.0004), (-179.9996, 0.0)]]],
    *([[square(8 * step, 6, 2)]] for step in range(1, 26)),
]
INVALID_SHAPES = [
    [[square(0, -10)[:-1]]],
    [[ring((0, -10), (4, -10))]],
    [[square(0, -10), square(1, -9, 1)[:-1]]],
    [[square(0, -10)], []],
    [[ring((0, -10), (math.inf, -10), (4, -6))]],
    [[]],
    [],
]
MALFORMED_WKB = [
    None,
    b"",
    b"\x01\x03",
    wkb(HOUSE)[:-3],
    struct.pack("<BIdd", 1, 1, *spot(0, -10)),
]
MALFORMED_WKT = [
    "",
    "POLYGON EMPTY",
    "POINT (1 2)",
    wkt(HOUSE)[:-1],
    "POLYGON ((0 0 1, 1 0 1, 1 1 1, 0 0 1))",
]
STORED_WKB = [
    *(wkb(shape) for shape in VALID_SHAPES + INVALID_SHAPES),
    wkb(HOUSE, ">"),
    wkb(COURTYARD, ">"),
    *MALFORMED_WKB,
]

NAMES = [
    "Unknown",
    "Unknown",
    None,
    "",
    " Center ",
    'Station "7", East\nWing',
    "ÉCOLE Academy",
    "😀 center",
]
TYPES = [
    "Fire Station",
    "fire station",
    "Preschool",
    None,
    "School;Clinic",
    "ANIMAL HOSPITAL",
    "fire_station",
]
EVENT_IDS = [
    "sim_1",
    "simX",
    "sim",
    "SIM_1",
    "stress-test-1",
    " sim_1",
    "",
    "é",
    "z",
    "😀",
]
MALFORMED_JSON = [
    None,
    "",
    "{",
    "[]",
    "null",
    "7",
    '{"event_id": "a"} x',
    "{}{}",
    '[{"event_id": "a"}]',
    "{}",
]
EDGE_CASE_TIMESTAMPS = [
    "2026-08-10T02:00:00+02:00",
    "2026-02-30T00:00:00Z",
    "2026-08-10 00:00:00",
    17,
    None,
]


def _fires() -> list[dict]:
    winds = [
        (-10.0, 0.0),
        (-25.0, 0.0),
        (5000.0, 90.0),
        (12.0, -45.0),
        (12.0, 725.0),
        (3.0, 180.0),
    ]
    coords = [
        (0.0, 0.0),
        (90.0, 0.0),
        (89.999, 10.0),
        (0.0001, 180.0),
        (10.0, 181.0),
        (None, 1.0),
    ]
    return [
        fire(event_id="late", is_fire=False),
        *(
            fire(event_id=event_id)
            for event_id in [*EVENT_IDS, "late", "e", "e", None, None]
        ),
        *(
            fire(sensor_id=sensor_id)
            for sensor_id in ["sensor_", "sensorX", "Sensor_1", "", None]
        ),
        *(
            fire(wind_speed_mph=mph, wind_direction_deg=deg, event_id=f"w{deg}")
            for mph, deg in winds
        ),
        *(fire(latitude=lat, longitude=lon, event_id=f"p{lon}") for lat, lon in coords),
        *(
            fire(event_time=at(minutes=minutes), sensor_id="sensor_2")
            for minutes in (61, 0, 30, 781, 1502)
        ),
        *(fire(received_at=at(seconds=delay)) for delay in (-1, 30, 7200, 7200.000001)),
        fire(-2, -30, event_id="on a corner"),
        fire(-0.5, -28.5, event_id="inside", wind_speed_mph=-9.99),
        fire(event_time=None, event_id="timeless"),
        fire(is_fire=None, temperature=None),
    ]


def _make_alerts() -> list[dict]:
    origins = [(HOME_LAT, HOME_LON), (0.0, 1.0), (None, 1.0), (95.0, 1.0)]
    return [
        {
            "event_id": event_id,
            "event_time": [START, at(microseconds=1999), None, at(days=3)][(i + j) % 4],
            **dict(zip(("fire_lat", "fire_lon"), origins[i % 4])),
            "wind_speed_mph": [None, 8.0][j % 2],
            "building_name": name,
            "building_type": TYPES[(i + j) % len(TYPES)],
            "building_geom": wkt([[square(j % 3, 0)]]),
        }
        for i, event_id in enumerate(EVENT_IDS)
        for j, name in enumerate(["Unknown", *NAMES[3:]])
    ]


def _make_osm_elements() -> list[dict]:
    interior_point, boundary_point = (
        dict(zip(("lon", "lat"), spot(*offset))) for offset in ((-0.5, -28.5), (2, -28))
    )
    return [
        {
            "type": "node",
            "id": 1,
            **interior_point,
            "tags": {"amenity": "children's_preschool", "name": ""},
        },
        {
            "type": "node",
            "id": 1,
            **boundary_point,
            "tags": {"amenity": None, "building": "24h_CLINIC clinic"},
        },
        {
            "type": "way",
            "id": 2**40,
            **boundary_point,
            "center": interior_point,
            "tags": {"emergency": "fire_station"},
        },
        {
            "type": "relation",
            "id": "3",
            "center": interior_point,
            "tags": {"building": "school", "name": 12},
        },
        {
            "type": "node",
            "lat": 32.5,
            "lon": -114.1,
            "tags": {"amenity": "police", "name": NAMES[5]},
        },
        {
            "type": "node",
            "id": 1.5,
            "lat": "34",
            "lon": -118,
            "center": interior_point,
            "tags": [],
        },
        {
            "type": "way",
            "center": 5,
            "tags": {"amenity": "école", "name": {"en": "School"}},
        },
        {},
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the edge-case rows for every table, keyed by table name."""
    fires, alerts = _fires(), _make_alerts()
    non_finite_fields = dict.fromkeys(["temperature", "wind_speed_mph"], math.nan) | {
        "wind_direction_deg": math.inf
    }
    type_mismatches = [
        {"latitude": "34"},
        {"is_fire": "true", "temperature": True},
        {"is_fire": 1, "event_id": ["a"]},
        {"sensor_id": 17, "event_id": 1.5, "extra": {"event_id": "nested"}},
        *({"event_time": text} for text in EDGE_CASE_TIMESTAMPS),
    ]
    geojson_lines = [
        '{"type":"FeatureCollection","features":[',
        *(f"{feature(shape)}," for shape in VALID_SHAPES + INVALID_SHAPES),
        *(
            f" \t{feature(HOUSE)}{suffix}"
            for suffix in ("", ",\r", "]}", "]},", ",,", " x")
        ),
        feature(HOUSE, bbox=[1, 2, 3, 4]),
        feature(HOUSE).replace(":", ": "),
        '{"type":"Feature","geometry":null}',
        *MALFORMED_JSON,
    ]
    poi_offsets = [
        (-0.5, -28.5),
        (-0.5, -28.5),
        (2, -28),
        (-2, -30),
        (20, 20),
        (-38, 0),
        (302, 302),
        (0, 0),
    ]
    body = json.dumps({"elements": _make_osm_elements()})
    return {
        "fire_events": [
            *fires,
            fire(**non_finite_fields),
            fire(latitude=math.nan, sensor_id="sensor_3"),
        ],
        "fire_messages": [
            message(payload)
            for payload in [
                *fires,
                *(fire() | overrides for overrides in type_mismatches),
                *MALFORMED_JSON,
            ]
        ],
        "hotspot_rows": [
            *(make_hotspot_row(confidence=level) for level in ("low", "high", None)),
            *(
                make_hotspot_row(100 * step, confidence=level)
                for step, level in enumerate(["Low", "", None], 1)
            ),
            *(
                make_hotspot_row(acq_time=time)
                for time in ("942", "0942", "600", "601", "2400", "", " 942", None)
            ),
            *(
                make_hotspot_row(acq_date=day)
                for day in ("2026-08-11", "2026-08-13", "2026-02-30", "2026-8-1", None)
            ),
            *(
                make_hotspot_row(latitude=lat)
                for lat in (" 33.93745 ", "3.39376e1", "NaN", "34,1", "90", "-0.00001")
            ),
            *(
                make_hotspot_row(latitude="0", longitude=lon, frp=None)
                for lon in ("179.999", "-179.999")
            ),
            *(
                make_hotspot_row(0, north, polled_at=at(hours=12), frp="x")
                for north in (0, 10, 10)
            ),
        ],
        "weather_responses": [
            weather(at(hours=-1)),
            weather(mph=0),
            weather(mph=20, from_deg=10),
            *(weather(at(minutes=45), mph=mph) for mph in (None, "5")),
            *(weather(at(days=-1), body=text) for text in MALFORMED_JSON),
            *(weather(at(days=9), latitude=lat) for lat in (None, math.nan)),
            weather(at(hours=12), mph=3),
        ],
        "footprint_lines": [
            {"file_name": "a.geojson", "line_text": line} for line in geojson_lines
        ],
        "footprints": [
            *({"geometry": geometry} for geometry in STORED_WKB),
            *({"wkt": wkt(shape)} for shape in [*VALID_SHAPES[:8], *INVALID_SHAPES]),
            *(
                {"wkt": text}
                for text in [*MALFORMED_WKT, "polygon((0 0,1e0 0,+1 1.,0 0))"]
            ),
            {"geometry": b"", "wkt": wkt(HOUSE)},
        ],
        "poi_responses": [
            *(
                {"fetched_at": START, "http_status": status, "body": body}
                for status in (200, 200, 504, None)
            ),
            *(
                {"fetched_at": START, "http_status": 200, "body": text}
                for text in MALFORMED_JSON
            ),
        ],
        "pois": [
            *(
                {
                    "id": poi_id,
                    **dict(zip(("lon", "lat"), spot(*offset))),
                    "type": poi_type,
                    "name": name,
                }
                for poi_id, names in (
                    ("1", NAMES),
                    (None, NAMES[::-1]),
                    ("1", NAMES[2:]),
                )
                for offset, poi_type, name in zip(poi_offsets, TYPES * 2, names)
            ),
            *(
                {"id": "2", "lon": HOME_LON, "lat": lat}
                for lat in (None, math.nan, 95.0)
            ),
            {},
        ],
        "facilities": [
            {
                "geometry": geometry,
                "building_type": TYPES[i % 7],
                "building_name": NAMES[i % 8],
            }
            for i, geometry in enumerate(STORED_WKB)
        ],
        "alerts_live": [
            {
                **alert,
                "temperature": math.nan,
                "ingestion_ts": at(days=-2, microseconds=i % 3 - 1),
            }
            for i, alert in enumerate(alerts[:40])
        ],
        "alert_messages": [
            *(
                message(alert, at(minutes=10 * i))
                for i, alert in enumerate(alerts[20:] + alerts[:3])
            ),
            *(
                message(alerts[0] | {"event_time": text, "building_geom": str(text)})
                for text in EDGE_CASE_TIMESTAMPS
            ),
            *(
                message(alerts[1] | {name: None})
                for name in ("event_id", "building_name", "building_geom")
            ),
            *map(message, MALFORMED_JSON),
        ],
        "cities": [
            {"city_name": "Home", "latitude": lat, "longitude": lon}
            for lat, lon in (
                (HOME_LAT, HOME_LON),
                (HOME_LAT, HOME_LON),
                (0.0, -180.0),
                (91.0, 0.0),
            )
        ],
    }
