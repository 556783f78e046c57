"""Test column expressions against their plain Python equivalents."""

from __future__ import annotations

import math
import random
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import array_distinct, col, lit, size

from firegrid.functions import grid, identity, text, timestamps, values
from firegrid.operators.json_objects import decode_object
from tests.support.compare import records


@pytest.fixture
def check(spark):
    """Assert that an expression over column ``v`` maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"v {data_type}"
        )
        results = [row["r"] for row in records(input_df.select(expression.alias("r")))]
        assert dict(zip(cases, results)) == cases

    return assert_expression


def test_format_four_decimals_rounds_exact_binary_value(check):
    rng = random.Random(1)
    ties = [float(f"{rng.uniform(-180, 180):.4f}5") for _ in range(3000)]
    numbers = [
        *ties,
        0.00005,
        -0.00005,
        0.00015,
        -0.00001,
        0.03125,
        0.09375,
        0.0,
        99.99995,
    ]
    check(
        identity.format_four_decimals("v"),
        {number: f"{number:.4f}" for number in numbers},
        "double",
    )


def test_uuid5_matches_standard_library(check):
    names = ["", "34.0000_-118.0000_2026-08-01_942", "größe 😀", *map(str, range(40))]
    check(
        identity.uuid5("v"),
        {name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names},
    )


def test_title_case_starts_a_word_after_any_uncased_character(check):
    words = [
        "children's centre",
        "24h",
        "ÉCOLE primaire",
        "a-b;c",
        "",
        "学校school",
        "ΟΔΟΣ οδός",
    ]
    check(text.title_case("v"), {word: word.title() for word in words})


def test_category_classifies_facility_types(check):
    types_by_category = {
        "Medical": [
            "ANIMAL HOSPITAL",
            "ambulance station",
            "School;Clinic",
            "24hospital",
        ],
        "Education": ["Music School", "Schools", "pre_school"],
        "Emergency": ["police", "Fire Station"],
        "Civic/Other": [
            "Preschool",
            "éschool",
            "fire_station",
            "fire  station",
            "",
            None,
        ],
    }
    check(
        text.category("v"),
        {
            label: category
            for category, labels in types_by_category.items()
            for label in labels
        },
    )


def test_event_source_is_derived_from_event_id(check):
    ids_by_source = {
        "sim": ["sim_1", "simulated", "stress-test-1", "sim\n"],
        "live": ["sim", "SIM_1", " sim_1"],
    }
    check(
        text.get_event_source("v"),
        {event_id: source for source, ids in ids_by_source.items() for event_id in ids},
    )
    check(text.matches_source("anything else", "v"), {"sim_1": True, "e1": True})


def test_search_terms_are_matched_literally(check):
    check(
        text.contains_ignoring_case("v", "é.(%"),
        {"xÉ.(%y": True, "é-(%": False, "e.(%": False},
    )


def test_parse_number_accepts_only_finite_decimal_strings(check):
    valid = {" 34.5 ": 34.5, "-1e2": -100.0, "+.5": 0.5, "7.": 7.0}
    invalid = ["NaN", "Infinity", "34,1", "", "1d", "0x10", "1e999", "1\n", None]
    check(values.parse_number("v"), valid | dict.fromkeys(invalid))


def test_parse_iso_accepts_only_valid_timestamps_with_timezone(check):
    valid = {
        "2026-08-01T10:00:00Z": datetime(2026, 8, 1, 10),
        "2026-08-01T10:00:00.25-07:30": datetime(2026, 8, 1, 17, 30, 0, 250000),
    }
    invalid_times = [
        "10:00:00",
        "24:00:00Z",
        "10:00:60Z",
        "10:00:00.1234567Z",
        "10:00Z",
        "10:00:00Z\n",
    ]
    invalid = [
        "2026-02-29T10:00:00Z",
        "now",
        *(f"2026-08-01T{time}" for time in invalid_times),
    ]
    check(timestamps.parse_iso("v"), valid | dict.fromkeys(invalid))


def test_timestamps_are_formatted_in_utc_with_microseconds(check):
    datetimes = [
        datetime(2026, 9, 27, hour, 50, 0, micros, UTC)
        for hour in range(24)
        for micros in (0, 120)
    ]
    expected = {dt: f"{dt:%Y-%m-%dT%H:%M:%S.%fZ}" for dt in datetimes}
    check(timestamps.format_iso_utc("v"), expected, "timestamp")


def test_grid_cells_nest_and_round_trip_through_hex(check):
    cell = grid.point_to_cell("v", col("v") / 3)
    longitudes = dict.fromkeys([-180.0, -117.3961, -1e-9, 0.0, 180.0], True)
    check(
        grid.cell_parent(cell, 10) == grid.point_to_cell("v", col("v") / 3, 10),
        longitudes,
        "double",
    )
    check(grid.cell_from_hex(grid.cell_to_hex(cell)) == cell, longitudes, "double")
    check(size(array_distinct(grid.cell_disk(cell, 2))) == 25, longitudes, "double")
    check(grid.cell_from_hex("v"), dict.fromkeys(["", "xyz", "f" * 17]))
    assert [grid.rings_for_margin(margin) for margin in (0.19, 0.2, 0.5, 0.51)] == [
        10,
        15,
        15,
        25,
    ]


def test_is_valid_position_rejects_poles_and_non_finite_values(check):
    latitudes = {
        89.99: True,
        90.0: False,
        -90.0: False,
        math.inf: False,
        math.nan: False,
    }
    check(values.is_valid_position("v", lit(180.0)), latitudes, "double")


def test_decode_object_nulls_malformed_json_and_type_mismatches(spark):
    # These malformed payloads are synthetic test data.
    malformed = [
        "",
        "[]",
        "null",
        "{} {}",
        "{},{}",
        "{'t': 'a'}",
        '{"t": "a",}',
        '{"t": "a"',
        "{}]",
        None,
    ]
    cases = dict.fromkeys(malformed) | {
        ' {"t": "a", "n": 1, "b": true}\n': ("a", 1.0, True),
        '{"t": -17, "n": "1", "b": "true"}': ("-17", None, None),
        '{"t": 12345678901234567890123, "n": "NaN", "b": 1}': (
            "12345678901234567890123",
            None,
            None,
        ),
        '{"t": 1.5, "n": 1e999, "b": false}': (None, None, False),
        '{"t": {"t": "a"}, "n": [1], "b": true}': (None, None, True),
        '{"n": {"n": 1}, "b": [true], "t": "1.5"}': ("1.5", None, None),
        '{"\\u0074": true, "n": [], "T": "a"}': (None, None, None),
        '{"\\u0074": true, "n": NaN, "T": "a"}': None,
        '{"t": "\\"\\u00e9\\n", "n": 1, "n": 2}': ('"é\n', 2.0, None),
    }
    payloads_df = spark.createDataFrame(
        [(payload,) for payload in cases], "payload string"
    )
    decoded_df = decode_object(
        payloads_df, "payload", {"t": "string", "n": "double", "b": "boolean"}, "o"
    )
    assert dict(decoded_df.collect()) == cases
