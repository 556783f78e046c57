"""Test the physical plan properties that the jobs rely on for performance at scale."""

from __future__ import annotations

import re

import pytest

from firegrid.functions.values import Region
from firegrid.plans import alerts, cities, events, footprints, risk, scenarios
from firegrid.plans.facilities import compute_density_overview
from firegrid.sources.buildings import (
    load_facility_table,
    read_facilities,
    read_footprints,
    overwrite_partitioned_by_cell,
)
from firegrid.sources.files import read_table, table_path


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query", [scenarios.projected_risk_zone, risk.fire_buffer_alerts]
)
def test_spatial_joins_use_broadcast_hash_join_for_small_input(
    spark, small_data, explain, query
):
    operators = parse_plan_operators(explain(query(spark, small_data)))
    joins = [op for op in operators if re.search("Join|Cartesian|Broadcast", op)]
    assert joins == ["BroadcastExchange", "BroadcastHashJoin"]
    assert [op for op in operators if "Python" in op] == ["ArrowEvalPython"]


def test_wind_cones_prune_columns_and_push_down_filters_without_shuffle(
    spark, small_data, explain
):
    plan = explain(risk.wind_cones(spark, small_data))
    assert "Exchange" not in plan and "Python" not in plan and "sensor_id" not in plan
    assert "EqualTo(is_fire,true)" in plan and "LessThan(latitude,90.0)" in plan


def test_payload_is_parsed_once_when_filtering_on_multiple_fields(
    spark, small_data, explain
):
    decoded_df = events.decode_events(read_table(spark, small_data, "fire_messages"))
    plan = explain(events.filter_located_fires(decoded_df))
    variant_parse_count = len(
        re.findall(r"from_json\(StructField\(\w+,VariantType", plan)
    )
    assert (plan.count("from_json") - variant_parse_count, variant_parse_count) == (
        1,
        3,
    )


def test_latest_alerts_avoid_global_sort(spark, small_data, explain):
    plan = explain(alerts.latest_alerts(spark, small_data))
    assert (
        parse_plan_operators(plan).count("TakeOrderedAndProject") == 2
        and "rangepartitioning" not in plan
    )


def test_bounding_box_filter_is_pushed_down(spark, small_data, explain):
    bbox = Region(-118.0, 33.0, -117.0, 34.0)
    footprints_df = read_footprints(
        spark, table_path(small_data, "footprints"), near=bbox
    )
    assert "LessThanOrEqual(min_lon,-117.0)" in explain(footprints_df)
    assert "Exchange" not in explain(footprints.footprint_measures(spark, small_data))


def test_city_view_uses_dynamic_partition_pruning(
    spark, sample_data, tmp_path, explain
):
    partitioned_df = cities.write_partitioned_by_region(
        load_facility_table(spark, sample_data), str(tmp_path / "table")
    )
    view_df = cities.facilities_near(
        read_table(spark, sample_data, "cities"), partitioned_df
    )
    assert re.search(r"PartitionFilters: .*dynamicpruning", explain(view_df))
    assert "geometry" not in explain(view_df)


def test_partitioning_by_cell_preserves_map_results(spark, small_data, tmp_path):
    unpartitioned_df = load_facility_table(spark, small_data)
    cities_df = read_table(spark, small_data, "cities")
    overwrite_partitioned_by_cell(cities.with_cell(unpartitioned_df), str(tmp_path))
    partitioned_df = read_facilities(spark, str(tmp_path))
    no_geometry_df = partitioned_df.drop("geometry")
    assert set(compute_density_overview(no_geometry_df).collect()) == set(
        compute_density_overview(unpartitioned_df).collect()
    )
    actual, expected = (
        cities.visible_facilities(cities_df, df).collect()
        for df in (partitioned_df, unpartitioned_df)
    )
    assert actual and set(actual) == set(expected)
