"""Confirm ground-sensor fires against satellite detections, regardless of arrival order.

Either side may be days late, so a stream-stream join could never evict state. Historical reports
are stored in a table instead, and each micro-batch joins only the time ranges it can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from firegrid.functions.sphere import great_circle_m
from firegrid.functions.text import is_ground_sensor
from firegrid.functions.timestamps import HOUR_S, time_bucket_index, seconds_between
from firegrid.operators.frames import first_per_key, union_all
from firegrid.operators.geometry import join_within_distance
from firegrid.plans.events import filter_located_fires
from firegrid.plans.hotspots import get_confident_detections
from firegrid.sources.append_table import AppendTable
from firegrid.sources.keyed_table import KeyedTable
from firegrid.sources.sorted_table import build_range_filter
from firegrid.sources.storage import materialize, create_scratch_dir
from firegrid.streaming.replay import (
    replay_in_order,
    create_replay_settings,
    replay_table,
)
from firegrid.streaming.runtime import StreamSettings, start_stream

MATCH_DISTANCE_M = 1000.0
MATCH_WINDOW_S = 6 * HOUR_S
SPAN_BINS = 100_000

REPORT_SCHEMA = {
    "moment": "timestamp",
    "by_satellite": "boolean",
    "id": "bigint",
    "longitude": "double",
    "latitude": "double",
}
REPORT_KEY = ["moment", "by_satellite", "id"]
"""The key includes ``moment`` so that filters on it are pushed down to the file scan."""
CONFIRMATION_SCHEMA = {
    "arrival_no": "bigint",
    "detection_id": "bigint",
    "distance_m": "double",
    "lead_s": "double",
}


def build_fire_reports(events: DataFrame, hotspot_rows: DataFrame) -> DataFrame:
    """Union ground-sensor fires and confident satellite detections, keeping duplicates."""
    ground_fires = filter_located_fires(events).filter(
        is_ground_sensor() & isnotnull("event_time")
    )
    feeds = [
        ground_fires.selectExpr(
            "event_time", "false", "arrival_no", "longitude", "latitude"
        ),
        get_confident_detections(hotspot_rows).selectExpr(
            "acquired_at", "true", "detection_id", "longitude", "latitude"
        ),
    ]
    return union_all(feed.toDF(*REPORT_SCHEMA) for feed in feeds)


def match_fires_to_detections(
    ground_df: DataFrame, satellite_df: DataFrame
) -> DataFrame:
    """Join fires in ``ground_df`` to detections in ``satellite_df`` by distance and time."""
    period = time_bucket_index("moment", MATCH_WINDOW_S)
    fires = ground_df.filter("NOT by_satellite").select(
        period, "id", "moment", "longitude", "latitude"
    )
    fires = fires.toDF("period", "arrival_no", "event_time", "lon", "lat")
    detections = satellite_df.filter("by_satellite").withColumn(
        "period", explode(sequence(period - 1, period + 1))
    )
    fire_coords = ("lon", "lat")
    sat_coords = ("longitude", "latitude")
    return (
        join_within_distance(
            detections,
            fires,
            sat_coords,
            fire_coords,
            MATCH_DISTANCE_M,
            keys=["period"],
        )
        .select(
            "arrival_no",
            col("id").alias("detection_id"),
            great_circle_m(*fire_coords, *sat_coords).alias("distance_m"),
            seconds_between("event_time", "moment").alias("lead_s"),
        )
        .filter(F.abs("lead_s") <= MATCH_WINDOW_S)
    )


def start_confirmation(
    events: DataFrame, hotspot_rows: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Append each match between the two streams to ``output`` once, with no limit on lateness."""
    spark = events.sparkSession
    settings = settings.pinned(events.sparkSession)
    output_table = AppendTable(spark, output, CONFIRMATION_SCHEMA)
    state_table = KeyedTable(
        spark, settings.state_path("reports"), REPORT_SCHEMA, REPORT_KEY
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_reports = materialize(batch_df, "reports")
        history = state_table.read()
        if state_table.exists():
            history = materialize(
                filter_to_adjacent_periods(history, new_reports), "known-reports"
            )
        new_reports = materialize(
            _deduplicate_satellite_reports(new_reports, history), "new-reports"
        )
        matches = match_fires_to_detections(
            new_reports, union_all([history, new_reports])
        )
        if state_table.exists():
            matches = union_all(
                [matches, match_fires_to_detections(history, new_reports)]
            )
        output_table.append(matches, batch_label)
        state_table.upsert(new_reports, batch_label, unique=True)

    return start_stream(
        build_fire_reports(events, hotspot_rows), process_batch, settings
    )


def filter_to_adjacent_periods(history: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Filter ``history`` to the six-hour periods containing or adjacent to a new report.

    At most ``SPAN_BINS`` range predicates are pushed down so the scan skips the periods in between.
    """
    period = time_bucket_index("moment", MATCH_WINDOW_S)
    periods = new_reports.select(
        explode(sequence(period - 1, period + 1)).alias("period")
    ).distinct()
    periods = materialize(periods, "periods")
    (bin_width,) = periods.selectExpr(
        f"nvl(max(period) - min(period), 0) DIV {SPAN_BINS} + 1"
    ).first()
    bins = periods.groupBy(floor(col("period") / bin_width))
    bins = bins.agg(F.min("period"), F.max("period") + 1)
    ranges = [
        (low * MATCH_WINDOW_S, high * MATCH_WINDOW_S) for _, low, high in bins.collect()
    ]
    candidates = history.filter(
        build_range_filter("moment", ranges, lambda ts: timestamp_seconds(lit(ts)))
    )
    return candidates.join(periods, period == periods.period, "left_semi")


def _deduplicate_satellite_reports(
    new_reports: DataFrame, history: DataFrame
) -> DataFrame:
    dedup_keys = ["moment", "longitude", "latitude"]
    deduplicated = first_per_key(new_reports.filter("by_satellite"), dedup_keys, ["id"])
    new_detections = deduplicated.join(
        history.filter("by_satellite"), dedup_keys, "left_anti"
    )
    return union_all([new_reports.filter("NOT by_satellite"), new_detections])


def satellite_confirmation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the satellite detections within 1 km and six hours of each ground-sensor fire."""
    events = replay_table(spark, data_dir, "fire_events")
    output = create_scratch_dir(spark, "matches")
    hotspot_rows = replay_in_order(spark, data_dir, "hotspot_rows")
    start_confirmation(
        events, hotspot_rows, output, create_replay_settings(spark)
    ).awaitTermination()
    return AppendTable(spark, output, CONFIRMATION_SCHEMA).read()
