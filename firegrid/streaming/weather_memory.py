"""Incrementally cache a growing weather table to avoid a full scan in every micro-batch."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, unix_micros, when

from firegrid.operators.frames import last_per_key, union_all
from firegrid.plans.weather import RESPONSE_ORDER, parse_weather_by_cell
from firegrid.schemas import WEATHER_RESPONSE_SCHEMA, to_ddl
from firegrid.sources import storage


class WeatherCache:
    """Cache of flattened responses after a cutoff, plus each cell's latest as of that cutoff.

    Each file is parsed once. The table is reloaded only if the cutoff moves backwards or a file is
    removed, so results always match those of a full scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = storage.require_path(spark, path, "weather table")
        self._folder = storage.create_scratch_dir(spark, "weather")
        self._files: set[str] = set()
        self._since = 0
        self._stored: storage.UniquePath | None = None

    def answers_since(self, cutoff_us: int) -> DataFrame:
        """Return the ``parse_weather_by_cell`` rows needed for lookups from ``cutoff_us`` onwards.

        The cutoff is in epoch microseconds. The result is valid only until the next call.
        """
        reader = self._spark.read.schema(to_ddl(WEATHER_RESPONSE_SCHEMA))
        source_df = reader.parquet(self._table)
        files = set(source_df.inputFiles())
        if self._stored and self._since <= cutoff_us and self._files <= files:
            new_responses = reader.parquet(*map(unquote, files - self._files))
            responses = union_all(
                [
                    self._spark.read.parquet(self._stored.path),
                    parse_weather_by_cell(new_responses),
                ]
            )
        else:
            responses = parse_weather_by_cell(source_df)

        is_recent = unix_micros("fetched_at") > cutoff_us
        responses = responses.withColumn(
            "_recent", when(is_recent, struct(*RESPONSE_ORDER))
        )
        snapshot = storage.UniquePath(self._spark, self._folder, "answers-")
        snapshot_df = last_per_key(
            responses, ["_cell", "_recent"], RESPONSE_ORDER
        ).drop("_recent")
        snapshot_df.write.parquet(snapshot.path)
        if self._stored:
            self._stored.remove()
        self._files, self._since, self._stored = files, cutoff_us, snapshot
        return self._spark.read.schema(snapshot_df.schema).parquet(snapshot.path)
