"""An append-only Parquet table with exactly-once batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firegrid.operators.frames import empty_dataframe
from firegrid.schemas import ColumnTypes, to_ddl
from firegrid.sources import storage


class AppendTable:
    """Table that commits each batch atomically by renaming a hidden staging directory."""

    def __init__(self, spark: SparkSession, path: str, schema: ColumnTypes):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = schema

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append the rows, unless ``batch_id`` has already been committed."""
        staging_dir = storage.UniquePath(self.spark, self.path, "_batch-")
        target_path = f"{self.path}/{batch_id or staging_dir.name.lstrip('_')}"
        if storage.exists(self.spark, target_path):
            return
        df.select(*self.layout).write.parquet(staging_dir.path)
        if not staging_dir.publish(target_path):
            staging_dir.remove()

    def read(self) -> DataFrame:
        """Read all committed rows. A missing table gives an empty DataFrame."""
        if not storage.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.layout)
        reader = self.spark.read.schema(to_ddl(self.layout)).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.path)
