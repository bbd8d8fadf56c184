"""Access to the lake's tables, each stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwatch.session import keep_tasks_small, use_utc
from pitwatch.sources.storage import stored_bytes

TABLES = ("sites", "sensor_devices", "snapshot_files", "sensor_readings", "lake_objects", "range_requests")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; the scan prunes columns and pushes filters."""
    use_utc(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    keep_tasks_small(spark, stored_bytes(spark, path))
    return spark.read.parquet(path)
