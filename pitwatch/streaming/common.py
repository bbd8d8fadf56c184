"""Shared pieces of the streaming jobs: feed sources and run-to-completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pitwatch.session import use_utc
from pitwatch.sources.storage import is_folder

FEED_SCHEMA = "file_name string, bucket string, landed_at timestamp, payload string"
READINGS_SCHEMA = "device string, export_file string, ts timestamp, temp_f decimal(5,2), unused decimal(5,2)"


def feed_stream(spark: SparkSession, folder: str, schema: str, glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest files first.

    ``glob`` selects files there. It may also name one table that is a folder of
    part files; these are then the stream. ``files_per_batch`` limits a micro-batch.
    """
    use_utc(spark)
    if is_folder(spark, f"{folder.rstrip('/')}/{glob}"):
        folder, glob = f"{folder.rstrip('/')}/{glob}", "*.parquet"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
