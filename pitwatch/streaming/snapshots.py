"""Streaming jobs over the snapshot feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.functions.names import local_date
from pitwatch.operators.flatten import candidates, choose_copies, flatten_payload, quarantine, with_name_parts
from pitwatch.operators.pairing import busiest_pair
from pitwatch.plans.jobs import WIDE_COLUMNS, append_new_rows
from pitwatch.schemas import LONG_COLUMNS, MEASURES
from pitwatch.session import run_dir
from pitwatch.sources.storage import read_current, write_next_version
from pitwatch.sources.tables import read_table
from pitwatch.streaming.common import FEED_SCHEMA, feed_stream, run_until_caught_up


def append_long_batch(batch: DataFrame, batch_id: int, table: str, quarantine_dir: str,
                      progress_dir: str | None = None) -> None:
    """One micro-batch of the feed into the long table; replaying a batch changes nothing.

    Within the batch the earliest valid copy of each (site, polled_at) is taken;
    keys already in the table (from earlier batches, which landed earlier) are skipped.
    """
    long = flatten_payload(choose_copies(candidates(batch))).select(*LONG_COLUMNS)
    long = long.withColumn("poll_date", local_date(F.col("polled_at")))
    append_new_rows(long, table, ["poll_date", "site", "polled_at"], ["poll_date"], list_partitions=True)
    quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
    if progress_dir is not None:
        (batch.agg(F.max("landed_at").alias("landed_at")).write.mode("overwrite")
         .parquet(f"{progress_dir}/batch_id={batch_id}"))


def ingest_snapshots(spark: SparkSession, source: str, glob: str, table: str, quarantine_dir: str,
                     checkpoint: str, progress_dir: str | None = None) -> None:
    """Flatten each newly landed snapshot once into the long table.

    With ``progress_dir``, each batch also records the latest landing it saw.
    """
    stream = feed_stream(spark, source, FEED_SCHEMA, glob)
    writer = stream.writeStream.foreachBatch(
        lambda df, i: append_long_batch(df, i, table, quarantine_dir, progress_dir))
    run_until_caught_up(writer, checkpoint)


def ingest_snapshots_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The long table built by streaming the snapshot feed, read back."""
    out = run_dir(spark, "ingest_snapshots_stream")
    ingest_snapshots(spark, sf_dir, "snapshot_files.parquet", f"{out}/long", f"{out}/quarantine",
                     f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/long").select(*LONG_COLUMNS, "poll_date")


def pair_sites(spark: SparkSession, source: str, glob: str, site_a: str, site_b: str, table: str,
               checkpoint: str, lateness: str = "1 hour") -> None:
    """Pair two sites' snapshots of each poll as they land (stream-stream join on poll time).

    Copies landing more than ``lateness`` after their poll, or before it, are left to
    the batch rerun; the watermark on poll time lets Spark drop a partner's state once no
    on-time partner can still arrive.
    """
    feed = feed_stream(spark, source, FEED_SCHEMA, glob)
    flat = flatten_payload(candidates(feed))
    # A name dated ahead of its landing would move the watermark past polls still to come.
    late = F.expr(f"INTERVAL {lateness}")
    on_time = flat.where((F.col("landed_at") <= F.col("polled_at") + late) & (F.col("polled_at") <= F.col("landed_at") + late))

    def side(site: str, suffix: str) -> DataFrame:
        rows = (on_time.where(F.col("site") == site).withWatermark("polled_at", lateness)
                .dropDuplicatesWithinWatermark(["polled_at"]))
        return rows.select(F.col("polled_at").alias(f"polled_at_{suffix}"),
                           *[F.col(m).alias(f"{m}_{suffix}") for m in MEASURES])

    a, b = side(site_a, "a"), side(site_b, "b")
    pairs = (a.join(b, F.col("polled_at_a") == F.col("polled_at_b"))
             .withColumn("polled_at", F.col("polled_at_a"))
             .withColumn("poll_date", local_date(F.col("polled_at")))
             .select(*WIDE_COLUMNS, "poll_date"))
    writer = pairs.writeStream.format("parquet").outputMode("append").partitionBy("poll_date").option("path", table)
    run_until_caught_up(writer, checkpoint)


def pair_sites_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wide rows of the busiest site pair, built from the feed as a stream, read back."""
    files = read_table(spark, sf_dir, "snapshot_files")
    site_a, site_b = busiest_pair(flatten_payload(choose_copies(candidates(files))))
    out = run_dir(spark, "pair_sites_stream")
    pair_sites(spark, sf_dir, "snapshot_files.parquet", site_a, site_b, f"{out}/wide", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/wide").select(*WIDE_COLUMNS)


def landing_totals(feed: DataFrame) -> DataFrame:
    """Count and payload bytes per bucket, site (null when the name does not parse) and Denver landing date."""
    named = with_name_parts(feed.select("file_name", "bucket", "landed_at", "payload"))
    return named.groupBy("bucket", "site", local_date(F.col("landed_at")).alias("landed_date")).agg(
        F.count("*").alias("n_rows"), F.sum(F.octet_length("payload")).cast("long").alias("payload_bytes"))


def track_landing_volume(spark: SparkSession, source: str, glob: str, root: str, checkpoint: str) -> None:
    """Keep a running totals table up to date; each batch publishes a new committed version."""
    totals = landing_totals(feed_stream(spark, source, FEED_SCHEMA, glob))
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda df, i: write_next_version(df, root))
    run_until_caught_up(writer, checkpoint)


def stream_landing_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running landing totals after the whole feed has streamed."""
    out = run_dir(spark, "stream_landing_volume")
    track_landing_volume(spark, sf_dir, "snapshot_files.parquet", f"{out}/totals", f"{out}/checkpoint")
    return read_current(spark, f"{out}/totals").select("bucket", "site", "landed_date", "n_rows", "payload_bytes")
