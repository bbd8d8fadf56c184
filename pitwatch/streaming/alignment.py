"""Streaming flagship: readings aligned with site temperature as both feeds arrive.

Weather snapshots stream into the long table (the anchor store); readings
stream into a reading store. A reading is emitted once no anchor that could
change its value can still arrive: its time lies more than ``horizon`` before
the latest landing seen on the weather feed. When both feeds are consumed, the
remaining readings are emitted. Emitted rows are never revised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.functions.names import local_date
from pitwatch.operators.asof import interpolate, site_anchors
from pitwatch.operators.readings import device_sites
from pitwatch.plans.jobs import append_new_rows
from pitwatch.session import run_dir
from pitwatch.sources.storage import read_parquet_or_none
from pitwatch.sources.tables import read_table
from pitwatch.streaming.common import READINGS_SCHEMA, feed_stream, run_until_caught_up
from pitwatch.streaming.snapshots import ingest_snapshots

READING_KEY = ["device", "reading_date", "ts", "temp_f", "unused"]
ALIGNED = ["device", "site", "ts", "temp_f", "site_temp_f"]


def _max_landing(spark: SparkSession, progress: str):
    latest = read_parquet_or_none(spark, progress)
    return None if latest is None else latest.agg(F.max("landed_at")).first()[0]


def emit_final(spark: SparkSession, readings_store: str, anchor_table: str, progress: str, aligned: str,
               horizon: str | None, since=None, batch_dates: DataFrame | None = None):
    """Append aligned rows for stored readings not yet emitted whose value can no longer change.

    With a ``horizon``, only readings older than the latest weather landing
    minus the horizon are final. ``since`` (the previous cutoff, up to which every
    stored reading has been emitted) and ``batch_dates`` (dates the current batch
    stored) bound the partitions looked at; without them every stored reading is
    considered. Returns the cutoff used.
    """
    stored = read_parquet_or_none(spark, readings_store)
    if stored is None:
        return since
    cutoff = None
    if horizon is not None:
        landed = _max_landing(spark, progress)
        if landed is None:
            return since
        cutoff = landed - _interval(horizon)
    scope = F.lit(True)
    if since is not None:
        lower = (since - dt.timedelta(days=2)).date()  # Denver's date is at most two days behind the host's
        scope = F.col("reading_date") >= F.lit(lower)
        if batch_dates is not None:
            scope = scope | F.col("reading_date").isin([r[0] for r in batch_dates.collect()])
    pending = stored.where(scope)
    if cutoff is not None:
        pending = pending.where(F.col("ts") < F.lit(cutoff))
    done = read_parquet_or_none(spark, aligned)
    if done is not None:
        done = done.where(scope)
        on = [pending[k].eqNullSafe(done[k]) for k in READING_KEY]
        pending = pending.join(done.select(*READING_KEY), on, "left_anti")
    flat = read_parquet_or_none(spark, anchor_table)
    if flat is None:
        if cutoff is not None:
            return since
        flat = spark.createDataFrame([], "site string, polled_at timestamp, temp_k decimal(5,2)")
    out = interpolate(pending, site_anchors(flat), ["site"], "site_temp_f")
    out.select(*ALIGNED, "unused", "reading_date").write.mode("append").partitionBy("reading_date").parquet(aligned)
    return cutoff


def _interval(text: str) -> dt.timedelta:
    number, unit = text.split()
    return dt.timedelta(**{unit if unit.endswith("s") else unit + "s": int(number)})


def store_readings_batch(batch: DataFrame, devices: DataFrame, store: str) -> DataFrame:
    """Append the batch's kept readings of registered devices to the store; returns their dates."""
    kept = (batch.where(F.col("ts").isNotNull() & F.col("temp_f").isNotNull())
            .select("device", "ts", "temp_f", "unused", local_date(F.col("ts")).alias("reading_date"))
            .repartition("reading_date", "device").distinct()
            .join(F.broadcast(device_sites(devices)), "device"))
    append_new_rows(kept, store, READING_KEY, ["reading_date"], list_partitions=True, dealt=True)
    return kept.select("reading_date").distinct()


def align_streams(spark: SparkSession, source: str, readings_glob: str, feed_glob: str, devices: DataFrame,
                  out: str, horizon: str = "21 days") -> str:
    """Run both feeds to completion, emitting final rows as they become final; returns the aligned path."""
    anchors, store, aligned = f"{out}/anchors", f"{out}/readings", f"{out}/aligned"
    progress = f"{out}/feed_progress"
    ingest_snapshots(spark, source, feed_glob, anchors, f"{out}/quarantine", f"{out}/checkpoint_feed", progress)

    last_cutoff = {}

    def batch(df: DataFrame, _: int) -> None:
        dates = store_readings_batch(df, devices, store)
        last_cutoff["at"] = emit_final(spark, store, anchors, progress, aligned, horizon,
                                       since=last_cutoff.get("at"), batch_dates=dates)

    run_until_caught_up(feed_stream(spark, source, READINGS_SCHEMA, readings_glob).writeStream.foreachBatch(batch),
                        f"{out}/checkpoint_readings")
    emit_final(spark, store, anchors, progress, aligned, None, since=last_cutoff.get("at"))
    return aligned


def stream_align_sensor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flagship's rows produced from the two feeds as streams, read back."""
    out = run_dir(spark, "stream_align_sensor")
    aligned = align_streams(spark, sf_dir, "sensor_readings.parquet", "snapshot_files.parquet",
                            read_table(spark, sf_dir, "sensor_devices"), out)
    return spark.read.parquet(aligned).select(*ALIGNED)
