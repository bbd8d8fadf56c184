"""Streaming jobs over probe exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.functions.names import local_date
from pitwatch.operators.readings import clean_readings, valid_readings
from pitwatch.plans.jobs import SENSOR_COLUMNS, append_new_rows
from pitwatch.plans.sensor import anomaly_alerts
from pitwatch.session import run_dir
from pitwatch.streaming.common import READINGS_SCHEMA, feed_stream, run_until_caught_up


def dedupe_batch(batch: DataFrame, batch_id: int, table: str, quarantine_dir: str) -> None:
    """Append the batch's readings not yet in the sensor table; null-ts rows to quarantine."""
    good = (batch.where(F.col("ts").isNotNull()).select("device", "ts", "temp_f", "unused").distinct()
            .withColumn("reading_date", local_date(F.col("ts"))))
    append_new_rows(good, table, SENSOR_COLUMNS, ["device", "reading_date"], list_partitions=True)
    batch.where(F.col("ts").isNull()).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")


def dedupe_readings(spark: SparkSession, source: str, glob: str, table: str, quarantine_dir: str,
                    checkpoint: str) -> None:
    """Emit each distinct reading once however far apart its copies arrive.

    The sensor table itself is the memory of what was seen: each batch is
    anti-joined with the partitions (device, Denver date) it touches.
    """
    writer = feed_stream(spark, source, READINGS_SCHEMA, glob).writeStream.foreachBatch(
        lambda df, i: dedupe_batch(df, i, table, quarantine_dir))
    run_until_caught_up(writer, checkpoint)


def stream_sensor_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sensor table built by streaming the exports, read back."""
    out = run_dir(spark, "stream_sensor_dedupe")
    dedupe_readings(spark, sf_dir, "sensor_readings.parquet", f"{out}/sensor", f"{out}/quarantine",
                    f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/sensor").select(*SENSOR_COLUMNS)


def new_keys(batch: DataFrame) -> DataFrame:
    """The (device, reading_date) of a batch's clean readings."""
    return valid_readings(batch).select("device", local_date(F.col("ts")).alias("reading_date")).distinct()


def alert_batch(batch: DataFrame, store: str, alerts: str) -> None:
    """Add the batch's clean readings to the store and recompute alerts where they can change.

    A reading affects alerts up to five minutes after it, so the touched
    (device, date) partitions and the following date are recomputed from the
    store and overwritten partition by partition.
    """
    spark = batch.sparkSession
    new = clean_readings(batch).withColumn("reading_date", local_date(F.col("ts")))
    append_new_rows(new, store, ["device", "reading_date", "ts", "temp_f"], ["device", "reading_date"],
                    list_partitions=True)
    # The partition keys of one batch are few. They are listed once, without removing repeated
    # readings first, and let the scan prune partitions.
    touched = {(k.device, k.reading_date) for k in new_keys(batch).collect()}
    if not touched:
        return
    day = dt.timedelta(days=1)
    changed = touched | {(device, date + day) for device, date in touched}
    keys = changed | {(device, date - day) for device, date in changed}
    targets, context_days = (spark.createDataFrame(sorted(x), "device string, reading_date date") for x in (changed, keys))
    devices = sorted({device for device, _ in keys})
    dates = sorted({date for _, date in keys})
    stored = spark.read.parquet(store).where(F.col("device").isin(devices) & F.col("reading_date").isin(dates))
    context = stored.join(context_days, ["device", "reading_date"], "left_semi")
    fresh = (anomaly_alerts(context.select("device", "ts", "temp_f"))
             .withColumn("reading_date", local_date(F.col("ts")))
             .join(targets, ["device", "reading_date"], "left_semi"))
    # One marker row per recomputed partition makes the overwrite replace it even when none
    # of its earlier alerts survive; readers skip markers (null ts).
    markers = targets.select("device", "reading_date", F.lit(None).cast("timestamp").alias("ts"),
                             F.lit(None).cast("decimal(5,2)").alias("temp_f"),
                             F.lit(None).cast("double").alias("baseline_f"), F.lit(None).cast("double").alias("drop_f"))
    (fresh.unionByName(markers).hint("rebalance", "device", "reading_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("device", "reading_date").parquet(alerts))


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame | None:
    """The alert table without partition markers, or None before the first batch."""
    from pitwatch.sources.storage import read_parquet_or_none
    got = read_parquet_or_none(spark, alerts)
    return None if got is None else got.where(F.col("ts").isNotNull())


def watch_anomalies(spark: SparkSession, source: str, glob: str, store: str, alerts: str, checkpoint: str) -> None:
    """Raise alerts as readings stream in; replaying a batch gives the same alert table."""
    writer = feed_stream(spark, source, READINGS_SCHEMA, glob).writeStream.foreachBatch(
        lambda df, i: alert_batch(df, store, alerts))
    run_until_caught_up(writer, checkpoint)


def sensor_anomaly_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alerts for readings more than 25 degrees F below the probe's preceding five-minute mean."""
    out = run_dir(spark, "sensor_anomaly_alerts")
    watch_anomalies(spark, sf_dir, "sensor_readings.parquet", f"{out}/store", f"{out}/alerts", f"{out}/checkpoint")
    got = read_alerts(spark, f"{out}/alerts")
    cols = ["device", "ts", "temp_f", "baseline_f", "drop_f"]
    if got is None:
        return spark.createDataFrame([], "device string, ts timestamp, temp_f decimal(5,2), "
                                         "baseline_f double, drop_f double")
    return got.select(*cols)
