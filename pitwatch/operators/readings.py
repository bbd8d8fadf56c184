"""Cleaning of probe readings and the device registry."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The value a probe writes when it faults; it is not a temperature.
FAULT_F = Decimal("999.99")


def device_sites(devices: DataFrame) -> DataFrame:
    """device -> site, the registry's site trimmed and lower-cased."""
    return devices.select("device", F.lower(F.trim("site")).alias("site"))


def registered_readings(readings: DataFrame, devices: DataFrame, bucket_width_s: int | None = None) -> DataFrame:
    """Readings of registered devices with their site, for alignment.

    Whole rows are made distinct on (device, ts, temp_f, unused), so copies that
    differ only in ``unused`` both stay; rows without ts or temp_f are dropped.
    The fault value is kept.

    With ``bucket_width_s`` the rows also get ``_bucket`` (their time bucket)
    and are hash-partitioned by (site, _bucket) before the de-duplication, so
    one shuffle serves both the de-duplication and a later join on
    (site, _bucket); the hot device is spread over its time buckets.
    """
    rows = (readings.where(F.col("ts").isNotNull() & F.col("temp_f").isNotNull())
            .select("device", "ts", "temp_f", "unused"))
    if bucket_width_s is None:
        return rows.distinct().drop("unused").join(device_sites(devices), "device")
    bucket = F.floor(F.unix_micros("ts") / (bucket_width_s * 1_000_000)).cast("long")
    placed = (rows.join(device_sites(devices), "device").withColumn("_bucket", bucket)
              .repartition("site", "_bucket"))
    return placed.distinct().drop("unused")


def occupied_buckets(readings: DataFrame, devices: DataFrame, width_s: int) -> DataFrame:
    """Each (site, ``_b``) with readings of a registered device; summed up by device before anything is shuffled."""
    bucket = F.floor(F.unix_micros("ts") / (width_s * 1_000_000)).cast("long")
    seen = readings.where(F.col("ts").isNotNull() & F.col("temp_f").isNotNull()).select("device", bucket.alias("_b")).distinct()
    return seen.join(device_sites(devices), "device").select("site", "_b").distinct()


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with ts and temp_f, without the fault value; repeats stay."""
    return (readings.where(F.col("ts").isNotNull() & F.col("temp_f").isNotNull()
                           & (F.col("temp_f") != F.lit(FAULT_F)))
            .select("device", "ts", "temp_f"))


def clean_readings(readings: DataFrame) -> DataFrame:
    """Valid readings, distinct on (device, ts, temp_f)."""
    return valid_readings(readings).distinct()


def stitch_exports(readings: DataFrame) -> DataFrame:
    """Each device's exports merged: distinct on (ts, temp_f, unused), then ``unused`` dropped."""
    return readings.select("device", "ts", "temp_f", "unused").distinct().drop("unused")
