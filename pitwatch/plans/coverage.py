"""How much of every day a site's probes and weather polls cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.functions.names import local_date
from pitwatch.operators.flatten import flatten_snapshots
from pitwatch.operators.readings import FAULT_F, device_sites
from pitwatch.plans.snapshot_sql import FLAT_SNAPSHOTS_SQL
from pitwatch.session import DENVER
from pitwatch.sources.tables import read_table

MINUTE = 60_000_000


def _minute(micros: Column) -> Column:
    return F.floor(micros / MINUTE).cast("long")


def covered_minutes(readings: DataFrame, devices: DataFrame, flat: DataFrame, reach_minutes: int = 2) -> DataFrame:
    """Per site and Denver date: the minutes of the date, those with a reading, those near a poll, and those with both.

    A minute is near a poll with a temperature if it starts at most ``reach_minutes`` before or
    after it. Every date from a site's first to its last reading or poll has a row. Readings
    are reduced to minutes in each task before they are shuffled.
    """
    good = readings.where(F.col("ts").isNotNull() & (F.col("temp_f") != F.lit(FAULT_F)))
    read = good.select("device", _minute(F.unix_micros("ts")).alias("minute")).distinct().join(device_sites(devices), "device")
    at, reach = F.unix_micros("polled_at"), reach_minutes * MINUTE
    own, first = _minute(at), -_minute(reach - at)
    # The minute that holds a poll counts for the range of dates, even if no minute's start is near.
    near = flat.where("temp_k is not null").select(
        "site", own.alias("own"), first.alias("first"), F.explode(F.sequence(F.least(own, first), _minute(at + reach))).alias("minute"))
    none, yes = F.lit(False), F.lit(True)
    marks = (read.select("site", "minute", yes.alias("is_read"), none.alias("is_near"), yes.alias("spans"))
             .unionByName(near.select("site", "minute", none.alias("is_read"), (F.col("minute") >= F.col("first")).alias("is_near"),
                                      (F.col("minute") == F.col("own")).alias("spans"))))
    minutes = marks.groupBy("site", "minute").agg(*(F.bool_or(c).alias(c) for c in ("is_read", "is_near", "spans")))
    by_day = minutes.groupBy("site", local_date(F.timestamp_micros(F.col("minute") * MINUTE)).alias("day")).agg(
        F.count_if("is_read").alias("n_read"), F.count_if("is_near").alias("n_anchored"),
        F.count_if(F.col("is_read") & F.col("is_near")).alias("n_covered"), F.bool_or("spans").alias("spans"))
    span = by_day.where("spans").groupBy("site").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = span.select("site", F.explode(F.sequence("first", "last")).alias("day"))
    midnight = lambda day: F.unix_micros(F.to_utc_timestamp(day.cast("timestamp"), DENVER))
    n_minutes = ((midnight(F.date_add("day", 1)) - midnight(F.col("day"))) / MINUTE).cast("long")
    return (every.join(by_day.drop("spans"), ["site", "day"], "left").withColumn("n_minutes", n_minutes)
            .select("site", "day", "n_minutes", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_read", "n_anchored", "n_covered")))
            .withColumn("covered_share", F.col("n_covered") / F.col("n_minutes")))


def sensor_coverage_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site and Denver date, the share of minutes with both a reading and a weather poll close by."""
    return covered_minutes(read_table(spark, sf_dir, "sensor_readings"), read_table(spark, sf_dir, "sensor_devices"),
                           flatten_snapshots(read_table(spark, sf_dir, "snapshot_files")))


SENSOR_COVERAGE_BY_SITE_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + """,
readings AS (
  SELECT lower(trim(d.site)) AS site, r.ts FROM sensor_readings r JOIN sensor_devices d ON d.device = r.device
  WHERE r.ts IS NOT NULL AND r.temp_f <> 999.99
),
polls AS (SELECT site, polled_at FROM flat WHERE temp_k IS NOT NULL),
moments AS (SELECT site, ts AS moment FROM readings UNION ALL SELECT site, polled_at FROM polls),
spans AS (SELECT site, min(CAST(timezone('America/Denver', moment) AS DATE)) AS lo, max(CAST(timezone('America/Denver', moment) AS DATE)) AS hi FROM moments GROUP BY site),
days AS (SELECT site, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
minutes AS (
  SELECT site, day, unnest(generate_series(timezone('America/Denver', CAST(day AS TIMESTAMP)),
                                           timezone('America/Denver', CAST(day + 1 AS TIMESTAMP)) - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS minute FROM days
),
read AS (SELECT DISTINCT site, date_trunc('minute', ts) AS minute FROM readings),
near AS (SELECT DISTINCT m.site, m.minute FROM minutes m JOIN polls p ON p.site = m.site
         AND p.polled_at >= m.minute - INTERVAL 2 MINUTE AND p.polled_at <= m.minute + INTERVAL 2 MINUTE)
SELECT m.site, m.day, count(*) AS n_minutes, count(r.minute) AS n_read, count(n.minute) AS n_anchored,
       count(CASE WHEN r.minute IS NOT NULL AND n.minute IS NOT NULL THEN 1 END) AS n_covered,
       count(CASE WHEN r.minute IS NOT NULL AND n.minute IS NOT NULL THEN 1 END) / count(*) AS covered_share
FROM minutes m LEFT JOIN read r ON r.site = m.site AND r.minute = m.minute LEFT JOIN near n ON n.site = m.site AND n.minute = m.minute
GROUP BY m.site, m.day"""
