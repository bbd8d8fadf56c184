"""Reports over the weather feed: daily summaries, poll regularity and landing delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwatch.functions.names import local_date
from pitwatch.functions.temperature import kelvin_to_fahrenheit, seconds_between
from pitwatch.operators.asof import interpolate, site_anchors
from pitwatch.operators.flatten import is_json_object, typed, with_name_parts
from pitwatch.plans.snapshots import _files, flat_snapshots


def daily_weather(flat: DataFrame) -> DataFrame:
    """Per site and Denver date: polls, distinct observations, temperature range and mean, strongest wind."""
    temp_f = kelvin_to_fahrenheit(F.col("temp_k")).cast("double")
    return (flat.withColumn("day", local_date(F.col("polled_at")))
            .groupBy("site", "day")
            .agg(F.count("*").alias("n_polls"),
                 F.count_distinct("observed_at").alias("n_observations"),
                 F.min(temp_f).alias("min_temp_f"), F.max(temp_f).alias("max_temp_f"),
                 F.avg(temp_f).alias("avg_temp_f"), F.max("wind_speed").alias("max_wind_speed")))


def site_daily_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily weather summary per site."""
    return daily_weather(flat_snapshots(spark, sf_dir))


def poll_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site and Denver date: poll count, first and last poll, and the longest gap."""
    flat = flat_snapshots(spark, sf_dir).withColumn("day", local_date(F.col("polled_at")))
    w = Window.partitionBy("site", "day").orderBy("polled_at")
    gaps = flat.withColumn("gap", seconds_between(F.col("polled_at"), F.lag("polled_at").over(w)))
    return gaps.groupBy("site", "day").agg(
        F.count("*").alias("n_polls"), F.min("polled_at").alias("first_poll"),
        F.max("polled_at").alias("last_poll"), F.max("gap").alias("max_gap_s"))


def _delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    flat = flat_snapshots(spark, sf_dir, keep=("landed_at",))
    return flat.withColumn("delay_s", seconds_between(F.col("landed_at"), F.col("polled_at")))


def landing_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site and Denver date: landing delay count, mean, max and exact 50th and 95th percentiles."""
    d = _delays(spark, sf_dir).withColumn("day", local_date(F.col("polled_at")))
    return d.groupBy("site", "day").agg(
        F.count("*").alias("n"), F.avg("delay_s").alias("avg_delay_s"), F.max("delay_s").alias("max_delay_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_s)").alias("p50_delay_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay_s)").alias("p95_delay_s"))


def approx_landing_latency_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site: approximate median, 90th and 99th percentile landing delay (rank error 1e-4)."""
    d = _delays(spark, sf_dir)
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], 10000)
    return d.groupBy("site").agg(F.count("*").alias("n"), q.alias("q")).select(
        "site", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"))


def approx_distinct_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site: rows, and approximate distinct observations and payload texts."""
    named = with_name_parts(_files(spark, sf_dir).select("file_name", "payload")).where(
        F.col("site").isNotNull())
    observed = F.when(is_json_object(F.col("payload")), typed(F.try_parse_json("payload"), "$.reference_time", "bigint"))
    return named.groupBy("site").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct(observed, 0.01).alias("approx_observations"),
        F.approx_count_distinct("payload", 0.01).alias("approx_payloads"))


def duplicate_landings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """File names landed more than once, with per-bucket counts and whether payloads agree."""
    files = _files(spark, sf_dir)
    return (files.groupBy("file_name")
            .agg(F.count("*").alias("n_rows"),
                 F.count(F.when(F.col("bucket") == "raw", 1)).alias("n_raw"),
                 F.count(F.when(F.col("bucket") == "backfill", 1)).alias("n_backfill"),
                 F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
                 (F.min("payload") == F.max("payload")).alias("same_payload"))
            .where(F.col("n_rows") >= 2))


def observation_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site and observation: how many polls returned it, when, and how long after it was made."""
    flat = flat_snapshots(spark, sf_dir).where(F.col("observed_at").isNotNull())
    runs = flat.groupBy("site", "observed_at").agg(
        F.count("*").alias("n_polls"), F.min("polled_at").alias("first_poll"),
        F.max("polled_at").alias("last_poll"))
    return runs.withColumn("lag_s", (F.unix_micros("first_poll") - F.col("observed_at") * 1_000_000) / 1_000_000)


def weather_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Polls per site and reported weather status."""
    return flat_snapshots(spark, sf_dir).groupBy("site", "status").agg(F.count("*").alias("n_polls"))


def late_snapshot_report(spark: SparkSession, sf_dir: str, limit_s: int = 600) -> DataFrame:
    """Raw snapshot files that landed more than ``limit_s`` seconds after their poll."""
    raw = with_name_parts(_files(spark, sf_dir).where(F.col("bucket") == "raw").select("file_name", "landed_at"))
    first = (raw.where(F.col("polled_at").isNotNull())
             .groupBy("file_name", "site", "polled_at").agg(F.min("landed_at").alias("landed_at")))
    return (first.withColumn("delay_s", seconds_between(F.col("landed_at"), F.col("polled_at")))
            .where(F.col("delay_s") > limit_s))


def site_temperature_minutely(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each site's interpolated temperature at every whole minute between its first and last anchor."""
    anchors = site_anchors(flat_snapshots(spark, sf_dir))
    span = anchors.groupBy("site").agg(F.min("at").alias("lo"), F.max("at").alias("hi"))
    first_minute = F.timestamp_micros(
        F.ceil(F.unix_micros("lo") / 60_000_000).cast("long") * 60_000_000)
    last_minute = F.date_trunc("minute", "hi")
    every = F.when(first_minute <= last_minute,
                   F.sequence(first_minute, last_minute, F.expr("INTERVAL 1 MINUTE")))
    minutes = span.select("site", F.explode(every).alias("minute"))
    return interpolate(minutes, anchors, ["site"], "temp_f", ts="minute").select("site", "minute", "temp_f")
