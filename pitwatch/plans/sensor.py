"""Reports over probe readings: cook sessions, gaps, rates and registry checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.functions.names import export_range, local_date
from pitwatch.functions.temperature import seconds_between
from pitwatch.operators.asof import DEFAULT_BUCKET_SECONDS, interpolate, site_anchors
from pitwatch.operators.readings import FAULT_F, clean_readings, device_sites, occupied_buckets, stitch_exports as stitch
from pitwatch.operators.series import trailing_mean, with_previous, with_session_start
from pitwatch.plans.snapshots import flat_snapshots
from pitwatch.plans.weather import daily_weather
from pitwatch.session import run_dir
from pitwatch.sources.tables import read_table

SESSION_GAP_S = 30 * 60


def _readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "sensor_readings")


def _clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_readings(_readings(spark, sf_dir))


def sessionize(clean: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Clean readings with ``session_start``: a session ends at a gap over ``gap_s`` seconds."""
    return with_session_start(clean, ["device"], gap_s)


def cook_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cook sessions per probe with start, end, count, mean and maximum temperature."""
    s = sessionize(_clean(spark, sf_dir))
    return s.groupBy("device", "session_start").agg(
        F.max("ts").alias("session_end"), F.count("*").alias("n_readings"),
        F.avg(F.col("temp_f").cast("double")).alias("avg_temp_f"), F.max("temp_f").alias("max_temp_f"))


def downsample_sensor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One averaged reading per probe and UTC minute."""
    c = _clean(spark, sf_dir)
    return c.groupBy("device", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count("*").alias("n_readings"), F.avg(F.col("temp_f").cast("double")).alias("avg_temp_f"))


def sensor_hourly_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly count, min, max and mean temperature per probe, with the hour's fault readings."""
    readings = _readings(spark, sf_dir)
    hour = F.date_trunc("hour", "ts").alias("hour")
    stats = clean_readings(readings).groupBy("device", hour).agg(
        F.count("*").alias("n_readings"), F.min("temp_f").alias("min_temp_f"),
        F.max("temp_f").alias("max_temp_f"), F.avg(F.col("temp_f").cast("double")).alias("avg_temp_f"))
    faults = (readings.where(F.col("temp_f") == F.lit(FAULT_F)).groupBy("device", hour)
              .agg(F.count("*").alias("n_faults")))
    return (stats.join(faults, ["device", "hour"], "left")
            .withColumn("n_faults", F.coalesce("n_faults", F.lit(0)).cast("long")))


def sensor_gaps(spark: SparkSession, sf_dir: str, min_gap_s: int = 600) -> DataFrame:
    """Every silence longer than ``min_gap_s`` seconds in each probe's series."""
    times = _clean(spark, sf_dir).select("device", "ts").distinct()
    prev = with_previous(times, ["device"])
    gap = seconds_between(F.col("ts"), F.col("prev_ts"))
    return (prev.where(gap > min_gap_s)
            .select("device", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    gap.alias("gap_s")))


def approx_device_temp_quantiles(spark: SparkSession, sf_dir: str, cooking_f: int = 150) -> DataFrame:
    """Approximate median and 95th percentile temperature per probe while cooking."""
    c = _clean(spark, sf_dir).where(F.col("temp_f") >= cooking_f)
    q = F.percentile_approx("temp_f", [0.5, 0.95], 10000)
    return c.groupBy("device").agg(F.count("*").alias("n"), q.alias("q")).select(
        "device", "n", F.col("q")[0].alias("p50_f"), F.col("q")[1].alias("p95_f"))


def device_registry_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every probe seen in the readings checked against the device registry and site list."""
    readings = _readings(spark, sf_dir)
    devices = read_table(spark, sf_dir, "sensor_devices")
    sites = read_table(spark, sf_dir, "sites").select(F.col("site").alias("known_site"))
    reg = devices.select("device", F.lower(F.trim("site")).alias("site"), "installed_at", "removed_at",
                         F.lit(True).alias("registered"))
    outside = (F.col("ts").isNotNull() & F.col("registered")
               & ((F.col("ts") < F.col("installed_at"))
                  | (F.col("removed_at").isNotNull() & (F.col("ts") >= F.col("removed_at")))))
    per_device = (readings.select("device", "ts").join(reg, "device", "left")
                  .groupBy("device")
                  .agg(F.count("*").alias("n_rows"), F.count(F.when(outside, 1)).alias("n_outside_install"),
                       F.first("site").alias("site"), F.coalesce(F.first("registered"), F.lit(False)).alias("registered")))
    return (per_device.join(sites, per_device["site"] == sites["known_site"], "left")
            .select("device", "n_rows", "registered", "site",
                    F.col("known_site").isNotNull().alias("site_known"), "n_outside_install"))


def export_ranges(readings: DataFrame) -> DataFrame:
    """The time range in the name of each export of ``readings``: export_file, range_start and range_end.

    There are thousands of readings to a name, so each name is read once and the ranges are written out.
    """
    names = readings.select("export_file").distinct().select("export_file", export_range(F.col("export_file")).alias("r"))
    path = run_dir(readings.sparkSession, "export_ranges")
    names.select("export_file", "r.*").write.parquet(path)
    return readings.sparkSession.read.schema("export_file string, range_start timestamp, range_end timestamp").parquet(path)


def export_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each export checked against the time range written in its name."""
    readings = _readings(spark, sf_dir).select("device", "export_file", "ts")
    rows = readings.join(export_ranges(readings), "export_file", "left")
    start, end, ts = F.col("range_start"), F.col("range_end"), F.col("ts")
    outside = ts.isNotNull() & start.isNotNull() & ((ts < start) | (ts > end))
    return rows.groupBy("device", "export_file").agg(
        F.first(start).alias("range_start"), F.first(end).alias("range_end"),
        F.count("*").alias("n_rows"), F.count(F.when(ts.isNull(), 1)).alias("n_null_ts"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        F.count(F.when(outside, 1)).alias("n_outside"))


def stitch_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device's exports merged into one series without whole-line repeats."""
    return stitch(_readings(spark, sf_dir))


def _registered_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionized clean readings of registered devices, with their site."""
    devices = device_sites(read_table(spark, sf_dir, "sensor_devices"))
    return sessionize(_clean(spark, sf_dir).join(devices, "device"))


def _occupied(spark: SparkSession, sf_dir: str) -> DataFrame:
    return occupied_buckets(_readings(spark, sf_dir), read_table(spark, sf_dir, "sensor_devices"), DEFAULT_BUCKET_SECONDS)


def session_ambient_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per cook session: mean chamber temperature against mean interpolated outdoor temperature."""
    s = _registered_sessions(spark, sf_dir)
    anchors = site_anchors(flat_snapshots(spark, sf_dir))
    amb = interpolate(s, anchors, ["site"], "ambient_f", occupied=_occupied(spark, sf_dir))
    agg = amb.groupBy("device", "session_start").agg(
        F.count("*").alias("n_readings"), F.avg(F.col("temp_f").cast("double")).alias("avg_temp_f"),
        F.count("ambient_f").alias("n_ambient"), F.avg("ambient_f").alias("avg_ambient_f"))
    return agg.withColumn("delta_f", F.col("avg_temp_f") - F.col("avg_ambient_f"))


def wind_exposure_by_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per cook session: wind and rain reported at its site between its first and last reading."""
    s = _registered_sessions(spark, sf_dir)
    sessions = s.groupBy("device", "site", "session_start").agg(F.max("ts").alias("session_end"))
    # Sessions and snapshots meet on (site, Denver-agnostic UTC day) so the range join stays an equi-join.
    days = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
    spans = sessions.withColumn("day", F.explode(days))
    snaps = (flat_snapshots(spark, sf_dir).select("site", "polled_at", "wind_speed", "rain_1h", "snow_1h")
             .withColumn("day", F.to_date("polled_at")))
    inside = (spans.join(snaps, ["site", "day"])
              .where((F.col("polled_at") >= F.col("session_start")) & (F.col("polled_at") <= F.col("session_end"))))
    wet = (F.col("rain_1h") > 0) | (F.col("snow_1h") > 0)
    per = inside.groupBy("device", "session_start").agg(
        F.count("*").alias("n_snapshots"), F.avg("wind_speed").alias("avg_wind_speed"),
        F.max("wind_speed").alias("max_wind_speed"), F.count(F.when(wet, 1)).alias("n_wet"))
    return (sessions.join(per, ["device", "session_start"], "left")
            .select("device", "session_start", F.coalesce("n_snapshots", F.lit(0)).cast("long").alias("n_snapshots"),
                    "avg_wind_speed", "max_wind_speed", F.coalesce("n_wet", F.lit(0)).cast("long").alias("n_wet")))


def daily_cook_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each probe's daily chamber summary beside its site's daily weather."""
    devices = device_sites(read_table(spark, sf_dir, "sensor_devices"))
    c = _clean(spark, sf_dir).join(devices, "device")
    daily = c.groupBy("device", local_date(F.col("ts")).alias("day"), "site").agg(
        F.count("*").alias("n_readings"), F.avg(F.col("temp_f").cast("double")).alias("avg_temp_f"))
    weather = daily_weather(flat_snapshots(spark, sf_dir)).select(
        "site", "day", F.col("avg_temp_f").alias("site_avg_temp_f"), F.col("max_wind_speed").alias("site_max_wind_speed"))
    return daily.join(weather, ["site", "day"], "left").select(
        "device", "day", "site", "n_readings", "avg_temp_f", "site_avg_temp_f", "site_max_wind_speed")


def anomaly_alerts(clean: DataFrame, drop_f: float = 25.0, window_s: int = 300, min_n: int = 10) -> DataFrame:
    """Readings more than ``drop_f`` below the probe's mean over the preceding ``window_s`` seconds."""
    t = trailing_mean(clean, ["device"], "temp_f", window_s)
    base = F.col("baseline_mean")
    return (t.where((F.col("baseline_n") >= min_n) & (F.col("temp_f") < base - drop_f))
            .select("device", "ts", "temp_f", base.alias("baseline_f"),
                    (base - F.col("temp_f").cast("double")).alias("drop_f")))


def sensor_anomaly_alerts_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All anomaly alerts over the whole readings table (the stream's final result)."""
    return anomaly_alerts(_clean(spark, sf_dir))


def session_weather_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per cook session: least-squares slope and R^2 of chamber against outdoor temperature.

    Pairs are the session's clean readings with a non-null interpolated site
    temperature; a session with fewer than two pairs or constant outdoor
    temperature has a null slope.
    """
    s = _registered_sessions(spark, sf_dir)
    anchors = site_anchors(flat_snapshots(spark, sf_dir))
    amb = interpolate(s, anchors, ["site"], "ambient_f", occupied=_occupied(spark, sf_dir)).where(F.col("ambient_f").isNotNull())
    y = F.col("temp_f").cast("double")
    return amb.groupBy("device", "session_start").agg(
        F.count("*").alias("n_pairs"), F.regr_slope(y, F.col("ambient_f")).alias("slope_f_per_f"),
        F.regr_r2(y, F.col("ambient_f")).alias("r2"))


def overlap_conflicts(readings: DataFrame) -> DataFrame:
    """Instants where a probe's exports disagree: more than one distinct temp_f at one ts.

    Overlapping exports normally repeat a reading exactly; a conflict means the
    overlap was re-read or re-exported with other values. Rows without ts or
    temp_f are not readings and are left out.
    """
    r = readings.where(F.col("ts").isNotNull() & F.col("temp_f").isNotNull())
    return (r.groupBy("device", "ts")
            .agg(F.count_distinct("export_file").alias("n_exports"), F.count_distinct("temp_f").alias("n_values"),
                 F.min("temp_f").alias("min_temp_f"), F.max("temp_f").alias("max_temp_f"))
            .where(F.col("n_values") > 1))


def export_overlap_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Instants where a probe's exports carry more than one distinct temp_f."""
    return overlap_conflicts(_readings(spark, sf_dir))
