"""The analysis warehouse: one fact for each probe and minute, beside site and probe dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwatch.functions.names import local_date
from pitwatch.functions.temperature import kelvin_to_fahrenheit_2dp
from pitwatch.operators.asof import DEFAULT_BUCKET_SECONDS, bracket, day_edges, interpolated
from pitwatch.operators.flatten import flatten_snapshots
from pitwatch.operators.readings import clean_readings, device_sites, occupied_buckets
from pitwatch.operators.series import with_session_start
from pitwatch.plans.alignment import interpolation_sql
from pitwatch.plans.sensor import SESSION_GAP_S
from pitwatch.plans.sensor_sql import SESSIONS_SQL
from pitwatch.plans.snapshot_sql import ANCHORS_SQL
from pitwatch.session import run_dir
from pitwatch.sources.listed_table import ListedTable
from pitwatch.sources.storage import read_current, write_next_version
from pitwatch.sources.tables import read_table

WEATHER = ("wind_speed", "humidity", "rain_1h", "snow_1h", "status")
FACTS_SCHEMA = ("device string, minute timestamp, reading_date date, session_start timestamp, site string, n_readings bigint, "
                "avg_temp_f double, site_temp_f double, polled_at timestamp, wind_speed double, humidity int, rain_1h double, "
                "snow_1h double, status string")


def polls_with_temperatures(flat: DataFrame) -> DataFrame:
    """Every poll as an anchor (site, at, y), where y holds its weather and the polls with a temperature around it.

    y.t0 is the latest of those at or before the poll and y.t1 the first after it, so one as-of
    lookup gives both the latest weather and the two ends of the interpolation. No task holds
    all polls of a site: they are sorted day by day.
    """
    known = F.when(F.col("temp_k").isNotNull(), F.struct(F.col("polled_at").alias("at"), kelvin_to_fahrenheit_2dp(F.col("temp_k")).alias("y")))
    polls = flat.select("site", "polled_at", *WEATHER, known.alias("a"), F.to_date("polled_at").alias("_day")).where(
        "site IS NOT NULL AND _day IS NOT NULL").repartition("site", "_day")
    onward = Window.partitionBy("site", "_day").orderBy("polled_at").rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("site", "_day").orderBy(F.desc("polled_at")).rowsBetween(Window.unboundedPreceding, -1)
    around = polls.join(day_edges(polls, ["site"]), ["site", "_day"]).select(
        "site", F.col("polled_at").alias("at"), *WEATHER, F.coalesce(F.last("a", ignorenulls=True).over(onward), "before").alias("t0"),
        F.coalesce(F.last("a", ignorenulls=True).over(backward), "after").alias("t1"))
    return around.select("site", "at", F.struct(*WEATHER, "t0", "t1").alias("y"))


def minute_facts(readings: DataFrame, devices: DataFrame, files: DataFrame) -> DataFrame:
    """One row per probe and minute with clean readings.

    Readings are summed up to minutes before cooks and weather are looked up. Means come from
    exact sums, so a second run gives the same bits. Unregistered probes have no site and no weather.
    """
    minutes = clean_readings(readings).groupBy("device", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count("*").alias("n_readings"), (F.sum("temp_f").cast("double") / F.count("*")).alias("avg_temp_f"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    cooks = with_session_start(minutes, ["device"], SESSION_GAP_S, ts="first_ts", end="last_ts")
    placed = cooks.drop("first_ts", "last_ts").join(device_sites(devices), "device", "left")
    found = bracket(placed, polls_with_temperatures(flatten_snapshots(files)), ["site"], ts="minute",
                    occupied=occupied_buckets(readings, devices, DEFAULT_BUCKET_SECONDS))
    now = F.col("y0")
    return found.select(
        "device", "minute", local_date(F.col("minute")).alias("reading_date"), "session_start", "site", "n_readings", "avg_temp_f",
        interpolated(F.col("minute"), now["t0"]["at"], now["t0"]["y"], now["t1"]["at"], now["t1"]["y"]).alias("site_temp_f"),
        F.col("x0").alias("polled_at"), *(now[c].alias(c) for c in WEATHER))


def load_days(rows: DataFrame, table: ListedTable) -> None:
    """Replace those days of ``table`` whose rows differ from ``rows``; days that ``rows`` lacks stay.

    Days are compared by the number of rows and a digest of them, one row for each day.
    """
    columns = table.read().columns
    digest = lambda df: df.groupBy(table.day).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*columns, *(F.isnull(c) for c in columns))).alias("digest"))
    changed = digest(rows).join(digest(table.read()), [table.day, "n", "digest"], "left_anti")
    new = rows.join(changed, table.day, "left_semi").select(*columns)
    if not new.isEmpty():
        table.replace_days(new)


def load_small_table(rows: DataFrame, root: str) -> None:
    """Write ``rows`` as the next version of the table at ``root``, unless it holds exactly these rows already."""
    current = read_current(rows.sparkSession, root, rows.schema)
    if current is None or not rows.exceptAll(current).isEmpty() or not current.exceptAll(rows).isEmpty():
        write_next_version(rows, root)


def orphan_facts(facts: DataFrame, sites: DataFrame, probes: DataFrame) -> DataFrame:
    """Per device and site: the facts whose probe or whose site is in no dimension."""
    named = facts.groupBy("device", "site").agg(F.count("*").alias("n_facts"))
    known_probes, known_sites = probes.select("device", F.lit(True).alias("has_probe")), sites.select("site", F.lit(True).alias("has_site"))
    return (named.join(known_probes, "device", "left").join(known_sites, "site", "left")
            .select("device", "site", "n_facts", F.col("has_probe").isNull().alias("no_probe"), F.col("has_site").isNull().alias("no_site"))
            .where("no_probe OR no_site"))


def load_warehouse(readings: DataFrame, devices: DataFrame, sites: DataFrame, files: DataFrame, root: str) -> ListedTable:
    """Bring facts, dimensions and the report of orphans under ``root`` up to date; returns the table of facts.

    Only days and tables whose rows have changed are written, so loading the same input again changes nothing.
    """
    spark = readings.sparkSession
    staged = run_dir(spark, "minute-facts")
    minute_facts(readings, devices, files).write.parquet(staged)
    facts, table = spark.read.parquet(staged), ListedTable(spark, f"{root}/facts", FACTS_SCHEMA, "reading_date")
    load_small_table(sites, f"{root}/sites")
    load_small_table(devices, f"{root}/probes")
    load_days(facts, table)
    load_small_table(orphan_facts(table.read(), sites, devices), f"{root}/orphans")
    return table


def warehouse_minute_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The facts of the warehouse after a load."""
    tables = (read_table(spark, sf_dir, t) for t in ("sensor_readings", "sensor_devices", "sites", "snapshot_files"))
    return load_warehouse(*tables, run_dir(spark, "warehouse")).read()


WAREHOUSE_MINUTE_FACTS_SQL = "WITH " + ANCHORS_SQL + "," + SESSIONS_SQL + f""",
minutes AS (
  SELECT s.device, date_trunc('minute', s.ts) AS minute, min(s.session_start) AS session_start,
         count(*) AS n_readings, avg(CAST(s.temp_f AS DOUBLE)) AS avg_temp_f
  FROM sessions s GROUP BY 1, 2
),
placed AS (SELECT m.*, lower(trim(d.site)) AS site FROM minutes m LEFT JOIN sensor_devices d ON d.device = m.device),
before AS (SELECT p.*, a.at AS x0, a.yh AS y0h FROM placed p ASOF LEFT JOIN anchors a ON p.site = a.site AND p.minute >= a.at),
around AS (SELECT p.*, a.at AS x1, a.yh AS y1h FROM before p ASOF LEFT JOIN anchors a ON p.site = a.site AND p.minute <= a.at)
SELECT p.device, p.minute, CAST(timezone('America/Denver', p.minute) AS DATE) AS reading_date, p.session_start, p.site, p.n_readings, p.avg_temp_f,
       {interpolation_sql('p.minute', 'p.x0', 'p.y0h', 'p.x1', 'p.y1h')} AS site_temp_f,
       f.polled_at, f.wind_speed, f.humidity, f.rain_1h, f.snow_1h, f.status
FROM around p ASOF LEFT JOIN flat f ON p.site = f.site AND p.minute >= f.polled_at"""
