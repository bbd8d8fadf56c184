"""Corrections to published alignments once late weather has landed.

Every Denver date is published one hour after it ends, with the weather that has landed by
then. Later landings can change a reading's outdoor temperature only if one of the two polls
around it was not known at publication, so only those readings are aligned a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwatch.functions.names import local_date
from pitwatch.operators.asof import DEFAULT_BUCKET_SECONDS, bracket, interpolate, interpolated, site_anchors
from pitwatch.operators.flatten import flatten_snapshots
from pitwatch.operators.readings import occupied_buckets, registered_readings
from pitwatch.plans.alignment import interpolation_sql
from pitwatch.plans.snapshot_sql import FLAT_SNAPSHOTS_SQL, fahrenheit_hundredths_sql
from pitwatch.session import DENVER, run_dir
from pitwatch.sources.listed_table import ListedTable
from pitwatch.sources.storage import stored
from pitwatch.sources.tables import read_table

PUBLISHED_SCHEMA = "device string, site string, ts timestamp, temp_f decimal(5,2), site_temp_f double, day date"


def publication(day: Column) -> Column:
    """When a Denver date is published: one hour after it ends."""
    return F.to_utc_timestamp(F.date_add(day, 1).cast("timestamp"), DENVER) + F.expr("INTERVAL 1 HOUR")


def known_anchors(anchors: DataFrame, days: DataFrame) -> DataFrame:
    """The anchors (site, day, at, y) that the publication of each (site, day) in ``days`` could use.

    ``anchors`` has site, at, y and landed_at. A day has its own anchors and those of the hour
    after it, as far as they had landed, and of all earlier ones known by then only the latest.
    An anchor that landed late is known from the first publication after its landing.
    """
    own, landed = local_date(F.col("at")), local_date(F.col("landed_at"))
    near = (anchors.withColumn("day", F.explode(F.array(own, F.date_sub(own, 1))))
            .where(F.greatest("at", "landed_at") <= publication(F.col("day"))).select("site", "day", "at", "y"))
    known_from = F.when(F.col("landed_at") <= publication(F.date_sub(landed, 1)), F.date_sub(landed, 1)).otherwise(landed)
    entered = anchors.groupBy("site", F.greatest(F.date_add(own, 1), known_from).alias("day")).agg(F.max(F.struct("at", "y")).alias("a"))
    so_far = F.max("a").over(Window.partitionBy("site").orderBy("day", F.col("asked")).rowsBetween(Window.unboundedPreceding, 0))
    earlier = (entered.withColumn("asked", F.lit(False)).unionByName(days.withColumn("asked", F.lit(True)), allowMissingColumns=True)
               .withColumn("a", so_far).where("asked and a is not null").select("site", "day", "a.*"))
    return near.join(days, ["site", "day"], "left_semi").unionByName(earlier)


def published_and_final(readings: DataFrame, devices: DataFrame, files: DataFrame) -> DataFrame:
    """Every kept reading with its Denver date, its value as published (published_f) and with all weather (final_f).

    The result is read from files: one set with all readings, and one with those that were aligned a second time.
    """
    flat = flatten_snapshots(files, keep=("landed_at",))
    anchors = stored(site_anchors(flat, keep=("landed_at",)), "anchors")
    kept = registered_readings(readings, devices, bucket_width_s=DEFAULT_BUCKET_SECONDS)
    final = bracket(kept, anchors.select("site", "at", F.struct("y", "landed_at").alias("y")), ["site"],
                    occupied=occupied_buckets(readings, devices, DEFAULT_BUCKET_SECONDS)).withColumn("day", local_date(F.col("ts")))
    late = F.greatest("y0.landed_at", "y1.landed_at") > publication(F.col("day"))
    final = final.select("device", "site", "ts", "temp_f", "day", F.coalesce(late, F.lit(False)).alias("late"),
                         interpolated(F.col("ts"), F.col("x0"), F.col("y0.y"), F.col("x1"), F.col("y1.y")).alias("final_f"))
    final = stored(final, "final_alignment")
    again = stored(final.where("late").drop("late"), "late_alignment")
    known = known_anchors(anchors, again.select("site", "day").distinct())
    return (final.where("not late").drop("late").withColumn("published_f", F.col("final_f"))
            .unionByName(stored(interpolate(again, known, ["site", "day"], "published_f"), "published_alignment")))


def apply_corrections(table: ListedTable, found: DataFrame) -> None:
    """Put the final values of ``found`` into the published table, rewriting only the days they belong to."""
    keys = ["day", "device", "site", "ts", "temp_f"]
    new = found.select(*keys, "final_f", F.lit(True).alias("wrong")).distinct()
    rows = table.days(found).join(new, keys, "left")
    table.replace_days(rows.withColumn("site_temp_f", F.when(F.col("wrong"), F.col("final_f")).otherwise(F.col("site_temp_f"))).drop("final_f", "wrong"))


def nightly_alignment_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The readings whose published temperature was missing or wrong; the published table is corrected as well."""
    out = run_dir(spark, "nightly_alignment_corrections")
    judged = published_and_final(*(read_table(spark, sf_dir, t) for t in ("sensor_readings", "sensor_devices", "snapshot_files")))
    table = ListedTable(spark, f"{out}/published", PUBLISHED_SCHEMA, "day")
    table.append(judged.select("device", "site", "ts", "temp_f", F.col("published_f").alias("site_temp_f"), "day"))
    found = judged.where(~F.col("published_f").eqNullSafe(F.col("final_f")))
    apply_corrections(table, found)
    return found.select("device", "site", "ts", "temp_f", publication(F.col("day")).alias("published_at"), "published_f", "final_f")


NIGHTLY_ALIGNMENT_CORRECTIONS_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + f""",
anchors AS (SELECT site, polled_at AS at, {fahrenheit_hundredths_sql('temp_k')} AS yh, landed_at FROM flat WHERE temp_k IS NOT NULL),
kept AS (
  SELECT k.device, lower(trim(d.site)) AS site, k.ts, k.temp_f, CAST(timezone('America/Denver', k.ts) AS DATE) AS day
  FROM (SELECT DISTINCT device, ts, temp_f, unused FROM sensor_readings WHERE ts IS NOT NULL AND temp_f IS NOT NULL) k
  JOIN sensor_devices d ON d.device = k.device
),
days AS (SELECT DISTINCT site, day, timezone('America/Denver', CAST(day + 1 AS TIMESTAMP)) + INTERVAL 1 HOUR AS published_at FROM kept),
known AS (SELECT d.site, d.day, a.at, a.yh FROM days d JOIN anchors a ON a.site = d.site AND a.landed_at <= d.published_at),
f AS (
  SELECT p.*, n.at AS x1, n.yh AS y1h FROM (
    SELECT k.*, a.at AS x0, a.yh AS y0h FROM kept k ASOF LEFT JOIN anchors a ON k.site = a.site AND k.ts >= a.at) p
  ASOF LEFT JOIN anchors n ON p.site = n.site AND p.ts <= n.at
),
b AS (
  SELECT p.*, n.at AS px1, n.yh AS py1h FROM (
    SELECT k.*, a.at AS px0, a.yh AS py0h FROM f k ASOF LEFT JOIN known a ON k.site = a.site AND k.day = a.day AND k.ts >= a.at) p
  ASOF LEFT JOIN known n ON p.site = n.site AND p.day = n.day AND p.ts <= n.at
),
valued AS (SELECT *, {interpolation_sql('ts', 'px0', 'py0h', 'px1', 'py1h')} AS published_f, {interpolation_sql('ts', 'x0', 'y0h', 'x1', 'y1h')} AS final_f FROM b)
SELECT v.device, v.site, v.ts, v.temp_f, d.published_at, v.published_f, v.final_f
FROM valued v JOIN days d ON d.site = v.site AND d.day = v.day WHERE v.published_f IS DISTINCT FROM v.final_f"""
