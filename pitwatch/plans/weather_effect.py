"""How outdoor temperature, wind and wet weather move the chamber of a hot smoker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.functions.temperature import kelvin_to_fahrenheit
from pitwatch.operators.flatten import flatten_snapshots
from pitwatch.operators.readings import clean_readings, device_sites
from pitwatch.plans.snapshot_sql import FLAT_SNAPSHOTS_SQL
from pitwatch.sources.tables import read_table

PREDICTORS = ("outdoor_f", "wind_speed", "wet")
COOKING_F = 150
#: Prior variance of every effect, as a multiple of the noise variance.
PRIOR_SPREAD = 100.0


def hot_hours(readings: DataFrame, devices: DataFrame, flat: DataFrame) -> DataFrame:
    """site, device, hour, chamber mean ``y`` and the hour's weather, for hours in which a probe stayed hot."""
    hours = (clean_readings(readings).groupBy("device", F.date_trunc("hour", "ts").alias("hour"))
             .agg(F.min("temp_f").alias("low"), (F.sum("temp_f").cast("double") / F.count("*")).alias("y"))
             .where(F.col("low") >= COOKING_F).drop("low").join(device_sites(devices), "device"))
    wet = F.coalesce((F.col("rain_1h") > 0) | (F.col("snow_1h") > 0), F.lit(False))
    weather = flat.groupBy("site", F.date_trunc("hour", "polled_at").alias("hour")).agg(
        F.avg(kelvin_to_fahrenheit(F.col("temp_k")).cast("double")).alias("outdoor_f"), F.avg("wind_speed").alias("wind_speed"),
        (F.count_if(wet) / F.count("*")).alias("wet"))
    return hours.join(weather, ["site", "hour"]).dropna(subset=list(PREDICTORS)).select("site", "device", "hour", "y", *PREDICTORS)


def _minor(m: list[list[Column]], row: int, column: int) -> Column:
    (a, b), (c, d) = [[x for j, x in enumerate(line) if j != column] for i, line in enumerate(m) if i != row]
    return a * d - b * c


def weather_effects(hours: DataFrame) -> DataFrame:
    """Per site and predictor: the exact posterior mean and standard deviation of its effect on ``y``.

    ``hours`` has site, device, y and the predictors. Each value counts as its distance from
    the device's mean. With noise variance v ~ Inverse-Gamma(1, 1) and effects
    N(0, PRIOR_SPREAD * v), the posterior depends on the hours only through their number and
    the sums of products, so a site is one small matrix whatever its number of hours.
    """
    names = ("y", *PREDICTORS)
    means = hours.groupBy("site", "device").agg(*(F.avg(c).alias(f"mean_{c}") for c in names), *(F.min(c).alias(f"min_{c}") for c in names),
                                                *(F.max(c).alias(f"max_{c}") for c in names))
    # A mean of equal values may differ from them in the last bit; they have no distance from it.
    centred = hours.join(means, ["site", "device"]).select(
        "site", *(F.when(F.col(f"min_{c}") == F.col(f"max_{c}"), 0.0).otherwise(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in names))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = centred.groupBy("site").agg(F.count("*").alias("n_hours"), *(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs))

    product = lambda a, b: F.col(f"`{a}*{b}`" if (a, b) in pairs else f"`{b}*{a}`")
    m = [[product(a, b) + (1 / PRIOR_SPREAD if a == b else 0.0) for b in PREDICTORS] for a in PREDICTORS]
    cofactor = [[_minor(m, i, j) * (-1) ** (i + j) for j in range(3)] for i in range(3)]
    determinant = sum((m[0][j] * cofactor[0][j] for j in range(1, 3)), m[0][0] * cofactor[0][0])
    xy = [product("y", c) for c in PREDICTORS]
    effects = [(cofactor[i][0] * xy[0] + cofactor[i][1] * xy[1] + cofactor[i][2] * xy[2]) / determinant for i in range(3)]
    explained = effects[0] * xy[0] + effects[1] * xy[1] + effects[2] * xy[2]
    # The posterior is a t distribution with n + 2 degrees of freedom; its variance is this noise times the inverse's diagonal.
    noise = (1 + (product("y", "y") - explained) / 2) / (F.col("n_hours") / 2)
    rows = [F.struct(F.lit(c).alias("predictor"), "n_hours", effects[i].alias("effect"), F.sqrt(noise * cofactor[i][i] / determinant).alias("effect_sd"))
            for i, c in enumerate(PREDICTORS)]
    return sums.select("site", F.inline(F.array(*rows)))


def bayes_weather_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site, how much each kind of weather moves the chamber temperature, and how sure that is."""
    return weather_effects(hot_hours(read_table(spark, sf_dir, "sensor_readings"), read_table(spark, sf_dir, "sensor_devices"),
                                     flatten_snapshots(read_table(spark, sf_dir, "snapshot_files"))))


HOT_HOURS_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + """,
clean AS (SELECT DISTINCT device, ts, temp_f FROM sensor_readings WHERE ts IS NOT NULL AND temp_f <> 999.99),
hours AS (SELECT device, date_trunc('hour', ts) AS hour, avg(CAST(temp_f AS DOUBLE)) AS y FROM clean GROUP BY 1, 2 HAVING min(temp_f) >= 150),
weather AS (
  SELECT site, date_trunc('hour', polled_at) AS hour, avg((CAST(temp_k AS DOUBLE) - 273.15) * 9 / 5 + 32) AS outdoor_f, avg(wind_speed) AS wind_speed,
         avg(CASE WHEN rain_1h > 0 OR snow_1h > 0 THEN 1.0 ELSE 0.0 END) AS wet
  FROM flat GROUP BY 1, 2
)
SELECT w.site, h.device, h.hour, h.y, w.outdoor_f, w.wind_speed, w.wet
FROM hours h JOIN sensor_devices d ON d.device = h.device JOIN weather w ON w.site = lower(trim(d.site)) AND w.hour = h.hour
WHERE w.outdoor_f IS NOT NULL AND w.wind_speed IS NOT NULL"""
