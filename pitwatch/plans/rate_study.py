"""How far a probe's reading rate can be stepped down before the chamber temperature is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwatch.operators.readings import valid_readings
from pitwatch.operators.series import time_bucket
from pitwatch.plans.sensor import SESSION_GAP_S
from pitwatch.plans.sensor_sql import SESSIONS_SQL
from pitwatch.sources.tables import read_table

INTERVALS_S = (10, 30, 60, 120, 300, 600)


def thinning_errors(readings: DataFrame, intervals_s: tuple[int, ...] = INTERVALS_S, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Per device and interval: readings kept, estimated and left open, and the errors of the estimates.

    Of every window of ``interval_s`` seconds the earliest reading is kept. The others are
    estimated on the line between the kept readings around them, unless the cook ends first.

    All grids are measured in one pass. Their windows fit into those of the widest interval,
    whose first reading is kept on every grid: so a device's series is cut there, and a cut
    needs only the first reading of the next. ``gap_s`` ends a cook and must exceed that width.

    ``readings`` are valid ones; repeats count once. They are dealt by device and cut before
    anything else, so the one shuffle serves repeats, means and estimates alike.
    """
    width = max(intervals_s)
    if gap_s <= width or any(width % i for i in intervals_s):
        raise ValueError("every interval must divide the widest, which must be shorter than the gap between cooks")
    # Rows without a device would leave in the join below; dropped here, both its sides share one shuffle.
    dealt = readings.select("device", "ts", "temp_f", time_bucket(F.col("ts"), width).alias("b")).where("device IS NOT NULL AND b IS NOT NULL").repartition("device", "b")
    points = (dealt.distinct().groupBy("device", "b", "ts").agg(F.avg(F.col("temp_f").cast("double")).alias("f"))
              .select("device", "b", F.unix_micros("ts").alias("t"), "f"))
    point = F.struct("t", "f")
    cuts = points.groupBy("device", "b").agg(F.min(point).alias("first"), F.max("t").alias("last_t"))
    upcoming = F.lead("first").over(Window.partitionBy("device").orderBy("b"))
    cuts = (cuts.withColumn("next", upcoming)
            .select("device", "b", F.when(F.col("next.t") - F.col("last_t") <= gap_s * 1_000_000, F.col("next")).alias("next")))
    rows = points.join(cuts, ["device", "b"])

    ahead = Window.partitionBy("device", "b").orderBy("t")
    back = Window.partitionBy("device", "b").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, -1)
    window = lambda t, i: F.floor(t / (i * 1_000_000))
    rows = rows.withColumn("previous_t", F.lag("t").over(ahead))
    rows = rows.withColumns({f"kept{i}": F.when(F.col("previous_t").isNull() | (window(F.col("previous_t"), i) < window(F.col("t"), i)), point)
                             for i in intervals_s})
    rows = rows.withColumns({f"from{i}": F.last(f"kept{i}", ignorenulls=True).over(ahead) for i in intervals_s})
    rows = rows.withColumns({f"to{i}": F.coalesce(F.last(f"kept{i}", ignorenulls=True).over(back), "next") for i in intervals_s})

    def measured(i: int) -> list:
        a, b, kept = F.col(f"from{i}"), F.col(f"to{i}"), F.col(f"kept{i}").isNotNull()
        line = a["f"] + (b["f"] - a["f"]) * ((F.col("t") - a["t"]) / (b["t"] - a["t"]))
        error = F.when(~kept & b.isNotNull(), line - F.col("f"))
        return [F.struct(F.lit(i).alias("interval_s"), F.count_if(kept).alias("n_kept"), F.count(error).alias("n_estimated"),
                         F.count_if(~kept & b.isNull()).alias("n_open"), F.avg(F.abs(error)).alias("mean_abs_error_f"),
                         F.sqrt(F.avg(error * error)).alias("rmse_f"), F.max(F.abs(error)).alias("max_abs_error_f")).alias(f"of{i}")]

    per_device = rows.groupBy("device").agg(*(m for i in intervals_s for m in measured(i)))
    return per_device.select("device", F.inline(F.array(*(f"of{i}" for i in intervals_s))))


def rate_step_down_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Errors of every probe's series when thinned to one reading in 10 seconds up to 10 minutes."""
    return thinning_errors(valid_readings(read_table(spark, sf_dir, "sensor_readings")))


RATE_STEP_DOWN_STUDY_SQL = "WITH " + SESSIONS_SQL + f""",
points AS (
  SELECT i.interval_s, s.device, s.session_start, s.ts, epoch_us(s.ts) AS t, avg(CAST(s.temp_f AS DOUBLE)) AS f
  FROM sessions s, (SELECT unnest({list(INTERVALS_S)}) AS interval_s) i GROUP BY ALL
),
kept AS (
  SELECT interval_s, device, session_start, min(ts) AS ts, min(t) AS t, arg_min(f, t) AS f
  FROM points GROUP BY interval_s, device, session_start, t // (interval_s * 1000000)
),
before AS (SELECT p.*, k.t AS t0, k.f AS f0 FROM points p ASOF LEFT JOIN kept k
           ON k.interval_s = p.interval_s AND k.device = p.device AND k.session_start = p.session_start AND p.ts >= k.ts),
around AS (SELECT p.*, k.t AS t1, k.f AS f1 FROM before p ASOF LEFT JOIN kept k
           ON k.interval_s = p.interval_s AND k.device = p.device AND k.session_start = p.session_start AND p.ts < k.ts),
judged AS (SELECT *, t = t0 AS is_kept, CASE WHEN t > t0 THEN f0 + (f1 - f0) * ((t - t0) / (t1 - t0)) - f END AS error FROM around)
SELECT device, interval_s, count(*) FILTER (WHERE is_kept) AS n_kept, count(error) AS n_estimated,
       count(*) FILTER (WHERE NOT is_kept AND t1 IS NULL) AS n_open, avg(abs(error)) AS mean_abs_error_f,
       sqrt(avg(error * error)) AS rmse_f, max(abs(error)) AS max_abs_error_f
FROM judged GROUP BY device, interval_s"""
