"""As-of lookups and linear interpolation between sparse anchors.

A series of anchors (key, at, y) is turned into half-open intervals [x0, x1) between
consecutive anchors, open at both ends of the series. Time is cut into buckets of fixed
width. Each interval is listed in the bucket in which it starts, and every bucket that holds
points also gets the interval that is under way when it begins. A point then finds its
interval with an equi-join on (key, bucket) plus a range condition: no window or sort runs
over the dense points, and a hot key is spread over its time buckets. What is carried from
bucket to bucket has one row per occupied bucket, so gaps of any length are bridged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwatch.functions.temperature import epoch_seconds, interpolate_hundredths, kelvin_to_fahrenheit_2dp

DEFAULT_BUCKET_SECONDS = 60
DAY_S = 24 * 3600


def _bucket(ts: Column, width_s: int) -> Column:
    return F.floor(F.unix_micros(ts) / (width_s * 1_000_000)).cast("long")


def site_anchors(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Anchors of each site: (site, at, y) with y the 2-place degrees F of a non-null temp_k; ``keep`` adds columns."""
    return (flat.where(F.col("temp_k").isNotNull())
            .select("site", F.col("polled_at").alias("at"),
                    kelvin_to_fahrenheit_2dp(F.col("temp_k")).alias("y"), *keep))


def day_edges(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each (keys, ``_day``) of ``rows``: the last ``a`` of the days before it and the first of those after it.

    ``a`` is a struct that begins with its time, or null. The windows hold one row for each day.
    """
    days = rows.groupBy(*keys, F.col("_day").alias("_b")).agg(F.min("a").alias("first"), F.max("a").alias("last"))
    earlier, later = (Window.partitionBy(*keys).orderBy(d).rowsBetween(Window.unboundedPreceding, -1) for d in (F.asc("_b"), F.desc("_b")))
    return days.select(*keys, F.col("_b").alias("_day"), F.last("last", ignorenulls=True).over(earlier).alias("before"),
                       F.last("first", ignorenulls=True).over(later).alias("after"))


def carried_intervals(anchors: DataFrame, occupied: DataFrame, keys: list[str], width_s: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The intervals that points of each (key, ``_b``) can lie in: keys, _b, x0, y0, x1 and y1.

    ``anchors`` has ``keys``, ``at`` and ``y`` with one row per (keys, at); ``occupied`` has
    the buckets that hold points, once each. Intervals of one bucket do not overlap. The first
    interval of a key has no x0, the last no x1.

    No task holds a whole series: neighbours are looked up within each day, and the first and
    last anchor of every day are carried to the days around it.
    """
    day = F.floor(F.col("_b") / max(1, DAY_S // width_s)).alias("_day")
    rows = (anchors.select(*keys, _bucket(F.col("at"), width_s).alias("_b"), F.struct("at", "y").alias("a"))
            .unionByName(occupied.select(*keys, "_b"), allowMissingColumns=True).select("*", day)
            .where(" AND ".join(f"{k} IS NOT NULL" for k in [*keys, "_day"]))  # as the join below would, so that both its sides share the work before it
            .repartition(*keys, "_day"))
    # An occupied bucket comes before the anchors in it, so it gets the interval under way when it begins.
    inside, is_anchor = Window.partitionBy(*keys, "_day"), F.col("a").isNotNull()
    so_far = inside.orderBy("_b", is_anchor, "a.at").rowsBetween(Window.unboundedPreceding, 0)
    to_come = inside.orderBy(F.desc("_b"), is_anchor.desc(), F.desc("a.at")).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.join(day_edges(rows, keys), [*keys, "_day"]).select(
        *keys, "_b", F.coalesce(F.last("a", ignorenulls=True).over(so_far), "before").alias("from"),
        F.coalesce(F.last("a", ignorenulls=True).over(to_come), "after").alias("to"))
    return ends.where(F.col("from").isNotNull() | F.col("to").isNotNull()).select(
        *keys, "_b", F.col("from.at").alias("x0"), F.col("from.y").alias("y0"), F.col("to.at").alias("x1"), F.col("to.y").alias("y1"))


def bracket(points: DataFrame, anchors: DataFrame, keys: list[str], ts: str = "ts",
            width_s: int = DEFAULT_BUCKET_SECONDS, occupied: DataFrame | None = None) -> DataFrame:
    """Add x0, y0 (latest anchor at or before ``ts``) and x1, y1 (earliest at or after).

    A point exactly on an anchor has x0 = x1 = ts. Nulls where no such anchor exists.
    Every point row is kept once, repeats included. Points that already carry
    ``_bucket`` (of the same width) keep it, and with it their partitioning.

    ``occupied`` names the (keys, ``_b``) that hold points. Callers that can tell more cheaply
    than from ``points`` pass it; buckets without points do no harm, and buckets whose points
    all lie on anchors can be left out.
    """
    p = points if "_bucket" in points.columns else points.withColumn("_bucket", _bucket(F.col(ts), width_s))
    if occupied is None:
        occupied = p.select(*keys, F.col("_bucket").alias("_b")).distinct()
    iv = carried_intervals(anchors, occupied, keys, width_s)
    cond = [p[k] == iv[k] for k in keys] + [
        p["_bucket"] == iv["_b"], iv["x0"].isNull() | (p[ts] >= iv["x0"]), iv["x1"].isNull() | (p[ts] < iv["x1"])]
    exact = F.coalesce(iv["x0"] == p[ts], F.lit(False))
    return p.join(iv, cond, "left").select(
        *[p[c] for c in p.columns if c != "_bucket"], iv["x0"], iv["y0"],
        F.when(exact, iv["x0"]).otherwise(iv["x1"]).alias("x1"), F.when(exact, iv["y0"]).otherwise(iv["y1"]).alias("y1"))


def interpolated(ts: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """The linear value at ``ts`` between bracketing anchors, as a double.

    The anchor's own value on an exact hit; null when an anchor is missing or
    both anchors fall in the same whole second; otherwise exact arithmetic on
    whole epoch seconds, rounded to 2 places half away from zero.
    """
    s, s0, s1 = epoch_seconds(ts), epoch_seconds(x0), epoch_seconds(x1)
    value = interpolate_hundredths(s, s0, s1, y0, y1) / 100.0
    return (F.when(x0 == ts, y0.cast("double"))
            .when(x0.isNull() | x1.isNull() | (s0 == s1), F.lit(None).cast("double"))
            .otherwise(value))


def interpolate(points: DataFrame, anchors: DataFrame, keys: list[str], out: str, ts: str = "ts",
                width_s: int = DEFAULT_BUCKET_SECONDS, occupied: DataFrame | None = None) -> DataFrame:
    """Add column ``out``: the anchors' value linearly interpolated at ``ts``."""
    b = bracket(points, anchors, keys, ts, width_s, occupied)
    return b.withColumn(out, interpolated(F.col(ts), F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"))) \
        .drop("x0", "y0", "x1", "y1")
