"""Per-series ordering operators that stay parallel for one very long series.

Windows never span a whole series: rows are split into fixed time buckets per
key, the window runs inside a bucket, and what crosses a bucket boundary is
carried over a one-row-per-bucket summary. A hot device is therefore spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_S = 3600


def time_bucket(ts: Column, width_s: int) -> Column:
    return F.floor(F.unix_micros(ts) / (width_s * 1_000_000)).cast("long")


def with_previous(df: DataFrame, keys: list[str], ts: str = "ts", out: str = "prev_ts",
                  width_s: int = HOUR_S, end: str | None = None) -> DataFrame:
    """Add ``out``: the ``ts`` of the row before, per key in ``ts`` order (a lag that
    crosses bucket boundaries). Null for the first row of a key. Rows that stand for a
    stretch of time name its last instant ``end``, which is then taken instead.
    """
    end = end or ts
    b = df.withColumn("_b", time_bucket(F.col(ts), width_s))
    inner = Window.partitionBy(*keys, "_b").orderBy(ts)
    local = b.withColumn("_lag", F.lag(end).over(inner))
    summary = b.groupBy(*keys, "_b").agg(F.max(end).alias("_bmax"))
    carried = summary.withColumn(
        "_carry", F.lag("_bmax").over(Window.partitionBy(*keys).orderBy("_b"))).drop("_bmax")
    return (local.join(carried, [*keys, "_b"], "left")
            .withColumn(out, F.coalesce("_lag", "_carry"))
            .drop("_b", "_lag", "_carry"))


def with_session_start(df: DataFrame, keys: list[str], gap_s: int, ts: str = "ts",
                       out: str = "session_start", width_s: int = HOUR_S, end: str | None = None) -> DataFrame:
    """Add ``out``: the first ``ts`` of the run of rows, per key, whose consecutive
    gaps are at most ``gap_s`` seconds. A new run starts after any longer gap.
    ``end`` is as in ``with_previous``.
    """
    # No gap inside a bucket of that width is long enough, so runs begin with the first row of a
    # bucket, and one row for each bucket tells where.
    b = df.withColumn("_b", time_bucket(F.col(ts), min(width_s, gap_s)))
    buckets = b.groupBy(*keys, "_b").agg(F.min(ts).alias("_first"), F.max(end or ts).alias("_end"))
    series = Window.partitionBy(*keys).orderBy("_b")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_end").over(series))
    starts = buckets.withColumn("_start", F.when(gap.isNull() | (gap > gap_s * 1_000_000), F.col("_first")))
    runs = starts.select(*keys, "_b", F.last("_start", ignorenulls=True).over(series).alias(out))
    return b.join(runs, [*keys, "_b"], "left").drop("_b")


def trailing_mean(df: DataFrame, keys: list[str], value: str, span_s: int, ts: str = "ts") -> DataFrame:
    """Add ``baseline_n`` and ``baseline_mean``: count and mean of the decimal ``value`` over
    the same key's rows with ts in [ts - span, ts), the current instant excluded.

    Each row enters the sum at its own instant and leaves it ``span_s`` later, in the next
    bucket of that width. What has entered since the bucket began and what is yet to leave in it
    give the mean, so the work per row does not depend on how many rows the span holds;
    decimals keep the sums exact.
    """
    us, bucket = F.unix_micros(ts), time_bucket(F.col(ts), span_s)
    event = lambda b, at, enters: F.struct(b.alias("_b"), at.alias("_us"), F.lit(enters).alias("_enters"))
    events = df.withColumn("_e", F.explode(F.array(event(bucket, us, True), event(bucket + 1, us + span_s * 1_000_000, False)))) \
        .select("*", "_e.*").drop("_e")
    one, v = F.when(F.col(value).isNotNull(), 1), F.col(value)
    w = Window.partitionBy(*keys, "_b")
    before = w.orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    not_before = w.orderBy(F.desc("_us")).rangeBetween(Window.unboundedPreceding, 0)

    def inside(x: Column) -> Column:
        """The sum of ``x`` over what entered before and what leaves no earlier than now."""
        return (F.coalesce(F.sum(F.when(~F.col("_enters"), x)).over(not_before), F.lit(0))
                + F.coalesce(F.sum(F.when(F.col("_enters"), x)).over(before), F.lit(0)))

    return (events.withColumns({"baseline_n": inside(one), "_sum": inside(v)}).where("_enters")
            .withColumn("baseline_mean", F.when(F.col("baseline_n") > 0, F.col("_sum").cast("double") / F.col("baseline_n")))
            .drop("_b", "_us", "_enters", "_sum"))
