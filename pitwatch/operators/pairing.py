"""Pairing and widening of flattened snapshots across sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwatch.schemas import MEASURES


def complete_poll_sites(flat: DataFrame) -> DataFrame:
    """Polls with two or more distinct sites: n_sites and the sorted site list."""
    return (flat.groupBy("polled_at")
            .agg(F.sort_array(F.collect_set("site")).alias("sites"))
            .select("polled_at", F.size("sites").alias("n_sites"), "sites")
            .where(F.col("n_sites") >= 2))


def widen_temperatures(flat: DataFrame) -> DataFrame:
    """One row per poll: map of site to temp_k (nulls kept) and its size."""
    return (flat.groupBy("polled_at")
            .agg(F.map_from_entries(F.collect_list(F.struct("site", "temp_k"))).alias("temp_k_by_site"))
            .select("polled_at", "temp_k_by_site", F.size("temp_k_by_site").alias("n_sites")))


def busiest_pair(flat: DataFrame) -> tuple[str, str]:
    """The two sites sharing the most poll times, ties to the smaller names.

    Counts one row per (site, site) pair over a self-join on poll time; only the
    winning pair, two strings, reaches the driver.
    """
    polls = flat.select("polled_at", "site")
    a, b = polls.alias("a"), polls.alias("b")
    shared = (a.join(b, (F.col("a.polled_at") == F.col("b.polled_at")) & (F.col("a.site") < F.col("b.site")))
              .groupBy(F.col("a.site").alias("site_a"), F.col("b.site").alias("site_b")).count())
    best = shared.orderBy(F.desc("count"), "site_a", "site_b").limit(1).collect()
    if not best:
        raise ValueError("no two sites share a poll")
    return best[0]["site_a"], best[0]["site_b"]


def pair_on_poll(flat: DataFrame, site_a: str, site_b: str, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Inner join of two sites on poll time, measures suffixed _a and _b."""
    def side(site: str, suffix: str) -> DataFrame:
        return flat.where(F.col("site") == site).select(
            "polled_at", *[F.col(m).alias(f"{m}_{suffix}") for m in measures])

    return side(site_a, "a").join(side(site_b, "b"), "polled_at")
