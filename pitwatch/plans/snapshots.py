"""Queries over the raw snapshot feed: parsing, validation, flattening and pairing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.functions.names import format_snapshot_name as snapshot_name_of
from pitwatch.functions.names import parse_range_text
from pitwatch.functions.temperature import kelvin_to_fahrenheit_2dp
from pitwatch.operators.flatten import (
    flatten_snapshots, is_number, rejection_reason, typed, with_name_parts,
)
from pitwatch.operators.pairing import busiest_pair, complete_poll_sites, pair_on_poll, widen_temperatures
from pitwatch.plans.jobs import write_quarantine
from pitwatch.schemas import MEASURES
from pitwatch.session import run_dir
from pitwatch.sources.tables import read_table


def _files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "snapshot_files")


def flat_snapshots(spark: SparkSession, sf_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return flatten_snapshots(_files(spark, sf_dir), keep)


def parse_snapshot_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every feed row with site, infix, stamp, weekday and the UTC poll time from its name."""
    return with_name_parts(_files(spark, sf_dir).select("file_name", "bucket")).select(
        "file_name", "bucket", "site", "infix", "stamp", "weekday", "polled_at")


def quarantine_bad_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed rows a load rejects, with reason bad_name or bad_json, written to a quarantine table and read back."""
    table = f"{run_dir(spark, 'quarantine_bad_snapshots')}/quarantine"
    write_quarantine(_files(spark, sf_dir), table)
    # With a schema, a table without rows can be read as well.
    return spark.read.schema("file_name string, bucket string, landed_at timestamp, reason string").parquet(table).select(
        "file_name", "bucket", "landed_at", "reason")


def flatten_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One typed row per site and poll time from its earliest valid copy."""
    return flat_snapshots(spark, sf_dir)


def scan_snapshots_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed rows with parsable names under the nested read schema, flagged when corrupt."""
    judged = rejection_reason(_files(spark, sf_dir)).where(F.col("polled_at").isNotNull())
    doc = F.col("_p")

    def numbers(path: str) -> Column:
        entries = F.try_variant_get(doc, path, "map<string,variant>")
        return F.transform_values(entries, lambda _, v: F.when(
            is_number(F.schema_of_variant(v)), F.try_variant_get(v, "$", "double")))

    return judged.withColumn("_p", F.when(F.col("reason").isNull(), F.try_parse_json("payload"))).select(
        "file_name", "site", "polled_at", typed(doc, "$.clouds", "int").alias("clouds"),
        typed(doc, "$.humidity", "int").alias("humidity"),
        *(numbers(f"$.{name}").alias(name) for name in ("rain", "snow", "wind")),
        typed(doc, "$.pressure.press", "int").alias("press"), typed(doc, "$.temperature.temp", "decimal(5,2)").alias("temp_k"),
        typed(doc, "$.visibility_distance", "int").alias("visibility"), F.col("reason").isNotNull().alias("corrupt"))


def hourly_precipitation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One- and three-hour rain and snow of each flattened snapshot; absent amounts stay null."""
    flat = flat_snapshots(spark, sf_dir, keep=("payload",)).withColumn("_p", F.try_parse_json("payload"))
    return flat.select("site", "polled_at", *(typed(F.col("_p"), f"$.{kind}['{hours}']", "double").alias(f"{kind}_{hours}")
                                              for kind in ("rain", "snow") for hours in ("1h", "3h")))


def kelvin_to_fahrenheit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each snapshot's temperature in degrees F, exact to 2 places and as formatted text."""
    f = kelvin_to_fahrenheit_2dp(F.col("temp_k"))
    return flat_snapshots(spark, sf_dir).select(
        "site", "polled_at", "temp_k", f.alias("temp_f"), F.format_number(f, 2).alias("temp_f_text"))


def json_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each flattened snapshot encoded as JSON text with explicit nulls."""
    flat = flat_snapshots(spark, sf_dir)
    doc = F.to_json(F.struct(*MEASURES), {"ignoreNullFields": "false"})
    return flat.select("site", "polled_at", doc.alias("json"))


def format_snapshot_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The canonical file name of every flattened snapshot."""
    flat = flat_snapshots(spark, sf_dir)
    return flat.select("site", "polled_at",
                       snapshot_name_of(F.col("site"), F.col("polled_at")).alias("file_name"))


def complete_polls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Polls answered by two or more sites, with the sorted site list."""
    return complete_poll_sites(flat_snapshots(spark, sf_dir))


def widen_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per poll with every site's Kelvin temperature in a map."""
    return widen_temperatures(flat_snapshots(spark, sf_dir))


def join_on_poll_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sites' snapshots joined on poll time, both temperatures in degrees F."""
    flat = flat_snapshots(spark, sf_dir)
    a, b = busiest_pair(flat)
    pairs = pair_on_poll(flat, a, b, ("observed_at", "temp_k"))
    return pairs.select(
        "polled_at", F.col("observed_at_a").alias("a_observed_at"), F.col("observed_at_b").alias("b_observed_at"),
        kelvin_to_fahrenheit_2dp(F.col("temp_k_a")).cast("double").alias("a_temp_f"),
        kelvin_to_fahrenheit_2dp(F.col("temp_k_b")).cast("double").alias("b_temp_f"),
    )


def join_on_observed_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sites' snapshots paired only when poll time and observation time agree."""
    flat = flat_snapshots(spark, sf_dir)
    a, b = busiest_pair(flat)
    pairs = pair_on_poll(flat, a, b, ("observed_at", "temp_k"))
    return (pairs.where(F.col("observed_at_a") == F.col("observed_at_b"))
            .select("polled_at", F.col("observed_at_a").alias("observed_at"),
                    F.col("temp_k_a").alias("a_temp_k"), F.col("temp_k_b").alias("b_temp_k")))


def filter_padded_range(spark: SparkSession, sf_dir: str,
                        range_text: str = "2021.11.07.00.30.00-2021.11.07.02.30.00") -> DataFrame:
    """Snapshot files whose poll time lies in the range padded by one minute, ends open."""
    rng = parse_range_text(F.lit(range_text))
    named = with_name_parts(_files(spark, sf_dir).select("file_name"))
    pad = F.expr("INTERVAL 1 MINUTE")
    return (named.where((F.col("polled_at") > rng.start_at - pad) & (F.col("polled_at") < rng.end_at + pad))
            .select("file_name", "site", "polled_at").distinct())
