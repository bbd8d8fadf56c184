"""Batch jobs that write the lake's tables, each safe to rerun.

Every job takes its input DataFrames and output paths. The (spark, sf_dir)
entry points run a job into a fresh folder under the shared checkpoint folder
and read the written table back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwatch.functions.names import local_date
from pitwatch.operators.flatten import candidates, chosen_copies, flatten_payload, quarantine, with_poll_date
from pitwatch.operators.pairing import busiest_pair, pair_on_poll
from pitwatch.schemas import LONG_COLUMNS, MEASURES
from pitwatch.session import run_dir
from pitwatch.sources.plain_files import TEXT_TIMESTAMP, read_exports, write_exports
from pitwatch.sources.storage import read_current, read_or_none, write_next_version
from pitwatch.sources.tables import read_table

# Compaction target: one file per poll date unless it would exceed this many bytes.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def append_new_rows(df: DataFrame, path: str, keys: list[str], partition_by: list[str],
                    fmt: str = "parquet", schema: T.StructType | None = None, list_partitions: bool = False, dealt: bool = False,
                    **options: str) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Key columns are compared null-safely, except the partition columns (never
    null). Spark does not prune the right side of an anti-join by itself; with
    ``list_partitions`` (for small micro-batches) the partition values of the
    new rows are listed and the existing table is read only there. Otherwise its
    key columns are read in full, which costs less than a second pass over a
    large input. A table whose first write had no rows counts as empty. ``dealt`` rows already
    lie together by partition value, so the first write needs no shuffle for that.
    """
    existing = read_or_none(df.sparkSession, path, fmt, schema or df.schema, **options)
    new = df
    if existing is not None:
        if list_partitions:
            touched = df.select(*partition_by).distinct().collect()
            for c in partition_by:
                existing = existing.where(F.col(c).isin(sorted({row[c] for row in touched})))
        on = [df[k] == existing[k] if k in partition_by else df[k].eqNullSafe(existing[k]) for k in keys]
        new = df.join(existing.select(*keys), on, "left_anti")
    # Rebalance lets adaptive execution split a hot partition value over several writers
    # and merge small ones, so output files stay near the advisory size either way.
    placed = new if dealt and existing is None else new.hint("rebalance", *partition_by)
    (placed.write.mode("append").options(**options)
     .partitionBy(*partition_by).format(fmt).save(path))


def write_quarantine(files: DataFrame, path: str) -> None:
    """Add the feed's rejected rows and reasons to the quarantine table; rows of earlier feeds stay."""
    rejected = quarantine(files).withColumn("landed_date", F.to_date("landed_at"))
    append_new_rows(rejected, path, [c for c in rejected.columns if c != "landed_date"] + ["landed_date"], ["landed_date"])


def write_long_table(files: DataFrame, table: str, quarantine_path: str) -> None:
    """Flatten the feed into the long table (partitioned by Denver poll date), adding only new keys."""
    long = with_poll_date(flatten_payload(chosen_copies(files)).select(*LONG_COLUMNS))
    append_new_rows(long, table, ["poll_date", "site", "polled_at"], ["poll_date"])
    write_quarantine(files, quarantine_path)


def snapshots_to_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every valid snapshot flattened into the long table, written and read back."""
    out = run_dir(spark, "snapshots_to_long")
    write_long_table(read_table(spark, sf_dir, "snapshot_files"), f"{out}/long", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/long").select(*LONG_COLUMNS, "poll_date")


def wide_rows(flat: DataFrame, site_a: str, site_b: str) -> DataFrame:
    """One row per poll both sites answered, every measure suffixed _a and _b."""
    return pair_on_poll(flat, site_a, site_b).withColumn("poll_date", local_date(F.col("polled_at")))


def write_wide_table(files: DataFrame, table: str, quarantine_path: str,
                     site_a: str | None = None, site_b: str | None = None) -> str:
    """Pair two sites' snapshots into the wide table, skipping polls already written.

    By default these are the feed's busiest pair, which can change as it grows. Each
    pair has a partition of its own, so pairs never mix; its folder is returned.
    """
    flat = flatten_payload(chosen_copies(files)).select(*LONG_COLUMNS)
    if site_a is None or site_b is None:
        site_a, site_b = busiest_pair(flat)
    folder = f"{table}/site_a={site_a}/site_b={site_b}"
    append_new_rows(wide_rows(flat, site_a, site_b), folder, ["poll_date", "polled_at"], ["poll_date"])
    write_quarantine(files, quarantine_path)
    return folder


WIDE_COLUMNS = ["polled_at"] + [f"{m}_{s}" for s in ("a", "b") for m in MEASURES]


def snapshots_to_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One wide row per complete poll of the busiest site pair, written and read back."""
    out = run_dir(spark, "snapshots_to_wide")
    folder = write_wide_table(read_table(spark, sf_dir, "snapshot_files"), f"{out}/wide", f"{out}/quarantine")
    return spark.read.parquet(folder).select(*WIDE_COLUMNS)


def scan_long_table(spark: SparkSession, table: str, day: dt.date) -> DataFrame:
    """The long table's rows of one Denver poll date; only that partition is read."""
    return spark.read.parquet(table).where(F.col("poll_date") == F.lit(day))


def scan_parquet(spark: SparkSession, sf_dir: str, day: dt.date = dt.date(2021, 11, 7)) -> DataFrame:
    """The stored long table read back for one poll date."""
    out = run_dir(spark, "scan_parquet")
    write_long_table(read_table(spark, sf_dir, "snapshot_files"), f"{out}/long", f"{out}/quarantine")
    return scan_long_table(spark, f"{out}/long", day).select(*LONG_COLUMNS, "poll_date")


def compact_table(spark: SparkSession, source: str, root: str, partition: str = "poll_date") -> str:
    """Rewrite the table at ``source`` as a new version under ``root`` with one file per
    partition value, split only where a file would exceed the target size.
    """
    df = spark.read.parquet(source)
    stats = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.parquet").load(source).agg(F.sum("length")).first()[0] or 0
    rows = df.count()
    per_file = max(1, int(rows * TARGET_FILE_BYTES / stats)) if stats and rows else None
    return write_next_version(df.repartition(partition), root, [partition], per_file)


def compact_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The long table after compaction into one file per poll date, read back."""
    out = run_dir(spark, "compact_parquet")
    write_long_table(read_table(spark, sf_dir, "snapshot_files"), f"{out}/long", f"{out}/quarantine")
    compact_table(spark, f"{out}/long", f"{out}/compacted")
    return read_current(spark, f"{out}/compacted").select(*LONG_COLUMNS, "poll_date")


UPSERT_COLUMNS = list(LONG_COLUMNS) + ["landed_at"]


def merge_snapshots(spark: SparkSession, root: str, files: DataFrame) -> str:
    """Merge the feed's flattened candidates into the keyed table at ``root``.

    Candidates apply in landed order (raw before backfill, then by name); the
    last one per (site, polled_at) wins. The merged table is written as a new
    version, so replaying candidates already merged changes nothing.
    """
    order = F.struct("landed_at", (F.col("bucket") != "raw").alias("not_raw"), "file_name")
    incoming = flatten_payload(candidates(files.select("file_name", "bucket", "landed_at", "payload"))) \
        .select(*UPSERT_COLUMNS, "bucket", "file_name")
    current = read_current(spark, root)
    if current is not None:
        incoming = incoming.unionByName(current.select(*UPSERT_COLUMNS, "bucket", "file_name"))
    merged = (incoming.groupBy("site", "polled_at")
              .agg(F.max_by(F.struct(*[c for c in incoming.columns if c not in ("site", "polled_at")]), order)
                   .alias("r"))
              .select("site", "polled_at", "r.*")
              .withColumn("poll_date", local_date(F.col("polled_at"))))
    return write_next_version(merged, root, ["poll_date"])


def upsert_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The keyed snapshot table after merging every candidate, latest landing winning."""
    out = run_dir(spark, "upsert_snapshots")
    merge_snapshots(spark, f"{out}/table", read_table(spark, sf_dir, "snapshot_files"))
    return read_current(spark, f"{out}/table").select(*UPSERT_COLUMNS)


LANDED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("site", T.StringType()),
    T.StructField("polled_at", T.TimestampType()), T.StructField("payload", T.StringType()),
    T.StructField("poll_date", T.DateType()),
])


def land_raw_snapshots(files: DataFrame, folder: str) -> None:
    """Write raw payloads as JSON Lines partitioned by poll date, each file name once."""
    from pitwatch.operators.flatten import with_name_parts
    raw = with_name_parts(files.where(F.col("bucket") == "raw").select("file_name", "landed_at", "payload"))
    first = (raw.where(F.col("polled_at").isNotNull())
             .groupBy("file_name", "site", "polled_at")
             .agg(F.min_by("payload", F.struct("landed_at", "payload")).alias("payload"))
             .withColumn("poll_date", local_date(F.col("polled_at"))))
    append_new_rows(first, folder, ["poll_date", "file_name"], ["poll_date"], fmt="json",
                    schema=LANDED_SCHEMA, timestampFormat=TEXT_TIMESTAMP)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).option("timestampFormat", TEXT_TIMESTAMP).json(folder)


def land_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw payloads landed as JSON Lines by poll date, read back."""
    out = run_dir(spark, "land_snapshots")
    land_raw_snapshots(read_table(spark, sf_dir, "snapshot_files"), f"{out}/raw")
    return read_landed(spark, f"{out}/raw").select("file_name", "site", "polled_at", "poll_date", "payload")


def _earliest_per_name(files: DataFrame, source: str) -> DataFrame:
    return (files.groupBy("file_name")
            .agg(F.min_by(F.struct("landed_at", "payload"), F.struct("landed_at", "payload")).alias("c"))
            .select("file_name", F.lit(source).alias("source"), "c.landed_at", "c.payload"))


def load_backfill(files: DataFrame, raw_zone: str) -> None:
    """Land raw objects, then backfill objects whose names the raw zone lacks; never overwrite.

    A raw object that lands after its backfill copy is added beside it.
    """
    raw = _earliest_per_name(files.where(F.col("bucket") == "raw"), "raw")
    append_new_rows(raw, raw_zone, ["source", "file_name"], ["source"])
    back = _earliest_per_name(files.where(F.col("bucket") == "backfill"), "backfill")
    append_new_rows(back, raw_zone, ["file_name"], ["source"])


def read_raw_zone(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Each object of the raw zone once; a backfill copy counts only where there is no raw object."""
    objects = spark.read.parquet(raw_zone).select("file_name", "source", "landed_at", "payload")
    raw = objects.where("source = 'raw'")
    return raw.unionByName(objects.where("source = 'backfill'").join(raw.select("file_name"), "file_name", "left_anti"))


def backfill_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw zone after loading the backfill without overwriting or duplicating objects."""
    out = run_dir(spark, "backfill_snapshots")
    load_backfill(read_table(spark, sf_dir, "snapshot_files"), f"{out}/raw")
    return read_raw_zone(spark, f"{out}/raw")


SENSOR_COLUMNS = ["device", "ts", "temp_f", "unused", "reading_date"]


def ingest_readings(readings: DataFrame, table: str, quarantine_path: str) -> None:
    """Distinct readings into a table partitioned by device and Denver date; null-ts rows quarantined.

    Copies of a reading share its partition, so one shuffle and one sort by partition value serve
    both the de-duplication and the write. A probe's day is small, whatever the size of the table.
    """
    dealt = (readings.where(F.col("ts").isNotNull()).select("device", "ts", "temp_f", "unused")
             .withColumn("reading_date", local_date(F.col("ts"))).repartition("device", "reading_date"))
    copies = Window.partitionBy("device", "reading_date", "ts", "temp_f", "unused").orderBy("ts")
    good = dealt.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
    append_new_rows(good, table, SENSOR_COLUMNS, ["device", "reading_date"], dealt=True)
    bad = readings.where(F.col("ts").isNull())
    append_new_rows(bad, quarantine_path, bad.columns, ["device"])


def ingest_sensor_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clean sensor table, written and read back."""
    out = run_dir(spark, "ingest_sensor_exports")
    ingest_readings(read_table(spark, sf_dir, "sensor_readings"), f"{out}/sensor", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/sensor").select(*SENSOR_COLUMNS)


def scan_sensor_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probe exports written out as CSV files of their own names and read back without loss."""
    out = run_dir(spark, "scan_sensor_csv")
    # Rows of a table keep their order by file and place in it.
    readings = read_table(spark, sf_dir, "sensor_readings").select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("line"))
    write_exports(readings, f"{out}/csv")
    return read_exports(spark, f"{out}/csv").select("export_file", "ts", "temp_f", "unused")
