"""The daily load of complete polls into one stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwatch.functions.names import local_date
from pitwatch.operators.flatten import flatten_snapshots
from pitwatch.plans.jobs import write_quarantine
from pitwatch.plans.snapshot_sql import FLAT_SNAPSHOTS_SQL
from pitwatch.schemas import LONG_COLUMNS, PAYLOAD_FIELDS
from pitwatch.session import run_dir
from pitwatch.sources.listed_table import ListedTable
from pitwatch.sources.tables import read_table

POLLS_SCHEMA = ("site string, polled_at timestamp, " + ", ".join(f"{name} {kind}" for name, (_, kind) in PAYLOAD_FIELDS.items())
                + ", poll_date date, run_date date")


def complete_snapshots(files: DataFrame) -> DataFrame:
    """The snapshots of polls that two or more sites answered, with poll_date and run_date.

    ``run_date`` is the first Denver date by whose end both the snapshot and one of another
    site had landed: the later of its own date and the second date of the poll's sites.
    """
    flat = flatten_snapshots(files, keep=("landed_at",)).withColumn("landed_on", local_date(F.col("landed_at")))
    of_poll = F.sort_array(F.collect_list("landed_on").over(Window.partitionBy("polled_at")))
    paired = flat.withColumn("second", F.get(of_poll, F.lit(1))).where("second is not null")
    return paired.select(*LONG_COLUMNS, local_date(F.col("polled_at")).alias("poll_date"), F.greatest("landed_on", "second").alias("run_date"))


def load_polls(files: DataFrame, table: ListedTable, quarantine: str, until: dt.date | None = None) -> None:
    """Bring the table up to the end of the Denver date ``until``, or to all that has landed.

    One run covers every date since the last one, so a missed night needs no run of its own.
    Rows already in the table stay as they are; a rerun adds nothing.
    """
    if until is not None:
        files = files.where(local_date(F.col("landed_at")) <= F.lit(until))
    rows = complete_snapshots(files)
    have = table.read().select("poll_date", "site", "polled_at")
    new = rows.join(have, ["poll_date", "site", "polled_at"], "left_anti").select(*rows.columns)
    table.append(new)
    write_quarantine(files, quarantine)


def daily_poll_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table of complete polls after runs at a third, two thirds and the end of the feed, compacted in between."""
    out, files = run_dir(spark, "daily_poll_load"), read_table(spark, sf_dir, "snapshot_files")
    table = ListedTable(spark, f"{out}/polls", POLLS_SCHEMA, "poll_date")
    first, last = files.select(F.min(local_date(F.col("landed_at"))), F.max(local_date(F.col("landed_at")))).first()
    for third in ([1, 2] if first else []):
        load_polls(files, table, f"{out}/quarantine", first + (last - first) * third // 3)
    table.compact()
    load_polls(files, table, f"{out}/quarantine")
    return table.read()


DAILY_POLL_LOAD_SQL = "WITH " + FLAT_SNAPSHOTS_SQL + """,
dated AS (SELECT *, CAST(timezone('America/Denver', landed_at) AS DATE) AS landed_on FROM flat)
SELECT a.site, a.polled_at, a.observed_at, a.clouds, a.rain_1h, a.snow_1h, a.wind_speed, a.wind_deg, a.humidity, a.pressure, a.temp_k,
       a.feels_k, a.visibility, a.status, CAST(timezone('America/Denver', a.polled_at) AS DATE) AS poll_date,
       greatest(a.landed_on, b.landed_on) AS run_date
FROM dated a JOIN dated b ON a.polled_at = b.polled_at AND a.site <> b.site
QUALIFY row_number() OVER (PARTITION BY a.site, a.polled_at ORDER BY b.landed_on) = 1"""
