"""The table that loads, compaction and readers share. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwatch.plans.corrections import apply_corrections
from pitwatch.plans.daily_load import POLLS_SCHEMA, load_polls
from pitwatch.sources.listed_table import ListedTable

DAY = dt.date(2021, 11, 1)


def _rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_days_are_replaced_and_compacted_alone(spark, tmp_path):
    table = ListedTable(spark, str(tmp_path / "t"), "n long, day date", "day")
    assert table.read().count() == 0 and table.compact() == 0
    for n in range(3):
        table.append(spark.createDataFrame([(n, DAY), (n + 10, DAY + dt.timedelta(n))], table.schema))
    before, (_, folders) = _rows(table), table.current()
    reader = table.read()
    assert table.compact() == 1 and _rows(table) == before
    kept = set(table.current()[1]) & set(folders)
    assert len(kept) == 2 and not any("2021-11-01" in f for f in kept)
    table.replace_days(spark.createDataFrame([(99, DAY)], table.schema))
    assert _rows(table) == [(11, DAY + dt.timedelta(1)), (12, DAY + dt.timedelta(2)), (99, DAY)]
    assert sorted(map(tuple, reader.collect())) == before  # a reader that began earlier is not disturbed


def test_a_list_is_never_overwritten(spark, tmp_path):
    table = ListedTable(spark, str(tmp_path / "t"), "n long, day date", "day")
    table.append(spark.createDataFrame([(1, DAY)], table.schema))
    with pytest.raises(RuntimeError):
        table._commit(1, [])
    assert _rows(table) == [(1, DAY)]


def _feed(spark):
    def file(site, minute, landed, payload='{"temperature": {"temp": 280.15}}'):
        return (f"{site}2021-11-01-12.{minute:02d}.00.000000-Mon.json", "raw", dt.datetime(2021, 11, landed, 19), payload)
    return spark.createDataFrame([
        file("a", 0, 1), file("b", 0, 1), file("c", 0, 3),  # a third site lands later
        file("a", 1, 1), file("b", 1, 2),                   # a late partner brings in the waiting snapshot
        file("a", 2, 1), file("b", 2, 1, "{"),              # a rejected row completes no poll
    ], "file_name string, bucket string, landed_at timestamp, payload string")


def test_daily_runs_reruns_and_catching_up_agree(spark, tmp_path):
    days = [dt.date(2021, 11, d) for d in (1, 2, 3)]
    results = []
    for name, runs in {"daily": days, "again": [days[0], days[0], *days, days[1], None], "at once": [None]}.items():
        table = ListedTable(spark, str(tmp_path / name / "polls"), POLLS_SCHEMA, "poll_date")
        for until in runs:
            load_polls(_feed(spark), table, str(tmp_path / name / "bad"), until)
            table.compact()
        results.append(sorted((r.site, r.polled_at.minute, r.run_date.day) for r in table.read().collect()))
        assert spark.read.parquet(str(tmp_path / name / "bad")).count() == 1
    assert results == [[("a", 0, 1), ("a", 1, 2), ("b", 0, 1), ("b", 1, 2), ("c", 0, 3)]] * 3


def test_corrections_rewrite_only_their_days(spark, tmp_path):
    schema = "device string, site string, ts timestamp, temp_f decimal(5,2), site_temp_f double, day date"
    table = ListedTable(spark, str(tmp_path / "t"), schema, "day")
    one = [("p", "s", dt.datetime(2021, 11, d, 12), None, None, dt.date(2021, 11, d)) for d in (1, 2)]
    rows = spark.createDataFrame(one + one[:1], schema).withColumn("temp_f", F.lit(200).cast("decimal(5,2)"))
    table.append(rows)
    untouched = [f for f in table.current()[1] if "2021-11-02" in f]
    apply_corrections(table, rows.where(F.col("day") == DAY).withColumn("final_f", F.lit(50.5)))
    assert sorted((r.day.day, r.site_temp_f) for r in table.read().collect() if r.site_temp_f) == [(1, 50.5)] * 2
    assert table.read().count() == 3 and untouched[0] in table.current()[1]
