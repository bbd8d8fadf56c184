"""Queries whose results are checked by a law, a bound or a brute-force version rather than exact SQL."""

import bisect
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from pitwatch.functions.names import parse_snapshot_name
from pitwatch.operators.flatten import flatten_snapshots, is_json_object, with_name_parts
from pitwatch.plans import snapshots, weather, sensor
from pitwatch.operators.readings import clean_readings
from pitwatch.schemas import MEASURES
from pitwatch.sources.tables import read_table


def _within_rank(values, q, reported):
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, reported)
    hi = bisect.bisect_right(values, reported)
    assert hi > lo, "reported value is not one of the group's values"
    # Some 1-based rank of the reported value (lo+1 .. hi) lies within q*n +- 0.01*n, with one
    # rank of slack: for small groups that window may hold no integer rank at all.
    assert max(lo + 1, q * n - 0.01 * n - 1) <= min(hi, q * n + 0.01 * n + 1)


def test_approx_landing_quantiles_are_within_rank_error(spark, data_dir):
    got = weather.approx_landing_latency_quantiles(spark, data_dir).collect()
    flat = flatten_snapshots(read_table(spark, data_dir, "snapshot_files"), keep=("landed_at",))
    delays = {}
    for r in flat.select("site", ((F.unix_micros("landed_at") - F.unix_micros("polled_at")) / 1e6).alias("d")).collect():
        delays.setdefault(r.site, []).append(r.d)
    assert {r.site for r in got} == set(delays)
    for r in got:
        assert r.n == len(delays[r.site])
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            _within_rank(delays[r.site], q, v)


def test_approx_device_quantiles_are_within_rank_error(spark, data_dir):
    got = sensor.approx_device_temp_quantiles(spark, data_dir).collect()
    temps = {}
    for r in clean_readings(read_table(spark, data_dir, "sensor_readings")).where("temp_f >= 150").collect():
        temps.setdefault(r.device, []).append(r.temp_f)
    assert {r.device for r in got} == set(temps)
    for r in got:
        assert r.n == len(temps[r.device])
        _within_rank(temps[r.device], 0.5, r.p50_f)
        _within_rank(temps[r.device], 0.95, r.p95_f)


def test_approx_distinct_counts_are_close(spark, data_dir):
    got = {r.site: r for r in weather.approx_distinct_observations(spark, data_dir).collect()}
    named = with_name_parts(read_table(spark, data_dir, "snapshot_files")).where("site IS NOT NULL")
    obs = F.when(is_json_object(F.col("payload")), F.from_json("payload", "reference_time bigint").reference_time)
    exact = {r.site: r for r in named.groupBy("site").agg(
        F.count("*").alias("n"), F.count_distinct(obs).alias("o"), F.count_distinct("payload").alias("p")).collect()}
    assert set(got) == set(exact)

    def close(est, true):
        return abs(est - true) <= (2 if true < 40 else 0.05 * true)

    for site, r in got.items():
        assert r.n_rows == exact[site].n
        assert close(r.approx_observations, exact[site].o)
        assert close(r.approx_payloads, exact[site].p)


def test_json_round_trip_gives_back_every_value(spark, data_dir):
    rows = snapshots.json_round_trip(spark, data_dir)
    flat = snapshots.flatten_snapshot(spark, data_dir)
    schema = ", ".join(f"{c} {t}" for c, t in flat.select(*MEASURES).dtypes)
    decoded = rows.select("site", "polled_at", F.from_json("json", schema).alias("d")).select("site", "polled_at", "d.*")
    assert decoded.exceptAll(flat).count() == 0 and flat.exceptAll(decoded).count() == 0
    sample = rows.first().json
    assert set(json.loads(sample)) == set(MEASURES)
    assert any("null" in r.json for r in rows.limit(200).collect())


def test_formatted_names_parse_back(spark, data_dir):
    named = snapshots.format_snapshot_name(spark, data_dir)
    back = named.select("site", "polled_at", parse_snapshot_name(F.col("file_name")).alias("p"))
    bad = back.where((F.col("p.site") != F.col("site")) | (F.col("p.polled_at") != F.col("polled_at")))
    # Only the second pass of the repeated autumn hour may parse to another (earlier) instant.
    second_pass = (F.col("polled_at") >= F.lit(dt.datetime(2021, 11, 7, 8, 0))) & \
        (F.col("polled_at") < F.lit(dt.datetime(2021, 11, 7, 9, 0)))
    assert bad.where(~second_pass).count() == 0


def test_nested_scan_keeps_maps_and_flags_corrupt(spark, odd_dir_or_data):
    folder = odd_dir_or_data
    scan = snapshots.scan_snapshots_json(spark, folder)
    files = with_name_parts(read_table(spark, folder, "snapshot_files")).where("site IS NOT NULL")
    assert scan.count() == files.count()
    corrupt = scan.where("corrupt")
    assert corrupt.where("clouds IS NOT NULL OR rain IS NOT NULL OR temp_k IS NOT NULL").count() == 0
    ok = scan.where("NOT corrupt")
    assert ok.where("wind IS NULL").count() <= ok.count() * 0.01
    assert ok.where(F.size("wind") >= 2).count() > 0
    assert ok.where(F.size("rain") == 0).count() > 0


@pytest.fixture()
def odd_dir_or_data(data_dir):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return odd if os.path.isdir(odd) else data_dir
