"""Warehouse loads, thinned series and weather effects. All readings and polls are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest

from pitwatch.plans import rate_study, warehouse, weather_effect
from pitwatch.sources.storage import committed_versions
from pitwatch.sources.tables import read_table
from tests.oracle import assert_same, duck_rows


def posterior(rows):
    """Effects and their standard deviations for (device, y, x, ...) rows by a direct calculation."""
    values = np.array([r[1:] for r in rows], float)
    for device in {r[0] for r in rows}:
        mine = np.array([r[0] == device for r in rows])
        values[mine] -= values[mine].mean(axis=0)
    y, x = values[:, 0], values[:, 1:]
    precision = x.T @ x + np.eye(x.shape[1]) / 100
    mean = np.linalg.solve(precision, x.T @ y)
    shape, scale = 1 + len(y) / 2, 1 + (y @ y - mean @ precision @ mean) / 2
    freedom = 2 * shape
    return mean, np.sqrt(scale / shape * np.diag(np.linalg.inv(precision)) * freedom / (freedom - 2))


def test_weather_effects_equal_a_direct_calculation(spark, data_dir):
    _, hours = duck_rows(data_dir, weather_effect.HOT_HOURS_SQL)
    assert_same(weather_effect.hot_hours(*(read_table(spark, data_dir, t) for t in ("sensor_readings", "sensor_devices")),
                                         weather_effect.flatten_snapshots(read_table(spark, data_dir, "snapshot_files"))),
                data_dir, weather_effect.HOT_HOURS_SQL)
    found = {(r.site, r.predictor): r for r in weather_effect.bayes_weather_effect(spark, data_dir).collect()}
    assert len(found) == 3 * len({h[0] for h in hours}) > 0
    for site in {h[0] for h in hours}:
        mine = [(h[1], *h[3:]) for h in hours if h[0] == site]
        for name, mean, sd in zip(weather_effect.PREDICTORS, *posterior(mine)):
            row = found[site, name]
            assert (row.n_hours, row.effect, row.effect_sd) == (len(mine), pytest.approx(mean, rel=1e-6, abs=1e-9), pytest.approx(sd, rel=1e-6))


def test_constant_weather_has_no_effect(spark):
    rows = [("s", d, 200.0 + 3 * i + len(d), 40.1 + i, 3.3, 0.1) for d in ("a", "bb") for i in range(7)] + [("t", "c", 210.0, 50.0, 1.0, 0.0)]
    found = {(r.site, r.predictor): r for r in weather_effect.weather_effects(
        spark.createDataFrame(rows, "site string, device string, y double, outdoor_f double, wind_speed double, wet double")).collect()}
    assert found["s", "wind_speed"].effect == found["s", "wet"].effect == found["t", "outdoor_f"].effect == 0
    assert found["s", "outdoor_f"].effect == pytest.approx(3, abs=0.01) and found["t", "wet"].n_hours == 1


def test_thinned_series(spark, data_dir):
    at = lambda s: dt.datetime(2021, 10, 3, 12) + dt.timedelta(seconds=s)
    # Two cooks: in the first, the reading at 5 s lies 3 degrees above the line from 0 s to 10 s.
    rows = [("p", at(s), Decimal(f)) for s, f in ((0, 200), (5, 208), (10, 210), (10, 210), (14, 211), (4000, 190), (4003, 191))]
    found = {r.interval_s: r for r in rate_study.thinning_errors(spark.createDataFrame(rows, "device string, ts timestamp, temp_f decimal(5,2)").distinct()).collect()}
    assert tuple(found[10])[2:5] == (3, 1, 2) and found[10].max_abs_error_f == pytest.approx(3)
    assert tuple(found[600])[2:] == (2, 0, 4, None, None, None)
    assert_same(rate_study.rate_step_down_study(spark, data_dir), data_dir, rate_study.RATE_STEP_DOWN_STUDY_SQL)
    with pytest.raises(ValueError):
        rate_study.thinning_errors(spark.createDataFrame([], "device string, ts timestamp, temp_f decimal(5,2)"), (7, 10))


def test_a_second_load_changes_no_table(spark, small_dir, tmp_out):
    tables = {t: read_table(spark, small_dir, t) for t in ("sensor_readings", "sensor_devices", "sites", "snapshot_files")}
    devices = tables["sensor_devices"]
    gone = devices.orderBy("device").first().device
    args = [tables["sensor_readings"], devices.where(devices["device"] != gone), tables["sites"], tables["snapshot_files"], tmp_out]
    state = lambda: (table.current(), [committed_versions(spark, os.path.join(tmp_out, t)) for t in ("sites", "probes", "orphans")])
    table = warehouse.load_warehouse(*args)
    first = state()
    warehouse.load_warehouse(*args)
    assert state() == first
    orphans = spark.read.parquet(f"{tmp_out}/orphans/v=0").collect()
    assert [(r.device, r.site, r.no_probe, r.no_site) for r in orphans] == [(gone, None, True, True)]
    args[1] = devices
    warehouse.load_warehouse(*args)
    assert state() != first and table.read().where("site is null").count() == 0
    assert_same(table.read(), small_dir, warehouse.WAREHOUSE_MINUTE_FACTS_SQL)
