"""Plan shape: the hot paths stay in the JVM, windows never span a whole series, scans are pruned."""

import re

import pytest

from pitwatch.operators.flatten import chosen_copies, flatten_snapshots
from pitwatch.plans import corrections, coverage, jobs, rate_study, sensor, warehouse
from pitwatch.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _window_specs(plan: str) -> list[tuple[list[str], str]]:
    """(partition columns, first ordering column) of every window in a plan."""
    specs = []
    for body in re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan):
        items = [x.strip() for x in body.split(", ")]
        order_at = next(i for i, x in enumerate(items) if " ASC" in x or " DESC" in x)
        specs.append(([re.sub(r"#\d+L?$", "", x) for x in items[:order_at]], items[order_at].split("#")[0]))
    return specs


def test_thinned_series_need_one_shuffle_of_the_readings(spark, small_dir):
    plan = _plan(rate_study.rate_step_down_study(spark, small_dir))
    dealt_by = {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)}
    assert dealt_by == {"device, b", "device"}  # by device alone go the first readings of windows and the results


def test_files_are_read_without_sorting_their_payloads(spark, small_dir):
    plan = _plan(chosen_copies(read_table(spark, small_dir, "snapshot_files")))
    # Plans are printed from the result down to the files.
    above, below = plan.rsplit("Exchange", 1)
    assert "SortAggregate" in above and "Sort" not in below


def test_no_task_sorts_all_polls_of_a_site(spark, small_dir):
    specs = _window_specs(_plan(warehouse.polls_with_temperatures(flatten_snapshots(read_table(spark, small_dir, "snapshot_files")))))
    assert specs and not any(partition == ["site"] and order == "polled_at" for partition, order in specs)


def test_late_weather_is_judged_on_stored_anchors(spark, small_dir):
    tables = (read_table(spark, small_dir, t) for t in ("sensor_readings", "sensor_devices", "snapshot_files"))
    plan = _plan(corrections.published_and_final(*tables))
    assert "Union" in plan and "Join" not in plan  # what was aligned a second time is stored as well


def test_coverage_reads_the_polls_once_for_each_use_of_its_minutes(spark, small_dir):
    plan = _plan(coverage.sensor_coverage_by_site(spark, small_dir))
    assert plan.count("payload:string") <= 2


def test_late_readings_are_picked_out_once(spark, small_dir, monkeypatch):
    points, interpolate = [], corrections.interpolate
    monkeypatch.setattr(corrections, "interpolate", lambda again, *rest: points.append(again) or interpolate(again, *rest))
    corrections.published_and_final(*(read_table(spark, small_dir, t) for t in ("sensor_readings", "sensor_devices", "snapshot_files")))
    assert len(points) == 1 and "DataFilters: []" in _plan(points[0])  # its files hold late readings only


def test_exports_are_shuffled_once_to_be_stored(spark, small_dir, tmp_out, monkeypatch):
    placed, append = [], jobs.append_new_rows

    def watched(df, path, keys, partition_by, **options):
        placed.append(df if options.get("dealt") else df.hint("rebalance", *partition_by))
        append(df, path, keys, partition_by, **options)

    monkeypatch.setattr(jobs, "append_new_rows", watched)
    jobs.ingest_readings(read_table(spark, small_dir, "sensor_readings"), f"{tmp_out}/sensor", f"{tmp_out}/quarantine")
    plan = _plan(placed[0])
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
