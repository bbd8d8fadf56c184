"""Properties that must hold whatever the data: partitioning, reruns and compaction."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitwatch.operators.asof import bracket, site_anchors
from pitwatch.operators.flatten import flatten_snapshots
from pitwatch.operators.readings import registered_readings
from pitwatch.operators.series import trailing_mean, with_previous, with_session_start
from pitwatch.plans import jobs
from pitwatch.plans.sensor import anomaly_alerts, export_ranges
from pitwatch.session import keep_tasks_small
from pitwatch.sources.tables import read_table
from tests.oracle import normalize


def _rows(df):
    return normalize(df.collect())


def test_bucket_width_does_not_change_brackets(spark, small_dir):
    readings = registered_readings(read_table(spark, small_dir, "sensor_readings"),
                                   read_table(spark, small_dir, "sensor_devices"))
    anchors = site_anchors(flatten_snapshots(read_table(spark, small_dir, "snapshot_files")))
    frames = [bracket(readings, anchors, ["site"], width_s=w) for w in (7, 60, 86400)]
    results = [_rows(f) for f in frames]
    assert results[0] == results[1] == results[2]
    for row in frames[1].collect():
        assert row.x0 is None or row.x0 <= row.ts
        assert row.x1 is None or row.x1 >= row.ts


def test_bucketed_lag_and_sessions_match_a_plain_window(spark):
    base = dt.datetime(2021, 10, 1, 0, 50)
    offsets = [0, 5, 600, 1700, 1799, 3700, 3705, 3705, 9000, 9100, 20000, 20001]
    df = spark.createDataFrame([("d", base + dt.timedelta(seconds=s), Decimal(s % 300)) for s in offsets]
                               + [("e", base, Decimal(1))], "device string, ts timestamp, temp_f decimal(5,2)")
    prev = {(r.device, r.ts, r.temp_f): r.prev_ts for r in with_previous(df, ["device"], width_s=3600).collect()}
    times = sorted(set(offsets))
    for s in offsets:
        t = base + dt.timedelta(seconds=s)
        earlier = [x for x in times if x < s]
        want = base + dt.timedelta(seconds=earlier[-1]) if earlier else None
        got = prev[("d", t, Decimal(s % 300))]
        assert got == want or (got == t and offsets.count(s) > 1)
    sessions = {r.ts: r.session_start for r in with_session_start(df.where("device = 'd'"), ["device"], 1800,
                                                                  width_s=600).collect()}
    start_of = {}
    current = None
    for s in times:
        if current is None or s - last > 1800:
            current = s
        start_of[s] = current
        last = s
    for s in times:
        assert sessions[base + dt.timedelta(seconds=s)] == base + dt.timedelta(seconds=start_of[s])


def test_rerun_adds_nothing(spark, small_dir, tmp_out):
    files = read_table(spark, small_dir, "snapshot_files")
    readings = read_table(spark, small_dir, "sensor_readings")
    for _ in range(2):
        jobs.write_long_table(files, f"{tmp_out}/long", f"{tmp_out}/q")
        jobs.write_wide_table(files, f"{tmp_out}/wide", f"{tmp_out}/q2")
        jobs.land_raw_snapshots(files, f"{tmp_out}/landed")
        jobs.load_backfill(files, f"{tmp_out}/raw")
        jobs.ingest_readings(readings, f"{tmp_out}/sensor", f"{tmp_out}/q3")
    long = spark.read.parquet(f"{tmp_out}/long")
    assert long.count() == long.select("site", "polled_at").distinct().count() == flatten_snapshots(files).count()
    wide = spark.read.parquet(f"{tmp_out}/wide")
    assert wide.count() == wide.select("polled_at").distinct().count()
    landed = jobs.read_landed(spark, f"{tmp_out}/landed")
    assert landed.count() == landed.select("file_name").distinct().count()
    raw = spark.read.parquet(f"{tmp_out}/raw")
    assert raw.count() == files.select("file_name").distinct().count()
    sensor = spark.read.parquet(f"{tmp_out}/sensor")
    assert sensor.count() == readings.where("ts IS NOT NULL").select("device", "ts", "temp_f", "unused").distinct().count()


def test_backfill_never_overwrites_raw(spark, tmp_out):
    t = dt.datetime(2021, 10, 1)
    files = spark.createDataFrame(
        [("x.json", "raw", t, "first"), ("x.json", "backfill", t + dt.timedelta(days=5), "later"),
         ("y.json", "backfill", t + dt.timedelta(days=5), "only")],
        "file_name string, bucket string, landed_at timestamp, payload string")
    jobs.load_backfill(files, f"{tmp_out}/raw")
    jobs.load_backfill(files, f"{tmp_out}/raw")
    got = {r.file_name: (r.source, r.payload) for r in spark.read.parquet(f"{tmp_out}/raw").collect()}
    assert got == {"x.json": ("raw", "first"), "y.json": ("backfill", "only")}


def test_compaction_keeps_rows_and_makes_one_file_per_date(spark, small_dir, tmp_out):
    files = read_table(spark, small_dir, "snapshot_files")
    jobs.write_long_table(files, f"{tmp_out}/long", f"{tmp_out}/q")
    path = jobs.compact_table(spark, f"{tmp_out}/long", f"{tmp_out}/compacted")
    assert _rows(spark.read.parquet(path)) == _rows(spark.read.parquet(f"{tmp_out}/long"))
    for folder in os.listdir(path):
        if folder.startswith("poll_date="):
            data = [f for f in os.listdir(os.path.join(path, folder)) if f.endswith(".parquet")]
            assert len(data) == 1
    again = jobs.compact_table(spark, path, f"{tmp_out}/compacted")
    assert _rows(spark.read.parquet(again)) == _rows(spark.read.parquet(path))


def test_upsert_replay_changes_nothing(spark, small_dir, tmp_out):
    from pitwatch.sources.storage import read_current
    files = read_table(spark, small_dir, "snapshot_files")
    jobs.merge_snapshots(spark, f"{tmp_out}/t", files)
    first = _rows(read_current(spark, f"{tmp_out}/t"))
    jobs.merge_snapshots(spark, f"{tmp_out}/t", files.where(F.col("bucket") == "raw"))
    assert _rows(read_current(spark, f"{tmp_out}/t")) == first


def test_only_a_missing_path_reads_as_empty(spark, tmp_out):
    import pytest
    from pitwatch.sources.storage import read_or_none
    assert read_or_none(spark, f"{tmp_out}/never-written") is None
    # A folder holding something that is not Parquet is an error, not an empty table.
    os.makedirs(f"{tmp_out}/broken")
    with open(f"{tmp_out}/broken/part-0.parquet", "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception) as err:
        read_or_none(spark, f"{tmp_out}/broken").collect()
    assert "PATH_NOT_FOUND" not in str(err.value)


def test_job_folders_live_under_the_checkpoint_folder(spark):
    from pitwatch.session import run_dir
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    folder = run_dir(spark, "probe")
    assert folder.removeprefix("file:").startswith(base.removeprefix("file:").rstrip("/"))
    assert run_dir(spark, "probe") != folder


def test_bracket_matches_brute_force_on_a_hot_key(spark):
    import bisect
    import random
    from pitwatch.operators.asof import bracket
    rng = random.Random(11)
    base = dt.datetime(2021, 10, 1)
    anchors = {"hot": sorted({base + dt.timedelta(seconds=rng.randint(0, 50_000)) for _ in range(60)}
                             | {base + dt.timedelta(days=3)}),  # a gap spanning thousands of empty buckets
               "cold": [base + dt.timedelta(seconds=500)]}
    points = [("hot", base + dt.timedelta(seconds=rng.randint(-600, 300_000), microseconds=rng.randint(0, 999_999)))
              for _ in range(3000)]
    points += [("hot", a) for a in anchors["hot"][:5]] * 2          # exact hits, repeated
    points += [("cold", base), ("cold", base + dt.timedelta(seconds=500)), ("cold", base + dt.timedelta(hours=1)),
               ("none", base)]                                        # a key without anchors
    a_rows = [(k, t, Decimal(i)) for k, ts in anchors.items() for i, t in enumerate(ts)]
    adf = spark.createDataFrame(a_rows, "site string, at timestamp, y decimal(7,2)")
    pdf = spark.createDataFrame(points, "site string, ts timestamp")
    got = sorted((r.site, r.ts, r.x0, r.x1) for r in bracket(pdf, adf, ["site"], width_s=60).collect())
    want = []
    for k, t in points:
        ts = anchors.get(k, [])
        i = bisect.bisect_right(ts, t)
        x0 = ts[i - 1] if i else None
        j = bisect.bisect_left(ts, t)
        x1 = ts[j] if j < len(ts) else None
        want.append((k, t, x0, x1))
    assert got == sorted(want)


def test_trailing_mean_equals_plain_search(spark):
    rng = random.Random(5)
    base = dt.datetime(2021, 10, 1, 0, 58)
    rows = [("d" if rng.random() < 0.8 else "e", base + dt.timedelta(microseconds=rng.randrange(0, 1200, 5) * 1_000_000 + rng.choice((0, 0, 1))),
             Decimal(rng.randrange(10_000, 40_000)) / 100) for _ in range(400)]
    df = spark.createDataFrame(rows, "device string, ts timestamp, temp_f decimal(5,2)")
    got = trailing_mean(df, ["device"], "temp_f", 300).collect()
    assert len(got) == len(rows)
    for r in got:
        near = [v for d, t, v in rows if d == r.device and r.ts - dt.timedelta(seconds=300) <= t < r.ts]
        assert r.baseline_n == len(near)
        assert r.baseline_mean == (pytest.approx(float(sum(near)) / len(near), rel=1e-14) if near else None)


def test_a_drop_of_just_the_limit_is_no_alert(spark):
    """Ten equal readings have exactly their own value as mean, however it is added up."""
    base, value = dt.datetime(2021, 10, 1, 1), Decimal("200.63")
    rows = [("d", base + dt.timedelta(seconds=s), value) for s in range(10)] + [("d", base + dt.timedelta(seconds=10), value - 25)]
    assert anomaly_alerts(spark.createDataFrame(rows, "device string, ts timestamp, temp_f decimal(5,2)")).count() == 0


def test_each_export_name_is_read_once(spark):
    name = "p1_2021.11.09.12.00.00-2021.11.09.12.05.00_u.csv"
    readings = spark.createDataFrame([(name,)] * 5 + [("other",)] * 3 + [(None,)], "export_file string")
    got = {r.export_file: (r.range_start, r.range_end) for r in export_ranges(readings).collect()}
    assert export_ranges(readings).count() == 3
    assert got == {name: (dt.datetime(2021, 11, 9, 19), dt.datetime(2021, 11, 9, 19, 5)), "other": (None, None), None: (None, None)}


def test_tasks_grow_in_number_not_in_size(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "128MB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8"}
    session = spark.newSession()
    for key, value in keys.items():
        session.conf.set(key, value)
    keep_tasks_small(session, 4 << 30)
    assert [session.conf.get(key) for key in keys] == [str(16 << 20), "1m", "1024"]
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB")
    keep_tasks_small(session, 1)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(4 << 20)
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "1024"
