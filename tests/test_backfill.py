"""Raw and backfill copies that land in different runs. All objects are made up for the test."""

import datetime as dt

from pitwatch.plans.jobs import load_backfill, read_raw_zone


def test_a_later_raw_object_replaces_its_backfill_copy(spark, tmp_path):
    def land(*rows):
        at = dt.datetime(2021, 11, 1)
        files = spark.createDataFrame([(name, bucket, at, text) for name, bucket, text in rows], "file_name string, bucket string, landed_at timestamp, payload string")
        load_backfill(files, str(tmp_path / "raw"))
        return sorted((r.file_name, r.source, r.payload) for r in read_raw_zone(spark, str(tmp_path / "raw")).collect())

    assert land(("a", "backfill", "late"), ("b", "raw", "first")) == [("a", "backfill", "late"), ("b", "raw", "first")]
    for _ in range(2):  # a rerun changes nothing
        assert land(("a", "raw", "real"), ("b", "raw", "other"), ("b", "backfill", "late")) == [("a", "raw", "real"), ("b", "raw", "first")]
