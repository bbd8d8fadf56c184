"""Small hand-built cases with known answers, including the odd rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitwatch.functions.names import parse_range_text, parse_snapshot_name
from pitwatch.functions.sizes import iec_bytes, si_bytes
from pitwatch.operators.flatten import flatten_snapshots, quarantine
from pitwatch.plans.corrections import nightly_alignment_corrections
from pitwatch.plans.jobs import ingest_sensor_exports

UTC = dt.timezone.utc


def _payload(kelvin, **extra):
    doc = {"reference_time": 1613806500, "clouds": 37, "rain": {}, "snow": {},
           "wind": {"speed": 3.15, "deg": 145}, "humidity": 54, "pressure": {"press": 1009, "sea_level": None},
           "temperature": {"temp": kelvin, "feels_like": 274.22}, "status": "Clouds",
           "visibility_distance": 8500}
    doc.update(extra)
    return json.dumps(doc)


def _feed(spark, rows):
    return spark.createDataFrame(rows, "file_name string, bucket string, landed_at timestamp, payload string")


def _t(h, m, s, us=0, day=20):
    return dt.datetime(2021, 2, day, h, m, s, us)


def test_byte_text_thresholds(spark):
    cases = {0: ("0 B", "0 B"), 81909: ("81.91 KB", "79.99 KiB"), 26822252: ("26.82 MB", "25.58 MiB"),
             29881909: ("29.88 MB", "28.50 MiB"), 1000: ("1000 B", "1000 B"), 1024: ("1.02 KB", "1024 B"),
             1152: ("1.15 KB", "1.12 KiB"), 1000000: ("1000.00 KB", "976.56 KiB"),
             2000000000000000: ("2000.00 TB", "1818.99 TiB")}
    df = spark.createDataFrame([(k,) for k in cases], "n bigint")
    got = {r.n: (r.si, r.iec) for r in df.select("n", si_bytes(F.col("n")).alias("si"),
                                                  iec_bytes(F.col("n")).alias("iec")).collect()}
    assert got == cases


def test_snapshot_names(spark):
    names = ["north2021-02-20-12.00.00.250000-Sat.json", "northStation2021-02-20-12.02.00.000000-Sat.json",
             "north2021-11-07-01.30.00.000000-Sun.json", "north1999-01-01-00.00.00.000000-Fri.json",
             "notes.txt", "northExample.json", "north2021-02-20-12.00.00.250000-Sat.json.tmp",
             "North2021-02-20-12.00.00.250000-Sat.json", "north2021-13-20-12.00.00.250000-Sat.json"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = {r.file_name: r.p for r in df.select("file_name", parse_snapshot_name(F.col("file_name")).alias("p")).collect()}
    assert got[names[0]].site == "north" and got[names[0]].infix == ""
    assert got[names[0]].polled_at == dt.datetime(2021, 2, 20, 19, 0, 0, 250000)
    assert got[names[1]].site == "north" and got[names[1]].infix == "Station"
    # The repeated autumn hour takes the earlier instant (daylight time, UTC-6).
    assert got[names[2]].polled_at == dt.datetime(2021, 11, 7, 7, 30)
    assert got[names[3]].polled_at == dt.datetime(1999, 1, 1, 7, 0)
    for bad in names[4:8]:
        assert got[bad].site is None and got[bad].polled_at is None
    assert got[names[8]].polled_at is None


def test_range_text(spark):
    rows = [("2021.11.07.00.30.00-2021.11.07.02.30.00",), ("  2021.11.09.08.58.16-2021.11.09.16.58.00 ",),
            ("2021.11.09-2021.11.10",), ("2021.11.09.16.58.00-2021.11.09.08.58.16",)]
    df = spark.createDataFrame(rows, "t string").select(parse_range_text(F.col("t")).alias("r"))
    got = [r.r for r in df.collect()]
    assert got[0].start_at == dt.datetime(2021, 11, 7, 6, 30) and got[0].end_at == dt.datetime(2021, 11, 7, 9, 30)
    assert got[1].start_token == "2021.11.09.08.58.16"
    assert got[2].start_at is None and got[2].end_at is None
    assert got[3].start_at > got[3].end_at


def test_flatten_dirty_payloads(spark):
    # Made-up payloads for the test, one per kind of dirt.
    t = dt.datetime(2021, 2, 20, 19, 0)
    good = _payload(281.45, rain={"1h": 0.25})
    pretty = json.dumps(json.loads(_payload(277.91)), indent=2)
    rows = [
        ("a2021-02-20-12.00.00.000000-Sat.json", "raw", t, good),
        ("b2021-02-20-12.00.00.000000-Sat.json", "raw", t, _payload(270.0, humidity=64.5, rain={"3h": 1.0},
                                                                     wind={"speed": 2.0, "deg": 149.5})),
        ("c2021-02-20-12.00.00.000000-Sat.json", "raw", t, _payload(270.0, wind={}, visibility_distance=None)),
        ("d2021-02-20-12.00.00.000000-Sat.json", "raw", t, pretty),
        ("e2021-02-20-12.00.00.000000-Sat.json", "raw", t, good[:40]),
        ("f2021-02-20-12.00.00.000000-Sat.json", "raw", t, ""),
        ("notes-a.txt", "raw", t, "checked feed ok"),
        # A later copy of the same poll never replaces the first one.
        ("a2021-02-20-12.00.00.000000-Sat.json", "backfill", t + dt.timedelta(days=3), _payload(300.0)),
    ]
    files = _feed(spark, rows)
    flat = {r.site: r for r in flatten_snapshots(files).collect()}
    assert set(flat) == {"a", "b", "c", "d"}
    assert flat["a"].rain_1h == 0.25 and flat["a"].temp_k == Decimal("281.45")
    assert flat["b"].humidity is None and flat["b"].rain_1h is None and flat["b"].wind_deg is None
    assert flat["b"].wind_speed == 2.0 and flat["b"].clouds == 37
    assert flat["c"].wind_speed is None and flat["c"].visibility is None
    assert flat["d"].temp_k == Decimal("277.91")
    reasons = sorted((r.file_name[:1], r.reason) for r in quarantine(files).collect())
    assert reasons == [("e", "bad_json"), ("f", "bad_json"), ("n", "bad_name")]


def test_overlap_conflicts(spark):
    from pitwatch.plans.sensor import overlap_conflicts
    t = dt.datetime(2021, 10, 1, 18, 0)
    # Made-up export rows: one exact repeat across exports, one conflict, one unused-only difference.
    rows = [("d", "a.csv", t, Decimal("200.00"), None), ("d", "b.csv", t, Decimal("200.00"), None),
            ("d", "a.csv", t + dt.timedelta(seconds=5), Decimal("201.00"), None),
            ("d", "b.csv", t + dt.timedelta(seconds=5), Decimal("203.50"), None),
            ("d", "a.csv", t + dt.timedelta(seconds=10), Decimal("202.00"), Decimal("1.00")),
            ("d", "b.csv", t + dt.timedelta(seconds=10), Decimal("202.00"), Decimal("2.00")),
            ("d", "b.csv", None, Decimal("1.00"), None)]
    df = spark.createDataFrame(rows, "device string, export_file string, ts timestamp, temp_f decimal(5,2), "
                                     "unused decimal(5,2)")
    got = [tuple(r) for r in overlap_conflicts(df).collect()]
    assert got == [("d", t + dt.timedelta(seconds=5), 2, 2, Decimal("201.00"), Decimal("203.50"))]


def test_exact_interpolation_matches_fractions(spark):
    import random
    from fractions import Fraction
    from pitwatch.functions.temperature import interpolate_hundredths
    rng = random.Random(7)
    cases = []
    for _ in range(3000):
        s0 = rng.randint(1_600_000_000, 1_700_000_000)
        d = rng.choice([1, 2, 3, 7, 60, 61, 3600, 86_400 * 40 + 17])
        s = s0 + rng.randint(0, d)
        y0 = Decimal(rng.randint(-30000, 30000)) / 100
        y1 = Decimal(rng.randint(-30000, 30000)) / 100
        cases.append((s, s0, s0 + d, y0, y1))
    df = spark.createDataFrame(cases, "s long, s0 long, s1 long, y0 decimal(7,2), y1 decimal(7,2)")
    got = df.select("s", "s0", "s1", "y0", "y1", interpolate_hundredths(
        F.col("s"), F.col("s0"), F.col("s1"), F.col("y0"), F.col("y1")).alias("h")).collect()
    for r in got:
        exact = (Fraction(r.y0) + Fraction(r.s - r.s0) * (Fraction(r.y1) - Fraction(r.y0)) / (r.s1 - r.s0)) * 100
        mag = abs(exact)
        rounded = int(mag) + (1 if mag - int(mag) >= Fraction(1, 2) else 0)
        assert r.h == (rounded if exact >= 0 else -rounded), r


def test_pairing_with_three_sites_and_a_null_temperature(spark):
    from pitwatch.operators.pairing import complete_poll_sites, pair_on_poll, widen_temperatures
    t1, t2 = dt.datetime(2021, 10, 1, 12, 0), dt.datetime(2021, 10, 1, 12, 1)
    flat = spark.createDataFrame(
        [("b", t1, Decimal("271.00"), 1), ("a", t1, None, 2), ("c", t1, Decimal("275.50"), 3),
         ("a", t2, Decimal("270.00"), 4)],
        "site string, polled_at timestamp, temp_k decimal(5,2), observed_at bigint")
    polls = {r.polled_at: (r.n_sites, r.sites) for r in complete_poll_sites(flat).collect()}
    assert polls == {t1: (3, ["a", "b", "c"])}
    wide = {r.polled_at: (r.temp_k_by_site, r.n_sites) for r in widen_temperatures(flat).collect()}
    assert wide[t1] == ({"a": None, "b": Decimal("271.00"), "c": Decimal("275.50")}, 3)
    assert wide[t2] == ({"a": Decimal("270.00")}, 1)
    pairs = pair_on_poll(flat, "a", "c", ("temp_k", "observed_at")).collect()
    assert [(r.polled_at, r.temp_k_a, r.temp_k_b) for r in pairs] == \
        [(t1, None, Decimal("275.50"))]


def test_landing_keeps_payload_text_byte_for_byte(spark, tmp_out):
    from pitwatch.plans.jobs import land_raw_snapshots, read_landed
    t = dt.datetime(2021, 11, 7, 7, 30, 5)
    # Made-up payloads: pretty-printed, truncated, empty and with non-ASCII text and a tab.
    payloads = {"north2021-11-07-01.30.00.000000-Sun.json": json.dumps({"a": 1, "b": [1, 2]}, indent=2),
                "south2021-11-07-01.30.00.000000-Sun.json": '{"reference_time": 16',
                "east2021-11-07-01.30.00.000000-Sun.json": "",
                "west2021-11-07-01.30.00.000000-Sun.json": '{"status": "Schnee \\u00fc\tß"}',
                "notes.txt": "not a snapshot"}
    files = _feed(spark, [(n, "raw", t, p) for n, p in payloads.items()])
    land_raw_snapshots(files, f"{tmp_out}/landed")
    land_raw_snapshots(files, f"{tmp_out}/landed")
    got = {r.file_name: (r.payload, r.polled_at, r.poll_date) for r in read_landed(spark, f"{tmp_out}/landed").collect()}
    assert set(got) == set(payloads) - {"notes.txt"}
    for name, (payload, polled_at, poll_date) in got.items():
        assert payload == payloads[name]
        assert polled_at == dt.datetime(2021, 11, 7, 7, 30) and poll_date == dt.date(2021, 11, 7)


def test_fahrenheit_text(spark):
    from pitwatch.functions.temperature import kelvin_to_fahrenheit_2dp
    df = spark.createDataFrame([(Decimal("253.00"),), (Decimal("999.99"),), (Decimal("281.45"),), (None,)],
                               "k decimal(5,2)")
    f = kelvin_to_fahrenheit_2dp(F.col("k"))
    got = {r.k: (r.f, r.t) for r in df.select("k", f.alias("f"), F.format_number(f, 2).alias("t")).collect()}
    assert got == {Decimal("253.00"): (Decimal("-4.27"), "-4.27"), Decimal("999.99"): (Decimal("1340.31"), "1,340.31"),
                   Decimal("281.45"): (Decimal("46.94"), "46.94"), None: (None, None)}


def test_name_format_round_trip_in_the_repeated_hour(spark):
    from pitwatch.functions.names import format_snapshot_name
    first, second = dt.datetime(2021, 11, 7, 7, 30), dt.datetime(2021, 11, 7, 8, 30)   # 01:30 MDT, 01:30 MST
    df = spark.createDataFrame([("north", first), ("north", second)], "site string, polled_at timestamp")
    named = df.select("polled_at", format_snapshot_name(F.col("site"), F.col("polled_at")).alias("n"))
    back = {r.polled_at: (r.n, r.p.polled_at) for r in named.select(
        "polled_at", "n", parse_snapshot_name(F.col("n")).alias("p")).collect()}
    assert back[first] == ("north2021-11-07-01.30.00.000000-Sun.json", first)
    assert back[second] == ("north2021-11-07-01.30.00.000000-Sun.json", first)


def test_names_and_ranges_match_as_a_whole(spark):
    from pyspark.sql import functions as F

    from pitwatch.functions.names import parse_range_text, parse_snapshot_name

    name = "site2021-11-09-10.00.00.000000-Tue.json"
    names = spark.createDataFrame([(name,), (name + "\n",), (name.replace("00.000000", "60.000000"),)], "n string")
    assert [r[0] is not None for r in names.select(parse_snapshot_name(F.col("n"))["polled_at"]).collect()] == [True, False, False]
    span = "2021.11.09.10.00.00-2021.11.09.11.00.00"
    texts = spark.createDataFrame([(f"\t{span} \n",), (span.replace("11.00.00", "11.00.60"),), (span + "x",)], "t string")
    assert [r[0] is not None for r in texts.select(parse_range_text(F.col("t"))["start_at"]).collect()] == [True, False, False]


def test_json_types_are_kept_apart(spark):
    # Made-up payloads for the test: what is no single JSON object, and values of the wrong type.
    t = dt.datetime(2021, 2, 20, 19, 0)
    name = lambda site: f"{site}2021-02-20-12.00.00.000000-Sat.json"
    broken = ['{"a":1}{"b":2}', '{"a":1} junk}', "{'a':1}", '{"a":1}] x}', '{"a":1},{"b":2}', "[1]", "3", "", None]
    odd = _payload("281.45", status=5, wind={"speed": "NaN", "deg": "7"}, rain={"1h": 0.5, "3h": "much"}, clouds=28.0)
    files = _feed(spark, [(name("x"), "raw", t, b) for b in broken] + [(name("a"), "raw", t, odd + " \n")])
    assert quarantine(files).count() == len(broken)
    (row,) = flatten_snapshots(files).collect()
    assert (row.temp_k, row.status, row.wind_speed, row.wind_deg, row.clouds) == (None,) * 5
    assert row.rain_1h == 0.5 and str(row.feels_k) == "274.22" and row.humidity == 54


def test_wide_table_keeps_site_pairs_apart(spark, tmp_out):
    from pitwatch.plans.jobs import write_wide_table

    # Made-up feed: a and b share two polls at first, then b and c share more.
    def landed(minute, *sites):
        t = _t(12, minute, 0)
        return [(f"{s}{t:%Y-%m-%d-%H.%M.%S.%f}-Sat.json", "raw", t, _payload(280.0 + ord(s))) for s in sites]

    first = landed(0, "a", "b") + landed(1, "a", "b")
    grown = first + [row for m in (2, 3, 4) for row in landed(m, "b", "c")]
    folders = [write_wide_table(_feed(spark, rows), f"{tmp_out}/wide", f"{tmp_out}/rejected") for rows in (first, grown, grown)]
    tables = [[(r.polled_at.minute, r.temp_k_a, r.temp_k_b) for r in spark.read.parquet(f).orderBy("polled_at").collect()] for f in folders]
    kelvin = {s: Decimal(280 + ord(s)) for s in "abc"}
    assert tables[0] == [(m, kelvin["a"], kelvin["b"]) for m in (0, 1)]
    assert tables[1] == tables[2] == [(m, kelvin["b"], kelvin["c"]) for m in (2, 3, 4)]


@pytest.fixture()
def odd_tables(spark, tmp_out):
    """A folder of tables made up for the test: repeated readings, missing values, a probe registered three times, a late poll."""
    def poll(site, minute, kelvin, days_late=0):
        landed = _t(19, minute, 0) + dt.timedelta(days=days_late)
        return f"{site}2021-02-20-12.{minute:02d}.00.000000-Sat.json", "raw", landed, _payload(kelvin)

    files = _feed(spark, [poll("north", 0, 280.0), poll("north", 10, 296.0, days_late=3), poll("north", 20, 300.0), poll("south", 0, 270.0)])
    devices = spark.createDataFrame([("p", "north"), ("p", "north"), ("p", "south"), ("q", None)], "device string, site string")
    five, one = _t(19, 5, 0), Decimal(1)
    readings = spark.createDataFrame(
        [("p", five, Decimal(70), None), ("p", five, Decimal(70), None), ("p", five, Decimal(70), one), ("p", five, Decimal(70), one),
         ("p", _t(19, 0, 0), Decimal(71), None), ("p", five, None, None), ("p", five, None, None), ("p", None, Decimal(72), None),
         (None, five, Decimal(73), None), (None, five, Decimal(73), None), ("q", five, Decimal(74), None)],
        "device string, ts timestamp, temp_f decimal(5,2), unused decimal(5,2)")
    for name, rows in (("sensor_readings", readings), ("sensor_devices", devices), ("snapshot_files", files)):
        rows.write.parquet(f"{tmp_out}/{name}.parquet")
    return tmp_out


def test_corrections_of_odd_rows(spark, odd_tables):
    got = [(r.device, r.site, r.ts, r.published_f, r.final_f) for r in nightly_alignment_corrections(spark, odd_tables).collect()]
    assert got == [("p", "north", _t(19, 5, 0), 53.33, 58.73)] * 2


def test_stored_exports_of_odd_rows(spark, odd_tables):
    got = sorted((str(r.device), r.ts.minute, str(r.temp_f), str(r.unused)) for r in ingest_sensor_exports(spark, odd_tables).collect())
    assert got == [("None", 5, "73.00", "None"), ("p", 0, "71.00", "None"), ("p", 5, "70.00", "1.00"), ("p", 5, "70.00", "None"),
                   ("p", 5, "None", "None"), ("q", 5, "74.00", "None")]
