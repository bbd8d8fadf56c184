"""Coverage of days on which clocks change. All readings and polls are made up for the test."""

import datetime as dt
from decimal import Decimal

from pitwatch.plans.coverage import covered_minutes


def test_days_have_as_many_minutes_as_the_clock_shows(spark):
    at = lambda month, day, hour, minute=0, second=0: dt.datetime(2021, month, day, hour, minute, second)
    readings = spark.createDataFrame(
        [("p", at(3, 14, 12, 0, s), Decimal("200.00")) for s in (1, 1, 30)] + [("p", at(3, 14, 12, 5), Decimal("999.99")), ("q", at(3, 14, 12), Decimal("1.00"))],
        "device string, ts timestamp, temp_f decimal(5,2)")
    devices = spark.createDataFrame([("p", " Here ")], "device string, site string")
    flat = spark.createDataFrame([("here", at(3, 14, 12, 1, 30), Decimal("280.00")), ("here", at(11, 7, 12), Decimal("280.00")), ("here", at(12, 1, 12), None)],
                                 "site string, polled_at timestamp, temp_k decimal(5,2)")
    rows = {r.day: r for r in covered_minutes(readings, devices, flat).collect()}
    assert (min(rows), max(rows), len(rows)) == (dt.date(2021, 3, 14), dt.date(2021, 11, 7), 239)
    assert [rows[dt.date(2021, *d)].n_minutes for d in ((3, 14), (6, 1), (11, 7))] == [1380, 1440, 1500]
    # A poll at 12:01:30 is within two minutes of 12:00 to 12:03; one at 12:00 of 11:58 to 12:02.
    assert tuple(rows[dt.date(2021, 3, 14)])[3:6] == (1, 4, 1) and tuple(rows[dt.date(2021, 11, 7)])[3:6] == (0, 5, 0)
    assert tuple(rows[dt.date(2021, 6, 1)])[3:] == (0, 0, 0, 0.0)
