"""Column helpers for the lake's naming conventions.

Snapshot objects are named ``<site><infix><stamp>-<Dow>.json`` where the stamp
is the poll start in Denver wall time; sensor exports are named
``<device>_<start>-<end>_<uploader>.csv`` with range tokens in Denver wall time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwatch.session import DENVER

# Snapshot file name: site (lower-case run), optional infix starting with a
# capital or '_', poll stamp yyyy-MM-dd-HH.mm.ss.ffffff, three-letter weekday.
SNAPSHOT_NAME = (
    r"^([a-z]+)([A-Z_][A-Za-z_]*)?"
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{6})"
    r"-([A-Za-z]{3})\.json\z"
)

# Range token of exports and requests: yyyy.MM.dd.HH.mm.ss.
RANGE_TOKEN = r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{2}"
EXPORT_NAME = rf"^(.*)_({RANGE_TOKEN})-({RANGE_TOKEN})_(.*)\.csv\z"
RANGE_TEXT = rf"^({RANGE_TOKEN})-({RANGE_TOKEN})\z"


def last_segment(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"([^/]*)$", 1)


def wall_time_to_instant(stamp: Column, tz: str = DENVER) -> Column:
    """Read ``yyyy?MM?dd?HH?mm?ss[?ffffff]`` digits as wall time in ``tz``.

    Separators may be any single character. In a repeated autumn hour the
    earlier instant is taken; impossible dates give null.
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(stamp, pos, n).try_cast("int")

    fraction = F.when(F.length(stamp) > 19, F.substring(stamp, 21, 6)).otherwise(F.lit("0"))
    seconds = F.concat(F.substring(stamp, 18, 2), F.lit("."), fraction).try_cast("decimal(8,6)")
    return F.when(seconds < 60, F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, F.lit(tz),
    ))


def parse_snapshot_name(name: Column | str, tz: str = DENVER) -> Column:
    """Struct of site, infix, stamp, weekday and polled_at; all null when the name does not match."""
    name = F.col(name) if isinstance(name, str) else name
    ok = name.rlike(SNAPSHOT_NAME)

    def group(i: int) -> Column:
        return F.when(ok, F.regexp_extract(name, SNAPSHOT_NAME, i))

    stamp = group(3)
    return F.struct(
        group(1).alias("site"),
        group(2).alias("infix"),
        stamp.alias("stamp"),
        group(4).alias("weekday"),
        wall_time_to_instant(stamp, tz).alias("polled_at"),
    )


def format_snapshot_name(site: Column, polled_at: Column, tz: str = DENVER) -> Column:
    """Canonical snapshot file name of a site and poll instant (needs a UTC session)."""
    local = F.from_utc_timestamp(polled_at, tz)
    return F.concat(
        site, F.date_format(local, "yyyy-MM-dd-HH.mm.ss.SSSSSS"), F.lit("-"),
        F.date_format(local, "EEE"), F.lit(".json"),
    )


def local_date(ts: Column, tz: str = DENVER) -> Column:
    """Calendar date of an instant in ``tz`` (needs a UTC session)."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def export_range(name: Column, tz: str = DENVER) -> Column:
    """Struct of range_start and range_end read from an export file name, null when absent."""
    ok = name.rlike(EXPORT_NAME)
    start = F.when(ok, F.regexp_extract(name, EXPORT_NAME, 2))
    end = F.when(ok, F.regexp_extract(name, EXPORT_NAME, 3))
    return F.struct(
        wall_time_to_instant(start, tz).alias("range_start"),
        wall_time_to_instant(end, tz).alias("range_end"),
    )


def parse_range_text(text: Column, tz: str = DENVER) -> Column:
    """Struct of start_token, end_token, start_at and end_at of a ``START-END`` range text.

    The text is trimmed first; anything but two tokens joined by one '-' gives nulls.
    """
    t = F.regexp_replace(text, r"^\s+|\s+\z", "")
    ok = t.rlike(RANGE_TEXT)
    start = F.when(ok, F.regexp_extract(t, RANGE_TEXT, 1))
    end = F.when(ok, F.regexp_extract(t, RANGE_TEXT, 2))
    start_at = wall_time_to_instant(start, tz)
    end_at = wall_time_to_instant(end, tz)
    both = start_at.isNotNull() & end_at.isNotNull()
    return F.struct(
        start.alias("start_token"), end.alias("end_token"),
        F.when(both, start_at).alias("start_at"), F.when(both, end_at).alias("end_at"),
    )


NAME_PARTS = ("site", "infix", "stamp", "weekday", "polled_at")


def with_snapshot_name_parts(df: DataFrame, name: Column, prefix: str = "") -> DataFrame:
    """Add site, infix, stamp, weekday and polled_at (each with ``prefix``) parsed from ``name``.

    The pattern is matched once per row and each group extracted once; the
    poll time is then read from the extracted stamp. All five are null when
    the name does not follow the grammar.
    """
    ok = f"{prefix}_name_ok"
    staged = df.withColumn(ok, F.coalesce(name.rlike(SNAPSHOT_NAME), F.lit(False))).withColumns({
        f"{prefix}{part}": F.when(F.col(ok), F.regexp_extract(name, SNAPSHOT_NAME, i))
        for i, part in enumerate(NAME_PARTS[:4], start=1)
    })
    return staged.withColumn(f"{prefix}polled_at", wall_time_to_instant(F.col(f"{prefix}stamp"))).drop(ok)
