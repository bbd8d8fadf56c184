"""Temperature conversions and exact linear interpolation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def kelvin_to_fahrenheit(kelvin: Column) -> Column:
    """(K - 273.15) * 9/5 + 32 in exact decimal arithmetic, unrounded."""
    return (kelvin.cast("decimal(7,2)") - F.lit(Decimal("273.15"))) * 9 / 5 + 32


def kelvin_to_fahrenheit_2dp(kelvin: Column) -> Column:
    """Degrees F rounded to 2 places, half away from zero, as decimal(7,2)."""
    return F.round(kelvin_to_fahrenheit(kelvin), 2).cast("decimal(7,2)")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of an instant, rounded down."""
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000


def interpolate_hundredths(s: Column, s0: Column, s1: Column, y0: Column, y1: Column) -> Column:
    """y0 + (s - s0)(y1 - y0)/(s1 - s0) in hundredths, exact, rounded half away from zero.

    ``y0`` and ``y1`` are 2-place values; ``s``, ``s0`` and ``s1`` whole seconds
    with s0 < s1. Works in 64-bit integers, so no rounding happens before the last step.
    """
    h0 = F.round(y0 * 100).cast("long")
    h1 = F.round(y1 * 100).cast("long")
    d = s1 - s0
    n = h0 * d + (s - s0) * (h1 - h0)
    num = (F.abs(n) * 2 + d).cast("decimal(20,0)")
    q = F.floor(num / (d * 2).cast("decimal(20,0)")).cast("long")
    return F.when(n >= 0, q).otherwise(-q)
