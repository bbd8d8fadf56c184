"""Byte counts as human-readable SI and IEC text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SI_UNITS = ("KB", "MB", "GB", "TB")
IEC_UNITS = ("KiB", "MiB", "GiB", "TiB")


def human_bytes(n: Column, base: int, units: tuple[str, ...]) -> Column:
    """Text of a byte count in the largest unit whose quotient is strictly above 1.

    The quotient is a double shown with exactly 2 decimals and no thousands
    separator; below the first unit the text is '<bytes> B'. Thresholds are
    compared as integers, not through logarithms.
    """
    text = F.concat(n.cast("string"), F.lit(" B"))
    for k, unit in enumerate(units, start=1):
        quotient = n.cast("double") / float(base ** k)
        shown = F.concat(F.regexp_replace(F.format_number(quotient, 2), ",", ""), F.lit(f" {unit}"))
        text = F.when(n > F.lit(base ** k), shown).otherwise(text)
    return text


def si_bytes(n: Column) -> Column:
    return human_bytes(n, 1000, SI_UNITS)


def iec_bytes(n: Column) -> Column:
    return human_bytes(n, 1024, IEC_UNITS)
