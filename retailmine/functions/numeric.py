"""Numeric column expressions with the conventions the reports rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round the double value half to even at `places` decimals.

    Scales by 10^places and rounds with `rint`, so 3.125 gives 3.12 and
    1.015 (stored as 1.01499...) gives 1.01, as binary floating point dictates.
    """
    col = F.col(c) if isinstance(c, str) else c
    factor = float(10**places)
    return F.rint(col * F.lit(factor)) / F.lit(factor)


def scaled_zscore(c: Column | str, mean: float | None, sigma: float | None) -> Column:
    """(x - mean) / sigma with population sigma; a constant column scales to 0."""
    col = F.col(c) if isinstance(c, str) else c
    if mean is None:
        return F.lit(None).cast("double")
    if not sigma:
        return F.when(col.isNotNull(), F.lit(0.0))
    return (col - F.lit(mean)) / F.lit(sigma)


def scaled_minmax(c: Column | str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); a constant column scales to 0."""
    col = F.col(c) if isinstance(c, str) else c
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(col.isNotNull(), F.lit(0.0))
    return (col - F.lit(lo)) / F.lit(hi - lo)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime, independent of any time zone.

    Built from text: a Python datetime literal would first be read in the
    driver's local time zone and then shifted into the session's.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def fraction_key(part: str, whole: str, digits: int = 4) -> Column:
    """A key that orders the fractions part / whole, between 0 and 1, exactly, for counts below 2^40.

    It holds the first digits of the fraction to the base of 2^20; two different
    fractions of such counts differ within the first four.
    """
    rest, found = F.col(part).cast("long"), []
    for _ in range(digits):
        scaled = F.shiftleft(rest, 20)
        found.append(F.floor((scaled - F.pmod(scaled, F.col(whole))) / F.col(whole)))
        rest = F.pmod(scaled, F.col(whole).cast("long"))
    return F.array(*found)
