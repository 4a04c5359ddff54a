"""Lenient readers for the text columns of uploaded sales lines.

Every reader returns NULL for text it cannot read instead of failing, so a
single bad upload never stops a job; the cleaning operators turn those NULLs
into quarantine reasons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a plain decimal number may hold: digits, sign, dot and exponent mark.
NUMBER_CHARS = "0123456789+-.eE"

# Sale dates: 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS'.
SALE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double: spaces around allowed, dot decimal, optional sign and exponent.

    Comma decimals, words, empty text and non-finite results give NULL.
    """
    text = F.trim(_col(c))
    value = text.try_cast("double")
    # The cast alone would also accept 'NaN', 'Infinity', '1d' or hex floats;
    # allowing only these characters leaves exactly sign, digits, dot and exponent.
    plain = F.translate(text, NUMBER_CHARS, "") == F.lit("")
    return F.when(plain & (F.abs(value) < F.lit(float("inf"))), value)


def parse_sale_time(c: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ for 'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD HH:MM:SS'.

    The cast rejects impossible calendar dates and times of day, so
    '2023-02-30' and '0000-00-00 00:00:00' give NULL like any other junk.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(SALE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def customer_key(c: Column | str) -> Column:
    """Customer id text to its grouping key: the integer part of the number, as text.

    '17', ' 17', '017' and '17.0' all give '17'; text that is not a finite
    number gives NULL.
    """
    text = F.trim(_col(c))
    # The digits are taken from the text, so ids of any length stay exact; only exponents need a number.
    digits = F.regexp_extract(text, r"^[+-]?0*([0-9]+)(\.[0-9]*)?\z", 1)
    signed = F.when(text.startswith("-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)
    integer_part = text.try_cast("decimal(38,18)").try_cast("bigint").cast("string")
    return F.when(parse_number(c).isNotNull(), F.when(digits != "", signed).otherwise(integer_part))


def country_key(c: Column | str) -> Column:
    """Country text in upper case, so 'SPAIN' and 'Spain' name one market."""
    return F.upper(_col(c))
