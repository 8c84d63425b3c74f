"""Scalar helpers for values as the movie service sends them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF_YEAR = 2022
MAX_VARCHAR = 255
MAX_TEXT_BYTES = 65_535


def age_from_birth_date(birth_date: Column | str, as_of_year: int = AS_OF_YEAR) -> Column:
    """Age in ``as_of_year`` from a birth date string, month and day ignored.

    The year is the first four characters when the date is longer than one
    character and those four characters are digits; anything else ('-',
    '', 'unknown', '12.05.1980', null) gives null.
    """
    c = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    head = F.substring(c, 1, 4)
    usable = (F.char_length(c) > 1) & head.rlike(r"^[0-9]{4}$")
    return F.when(usable, F.lit(as_of_year) - head.try_cast("int"))


def first_field(arr: Column | str, field: str) -> Column:
    """Field of the first array element; null for a null or empty array."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.get(c, 0)[field]


def too_long(c: Column | str, limit: int = MAX_VARCHAR) -> Column:
    """True when a string has more than ``limit`` characters."""
    c = F.col(c) if isinstance(c, str) else c
    return F.char_length(c) > limit


def too_many_bytes(c: Column | str, limit: int = MAX_TEXT_BYTES) -> Column:
    """True when a string is longer than ``limit`` UTF-8 bytes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.octet_length(c) > limit


def rounded_mean(total: Column, n: Column, places: int = 4) -> Column:
    """``total / n`` as a double rounded to ``places``; null when ``n`` is 0."""
    return F.round(F.try_divide(total.cast("double"), n.cast("double")), places)
