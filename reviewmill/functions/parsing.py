"""Parsers for raw values from store listings and spreadsheet cells."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_add,
    lit,
    regexp_extract,
    replace,
    translate,
    try_make_timestamp,
    when,
)

# Month abbreviations used in Indonesian store listings, January to December.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "Mei",
    "Jun",
    "Jul",
    "Agu",
    "Sep",
    "Okt",
    "Nov",
    "Des",
)

SPREADSHEET_EPOCH = date(1899, 12, 30)


def parse_listing_date(text: Column) -> Column:
    """Parse a date like ``12 Agu 2014`` as UTC midnight; null if the format or date is invalid."""
    pattern = rf"\A(\d{{1,2}}) ({'|'.join(MONTHS)}) (\d{{4}})\z"
    day, month, year = (regexp_extract(text, pattern, group) for group in (1, 2, 3))
    month_number = array_position(lit(list(MONTHS)), month).cast("int")
    zero = lit(0)
    return try_make_timestamp(
        year.try_cast("int"),
        month_number,
        day.try_cast("int"),
        zero,
        zero,
        zero,
        lit("UTC"),
    )


def parse_megabytes(text: Column) -> Column:
    """Parse a size like ``48M`` or ``15,5M`` into bytes; null if invalid."""
    scientific = replace(translate(text, ",", "."), lit("M"), lit("E6"))
    return when(text.rlike(r"\A\d+(,\d+)?M\z"), scientific.try_cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse an integer or decimal number, ignoring surrounding spaces; null if invalid."""
    return when(
        text.rlike(r"\A *[+-]?(\d+(\.\d*)?|\.\d+) *\z"), text.try_cast("double")
    )


def integer_or_zero(cell: Column) -> Column:
    """Parse a cell as an integer, ignoring surrounding spaces; 0 if null or invalid."""
    return when(
        cell.rlike(r"\A *[+-]?\d{1,18} *\z"), cell.try_cast("bigint")
    ).otherwise(0)


def spreadsheet_date(serial: Column) -> Column:
    """Convert a spreadsheet serial day number to a date."""
    return date_add(lit(SPREADSHEET_EPOCH), serial.try_cast("int"))
