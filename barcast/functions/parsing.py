"""Strict string parsers. Each returns null for invalid input that a cast would coerce or raise on."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, when

SPACE = r"\p{IsWhite_Space}"
PADDED_DAY = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
LENIENT_DAY = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER = r"\A[+-]?\d++\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string."""
    return coalesce(
        regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", ""), lit("")
    )


def parse_day(text: Column, pattern: str = PADDED_DAY) -> Column:
    """Parse a valid year-first calendar date that matches `pattern`."""
    return when(text.rlike(pattern), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, with an optional sign and exponent, as a double."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(INTEGER), text.try_cast("bigint"))
