"""Numeric parsing for string columns. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslake.functions.text import as_column

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_SCIENTIFIC_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][+-]?\d++)?"


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def int_or_null(text: Column | str, data_type: str = "int") -> Column:
    """Cast an optionally signed digit string to ``data_type``: ``'007'`` returns 7 and ``'12.0'`` returns null."""
    return _cast_if_matches(text, _INTEGER_PATTERN, data_type)


def rounded_count(text: Column | str) -> Column:
    """Round a plain decimal string half up to an int, e.g. ``'1200.0'`` to 1200. Return null on 32-bit overflow."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "decimal(10,0)").try_cast("int")


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN and infinite floating-point values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def finite_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a double. Invalid or non-finite values return null."""
    return nan_to_null(_cast_if_matches(text, _SCIENTIFIC_PATTERN, "double"))
