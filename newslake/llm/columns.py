"""Column expression helpers for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace (Java's ``\\s``). Null returns an empty array."""
    return F.array_remove(F.split(null_to_empty(text), r"\s+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Referencing ``value`` directly in a higher-order function's lambda would re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, in O(log n) passes.

    Each pass doubles the stride (Hillis-Steele). Appending to an accumulator instead would copy it for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan_levels(items: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))

    return bind(values, lambda items: F.aggregate(scan_levels(items), items, scan_step))
