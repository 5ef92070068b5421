"""String predicates and normalization helpers."""

import operator
import unicodedata
from collections.abc import Iterable
from functools import cache, reduce
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column or table name for use in SQL, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def make_unique_column_names(names: Iterable[str | None]) -> list[str]:
    """Make column names unique: empty names become ``column``, and case-insensitive duplicates get a numeric suffix."""
    used_names: dict[str, str] = {}
    for name in names:
        base_name = name or "column"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())


def is_filled(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as non-empty, and the result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def strip_last_character(text: Column | str) -> Column:
    """Remove the last character of a string, including a multibyte one."""
    return F.left(text, F.length(text) - 1)


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return accented Latin, Greek and Cyrillic letters and their base letters as two strings for ``F.translate``."""
    base_letters = {}
    for letter in map(chr, [*range(0x00C0, 0x0500), *range(0x1E00, 0x2000)]):
        decomposed = unicodedata.normalize("NFD", letter)
        if letter.isalpha() and len(decomposed) > 1:
            base_letters[letter] = decomposed[0]
    return "".join(base_letters), "".join(base_letters.values())


def fold_case_and_accents(text: Column | str) -> Column:
    """Build a case- and accent-insensitive comparison key, handling both composed and decomposed accents.

    Unlike an accent-insensitive collation, this keeps all whitespace and punctuation characters distinct.
    ASCII-only strings skip the expensive accent removal.
    """
    text = as_column(text)
    unaccented = F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_mapping()), "[\u0300-\u036f]", ""
    )
    return F.upper(
        F.when(F.octet_length(text) == F.length(text), text).otherwise(unaccented)
    )
