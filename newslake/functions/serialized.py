"""Strict parsing of JSON payloads, Python literals and CSV records.

Spark's built-in parsers are permissive: they ignore trailing text after a JSON value and accept unclosed
quotes. These expressions add the validation needed to distinguish well-formed values from malformed ones.
"""

import ast
import json
import warnings
from collections.abc import Callable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from newslake.functions.text import any_of, as_column
from newslake.schemas import INT, record

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PYTHON_STRING_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
}

# Possessive quantifiers keep matching linear and prevent stack overflows on long input.
_QUOTED_STRING_PATTERN = r"""'(?:[^'\\\n]++|\\.)*+'|"(?:[^"\\\n]++|\\.)*+\""""
_NEXT_KEYWORD_PATTERN = rf"(?s)\G((?:[\s,:\[\]{{}}\d.eE+-]++|{_QUOTED_STRING_PATTERN})*+)(?:None|True|False)"
_TRAILING_COMMA_PATTERN = (
    rf"""(?s)({_QUOTED_STRING_PATTERN}|['"].*+|[\[{{]\s*+,)|,(?=\s*+[\]}}])"""
)
_ESCAPE_OR_TEXT_PATTERN = (
    r"(?s)[^\\]++|\\(?:x\p{XDigit}{2}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|[0-7]{1,3}|.?)"
)
# The JSON parser treats raw carriage returns, NUL characters and surrounding whitespace differently from Python.
_PYTHON_FALLBACK_CHARS = ("\r", "\0")
_BRACKETED_PATTERN = r"(?s)\A[\[{].*+(?<=[\]}])"
_NEXT_CSV_FIELD_PATTERN = r'\G,("(?:[^"]++|"")*+"|(?!")[^,\n]*+)(?=,|\z)'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _wrap_in_envelope(text: Column | str, sentinel: str) -> Column:
    """Wrap text in a JSON object that has exactly the two envelope keys only if the text is a single value."""
    return F.concat(F.lit('{"value":'), text, F.lit(f',"_after_value":[{sentinel}]}}'))


def _parse_envelope(
    envelope: Column,
    data_type: DataType,
    options: dict[str, str],
    mistyped: Column | None = None,
) -> Column:
    """Parse the value in an envelope, returning null if it is malformed or followed by trailing text.

    The parser also flags type mismatches as corrupt records. Only flagged records are parsed a second time,
    skipping the value, to distinguish type mismatches from syntax errors.
    """
    options = options | {"columnNameOfCorruptRecord": "damage"}
    schema = record(
        ["value", "_after_value", "damage"],
        value=data_type,
        _after_value=ArrayType(INT),
    )

    def is_valid(parsed: Column) -> Column:
        return parsed["_after_value"].isNotNull() & parsed["damage"].isNull()

    def parse(text: Column) -> Column:
        def get_value(row: Column) -> Column:
            well_formed = _evaluate_once(
                F.from_json(text, schema[1:], options), is_valid
            )
            return F.when(is_valid(row), row["value"]).when(
                well_formed, row["value"] if mistyped is None else mistyped
            )

        return F.when(
            F.array_size(F.json_object_keys(text)) == 2,
            _evaluate_once(F.from_json(text, schema, options), get_value),
        )

    return _evaluate_once(envelope, parse)


def parse_json_strict(
    text: Column | str, data_type: DataType, mistyped: Column | None = None
) -> Column:
    """Parse text as ``data_type``, returning null unless it is exactly one complete JSON value.

    Fields with a type mismatch become null. If ``mistyped`` is given, it replaces the entire result in that case.
    """
    return _parse_envelope(
        _wrap_in_envelope(text, "null"), data_type, _STRICT_JSON_OPTIONS, mistyped
    )


def parse_variant_strict(text: Column | str) -> Column:
    """Parse text as a schemaless variant, returning null unless it is exactly one complete JSON value."""

    def parse(envelope: Column) -> Column:
        is_valid = F.json_object_keys(envelope) == F.lit(["value", "_after_value"])
        return F.when(is_valid, F.try_parse_json(text))

    return _evaluate_once(_wrap_in_envelope(text, "null"), parse)


def _to_json_escape(piece: Column) -> Column:
    """Convert a Python escape sequence to JSON. Plain text and escapes common to both are left unchanged."""
    hex_digits = F.substring(piece, 3, 8)
    octal_as_hex = F.lpad(F.conv(F.substring(piece, 2, 3), 8, 16), 4, "0")
    return (
        F.when(piece.rlike(r"""\A(?:[^\\]|\\[\\'"bfnrtuxUN]?\z)"""), piece)
        .when(piece.startswith("\\x"), F.concat(F.lit("\\u00"), hex_digits))
        .when(
            piece.startswith("\\U0000"),
            F.concat(F.lit("\\u"), F.substring(hex_digits, 5, 4)),
        )
        .when(piece.startswith("\\U"), F.decode(F.unhex(hex_digits), "UTF-32"))
        .when(piece.rlike(r"\A\\[0-7]"), F.concat(F.lit("\\u"), octal_as_hex))
        .when(piece == "\\a", "\a")
        .when(piece == "\\v", "\v")
        .when(piece == "\\\n", "")
        .otherwise(F.concat(F.lit("\\"), piece))
    )


def parse_simple_literal(cell: Column | str, data_type: DataType) -> Column:
    """Parse a ``repr``-style literal of dicts, lists, strings and numbers as ``data_type``; otherwise return null.

    A single left-to-right scan replaces each unquoted ``None`` with JSON null. ``True`` and ``False`` also become
    null, since no schema field is boolean. Quoted strings are skipped, so a title like ``'Options: None left'`` is
    preserved. The scan stops at any unsupported token, leaving the envelope's ``None`` sentinel in place so that
    parsing fails.
    """
    cell = as_column(cell)
    tokens = F.regexp_extract_all(
        F.regexp_replace(cell, _TRAILING_COMMA_PATTERN, "$1"),
        F.lit(_ESCAPE_OR_TEXT_PATTERN),
        0,
    )
    needs_normalizing = cell.contains("\\") | cell.rlike(r",\s*+[\]}]")
    normalized = F.when(
        needs_normalizing, F.array_join(F.transform(tokens, _to_json_escape), "")
    ).otherwise(cell)
    envelope = F.regexp_replace(
        _wrap_in_envelope(normalized, "None"), _NEXT_KEYWORD_PATTERN, "$1null"
    )
    is_simple = cell.rlike(_BRACKETED_PATTERN) & ~any_of(
        map(cell.contains, _PYTHON_FALLBACK_CHARS)
    )
    return F.when(
        is_simple, _parse_envelope(envelope, data_type, _PYTHON_STRING_OPTIONS)
    )


def _conform_to_schema(value: object, data_type: DataType) -> object:
    """Project a Python value onto ``data_type``, replacing parts with a mismatched structure with ``None``."""
    if isinstance(data_type, StructType):
        fields = data_type.fields if isinstance(value, dict) else None
        return fields and {
            field.name: _conform_to_schema(value.get(field.name), field.dataType)
            for field in fields
        }
    if isinstance(data_type, ArrayType):
        return (
            [_conform_to_schema(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    return value if type(value) in (str, int, float) else None


def _literal_to_json(cell: str | None, data_type: DataType) -> str | None:
    try:
        value = _conform_to_schema(ast.literal_eval(cell), data_type) if cell else None
        return None if value is None else json.dumps(value)
    except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
        return None


def parse_literal_with_udf(cell: Column | str, data_type: DataType) -> Column:
    """Parse a Python literal as ``data_type`` with ``ast.literal_eval``. Invalid or mismatched input returns null.

    Every non-null cell is sent to a Python worker, so use this only for cells that ``parse_simple_literal`` rejects.
    """

    @F.arrow_udf(StringType())
    def as_json(cells: pa.Array) -> pa.Array:
        with warnings.catch_warnings(action="ignore"):
            return pa.array(
                [_literal_to_json(text, data_type) for text in cells.to_pylist()],
                pa.string(),
            )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF into downstream filters.
    return F.from_json(as_json.asNondeterministic()(F.make_valid_utf8(cell)), data_type)


def _null_if_type_mismatch(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return _evaluate_once(
            value, lambda items: F.when(F.forall(items, F.isnotnull), items)
        )
    return value


@cache
def plain_literal(cell: str, data_type: DataType) -> Column:
    """Apply ``parse_simple_literal`` to a SQL expression. An array becomes null if any element has the wrong type."""
    return _null_if_type_mismatch(
        parse_simple_literal(F.expr(cell), data_type), data_type
    )


def any_literal(cell: str, data_type: DataType) -> Column:
    """Like ``plain_literal``, but use ``parse_literal_with_udf`` to handle tuples, named escapes or malformed cells."""
    return _null_if_type_mismatch(
        parse_literal_with_udf(F.expr(cell), data_type), data_type
    )


def split_csv_fields(line: Column | str) -> Column:
    """Split a CSV record into an array of fields, or return null if it is malformed. Empty fields become null.

    Quoted fields may contain commas, line breaks and doubled quotes. Backslashes are literal. Matching stops at
    the first malformed field, so joining the fields reproduces the line only if the record is valid.
    """

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unquoted).otherwise(field),
        )

    def unquote_if_valid(fields: Column) -> Column:
        return F.when(
            F.array_join(fields, ",") == as_column(line), F.transform(fields, unquote)
        )

    return _evaluate_once(
        F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(_NEXT_CSV_FIELD_PATTERN), 1
        ),
        unquote_if_valid,
    )


def parse_csv_strict(line: Column | str, field_names: Sequence[str]) -> Column:
    """Parse a CSV record into a struct with ``split_csv_fields``. Return null unless it has one value per field name."""

    def to_struct(values: Column) -> Column:
        fields = (values[index].alias(name) for index, name in enumerate(field_names))
        return F.when(F.array_size(values) == len(field_names), F.struct(*fields))

    return _evaluate_once(split_csv_fields(line), to_struct)


def to_csv_record(fields: Sequence[Column | str]) -> Column:
    """Serialize fields as a CSV record that ``split_csv_fields`` can parse, quoting only where necessary."""

    def format_field(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return (
            F.when(field.isNull(), "")
            .when(field.rlike(r'[",\r\n\uFEFF]'), quoted)
            .otherwise(field)
        )

    return F.concat_ws(
        ",", *(format_field(as_column(field).cast("string")) for field in fields)
    )
