"""Tests for column expressions against hand-picked values and Python's standard library parsers.

The malformed cells and records in this module are synthetic.
"""

import ast
import csv
import io
import json
import warnings
from datetime import UTC, date, datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from newslake.functions import dates, numbers, serialized, text
from newslake.operators.history import decode_cells
from newslake.schemas import HEADLINE_SCHEMA, KEYWORD_SCHEMA
from tests.support import make_df, collect_dicts

# Each example runs a Spark job over many values, which is too slow for shrinking.
batch_example_settings = settings(
    max_examples=12,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
edge_case_text = st.lists(
    st.sampled_from([*"'\"\\,\n\r }]", "None", "True", "\\x41"]) | st.text(max_size=3)
).map("".join)
scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-9e99, 9e99)
    | st.binary(max_size=2)
    | edge_case_text
)
any_literal = st.recursive(
    scalars | st.sets(scalars),
    lambda inner: st.tuples(inner) | st.dictionaries(scalars, inner),
    max_leaves=4,
)


def apply(spark, function, values, data_type="string"):
    df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [
        row["out"]
        for row in collect_dicts(
            df.select("n", function("value").alias("out")).orderBy("n")
        )
    ]


def decoded(spark, cells, data_type=HEADLINE_SCHEMA):
    df = make_df(spark, "n int, cell string", list(enumerate(cells)))
    parsed_cols = (
        parse("cell", data_type)
        for parse in (serialized.plain_literal, serialized.any_literal)
    )
    rows = collect_dicts(df.withColumn("out", F.coalesce(*parsed_cols)))
    return [row["out"] for row in sorted(rows, key=lambda row: row["n"])]


def decode_headlines(spark, cells):
    return [headline and headline["main"] for headline in decoded(spark, cells)]


def check(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_iso_instant_requires_valid_datetime_with_offset(spark):
    expected = datetime(2024, 5, 1, 3, 30, tzinfo=UTC)
    valid = [
        "2024-04-30T23:30:00-0400",
        "2024-05-01 09:00:00+05:30",
        "2024-05-01T03:30:00Z",
    ]
    invalid = [
        "2024-05-01T03:30:00",
        "2024-05-01",
        "2023-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "",
        None,
    ]
    invalid += [
        "2024-05-01T24:00:00Z",
        " 2024-05-01T03:30:00Z",
        "2024-05-01T03:30:00Z\n",
        "2024-05-01T03:30:00.5Z",
    ]
    check(
        spark,
        dates.iso_instant,
        dict.fromkeys(valid, expected) | dict.fromkeys(invalid),
    )


def test_leading_date_ignores_offset(spark):
    cases = {
        "2024-04-30T23:30:00-0400": date(2024, 4, 30),
        "2024-02-29": date(2024, 2, 29),
    }
    check(
        spark,
        dates.leading_date,
        cases | dict.fromkeys(["2023-02-29", "2024-4-30", "0000-00-00", "soon", None]),
    )


def test_timestamps_are_formatted_in_utc_even_in_dst_gap(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC): "2024-03-10T02:30:00Z",
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC): "1969-12-31T23:59:59Z",
        datetime(2024, 1, 1, tzinfo=UTC): "2024-01-01T00:00:00Z",
        None: None,
    }
    check(spark, dates.utc_text, cases, "timestamp")
    month_cases = {
        timestamp: formatted and formatted[:7] for timestamp, formatted in cases.items()
    }
    check(
        spark,
        lambda value: dates.format_month(dates.utc_month(value)),
        month_cases,
        "timestamp",
    )


def test_rounded_count_rounds_half_up_and_returns_null_for_invalid_input(spark):
    cases = {
        "1200.0": 1200,
        "0.0": 0,
        "100": 100,
        "812.5": 813,
        "812.49": 812,
        "2147483647.4": 2**31 - 1,
    }
    invalid = ["", "n/a", "NaN", "1e3", " 7", "2147483647.5", "9" * 60]
    check(spark, numbers.rounded_count, cases | dict.fromkeys(invalid))


def test_int_or_null_accepts_only_optional_sign_and_ascii_digits(spark):
    invalid = ["12.0", "B4", "\u0663", "2147483648", "", None]
    check(
        spark,
        numbers.int_or_null,
        {"007": 7, "-3": -3, "+4": 4} | dict.fromkeys(invalid),
    )


def test_non_finite_and_invalid_numbers_become_null(spark):
    invalid = ["NaN", "inf", "-Infinity", "1e999", "1d", "0x10", "", None]
    check(
        spark,
        numbers.finite_number,
        {"812.5": 812.5, "1e3": 1000.0, "-.5": -0.5} | dict.fromkeys(invalid),
    )
    assert apply(spark, numbers.nan_to_null, [float("nan"), 1.5], "double") == [
        None,
        1.5,
    ]


def test_folding_ignores_case_and_accents_but_not_spaces_or_punctuation(spark):
    equivalent_groups = [
        ["Ren\u00e9e", "RENE\u0301E", "renee"],
        ["Stra\u00dfe", "STRASSE"],
    ]
    equivalent_groups += [["\u039f\u03b4\u03cc\u03c2", "\u039f\u0394\u039f\u03a3"]]
    distinct_names = ["O'Neil", "ONeil", "O Neil", "O\u00a0Neil", "O Neil "]
    assert [
        len(set(apply(spark, text.fold_case_and_accents, names)))
        for names in equivalent_groups
    ] == [1, 1, 1]
    assert len(set(apply(spark, text.fold_case_and_accents, distinct_names))) == len(
        distinct_names
    )


def test_strip_last_character_removes_full_code_point(spark):
    check(
        spark,
        text.strip_last_character,
        {"art/1\r": "art/1", "\u00e9\U0001f600": "\u00e9", "": "", None: None},
    )


def test_strict_json_rejects_malformed_input_and_trailing_content(spark):
    schema = StructType.fromDDL("a int, b string")
    valid = {
        '{"a": 1, "b": "\\u00e9"}': {"a": 1, "b": "\u00e9"},
        ' {\n"b": "x", "a": "junk"}\n': {"a": None, "b": "x"},
    }
    malformed = [
        '{"a": 1',
        '{"a": 1} more',
        '{"a": 1}}',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        '{"a": 1, "b": "cut',
        "",
        None,
    ]
    malformed += ['{"a": 1},"x":1', '{"a": 1},"value":{"a": 2}', '{"a": 1, "c": NaN}']
    check(
        spark,
        lambda value: serialized.parse_json_strict(value, schema),
        valid | dict.fromkeys(malformed),
    )


def test_strict_json_rejects_every_truncated_body(spark):
    body = json.dumps(
        {"a": [{"b": [1, {"c": "}]"}], "d": {"e": None}}, {"b": []}], "z": {"y": 12}}
    )
    schema = StructType.fromDDL("a array<struct<b: array<string>, d: struct<e: int>>>")
    prefixes = [body[:n] for n in range(len(body) + 1)]
    parsed = apply(
        spark, lambda value: serialized.parse_json_strict(value, schema), prefixes
    )
    assert [n for n, value in enumerate(parsed) if value] == [len(body)]


@batch_example_settings
@given(
    st.lists(
        st.fixed_dictionaries(
            {name: st.none() | edge_case_text for name in HEADLINE_SCHEMA.names}
        ),
        min_size=8,
    )
)
def test_python_literal_round_trip(spark, headlines):
    with_extra_keys = [
        {"live": False, **headline, "more": [True, 1.5e-7]} for headline in headlines
    ]
    cells = [*map(repr, with_extra_keys), *map(ascii, with_extra_keys)]
    assert (
        apply(
            spark,
            lambda cell: serialized.parse_simple_literal(cell, HEADLINE_SCHEMA),
            cells,
        )
        == headlines * 2
    )


@batch_example_settings
@given(
    st.lists(
        st.tuples(edge_case_text, st.dictionaries(scalars, any_literal, max_size=2)),
        min_size=8,
    )
)
def test_extra_keys_do_not_break_decoding(spark, cases):
    cells = [repr(extra | {"main": title}) for title, extra in cases]
    assert decode_headlines(spark, cells) == [title for title, _ in cases]


def test_uncommon_literal_syntax_is_accepted_or_rejected_as_in_python(spark):
    valid = [
        r"{'main': 'a\N{BULLET}b'}",
        "{'main': u'a'}",
        r"{'main': r'\n'}",
        "{'main': 'a' \"b\"}",
        "({'main':''})",
    ]
    valid += [
        f"{{'main': 'a', {extra}}}"
        for extra in ("'x': (1, 2)", "'x': {1}", "'x': 1.", "1: 2", "'x': 0x1F")
    ]
    invalid = [
        "{'main': 'a'}, 'x': 1",
        "{'main': 'a'},",
        "{'main': 'a\rb'}",
        "\n {'main': 'a'}",
        "{'main'}",
        "{[]: 1}",
    ]
    cases = {cell: ast.literal_eval(cell)["main"] for cell in valid} | dict.fromkeys(
        invalid
    )
    assert dict(zip(cases, decode_headlines(spark, cases))) == cases


def test_byline_accepts_dict_or_list_of_dicts_but_not_tuple(spark):
    byline = "{'original': 'By A'}"
    cases = {
        byline: "By A",
        f"[{byline}, {{}}]": "By A",
        f" {byline}": "By A",
        "[]": None,
        f"{byline}, {byline}": "?",
        "[1]": "?",
    }
    decoded_df = decode_cells(
        make_df(spark, "cell string, byline string", [(cell, cell) for cell in cases]),
        ["byline"],
    )
    assert (
        dict(
            decoded_df.selectExpr(
                "cell", "if(undecodable_byline = cell, '?', byline.original)"
            ).collect()
        )
        == cases
    )


@pytest.mark.parametrize(
    "title",
    [
        r"'\a\b\f\v\0\101\777'",
        r"'\d \/ \"'",
        "'one \\\ntwo'",
        "'raw\ttab'",
        r"'\U0001F600\U00000027\x22\x5c'",
        r"'\\x41\\'",
    ],
)
def test_non_canonical_escapes_match_literal_eval(spark, title):
    cell = f"{{ 'main' : {title} ,\n }}"
    with warnings.catch_warnings(action="ignore"):
        expected = ast.literal_eval(cell)["main"]
    assert apply(
        spark,
        lambda value: serialized.parse_simple_literal(value, HEADLINE_SCHEMA)["main"],
        [cell],
    ) == [expected]


def test_array_cell_must_be_exactly_one_list_of_dicts(spark):
    valid = repr(
        [
            {
                "name": "subject",
                "value": "Options: None, it's }]",
                "rank": 1,
                "major": None,
            }
        ]
    )
    malformed = [valid[:n] for n in range(len(valid))] + [
        valid + " and more",
        valid + "]",
        f"{valid}, {valid}",
    ]
    malformed += ["12", "None", "[None]", "['a']", "[[]]", "[,]"]
    malformed += ["{'name': 'a'}", "[{'name': null}]", r"[{'name': '\xZ'}]"]
    cases = {
        valid: ast.literal_eval(valid),
        "[]": [],
        "[{}]": [dict.fromkeys(KEYWORD_SCHEMA.names)],
    }
    cases |= dict.fromkeys(malformed)
    assert dict(zip(cases, decoded(spark, cases, ArrayType(KEYWORD_SCHEMA)))) == cases


def test_very_long_cells_are_decoded_without_truncation(spark):
    keywords = [
        {"name": 'it\'s "x"\u00a0' * 20_000, "value": None, "rank": 0, "major": "N"}
    ]
    keywords += [
        {"name": "subject", "value": None, "rank": rank, "major": "N"}
        for rank in range(20_000)
    ]
    assert decoded(spark, [repr(keywords)], ArrayType(KEYWORD_SCHEMA)) == [keywords]


@batch_example_settings
@given(st.lists(st.tuples(edge_case_text, edge_case_text, edge_case_text), min_size=8))
def test_csv_round_trip(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [*records, ('"\0', 'long "quoted",\n' * 20_000, "")]
    parsed = apply(
        spark,
        lambda value: serialized.parse_csv_strict(value, "abc"),
        list(map(to_csv_line, records)),
    )
    assert parsed == [
        {name: field or None for name, field in zip("abc", fields)}
        for fields in records
    ]


def test_strict_csv_requires_exact_field_count_and_closed_quotes(spark):
    malformed = ["a,b", "a,b,c,d", 'a,b,"c', 'a,"b"x,c', "a,b\n,c", "", None]
    check(
        spark,
        lambda value: serialized.parse_csv_strict(value, "abc"),
        dict.fromkeys(malformed),
    )
