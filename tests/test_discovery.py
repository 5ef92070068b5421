"""Tests for JSON and CSV schema inference against a pure-Python reference. All bodies and files are synthetic."""

import csv
import json
import math
import re
from collections import defaultdict
from contextlib import suppress
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newslake.jobs import discovery
from newslake.operators.inference import MISSING_VALUES
from newslake.schemas import DELIVERY_TABLES, DOCUMENT_FIELDS
from newslake.sources.deliveries import read_deliveries
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def parse_valid_bodies(pages: list[dict]):
    def reject_constant(constant: str):
        raise ValueError(constant)

    for page in pages:
        with suppress(ValueError):
            yield page["poll_id"], json.loads(
                page["body"] or "", parse_constant=reject_constant
            )


def compute_expected_field_stats(pages: list[dict]) -> list[tuple]:
    poll_ids_by_field = defaultdict(list)

    def walk(poll_id: int, path: str, value) -> None:
        poll_ids_by_field[path, JSON_TYPES.get(type(value), "number")].append(poll_id)
        for key in value if isinstance(value, dict) else []:
            walk(poll_id, f"{path}.{key}", value[key])
        for element in value if isinstance(value, list) else []:
            walk(poll_id, f"{path}[]", element)

    for poll_id, body in parse_valid_bodies(pages):
        walk(poll_id, "$", body)
    return sorted(
        (*key, len(ids), len(set(ids)), min(ids), max(ids))
        for key, ids in poll_ids_by_field.items()
    )


def make_pages(spark, *bodies):
    texts = (
        (
            body
            if isinstance(body, str | None)
            else json.dumps({"response": {"docs": body}})
        )
        for body in bodies
    )
    pages = [{"poll_id": poll_id, "body": text} for poll_id, text in enumerate(texts)]
    return pages, make_df(spark, DELIVERY_TABLES["daily_pages"], pages)


def read_flattened_rows(results) -> list[dict]:
    """Return the flattened table's document fields as parsed JSON, omitting nulls."""
    flat_df = results.read(discovery.FLAT_DOCUMENTS_TABLE).orderBy(
        "poll_id", "position"
    )
    json_df = flat_df.drop("poll_id", "fetched_at", "position").select(
        F.to_json(F.struct("*"))
    )
    return [json.loads(text, parse_float=Decimal) for [text] in json_df.collect()]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_discovers_every_json_path_in_feed(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pages = pq.read_table(f"{data_dir}/daily_pages.parquet").to_pylist()
    assert collect_sorted_tuples(
        discovery.discover_feed_fields(spark, data_dir)
    ) == compute_expected_field_stats(pages)


def test_discovery_matches_python_for_special_keys_deep_nesting_and_malformed_json(
    spark, results
):
    nested_json = '{"a": [' * 11 + "1, {}, [], null" + "]}" * 11
    special_keys_json = '{"a.b": 1, "a": {"b": "1", "B": true}, "": {"[]": 2.5}, "\\u00e9\\"": [[1e3]], "`": "null"}'
    malformed = [
        None,
        "",
        "{} x",
        "{}{}",
        '1, "b": 2',
        '1], "_after_value": [1',
        "{'a': 1}",
        "[NaN]",
        '{"a": 1',
    ]
    pages, pages_df = make_pages(
        spark,
        nested_json,
        special_keys_json,
        " 7 ",
        '"text"',
        "null",
        "[]",
        [json.loads(nested_json)],
        *malformed,
    )
    assert collect_sorted_tuples(
        discovery.discover_fields(results, pages_df)
    ) == compute_expected_field_stats(pages)
    assert read_flattened_rows(results) == [json.loads(nested_json)]


def test_flattened_table_preserves_all_sample_values(spark, results, sample_dir):
    def drop_nulls(value):
        if isinstance(value, dict):
            return {
                key: drop_nulls(member)
                for key, member in value.items()
                if member is not None
            }
        return list(map(drop_nulls, value)) if isinstance(value, list) else value

    def flatten(document: dict, prefix: str = "") -> dict:
        parts = (
            flatten(v, f"{prefix}{k}_") if isinstance(v, dict) else {prefix + k: v}
            for k, v in document.items()
        )
        return {name: value for part in parts for name, value in part.items()}

    discovery.discover_fields(
        results, read_deliveries(spark, sample_dir, "daily_pages")
    )
    bodies = parse_valid_bodies(
        pq.read_table(f"{sample_dir}/daily_pages.parquet")
        .sort_by("poll_id")
        .to_pylist()
    )
    documents = [
        doc
        for _, body in bodies
        for doc in (body.get("response") or {}).get("docs") or []
    ]
    assert read_flattened_rows(results) == [
        flatten(drop_nulls(document)) for document in documents
    ]
    dtypes = dict(results.read(discovery.FLAT_DOCUMENTS_TABLE).dtypes)
    assert dtypes["word_count"] == "bigint" and dtypes["multimedia"].startswith(
        "array<struct<height:bigint"
    )


def test_flattening_is_lossless_with_mixed_types_and_name_collisions(spark, results):
    first = {
        "n": 2**60 + 1,
        "mixed": "1",
        "by": {"name": "Lim"},
        "by_name": "own",
        "list": [1, "a"],
        "Position": 9,
    }
    second = {
        "n": 0.5,
        "mixed": 1,
        "by": [],
        "N": 10**30,
        "list": [{"k": 1, "K": 2}],
        "a.b`": {"'\"": True},
        "e": {},
    }
    discovery.discover_fields(results, make_pages(spark, [first, 7], [second])[1])
    rows = read_flattened_rows(results)
    assert [row.pop("entry") for row in rows] == [first, 7, second]
    assert rows == [
        {"n_2": 2**60 + 1, "by_name": "Lim", "by_name_2": "own", "Position_2": 9}
        | {name: first[name] for name in ("mixed", "by", "list")},
        {},
        {"n_2": 0.5, "a.b`_'\"": True}
        | {name: second[name] for name in ("mixed", "by", "N", "list", "e")},
    ]


def test_retains_full_document_when_max_fields_is_exceeded(spark, results):
    documents = [{"_id": str(n), "votes": {f"reader{n}": n}} for n in range(9)]
    discovery.discover_fields(
        results,
        make_pages(spark, *([document] for document in documents))[1],
        max_fields=4,
    )
    assert [(row["_id"], row["entry"]) for row in read_flattened_rows(results)] == [
        (doc["_id"], doc) for doc in documents
    ]


def parse_cell(cell: str, data_type: str):
    text = cell.strip(" ")
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    with suppress(ValueError):
        number = int(text) if data_type == "bigint" else float(text)
        in_range = (
            -(2**63) <= number < 2**63
            if data_type == "bigint"
            else math.isfinite(number)
        )
        return number if in_range and re.fullmatch(r"[0-9+\-.eE]+", text) else None


def build_column_descriptions(columns: dict[str, list]) -> list[dict]:
    rows = []
    for position, (name, cells) in enumerate(columns.items(), start=1):
        non_missing = [cell for cell in cells if cell not in (None, *MISSING_VALUES)]
        parsed = {
            dtype: [parse_cell(cell, dtype) for cell in non_missing]
            for dtype in ("bigint", "double", "boolean")
        }
        inferred_type = next(
            (dtype for dtype in parsed if non_missing and None not in parsed[dtype]),
            "string",
        )
        numbers = (
            list(map(float, parsed[inferred_type]))
            if inferred_type in ("bigint", "double")
            else []
        )
        row = {
            "column_name": name,
            "position": position,
            "missing_count": len(cells) - len(non_missing),
        }
        row |= {f"{dtype}_misfits": parsed[dtype].count(None) for dtype in parsed} | {
            "inferred_type": inferred_type
        }
        row["stored_nulls"] = (
            sum(not cell for cell in cells)
            if inferred_type == "string"
            else row["missing_count"]
        )
        rows.append(
            row
            | {
                "min_value": min(numbers, default=None),
                "max_value": max(numbers, default=None),
            }
        )
    return rows


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_infers_history_column_types_from_all_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = pq.read_table(
        f"{data_dir}/archive_rows.parquet", columns=list(DOCUMENT_FIELDS)
    ).to_pydict()
    assert_same_rows(
        discovery.infer_archive_types(spark, data_dir),
        build_column_descriptions(columns),
    )


def test_csv_load_preserves_all_columns_and_last_row_can_widen_type(results, tmp_path):
    columns = {
        "count": [" +7 ", "-9223372036854775808", "NA", "007"],
        "Count_2": ["1", "2", "", "9223372036854775808"],
        "a.b`,\nc": ["1e3", ".5", "nan", "-2."],
        "column": ["TRUE", " false", "None", "True"],
        "late": ["1", "2", "null", "1e999"],
        "text": ['two\r\n"lines"', " ", "N/A", "٣"],
        "suffixes": ["1d", "0x1", "1\t", "Infinity"],
        "nothing": ["", "NULL", "", ""],
    }
    with open(tmp_path / "any.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                ["count", "Count", "a.b`,\nc", "", *list(columns)[4:]],
                *zip(*columns.values()),
            ]
        )
    assert_same_rows(
        discovery.load_typed_csv(results, "any", str(tmp_path / "any.csv")),
        build_column_descriptions(columns),
    )
    assert results.read("any").dtypes == list(
        zip(columns, ["bigint", "double", "double", "boolean", *["string"] * 4])
    )
    assert (
        None,
        None,
        None,
        None,
        "null",
        "N/A",
        "1\t",
        None,
    ) in collect_sorted_tuples(results.read("any"))
    assert (
        7,
        1.0,
        1000.0,
        True,
        "1",
        'two\r\n"lines"',
        "1d",
        None,
    ) in collect_sorted_tuples(results.read("any"))
