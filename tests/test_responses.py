"""Test parsing of large archive responses against Python's JSON parser. All responses are synthetic."""

import gzip
import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from newslake.jobs import archive
from newslake.jobs.monthly import load_previous_month
from newslake.schemas import record
from newslake.sources.archive import Month, land_whole_months, read_archive_month
from newslake.sources.deliveries import read_deliveries
from newslake.sources.responses import read_responses
from tests.support import get_metric_values, collect_dicts, collect_sorted_tuples

JSON_SYNTAX_FRAGMENTS = [
    '"',
    "\\",
    "\\\\",
    '\\"',
    "{",
    "}",
    "[",
    "]",
    ",",
    "},{",
    '"docs":[',
    "\n",
    " ",
    "é",
    "😀",
    " ",
]
DOCUMENT_SCHEMA = record(["_id", "abstract"])


def generate_edge_case_documents(rng: random.Random, count: int) -> list[dict | None]:
    def random_text() -> str:
        return "".join(
            rng.choices(JSON_SYNTAX_FRAGMENTS, k=rng.choice([0, 3, 20, 300]))
        )

    documents = [
        {
            "docs": [{"_id": random_text()}, [1]],
            "_id": str(n),
            "abstract": random_text(),
        }
        for n in range(count)
    ]
    return [None, *documents, {}, None]


def envelope(documents: list) -> dict:
    """Wrap documents in a response that has unrelated arrays and objects at the same nesting depth."""
    decoy = {"docs": [{"_id": "decoy"}, {"_id": "decoy"}]}
    return {
        "note": '{"[',
        "errors": decoy,
        "response": {"meta": decoy, "docs": documents, "facets": [decoy, 1]},
    }


def write_landing_file(landing_dir, text: str, name: str = "response.json"):
    partition_dir = landing_dir / "year=2024" / "month=4"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )
    return partition_dir


@pytest.mark.parametrize("split_bytes", [500, 1 << 27])
def test_parsing_is_independent_of_json_formatting_and_split_size(
    spark, configure, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    doc_lists = [generate_edge_case_documents(rng, 12) for _ in range(4)] + [
        [],
        [{"_id": "alone"}],
        generate_edge_case_documents(rng, 3),
    ]
    write_landing_file(
        tmp_path,
        json.dumps(envelope(doc_lists[0]), separators=(",", ":"), ensure_ascii=False),
        "1.json",
    )
    write_landing_file(
        tmp_path, f"﻿ \n{json.dumps(envelope(doc_lists[1]), indent=2)}\n", "2.json"
    )
    write_landing_file(
        tmp_path,
        json.dumps(envelope(doc_lists[2])).replace('"response"', r'"response"'),
        "3.json.gz",
    )
    write_landing_file(
        tmp_path,
        "\n".join(
            map(json.dumps, [{"fault": "no documents"}, *map(envelope, doc_lists[3:])])
        ),
        "4.json",
    )
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    entries_df = read_responses(
        spark, [Month(2024, 4).folder(tmp_path)], DOCUMENT_SCHEMA
    )
    configure({"spark.sql.files.maxPartitionBytes": "777"})
    expected = [
        (
            position,
            (
                None
                if doc is None
                else {name: doc.get(name) for name in DOCUMENT_SCHEMA.names}
            ),
        )
        for docs in doc_lists
        for position, doc in enumerate(docs, start=1)
    ]
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            entries_df, "file", "response", "position", "doc"
        )
    ] == expected


def test_large_response_is_parsed_in_parallel_with_minimal_shuffle(
    spark, configure, store, tmp_path
):
    documents = [
        {"_id": str(number % 2000), "abstract": f"}},{{ {number}"}
        for number in range(3000)
    ]
    write_landing_file(tmp_path / "archive", json.dumps(envelope(documents)))
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    documents_df = read_archive_month(spark, str(tmp_path / "archive"), Month(2024, 4))
    tasks_df = documents_df.select(F.spark_partition_id().alias("task"), "_id")
    assert len({row.task for row in tasks_df.collect()}) >= 8
    assert sum(get_metric_values(tasks_df, "Exchange", "shuffleRecordsWritten")) < 20

    load_previous_month(store, str(tmp_path / "archive"), date(2024, 5, 1))
    assert collect_sorted_tuples(store.read("articles"), "_id", "abstract") == sorted(
        tuple(d.values()) for d in documents[:2000]
    )


VALID_RESPONSE = '{"response": {"docs": [{"_id": "a{"}, {"_id": "b"}]}, "status": "OK"}'
# Deliberately corrupted for the test.
MALFORMED_RESPONSES = {
    "empty": "",
    "only a brace": "{",
    "in a string": VALID_RESPONSE[:33],
    "after a document": VALID_RESPONSE[:36],
    "last byte": VALID_RESPONSE[:-1],
    "no JSON": "<html>Bad gateway</html>",
    "trailing text": VALID_RESPONSE + " and more",
    "no comma": VALID_RESPONSE.replace("}, {", "} {"),
    "no entry": VALID_RESPONSE.replace("}, {", "},, {"),
    "two responses": VALID_RESPONSE + VALID_RESPONSE,
}


@pytest.mark.parametrize("damage", MALFORMED_RESPONSES)
def test_malformed_response_fails_job_without_writing(results, tmp_path, damage):
    write_landing_file(tmp_path / "archive", MALFORMED_RESPONSES[damage])
    with pytest.raises(
        Exception, match="is cut off|is damaged|MALFORMED_RECORD|more than one response"
    ):
        archive.ingest_responses(results, str(tmp_path / "archive"))
    assert not results.has(archive.DOCUMENTS_TABLE)


def test_month_is_written_as_single_json_line_in_delivery_order(
    spark, awkward_dir, tmp_path
):
    documents_df = read_deliveries(spark, awkward_dir, "monthly_docs")
    land_whole_months(documents_df.repartition(3), str(tmp_path / "archive"))
    [file] = (tmp_path / "archive" / "year=2024" / "month=4").glob("part-*")
    expected = collect_dicts(documents_df.where("archive_month = 4").orderBy("doc_seq"))
    assert b"\n" not in file.read_bytes()
    assert [
        doc.get("_id") for doc in json.loads(file.read_bytes())["response"]["docs"]
    ] == [r["_id"] for r in expected]
