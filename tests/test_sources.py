"""Tests for reading source files in the formats upstream systems write. All responses and records are synthetic."""

import csv
import io
import json
import random
from datetime import date
from itertools import groupby

import pytest

from newslake.jobs.backfill import backfill_store
from newslake.jobs.exports import Exports, import_articles, import_keywords
from newslake.sources.archive import (
    Month,
    land_archive,
    list_landed_months,
    read_archive_month,
)
from newslake.sources.csv_files import read_history_csv, read_records, write_history_csv
from newslake.sources.deliveries import read_deliveries
from newslake.sources.feed import parse_feed_documents, replay_in_batches
from tests.support import (
    assert_same_rows,
    list_files,
    make_df,
    get_metric_values,
    collect_dicts,
    collect_sorted_tuples,
)


def make_response_json(*ids: str, **json_options) -> str:
    return json.dumps(
        {
            "status": "OK",
            "response": {"docs": [{"_id": i, "multimedia": [{}]} for i in ids]},
        },
        **json_options,
    )


def test_month_before_returns_previous_month():
    assert Month.before(date(2024, 1, 1)) == (2023, 12)
    assert Month.before(date(2024, 3, 31)) == (2024, 2)


def test_landed_documents_round_trip_and_only_requested_month_is_read(
    spark, awkward_dir, tmp_path
):
    documents_df = read_deliveries(spark, awkward_dir, "monthly_docs")
    landing_dir = str(tmp_path / "archive")
    land_archive(documents_df, landing_dir)
    april_df = read_archive_month(spark, landing_dir, Month(2024, 4))
    expected_df = documents_df.where("archive_month = 4").drop(
        "archive_year", "archive_month"
    )
    assert list(list_landed_months(spark, landing_dir)) == [(2023, 12), (2024, 4)]
    assert all("year=2024/month=4/" in path for path in april_df.inputFiles())
    assert_same_rows(april_df.drop("arrival"), collect_dicts(expected_df))


def test_missing_month_raises_file_not_found(spark, tmp_path):
    for landing_dir in (tmp_path, tmp_path / "misspelt"):
        with pytest.raises(FileNotFoundError):
            read_archive_month(spark, str(landing_dir), Month(2024, 5))


@pytest.mark.parametrize("multi_line", [False, True])
def test_documents_without_sequence_numbers_keep_file_order(
    spark, tmp_path, multi_line
):
    partition_dir = tmp_path / "year=2024" / "month=04"
    partition_dir.mkdir(parents=True)
    first_file_text = (
        make_response_json(*"zyx", indent=2)
        if multi_line
        else make_response_json("z", "y") + "\n" + make_response_json("x")
    )
    (partition_dir / "1.json").write_text(first_file_text)
    (partition_dir / "2.json").write_text(make_response_json(*"wvutsrq"))
    documents_df = read_archive_month(spark, str(tmp_path), Month(2024, 4), multi_line)
    assert (
        "".join(
            row["_id"]
            for row in collect_dicts(documents_df.orderBy("arrival").select("_id"))
        )
        == "zyxwvutsrq"
    )


def test_truncated_archive_file_fails_instead_of_dropping_articles(spark, tmp_path):
    partition_dir = tmp_path / "year=2024" / "month=4"
    partition_dir.mkdir(parents=True)
    (partition_dir / "1.json").write_text(make_response_json("a", "b")[:-9])
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_archive_month(spark, str(tmp_path), Month(2024, 4)).collect()


def test_history_csv_round_trip(spark, awkward_dir, tmp_path):
    history_df = read_deliveries(spark, awkward_dir, "archive_rows")
    write_history_csv(history_df.repartition(3), str(tmp_path / "history"))
    expected = [
        {name: None if cell == "" else cell for name, cell in row.items()}
        for row in collect_dicts(history_df)
    ]
    assert_same_rows(read_history_csv(spark, str(tmp_path / "history")), expected)


def test_external_history_csv_maps_columns_by_header_and_numbers_rows_in_order(
    spark, tmp_path
):
    with open(tmp_path / "history.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [
                ["abstract", "multimedia", "id"],
                ["two\nlines", "[]", "z"],
                ["None", "", "a"],
            ]
        )
    history_df = read_history_csv(spark, str(tmp_path / "history.csv"), id_column="id")
    actual = collect_sorted_tuples(history_df, "row_no", "_id", "abstract", "byline")
    assert actual == [(1, "z", "two\nlines", None), (2, "a", "None", None)]


def test_export_files_are_imported_like_recorded_lines(spark, results, tmp_path):
    article_csv = '"Rain,\nagain",1200.0,url,A,uri,1,7,Wire,article,News,Lead,1999-12-31 23:00:00-04:00,Abstract,a1,3\n'
    (tmp_path / "article.csv").write_text(
        article_csv + "too,short\n" + article_csv.replace("Rain", "Snow")
    )
    (tmp_path / "section.csv").write_text("World,,Foreign,1\n")
    keywords_csv = (
        b"keyword_id,a,b,c,d,e\r\n1,subject,Rain,1,N,a1\r\n2,subject,Hail,2,N,a2\r\n"
    )
    (tmp_path / "keywords.csv").write_bytes(keywords_csv)
    exports = Exports.from_files(spark, str(tmp_path))
    import_articles(results, exports)
    import_keywords(results, exports)
    imported_rows = collect_sorted_tuples(
        results.read("articles"), "_id", "snippet", "word_count", "pub_date"
    )
    assert imported_rows == [("a1", "Rain,\nagain", 1200, date(1999, 12, 31))]
    rejected_rows = collect_sorted_tuples(
        results.read("article_rejects").drop("line_text")
    )
    assert rejected_rows == [(2, "malformed", None), (3, "repeated_id", 1)]
    assert collect_sorted_tuples(
        results.read("keywords"), "keyword_id", "article_id"
    ) == [(1, "a1"), (2, "a2")]
    assert collect_sorted_tuples(results.read("article_keywords")) == [("a1", 1)]


@pytest.mark.parametrize("split_bytes", [300, 1 << 27])
def test_csv_records_are_independent_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)

    def random_record() -> str:
        buffer = io.StringIO()
        cells = [
            "".join(rng.choices(['"', ",", "\n", "\r\n", "é", "x"], k=rng.randrange(7)))
            for _ in range(3)
        ]
        csv.writer(buffer).writerow(cells)
        return buffer.getvalue().removesuffix(rng.choice(["\n", "\r\n"]))

    quoting_edge_cases = [
        '6" nail,a',
        'b,"never closed',
        "plain,line",
        "",
        'c,"two\nlines"',
    ]
    multi_split_cases = [
        'd,"' + "spans several splits\n" * 60 + '",e',
        'f,"open at the end',
        *["no,quotes"] * 80,
    ]
    records_by_file = [
        [random_record() for _ in range(60)] + quoting_edge_cases + multi_split_cases,
        [random_record() for _ in range(60)],
    ]
    for file_index, records in enumerate(records_by_file):
        (tmp_path / f"{file_index}.csv").write_bytes(
            "".join(f"{text}\n" for text in records).encode()
        )
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    expected = [
        (index == 0, text)
        for records in records_by_file
        for index, text in enumerate(records)
    ]
    actual = collect_sorted_tuples(
        read_records(spark, str(tmp_path)), "line_no", "is_first", "line_text"
    )
    assert actual == [(line_no, *row) for line_no, row in enumerate(expected, start=1)]


def test_read_records_shuffles_only_cross_split_records_and_writes_no_files(
    spark, configure, monkeypatch, tmp_path
):
    (tmp_path / "1.csv").write_text(
        "".join(f'{n},"a longer cell\nof two lines"\nplain\n' for n in range(3000))
    )
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    # Use an isolated directory, since other applications may write to the session's shared one concurrently.
    monkeypatch.setattr(
        "newslake.sources.folders.shared_folder", lambda _: str(tmp_path / "_shared")
    )
    records_df = read_records(spark, str(tmp_path))
    assert len(records_df.collect()) == 6000 and list_files(tmp_path) == {
        str(tmp_path / "1.csv")
    }
    assert (
        0
        < sum(get_metric_values(records_df, "Exchange", "shuffleRecordsWritten"))
        <= 24
    )


def test_history_csv_can_keep_undeclared_columns_and_quarantine_malformed_records(
    spark, tmp_path
):
    path = tmp_path / "history.csv"
    path.write_text("_id,multimedia,abstract,Abstract\na,[],one,other\n")
    history_df = read_history_csv(spark, str(path), keep_undeclared=True)
    assert collect_sorted_tuples(
        history_df, "_id", "abstract", *history_df.columns[-2:]
    ) == [("a", "one", "[]", "other")]

    path.write_text('_id,abstract\na,one\nb,"never closed\nc,too,many\nd,four\n')
    store = backfill_store(spark, str(path), str(tmp_path / "store"), quarantine=True)
    assert collect_sorted_tuples(store.read("articles"), "_id") == [("a",), ("d",)]
    assert collect_sorted_tuples(store.read("history_rejects")) == [
        (3, 'b,"never closed'),
        (4, "c,too,many"),
    ]


def test_history_csv_preserves_embedded_newlines_and_fails_on_malformed_input(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_bytes(
        b'_id,abstract,snippet\r\na,"one\r\ntwo",x\r\nb,short\r\n'
    )
    actual = collect_sorted_tuples(
        read_history_csv(spark, str(tmp_path)), "_id", "abstract", "snippet"
    )
    assert actual == [("a", "one\r\ntwo", "x"), ("b", "short", None)]
    for malformed_csv in (
        b'_id,abstract,snippet\nc,"open\n',
        b"_id,snippet,abstract\n",
    ):
        (tmp_path / "2.csv").write_bytes(malformed_csv)
        with pytest.raises(Exception, match="does not fit the header"):
            read_history_csv(spark, str(tmp_path)).collect()


def test_export_files_and_recorded_lines_produce_same_rejects(
    spark, results, sample_dir, tmp_path
):
    lines_df = read_deliveries(spark, sample_dir, "export_lines")
    for file_name, file_lines in groupby(
        collect_sorted_tuples(lines_df, "file_name", "line_no", "line_text"),
        lambda line: line[0],
    ):
        (tmp_path / file_name).write_bytes(
            "".join(f"{text}\n" for *_, text in file_lines).encode()
        )
    outputs = []
    for exports in (
        Exports.from_lines(lines_df),
        Exports.from_files(spark, str(tmp_path)),
    ):
        import_articles(results, exports)
        import_keywords(results, exports)
        rejects_df = (
            results.read("article_rejects")
            .union(results.read("keyword_rejects"))
            .select("reason", "line_text")
        )
        outputs.append(
            [
                collect_sorted_tuples(df)
                for df in (
                    rejects_df,
                    results.read("articles"),
                    results.read("keywords"),
                )
            ]
        )
    assert outputs[0] == outputs[1] and all(outputs[0])


def test_malformed_feed_entry_does_not_affect_rest_of_page(spark):
    docs = [
        {"_id": "a", "word_count": 3},
        7,
        "text",
        [{"_id": "x"}],
        {"keywords": [1], "word_count": "?", "_id": "b"},
    ]
    bodies = [
        json.dumps({"response": {"docs": value}}) for value in (docs, {"_id": "c"}, 7)
    ]
    pages_df = make_df(
        spark,
        "poll_id long, fetched_at timestamp, body string",
        [(1, None, body) for body in bodies],
    )
    actual = collect_sorted_tuples(
        parse_feed_documents(pages_df), "position", "_id", "word_count"
    )
    assert actual == [
        (1, "a", 3),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (5, "b", None),
    ]


def test_replay_writes_each_poll_exactly_once_in_order(spark, awkward_dir, tmp_path):
    pages_df = read_deliveries(spark, awkward_dir, "daily_pages")
    poll_ids = collect_sorted_tuples(pages_df, "poll_id")
    landed_after_batch = [
        collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "poll_id")
        for _ in replay_in_batches(pages_df, str(tmp_path))
    ]
    assert landed_after_batch == [poll_ids[:15], poll_ids[:30], poll_ids]
