"""Test the corpus queries against their reference SQL, and the pipeline end to end."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from newslake.llm import queries, queries_sql
from newslake.llm.tables import resolve_tokenizer_path
from newslake.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_document_rows,
    documents,
    generate_prose,
    read_table_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

QUERIES_WITH_SQL = [
    "near_duplicate_groups",
    "passage_removals",
    "nearest_neighbours",
    "chat_audit",
]
QUERIES_WITHOUT_SQL = [
    "toxicity_scores",
    "quality_verdicts",
    "packed_pieces",
    "shard_manifest",
    "secret_findings",
]
QUERIES_WITHOUT_SQL += [
    "sentencepiece_ids",
    "token_alignments",
    "source_mix",
    "whitened_embeddings",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_results_match_reference_sql(spark, sample_dir, name):
    expected = run_corpus_sql(sample_dir, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_empty_tables_yield_empty_results(spark, tmp_path, name):
    assert collect_dicts(getattr(queries, name)(spark, write_corpus(tmp_path))) == []


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert collect_dicts(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []


def decode_documents(pieces_df) -> dict[int, str]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_BPE_FILE))
    ids_by_doc = {}
    for doc_id, _, piece in collect_sorted_tuples(pieces_df, "doc_id", "start", "ids"):
        ids_by_doc[doc_id] = (
            ids_by_doc.get(doc_id, []) + np.frombuffer(piece, "<u4").tolist()
        )
    return {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}


def test_packed_pieces_checksums_match_reference_on_sample_data(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_BPE_FILE))
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        pieces = {
            start: ids[start : start + 1024] for start in range(0, len(ids), 1024)
        }
        expected += [
            (row["doc_id"], start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces.items()
        ]
    actual = collect_sorted_tuples(queries.packed_pieces(spark, sample_dir))
    used_by_sequence = Counter()
    assert [row[:5] for row in actual] == sorted(expected)
    for _, _, length, _, _, sequence_id, offset in sorted(
        actual, key=lambda row: row[5:]
    ):
        assert offset == used_by_sequence[sequence_id] <= 1024 - length
        used_by_sequence[sequence_id] += length


def test_sentencepiece_ids_decode_with_reference_library(spark, sample_dir):
    model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)
    )
    actual = {
        row["doc_id"]: model.decode(row["ids"])
        for row in collect_dicts(queries.sentencepiece_ids(spark, sample_dir))
    }
    assert actual == {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }


def test_pipeline_applies_every_stage_end_to_end(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 240) for _ in range(40)]
    unique_texts = [generate_prose(rng, 120) for _ in range(2)]
    passage = " ".join(clean_texts[2].split()[20:80])
    # Synthetic data: junk, an exact and a near duplicate, a quoted passage, a standalone excerpt, and a credential.
    dirty_texts = [
        generate_prose(rng, 200).upper(),
        clean_texts[0],
        clean_texts[1] + " More.",
        f"{passage}\n{unique_texts[0]}",
        passage,
    ]
    dirty_texts += [f"{unique_texts[1]} token=MadeUp4ThisTest99", *EDGE_CASE_TEXTS]
    rows = make_document_rows(clean_texts + dirty_texts)
    expected = dict(enumerate(clean_texts)) | {
        43: unique_texts[0],
        45: f"{unique_texts[1]} token=[REDACTED]",
    }

    # Also synthetic: two passwords preceded by the same instruction, and a tutorial key duplicated across six sources.
    instruction = f"{generate_prose(rng, 14)} password ="
    texts = [generate_prose(rng, 200) for _ in range(3)]
    tutorial = f"{texts[2]} token=MadeUp4EveryTutorial"
    rows += make_document_rows(
        [f"{instruction} madeupvalue{n} {texts[n]}" for n in (0, 1)], doc_id=[100, 101]
    )
    rows += make_document_rows(
        [tutorial] * 12, doc_id=range(200, 212), source=list("abcdef" * 2)
    )
    expected |= {
        100: f"{instruction} [REDACTED] {texts[0]}",
        101: f"[REDACTED] {texts[1]}",
        200: tutorial,
    }
    assert (
        decode_documents(
            corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
        )
        == expected
    )


@pytest.mark.parametrize(
    "name, rows",
    [
        ("quality_rules", 4),
        ("near_dedup", 13),
        ("substring_dedup", 12),
        ("secret_scan", 15),
        ("packing", 15),
    ],
)
def test_each_stage_handles_edge_case_rows_and_long_text(spark, name, rows):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *2 * [generate_prose(rng, 100)],
        generate_prose(rng, 100),
        generate_prose(rng, 100_000),
    ]
    nulls = [None] * len(texts)
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, None, 21]
    docs_df = documents(
        spark, texts, doc_id=ids, lang=nulls, source=nulls, n_chars=nulls
    )
    docs_df = materialize(
        add_conflicting_columns(
            docs_df,
            "kept",
            "row",
            "words",
            "spans",
            "secrets",
            "version",
            "n_words",
            "a.b",
        )
    )
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs_df, ""))
    if name == "packing":
        assert result_df.where("start = 0").count() == rows and decode_documents(
            result_df.where("doc_id = 21")
        ) == {21: texts[-1]}
    else:
        assert (
            result_df.dtypes == docs_df.dtypes and len(collect_dicts(result_df)) == rows
        )
        assert collect_sorted_tuples(result_df.where("doc_id = 21"), "text") == [
            (texts[-1],)
        ]
