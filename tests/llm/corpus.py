"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newslake.llm.tables import CORPUS_TABLES
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two\nthree",
    "one two three",
    "no\u00a0break\u2003wide\u0085next\x1cfile\x00nul",
    "Émile É é é 😀😀 漢字 ▁marker \ufeffbom",
    "same " * 120,
    "x" * 5000,
    "<|endoftext|> it's  <|endoftext|>\n\n done ",
]
COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit".split(),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéü", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, count: int, lang: str = "en") -> str:
    """Generate sentences of random words, about a third of which are stop words."""
    stop_words = COMMON_WORDS[lang]
    words = [
        rng.choice(stop_words) if rng.random() < 0.35 else word
        for word in generate_words(rng, count)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def make_document_rows(texts: list[str | None], **columns: list) -> list[dict]:
    """Build one document row per text, with IDs starting at 0. Values in ``columns`` override the defaults."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "site",
            "n_chars": text and len(text) or 0,
        }
        for doc_id, text in enumerate(texts)
    ]
    return [
        row | {name: values[i] for name, values in columns.items()}
        for i, row in enumerate(rows)
    ]


def documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    return make_df(
        spark, CORPUS_TABLES["documents"], make_document_rows(texts, **columns)
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("theirs") for name in names})


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, ddl in CORPUS_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_corpus_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def uses_python_worker(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
