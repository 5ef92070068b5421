"""Corpus table schemas, readers and helpers shared by the operators."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators.sizing import repartition_small_scan
from newslake.session import default_settings
from newslake.sources.folders import Scratch

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of ``CORPUS_TABLES``, including any extra columns in its files."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it for parallelism if it has only a few files."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if it is present."""
    docs = docs.withColumn("text", text)
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def total_text_bytes(docs: DataFrame, row_overhead: int = 0) -> int:
    """Return the total UTF-8 size of all texts, plus ``row_overhead`` bytes per row."""
    return (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + row_overhead)
        ).first()[0]
        or 0
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch space for a job that materializes every step, so shuffle files can be cleaned up after each."""
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        with Scratch(spark) as scratch:
            yield scratch
