"""Five-stage pipeline that turns raw documents into packed training sequences. Part of ``newslake.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns, whatever their names. No stage truncates long texts, and every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from newslake.llm.packing import pack_documents
from newslake.llm.quality import drop_low_quality
from newslake.llm.queries import BYTE_BPE_FILE
from newslake.llm.secret_scan import redact_secrets
from newslake.llm.substrings import remove_repeated_passages
from newslake.llm.tables import read_documents, read_table, resolve_tokenizer_path
from newslake.operators.sizing import repartition_small_scan
from newslake.sources.folders import Scratch, exists, removing_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or atypical for their language.

    Null and empty texts count as too short. For documents with no language, only the characters are compared, against
    those of the whole corpus. Duplicate rows and rows with a null id are evaluated like any other row.
    """
    return drop_low_quality(repartition_small_scan(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one document per group that shares 80% of its five-word shingles.

    The document with the smallest id is kept, and duplicates of its row are dropped. Rows with a null id or no words
    are always kept.
    """
    return drop_near_duplicates(
        repartition_small_scan(docs), SimilarityConfig(shingle_words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and drop documents left with no words.

    Short remainders are kept: they passed the quality filter as part of the full text, appear in no other document,
    and waste no space when packed. Null and empty texts are dropped. Rows with a null id are not modified, and rows
    that share an id are not deduplicated against each other.
    """
    return remove_repeated_passages(repartition_small_scan(docs), window=13).where(
        F.col("text").rlike(r"\S")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except for example values that appear in many sources.

    Earlier stages remove the duplicates that identify an example value, and can separate ``password =`` from its value.
    The original ``documents`` table in ``sf_dir`` is therefore scanned too, if it exists, and secrets found there are
    redacted wherever they remain. All rows are kept, including duplicates. Null texts stay null, and all null sources
    count as a single source.
    """
    originals = (
        read_documents(spark, sf_dir)
        if exists(spark, f"{sf_dir}/documents.parquet")
        else None
    )
    return redact_secrets(repartition_small_scan(docs), originals=originals)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document chunk with its token ids and checksum.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the
    end-of-document token.
    """
    chunks = pack_documents(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), capacity=1024
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the cluster's shared directory, so losing an executor recomputes
    only part of one stage. Each checkpoint is deleted once the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = Scratch(spark)
            with removing_scratch():
                docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
