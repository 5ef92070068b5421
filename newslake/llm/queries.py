"""Queries taking ``(spark, data_dir)`` that run each operator on a directory's full tables with standard settings.

Where an operator's output is as large as the corpus, the query returns checksums instead so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.alignment import (
    SIZE_COLUMNS,
    align_tokens,
    count_links,
    compute_link_support,
    format_groups,
)
from newslake.llm.chat import audit_examples, expand_prefix_targets
from newslake.llm.columns import split_words
from newslake.llm.mixing import assign_cyclic_weights, plan_mix
from newslake.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from newslake.llm.packing import pack_documents
from newslake.llm.pieces import UnigramModel, encode_documents
from newslake.llm.quality import evaluate_quality
from newslake.llm.search import quantize, top_k_search
from newslake.llm.secret_scan import BASE_RULES, scan_secrets
from newslake.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from newslake.llm.substrings import remove_repeated_passages
from newslake.llm.tables import (
    read_documents,
    read_table,
    stepwise,
    resolve_tokenizer_path,
)
from newslake.llm.toxicity import (
    fit_classifier_chain,
    score_toxicity,
    sample_training_data,
)
from newslake.llm.whitening import (
    fit_whitening,
    identity_error,
    scaled_squared_distance,
    whiten,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier chain (three learned abuse categories, then ``toxic``) on labelled data and score all documents."""
    train_df = sample_training_data(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    chain = fit_classifier_chain(train_df, ["toxic"], kinds=3)
    return score_toxicity(read_documents(spark, data_dir), chain)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using language profiles built from the corpus."""
    return evaluate_quality(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def chat_audit(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations plus any ``extra_turns``, then parse back each one's turns and training target text."""
    turns_df = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    turns_df = turns_df if extra_turns is None else turns_df.unionByName(extra_turns)
    return audit_examples(expand_prefix_targets(turns_df, keep_tail=True))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles and an 80% Jaccard threshold."""
    return near_duplicate_components(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard (of 16) and slot, plus its ``grown_shard`` with a 17th shard added.

    Sixteen shards fill two regions, so the 17th starts a new region and rows only move to that shard.
    """
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_shard = shard_for_key(F.col("doc_id"), build_uniform_layout(17))
    return assign_shards(metadata_df, build_uniform_layout(16)).withColumn(
        "grown_shard", scaled_out_shard
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets found in each document, counted by kind and verdict and listed as ``kind:start:end``.

    Each document is treated as a repository and its source as the owner. Spans for the base rules cover the full
    match, so the span of an assignment starts at the variable name.
    """
    base_kinds = [rule.name for rule in BASE_RULES]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def to_sortable_span(span: Column) -> Column:
        start = F.when(span.kind.isin(base_kinds), span.match_start).otherwise(
            span.start
        )
        return F.struct(
            start.alias("start"),
            *(span[name].alias(name) for name in ("rank", "end", "kind")),
        )

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, to_sortable_span))
        return F.array_join(
            F.transform(
                sorted_spans,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets("kind", name) for name in base_kinds),
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_search(vectors_df.where("vec_id % 50 = 0"), vectors_df, k=5)


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = UnigramModel.load(resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir))
    return encode_documents(read_documents(spark, data_dir), model)


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word passages and return each document's removed word count and a checksum of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, data_dir), window=13, with_counts=True
    )
    checksum = F.sha2(F.array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", checksum)


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and report how frequent its links are in the corpus."""
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_BPE_FILE, SENTENCEPIECE_FILE)
    )
    aligned_df = align_tokens(read_documents(spark, data_dir), *tokenizer_paths)
    checksum = F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise("")
    formatted_df = format_groups(aligned_df).withColumn("groups_sha256", checksum)
    with_support_df = formatted_df.join(
        compute_link_support(aligned_df, count_links(aligned_df)), "alignment_id"
    )
    return with_support_df.select(
        "doc_id", *SIZE_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a data mix of 150% of the corpus, capped at two epochs.

    Sources are assigned the weights 3, 1 and 2 in round-robin order.
    """
    weights = assign_cyclic_weights(read_table(spark, data_dir, "documents"), (3, 1, 2))
    plan_df = plan_mix(
        read_documents(spark, data_dir), weights, volume=1.5, max_epochs=2
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 16 whitened components, one per row, with fit diagnostics.

    Values are stored in fixed point with a step of 1/64 and an offset of one million. Vectors are deduplicated before
    fitting. Those with a value that overflows 64 bits are dropped like non-finite ones, and an overflowing
    ``deviation`` is null.
    """
    quantized = quantize(F.col("embedding"), scale=64)
    fixed_point = F.transform(
        quantized, lambda x: F.try_add(x.try_cast("long"), F.lit(1_000_000))
    )
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", fixed_point.alias("vector")
    )
    with stepwise(spark) as scratch:
        distinct_df = scratch.save(vectors_df.select("vector").distinct())
        model = fit_whitening(distinct_df, components=16)
        error = identity_error(
            scratch.save(whiten(distinct_df, model).select("whitened"))
        )
    whitened_df = whiten(vectors_df, model).withColumn(
        "deviation", scaled_squared_distance("vector", model.moments)
    )
    # Plain posexplode would add an inferred filter that recomputes the projection for every vector.
    exploded_df = whitened_df.select(
        "vec_id", "deviation", F.posexplode_outer("whitened")
    ).where("pos is not null")
    return exploded_df.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
    )
