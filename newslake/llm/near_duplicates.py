"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text and deduplicate identical shingle sets, keeping the smallest document ID.
2. Group sketches that match in a band into an LSH *bucket*. Verify each member against the bucket's representative
   (its smallest ID), using full shingle sets in tiles of bounded size. This takes linear time and connects nearly
   all duplicates, however many there are.
3. Resolve buckets that still span multiple connected components exactly. Members that share too few shingles with
   other components cannot gain an edge and are pruned, which eliminates buckets caused by boilerplate. The rest are
   compared block against block within tasks, which return only the edges that merge components.

Bucket sizes are not capped and no candidate pair is missed, yet a bucket's pairs are never materialized.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.ragged import Ragged, split_batches_by_size
from newslake.llm.sketching import (
    compute_band_keys,
    build_shingle_sets,
    compute_similarity_sketches,
)
from newslake.llm.tables import stepwise
from newslake.operators.graph import find_component_roots, build_star_edges
from newslake.operators.keys import lookup
from newslake.sources.folders import Scratch, materialize

_BATCH_BYTES = 2 << 20
_SIDES = ("left", "right")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their shingle sets have at least ``percent`` Jaccard similarity. A pair with similarity
    ``s`` shares no bucket with probability ``(1 - s ** band_rows) ** bands``: by default 3 in a million at 0.8, and
    under one in a trillion at 0.9. ``block_shingles`` bounds the memory per comparison and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 100_000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.block_shingles) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"sizes must be positive and percent at most 100: {self}")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, shingle set fingerprint and LSH buckets."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            shingle_sets = build_shingle_sets(
                Ragged.of_binary(batch["text"]), config.shingle_words
            )
            band_keys = compute_band_keys(
                compute_similarity_sketches(
                    shingle_sets, config.bands * config.band_rows
                ),
                config.bands,
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.lengths,
                "fingerprint": [
                    hashlib.blake2b(row, digest_size=16).digest()
                    for row in shingle_sets
                ],
                "buckets": Ragged.of_lengths(
                    band_keys.reshape(-1), [config.bands] * len(shingle_sets)
                ).to_lists(),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, buckets array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            shingle_sets = build_shingle_sets(
                Ragged.of_binary(batch["text"]), config.shingle_words
            )
            signed_sets = Ragged(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": signed_sets.to_lists()}
            )

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _find_spanning_edges(
    left: pa.StructArray, right: pa.StructArray, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield enough edges to connect the nodes of all similar left-right pairs, at most one edge per shingle set."""
    smaller, larger = sorted((left, right), key=len)
    shingle_sets = Ragged.of_lists(larger.field("shingles"))
    nodes = larger.field("node").to_numpy().copy()
    vocabulary, codes = np.unique(shingle_sets.values, return_inverse=True)
    for node, query_set in zip(
        smaller.field("node").to_pylist(), Ragged.of_lists(smaller.field("shingles"))
    ):
        indices = np.searchsorted(vocabulary, query_set) % len(vocabulary)
        in_query = np.zeros(len(vocabulary), np.int32)
        in_query[indices[vocabulary[indices] == query_set]] = 1
        overlap = np.add.reduceat(
            in_query[codes], shingle_sets.offsets[:-1], dtype=np.int64
        )
        is_similar = 100 * overlap >= percent * (
            shingle_sets.lengths + len(query_set) - overlap
        )
        for neighbor in set(nodes[is_similar].tolist()) - {node}:
            nodes[nodes == neighbor] = node
            yield node, neighbor


def _verified(tiles: DataFrame, percent: int) -> DataFrame:
    """Return verified edges (``a``, ``b``) between each tile's ``left`` and ``right`` arrays.

    Both arrays hold structs of ``node`` and ``shingles``.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch["left"], batch["right"])
            edges = [
                edge
                for left, right in sides
                for edge in _find_spanning_edges(left.values, right.values, percent)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    return tiles.select(*_SIDES).mapInArrow(verify_batches, "a long, b long")


def _side_by_side(wanted: DataFrame, blocks: DataFrame) -> DataFrame:
    """Collect each ``tile``'s left and right shingle sets from the blocks that ``wanted`` assigns to each ``side``."""
    side_aggs = (
        F.flatten(F.collect_list(F.expr(f"if(side = '{side}', sets, null)"))).alias(
            side
        )
        for side in _SIDES
    )
    return (
        lookup(wanted, blocks.toDF("block", "sets"), ["block"])
        .groupBy("tile")
        .agg(*side_aggs)
    )


def _build_representative_tiles(
    members: DataFrame, shingle_sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles that each pair a bucket's representative (``first``) with a subset of its members.

    Each pair is compared once, however many buckets it shares. Buckets are salted in proportion to their ``total``
    size, so the representative's shingle set is shuffled once per tile rather than once per member.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("total") / block_shingles))
    tile_id = F.max_by(F.xxhash64("bucket", salt), F.struct("total", "bucket")).alias(
        "tile"
    )
    pairs = members.groupBy("doc_id", "first").agg(tile_id)
    tile_blocks = pairs.selectExpr(
        "tile", "stack(2, 'left', doc_id, 'right', first) as (side, block)"
    ).distinct()
    return _side_by_side(
        tile_blocks,
        shingle_sets.selectExpr("doc_id", "array(struct(doc_id as node, shingles))"),
    )


def _assign_components(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Set ``component`` by looking up each row's ``key``, defaulting to the key itself if it has no edges."""
    joined = lookup(df, components.toDF(key, "lowest"), [key], "left")
    return joined.withColumn("component", F.coalesce("lowest", key)).drop("lowest")


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one component."""
    key_flags = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    return lookup(df, key_flags.where("several").select(key), [key], "left_semi")


def _filter_candidates(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the documents, with their ``size``, that share enough shingles with other components to allow a match."""
    shingles = shingle_sets.select(
        "doc_id",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("hash"),
    )
    overlaps = (
        _filter_cross_component_keys(shingles, "hash")
        .groupBy("doc_id")
        .agg(F.count("*"), F.min("size"))
    )
    return overlaps.toDF("doc_id", "shared", "size").where(
        F.col("shared") * 100 >= F.col("size").cast("long") * percent
    )


def _assign_blocks(
    members: DataFrame, block_shingles: int, scratch: Scratch
) -> DataFrame:
    """Assign each document a ``block`` and flag members that are ``outside`` their bucket's largest component.

    Documents with the same largest bucket share blocks, so heavily overlapping buckets produce the same few block
    comparisons.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("size")
    )
    largest = F.max(F.struct("size", "component")).alias("main")
    buckets = (
        component_sizes.groupBy("bucket")
        .agg(largest, F.sum("size").alias("total"))
        .where("main.size < total")
    )
    is_outside = F.col("component") != F.col("main.component")
    flagged = scratch.save(
        lookup(members, buckets, ["bucket"]).withColumn("outside", is_outside)
    )
    side_size = F.expr("if(outside, total - main.size, main.size)")
    block_id = F.xxhash64(
        "bucket",
        "outside",
        F.pmod(F.xxhash64("doc_id"), F.ceil(side_size / block_shingles)),
    )
    doc_blocks = flagged.groupBy("doc_id").agg(
        F.max_by(block_id, F.struct("total", "bucket")).alias("block")
    )
    return scratch.save(
        flagged.join(doc_blocks, "doc_id").select(
            "bucket", "doc_id", "component", "outside", "block"
        )
    )


def _find_remaining_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Find edges between components for all similar ``members`` of a bucket that are not yet connected."""
    unresolved = scratch.save(_filter_cross_component_keys(members, "bucket"))
    unresolved_sets = shingle_sets.join(
        unresolved.select("doc_id", "component").distinct(), "doc_id"
    )
    candidates = scratch.save(
        unresolved.join(_filter_candidates(unresolved_sets, config.percent), "doc_id")
    )
    assignments = _assign_blocks(candidates, config.block_shingles, scratch)

    bucket_blocks = assignments.groupBy("bucket", "block").agg(
        F.bool_or("outside").alias("outside")
    )
    block_pairs = lookup(
        bucket_blocks.where("outside"),
        bucket_blocks.selectExpr("bucket", "block as other"),
        ["bucket"],
    )
    unique_pairs = block_pairs.selectExpr(
        "least(block, other) as a", "greatest(block, other) as b"
    ).distinct()
    block_sets = shingle_sets.join(
        assignments.selectExpr("doc_id", "component as node", "block").distinct(),
        "doc_id",
    )
    blocks = block_sets.groupBy("block").agg(
        F.collect_list(F.struct("node", "shingles"))
    )
    tile_blocks = unique_pairs.selectExpr(
        "(a, b) as tile", "stack(2, 'left', a, 'right', b) as (side, block)"
    )
    return _verified(_side_by_side(tile_blocks, blocks), config.percent)


def near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest ID in the connected component, and that document is the one kept. Edges are
    verified on the full sets of 64-bit shingle hashes.

    Null or blank text has no shingles and no edges; long text is not truncated. Rows that share an ID are treated as
    one document, which can match through any of its texts and reports the largest shingle count. Rows with a null ID
    are excluded. Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.where("doc_id is not null").selectExpr(
        "cast(doc_id as long) as doc_id", "text"
    )
    with stepwise(docs.sparkSession) as scratch:
        sketches = scratch.save(_compute_sketches(texts, config))
        non_empty = sketches.where("n_shingles > 0")
        sketch_aggs = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
        unique_sketches = non_empty.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), *sketch_aggs
        )
        doc_buckets = unique_sketches.select(
            "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
        )
        bucket_stats = doc_buckets.groupBy("bucket").agg(
            F.min("doc_id"), F.max("doc_id"), F.sum("n_shingles")
        )
        multi_doc_buckets = bucket_stats.toDF("bucket", "first", "last", "total").where(
            "first < last"
        )
        members = scratch.save(
            lookup(doc_buckets, multi_doc_buckets, ["bucket"]).where("doc_id > first")
        )

        candidates = members.select(
            F.explode(F.array("doc_id", "first")).alias("doc_id")
        ).distinct()
        shingle_sets = scratch.save(
            _compute_shingle_sets(
                texts.join(candidates, "doc_id", "left_semi").distinct(), config
            )
        )
        edges = _verified(
            _build_representative_tiles(members, shingle_sets, config.block_shingles),
            config.percent,
        )
        components = find_component_roots(
            edges.union(build_star_edges(non_empty, ["fingerprint"], "doc_id"))
        )

        members = _assign_components(
            members.select("bucket", "doc_id"), "doc_id", components
        )
        merged_roots = find_component_roots(
            _find_remaining_edges(members, shingle_sets, config, scratch)
        )
        doc_sizes = sketches.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        labeled = _assign_components(
            _assign_components(doc_sizes, "doc_id", components),
            "component",
            merged_roots,
        )
        return materialize(
            labeled.selectExpr(
                "doc_id",
                "n_shingles",
                "component as component_id",
                "doc_id = component as kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest ID in each group and all of its columns.

    If several rows share that ID, the one whose text sorts first is kept. Rows with a null ID are always kept, and
    null or blank text never counts as a near duplicate.
    """
    duplicate_ids = (
        near_duplicate_components(docs, config).where("not kept").select("doc_id")
    )
    retained = docs.where("doc_id is not null").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = retained.groupBy("doc_id").agg(
        F.min_by(F.struct(docs["*"]), F.struct("text")).alias("row")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id is null"))
