"""Exact nearest neighbour search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each *tile* (a block-shard pair) is scored by
matrix multiplication in a single task, which keeps only the top k candidates per query. A tree aggregation then
merges each query's partial results. Nothing is broadcast or collected, so both inputs can be arbitrarily large.
"""

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from newslake.llm.ragged import Ragged
from newslake.sources.folders import materialize

_MAX_SCORE = np.iinfo(np.int64).max
_MAX_SCORES_PER_BATCH = 1 << 21
# Doubles represent every integer up to twice this limit exactly, and have no fractional part at or above it.
_EXACT_DOUBLE_LIMIT = 2.0**52
# Wide enough for the inner product of any two vectors of doubles.
_OVERFLOW_KEY_BYTES = 264
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "shard", "vec_id", "score"], pa.int64())
    | {"excess": pa.binary()}
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component. The integers are stored as doubles,
    so they stay exact even beyond the 64-bit range.
    """

    def quantize_component(x: Column) -> Column:
        scaled = scale * x.cast("double")
        return F.when(
            F.abs(scaled) < _EXACT_DOUBLE_LIMIT, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.when(
        F.forall(vector, lambda x: F.abs(x) < math.inf),
        F.transform(vector, quantize_component),
    )


class _VectorBlock(NamedTuple):
    """A subset of a tile's vectors, one per matrix row. ``are_small`` means their products are exact in doubles."""

    ids: np.ndarray
    matrix: np.ndarray
    are_small: bool


def _split_by_magnitude(table: pa.Table) -> list[_VectorBlock]:
    """Split vectors into non-empty small and large blocks, so only large ones need arbitrary-precision integers."""
    ids = table["id"].to_numpy()
    vectors = Ragged.of_lists(table["vector"])
    matrix = np.zeros(
        (len(vectors), vectors.lengths.max(initial=0)), vectors.values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    is_small = (
        np.square(np.clip(matrix, -_EXACT_DOUBLE_LIMIT, _EXACT_DOUBLE_LIMIT)).sum(
            axis=1
        )
        < _EXACT_DOUBLE_LIMIT
    )
    return [
        _VectorBlock(ids[is_small == flag], matrix[is_small == flag], flag)
        for flag in np.unique(is_small)
    ]


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores without sorting. Leftmost columns win ties."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = (scores == kth_score) & (kth_score > -math.inf)
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots))
    )


def _encode_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clamp scores to int64, giving saturated ones a binary ``excess`` key that sorts by descending exact score."""
    clamped = np.clip(scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)
    overflow_keys = np.full(len(scores), None)
    for i in np.flatnonzero(np.abs(clamped) == _MAX_SCORE):
        overflow_keys[i] = (-scores[i]).to_bytes(_OVERFLOW_KEY_BYTES, signed=True)
    return clamped, overflow_keys


def _iter_top_k_matches(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, exclude_own: bool
) -> Iterator[tuple]:
    """Yield the query ids, candidate ids and exact scores of the top ``k`` matches, one query batch at a time."""
    to_exact = (
        np.float64
        if queries.are_small and candidates.are_small
        else np.frompyfunc(int, 1, 1)
    )
    dim = min(queries.matrix.shape[1], candidates.matrix.shape[1])
    left = to_exact(queries.matrix[:, :dim])
    right = to_exact(candidates.matrix[:, :dim]).T
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(candidates.ids))
    for start in range(0, len(left), batch_size):
        query_ids = queries.ids[start : start + batch_size]
        scores = left[start : start + batch_size] @ right
        if exclude_own:
            scores[query_ids[:, None] == candidates.ids] = -math.inf
        rows, cols = _top_k_per_row(scores, k)
        yield query_ids[rows], candidates.ids[cols], scores[rows, cols]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    batches = []
    for left, right in product(
        _split_by_magnitude(queries), _split_by_magnitude(candidates.sort_by("id"))
    ):
        for query_ids, candidate_ids, scores in _iter_top_k_matches(
            left, right, k, exclude_own
        ):
            shard = pa.repeat(candidates["shard"][0].as_py(), len(candidate_ids))
            batches.append(
                pa.record_batch(
                    [query_ids, shard, candidate_ids, *_encode_scores(scores)],
                    _MATCH_SCHEMA,
                )
            )
    return pa.Table.from_batches(batches, _MATCH_SCHEMA)


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    element_type = (
        "long"
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    is_valid = F.isnotnull("vec_id") & F.forall(
        "vector", lambda x: F.abs(x.cast("double")) < math.inf
    )
    valid_df = df.where(is_valid).selectExpr(
        "cast(vec_id as long) as id", f"cast(vector as array<{element_type}>) as vector"
    )
    return materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    tile_rows: int = 8192,
    fan_in: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer-valued ``vector``, as produced by ``quantize``. ``exclude_own``
    skips the candidate with the same id as the query. Each task holds about ``tile_rows`` vectors from each input,
    and each merge combines up to ``fan_in`` partial results per query.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates gets all of them. Rows with a
    null id, vector or component are dropped. Duplicate ids are resolved by keeping the vector that sorts first.
    Shorter vectors are zero-padded. Ranking uses the exact products regardless of magnitude; only the reported
    ``score`` is clamped to 64 bits. If either input is empty, the result is empty. Other columns are not read.
    """
    if k < 1 or tile_rows < 1 or fan_in < 2:
        raise ValueError("k and tile_rows must be positive, and fan_in at least 2")
    queries, candidates = _deduplicate_vectors(queries), _deduplicate_vectors(
        candidates
    )
    num_blocks, num_shards = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (queries, candidates)
    )

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, exclude_own)

    left = queries.select(
        "*",
        hash_bucket(num_blocks).alias("block"),
        explode_buckets(num_shards).alias("shard"),
    ).groupBy("block", "shard")
    right = candidates.select(
        "*",
        explode_buckets(num_blocks).alias("block"),
        hash_bucket(num_shards).alias("shard"),
    ).groupBy("block", "shard")
    matches_df = left.cogroup(right).applyInArrow(
        search, from_arrow_schema(_MATCH_SCHEMA)
    )

    top_k_df = matches_df.selectExpr(
        "query_id", "shard", "array(struct(-score as loss, excess, vec_id)) as best"
    )
    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while True:
        top_k_df = top_k_df.groupBy(
            "query_id", F.expr(f"shard div {fan_in} as shard")
        ).agg(merged_top_k)
        num_shards = math.ceil(num_shards / fan_in)
        if num_shards == 1:
            ranked_df = top_k_df.select("query_id", F.posexplode("best"))
            return ranked_df.selectExpr(
                "query_id", "pos + 1 as rank", "col.vec_id", "-col.loss as score"
            )
