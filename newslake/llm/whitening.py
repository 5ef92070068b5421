"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

The covariance is computed in two distributed passes, summing the vectors and then the outer products of the centred
vectors, so a large mean causes no loss of precision. Only the covariance matrix, whose size depends solely on the
vector dimension, is collected to the driver for eigendecomposition. The projection is broadcast, so applying it
needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from newslake.llm.eigen import leading_eigenpairs
from newslake.llm.ragged import Ragged

# At this dimension the covariance matrix takes 128 MB.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension ``sums`` (exact for integers) and ``covariance`` of a set of vectors."""

    count: int
    sums: tuple[int | float, ...]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.count for total in self.sums])


@dataclass(frozen=True)
class WhiteningModel:
    """The fitted ``moments``, the leading ``components`` as unit columns, and their ``variances``, descending."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def _centre_vectors(
    list_array: pa.Array, mean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors that match the mean's dimension, and those vectors minus the mean."""
    vectors = Ragged.of_lists(list_array)
    is_valid = vectors.lengths == len(mean)
    is_valid[
        np.searchsorted(
            vectors.offsets, np.flatnonzero(~np.isfinite(vectors.values)), side="right"
        )
        - 1
    ] = False
    return (
        is_valid,
        vectors.values[np.repeat(is_valid, vectors.lengths)].reshape(-1, len(mean))
        - mean,
    )


def _compute_covariance(
    vectors_df: DataFrame, mean: np.ndarray, count: int
) -> np.ndarray:
    """Compute the covariance from one scatter matrix per partition, summing their upper triangles element-wise."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            _, centred = _centre_vectors(batch["vector"], mean)
            products += centred.T @ centred
        cells = np.flatnonzero(np.triu(products))
        yield from pa.table(
            {"cell": cells, "product": products.flat[cells]}
        ).to_batches(max_chunksize=1 << 16)

    cell_sums = (
        vectors_df.mapInArrow(sum_outer_products, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    upper = np.zeros((len(mean), len(mean)))
    upper.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy() / count
    return upper + np.triu(upper, 1).T


def compute_moments(df: DataFrame, column: str = "vector") -> Moments:
    """Compute population moments of the finite vectors with the most common dimension (the larger one on a tie)."""
    is_integral = isinstance(df.schema[column].dataType.elementType, IntegralType)
    vectors_df = df.select(
        df[column]
        .cast("array<long>" if is_integral else "array<double>")
        .alias("vector")
    )
    finite_df = vectors_df.where(
        F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
        & (F.size("vector") > 0)
    )
    dim_counts_df = finite_df.groupBy(F.size("vector").alias("width")).count()
    dim, count = dim_counts_df.orderBy(F.desc("count"), F.desc("width")).first() or (
        0,
        0,
    )
    if not count:
        return Moments(0, (), np.zeros((0, 0)))
    if dim > MAX_DIMENSIONS:
        raise ValueError(f"vectors of {dim} entries are wider than {MAX_DIMENSIONS}")

    exploded_df = finite_df.where(F.size("vector") == dim).select(
        F.posexplode("vector")
    )
    totals_df = exploded_df.groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(28, 0)" if is_integral else "double"))
    )
    sums = tuple(
        int(total) if is_integral else total for _, total in sorted(totals_df.collect())
    )
    return Moments(
        count,
        sums,
        _compute_covariance(
            vectors_df, np.array([total / count for total in sums]), count
        ),
    )


def fit_whitening(
    df: DataFrame, components: int, column: str = "vector"
) -> WhiteningModel:
    """Fit up to ``components`` principal components to a column of numeric vectors, scanning it three times.

    A vector is ignored if it is null or empty, has a null or non-finite entry, or does not have the most common
    dimension. Duplicates are counted each time, so deduplicate first if they should not add weight. Zero-variance
    directions cannot be whitened and are dropped: ``n`` vectors give at most ``n - 1`` components, and empty input
    gives none. Components with equal variance form an arbitrary orthogonal basis of their eigenspace. Other columns
    are not read.
    """
    if components < 1:
        raise ValueError("components must be positive")
    moments = compute_moments(df, column)
    if not moments.count:
        return WhiteningModel(moments, np.zeros((0, 0)), np.zeros(0))
    variances, eigenvectors = leading_eigenpairs(moments.covariance, components)
    tolerance = len(eigenvectors) * np.finfo(np.float64).eps
    has_variance = (
        variances
        > 4 * tolerance * variances[0] + (tolerance * np.abs(moments.mean).max()) ** 2
    )
    return WhiteningModel(
        moments, eigenvectors[:, has_variance], variances[has_variance]
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "vector",
    output: str = "whitened",
) -> DataFrame:
    """Add the whitened vectors as the ``output`` column, overwriting any column with that name.

    All rows and other columns are preserved. The result is null for vectors that the fit would have ignored, and
    for every row if the model has no components.
    """
    if not len(model.variances):
        return df.withColumn(output, F.lit(None).cast("array<double>"))
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, model.components / np.sqrt(model.variances))
    )

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        is_valid, centred = _centre_vectors(vectors, mean)
        offsets = pa.array(
            np.append(0, np.cumsum(is_valid)) * projection.shape[1], pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, (centred @ projection).ravel(), mask=pa.array(~is_valid)
        )

    return df.withColumn(output, project(df[column].cast("array<double>")))


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity, or 0 if there are no vectors."""
    covariance = compute_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def scaled_squared_distance(vector: Column | str, moments: Moments) -> Column:
    """Return an integer vector's exact squared distance from the mean, times ``count**2``; null on 64-bit overflow."""
    mean_parts = [divmod(total, moments.count) for total in moments.sums]
    quotients, remainders = (
        F.lit([part[i] for part in mean_parts]).cast("array<long>") for i in (0, 1)
    )
    scaled = F.zip_with(
        vector,
        quotients,
        lambda x, quotient: F.try_multiply(
            F.try_subtract(x, quotient), F.lit(moments.count)
        ),
    )
    deviations = F.zip_with(
        scaled, remainders, lambda x, remainder: F.try_subtract(x, remainder)
    )
    return F.aggregate(
        deviations,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
