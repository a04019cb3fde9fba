"""PCA whitening: center embeddings, project onto principal components and scale to unit variance.

Sums and then centered cross-products are pre-aggregated per partition, so each task shuffles at
most one matrix. Only the aggregated matrix is collected to the driver, where ``qdwh`` computes its
principal components. These are broadcast so that rows are whitened without a shuffle. All of these
sizes depend only on the embedding dimension.

A vector is *valid* if it is non-null, contains only finite values, and has the most common length
(the longer one on ties). A vector of any other length cannot have come from the same model.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, desc, sort_array, struct
from pyspark.sql.types import IntegralType

from opslake.llm import qdwh
from opslake.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension ``sums`` and population ``covariance`` of the valid vectors.

    Sums are exact for integer vectors.
    """

    count: int
    sums: list[int] | list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.count for total in self.sums])

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments, so a fit can be updated without rescanning earlier rows."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        sum_pairs = list(zip(self.sums, other.sums, strict=True))
        # Compute the scaled difference of means from the sums, while they are still exact.
        delta = np.array(
            [(a * other.count - b * self.count) / count for a, b in sum_pairs]
        )
        within_cov = (
            self.count * self.covariance + other.count * other.covariance
        ) / count
        between_cov = np.outer(delta, delta) / float(self.count * other.count)
        return Moments(count, [a + b for a, b in sum_pairs], within_cov + between_cov)


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    The columns of ``axes`` are unit eigenvectors of the covariance, by descending ``variances``.
    """

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    @classmethod
    def of(cls, moments: Moments, components: int | None = None) -> Whitening:
        """Build a model from the top ``components`` with nonzero variance (all by default)."""
        num_components = len(moments.sums) if components is None else components
        variances, axes = qdwh.leading_eigenpairs(moments.covariance, num_components)
        # Rounding error in the mean can give even identical vectors a nonzero variance.
        tolerance = (
            qdwh.rounding_tolerance(moments.covariance)
            + qdwh.rounding_tolerance(moments.mean) ** 2
        )
        return cls(
            moments, variances[variances > tolerance], axes[:, variances > tolerance]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder, one row per dimension, for reuse on later vectors."""
        dim = len(self.moments.sums)
        double_list_type = pa.list_(pa.float64())
        columns = {
            "dimension": np.arange(dim),
            "vectors": np.full(dim, self.moments.count),
            "total": pa.array(map(json.dumps, self.moments.sums), pa.string()),
            "covariance": pa.array(list(self.moments.covariance), double_list_type),
            "axes": pa.array(list(self.axes), double_list_type),
            "variance": np.pad(self.variances, (0, dim - len(self.variances))),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Whitening:
        """Load a model written by ``save``. The round trip is bit-exact."""
        table = spark.read.parquet(folder).toArrow().sort_by("dimension")
        if not len(table):
            return cls.of(Moments(0, [], np.zeros((0, 0))))
        covariance, axes = (
            np.stack(table[name].to_numpy()) for name in ("covariance", "axes")
        )
        sums = list(map(json.loads, table["total"].to_pylist()))
        moments = Moments(table["vectors"][0].as_py(), sums, covariance)
        return cls(moments, table["variance"].to_numpy()[: axes.shape[1]], axes)


def compute_moments(df: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors in two passes, centering before multiplying."""
    vectors = df.select(col(vector_col).alias("vector"))
    count, sums = _sums(vectors)
    dim = len(sums)
    moments = Moments(count, sums, np.zeros((dim, dim)))
    if not dim:
        return moments
    mean = moments.mean

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter_matrix = np.zeros((dim, dim))
        for batch in batches:
            centered = _filter_valid_vectors(batch["vector"], dim)[1] - mean
            scatter_matrix += centered.T @ centered
        indices = np.flatnonzero(np.triu(scatter_matrix))
        yield pa.record_batch(
            {"cell": indices, "product": scatter_matrix.ravel()[indices]}
        )

    products = vectors.mapInArrow(compute_partial_scatter, "cell long, product double")
    totals = products.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    row_idx, col_idx = np.divmod(totals["cell"].to_numpy(), dim)
    entries = totals["product"].to_numpy() / count
    moments.covariance[row_idx, col_idx] = moments.covariance[col_idx, row_idx] = (
        entries
    )
    return moments


def fit_whitening(
    df: DataFrame, components: int | None = None, vector_col: str = "embedding"
) -> Whitening:
    """Fit a whitening model on the valid vectors, keeping the top ``components`` (all by default).

    Rows are not deduplicated. Zero-variance components cannot be scaled and are dropped, so
    identical vectors or empty input yield no components. Components with equal variance form an
    arbitrary orthonormal basis of their eigenspace. Other columns are ignored.
    """
    return Whitening.of(compute_moments(df, vector_col), components)


def whiten(
    df: DataFrame,
    model: Whitening,
    vector_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Add ``output_col``, an array with one value per component, or null for invalid vectors."""
    projection = model.moments.mean, model.axes / np.sqrt(model.variances)
    broadcast_projection = df.sparkSession.sparkContext.broadcast(projection)

    def project(vectors: pa.Array) -> pa.Array:
        mean, matrix = broadcast_projection.value
        is_valid, values = _filter_valid_vectors(vectors, len(mean))
        offsets = lengths_to_offsets(is_valid * matrix.shape[1]).astype(np.int32)
        coordinates = ((values - mean) @ matrix).ravel()
        return pa.ListArray.from_arrays(offsets, coordinates, mask=pa.array(~is_valid))

    return df.withColumn(output_col, arrow_udf(project, "array<double>")(vector_col))


def identity_error(df: DataFrame, vector_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity, or 0 if empty."""
    covariance = compute_moments(df, vector_col).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _sums(vectors: DataFrame) -> tuple[int, list]:
    """Return the count and sums of valid vectors, inferring their dimension in the same pass."""
    is_integer = isinstance(vectors.schema[0].dataType.elementType, IntegralType)
    spark_type, arrow_type = (
        ("decimal(38,0)", pa.decimal128(38)) if is_integer else ("double", "double")
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, totals = Counter(), {}
        for batch in batches:
            for dim in filter(
                None, batch["vector"].value_lengths().unique().to_pylist()
            ):
                is_valid, matrix = _filter_valid_vectors(batch["vector"], dim)
                if is_valid.any():
                    valid_vectors = batch["vector"].filter(is_valid)
                    batch_sums = (
                        _exact_sums(valid_vectors) if is_integer else matrix.sum(axis=0)
                    )
                    counts[dim] += len(matrix)
                    totals[dim] = totals.get(dim, 0) + batch_sums
        for dim, count in counts.items():
            columns = {
                "size": [dim] * dim,
                "pos": np.arange(dim),
                "vectors": [count] * dim,
            }
            yield pa.record_batch(
                {**columns, "total": pa.array(totals[dim].tolist(), arrow_type)}
            )

    most_common = (
        vectors.mapInArrow(
            compute_partial_sums,
            f"size long, pos long, vectors long, total {spark_type}",
        )
        .groupBy("size", "pos")
        .agg(F.sum("vectors").alias("vectors"), F.sum("total").alias("total"))
        .groupBy("size", "vectors")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("sums"))
        .orderBy(desc("vectors"), desc("size"))
        .first()
    )
    if most_common is None:
        return 0, []
    return most_common.vectors, list(
        map(int if is_integer else float, most_common.sums)
    )


def _exact_sums(vectors: pa.Array) -> np.ndarray:
    """Return sums as Python ints, adding the high and low 32 bits separately to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)
    high, low = (
        half.sum(axis=0).astype(object) for half in (matrix >> 32, matrix & 0xFFFFFFFF)
    )
    return (high << 32) + low


def _filter_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix with one row per valid vector."""
    is_valid = vectors.value_lengths().fill_null(-1).to_numpy() == dim
    values = vectors.filter(is_valid).flatten().cast(pa.float64(), safe=False)
    matrix = values.to_numpy(zero_copy_only=False).reshape(is_valid.sum(), dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]
