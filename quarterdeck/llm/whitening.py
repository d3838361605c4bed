"""PCA whitening: transform embeddings into uncorrelated components with unit variance.

Vectors are deduplicated first, so all arithmetic runs once per distinct vector. Each task centres
its vectors and computes a weighted scatter matrix, Spark sums those matrices, and only the
covariance is collected to the driver. The whitened vectors are then joined back to the input rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm.corpus import stored
from quarterdeck.llm.vectors import (
    matrix_to_list_array,
    list_array_to_matrix,
    filter_finite_vectors,
)
from quarterdeck.operators.skew import salted_join
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# At this many dimensions, the covariance matrix takes 128 MiB in each task and on the driver.
MAX_DIMENSIONS = 4_096

# Components with less than this fraction of the largest variance are only rounding noise.
_MIN_VARIANCE_RATIO = 1e-11
_MAX_ELEMENTS_PER_CHUNK = 2**21


@dataclass(frozen=True)
class Moments:
    """The total ``weight``, weighted ``sums`` and ``covariance`` of a set of vectors.

    Sums are exact for integer vectors. The covariance is normalised by the total weight.
    """

    weight: int
    sums: Sequence[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The weighted mean vector."""
        return np.array([total / self.weight for total in self.sums])


@dataclass(frozen=True)
class Whitener:
    """A covariance matrix's leading unit eigenvectors (columns of ``axes``) and their variances."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, moments: Moments, n_components: int | None = None) -> Whitener:
        """Build a whitener from ``moments``, with components in descending order of variance.

        Each component's sign is chosen so that its largest-magnitude element is positive.
        """
        variances, axes = np.linalg.eigh(moments.covariance)
        has_variance = variances > _MIN_VARIANCE_RATIO * variances.max(initial=0)
        top_indices = np.flatnonzero(has_variance)[::-1][:n_components]
        signs = [np.sign(max(axis, key=abs)) for axis in axes.T[top_indices]]
        return cls(moments, axes[:, top_indices] * signs, variances[top_indices])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the whitener as Parquet with one row per dimension; ``path`` must not exist."""
        moments = self.moments
        n_dims = len(self.moments.sums)
        columns = {
            "dimension": np.arange(n_dims),
            "weight": np.full(n_dims, moments.weight),
            "total": np.array(moments.sums),
            "covariance": matrix_to_list_array(moments.covariance),
            "axes": matrix_to_list_array(self.axes),
            "variance": np.pad(self.variances, (0, n_dims - len(self.variances))),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitener:
        """Load the whitener saved at ``path``, restoring its axes exactly."""
        table = (
            spark.read.parquet(path)
            .limit(MAX_DIMENSIONS + 1)
            .toArrow()
            .sort_by("dimension")
        )
        if len(table) > MAX_DIMENSIONS:
            raise ValueError(f"{path} has more than {MAX_DIMENSIONS} dimensions")
        variances = np.trim_zeros(table["variance"].to_numpy(), "b")
        covariance = list_array_to_matrix(
            table["covariance"].combine_chunks(), len(table)
        )
        weight = max(table["weight"].to_pylist(), default=0)
        moments = Moments(weight, table["total"].to_pylist(), covariance)
        return cls(
            moments,
            list_array_to_matrix(table["axes"].combine_chunks(), len(variances)),
            variances,
        )

    def apply(self, embeddings: DataFrame) -> WhiteningResult:
        """Whiten new rows, such as later batches or queries, using the fitted axes.

        Rows are filtered as in ``whiten``, and their vectors must have the fitted length. The
        result's ``identity_error`` measures how far their covariance has drifted since the fit.
        """
        rows = _prepare_embeddings(embeddings)
        weighted = _with_weights(
            _deduplicate_vectors(rows), len(self.moments.sums), count_copies=True
        )
        return _whiten_and_join(self, rows, weighted)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Replace ``embedding`` with ``whitened``; vectors must be finite, of the fitted length."""
        mean = self.moments.mean
        broadcast_projection = vectors.sparkSession.sparkContext.broadcast(
            self.axes / np.sqrt(self.variances)
        )

        def project_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, centred in _iter_centred_chunks(batches, mean):
                whitened = matrix_to_list_array(centred @ broadcast_projection.value)
                yield batch.drop_columns("embedding").append_column(
                    "whitened", whitened
                )

        vectors = vectors.drop("whitened")
        whitened_column = F.lit(None).cast("array<double>").alias("whitened")
        return vectors.mapInArrow(
            project_partition,
            vectors.drop("embedding").select("*", whitened_column).schema,
        )


@dataclass(frozen=True)
class WhiteningResult:
    """A fitted ``whitener`` and the ``rows`` with their ``whitened`` components."""

    whitener: Whitener
    rows: DataFrame
    distinct: DataFrame

    def identity_error(self) -> float:
        """Recompute the whitened covariance and return its largest deviation from the identity.

        Returns 0 if there are no vectors or no components.
        """
        n_components = len(self.whitener.variances)
        whitened = self.distinct.select(F.col("whitened").alias("embedding"), "weight")
        covariance = compute_moments(whitened, n_components).covariance
        return float(abs(covariance - np.eye(len(covariance))).max(initial=0))


def _iter_centred_chunks(
    batches: Iterator[pa.RecordBatch], mean: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-limited slices of the batches, each paired with its mean-centred vectors."""
    rows_per_chunk = _MAX_ELEMENTS_PER_CHUNK // max(1, len(mean))
    for batch in batches:
        for start in range(0, len(batch), rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            yield chunk, list_array_to_matrix(chunk["embedding"], len(mean)) - mean


def compute_moments(vectors: DataFrame, n_dims: int) -> Moments:
    """Compute the moments of rows with an ``embedding`` of length ``n_dims`` and a ``weight``.

    This takes two passes, so ``vectors`` should already be materialized.
    """
    exploded = vectors.select(
        "weight", F.posexplode("embedding").alias("dimension", "entry")
    )
    totals = exploded.groupBy("dimension").agg(
        F.sum("weight"), F.sum(F.expr("weight * entry"))
    )
    dimension_totals = sorted(totals.collect())
    if not dimension_totals:
        return Moments(0, [], np.zeros((0, 0)))
    _, (weight, *_), sums = zip(*dimension_totals)
    mean = np.array([total / weight for total in sums])

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((n_dims, n_dims))
        for batch, centred in _iter_centred_chunks(batches, mean):
            scatter += (centred.T * batch["weight"].to_numpy()) @ centred
        flat_indices = np.flatnonzero(np.tril(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "product": scatter.ravel()[flat_indices]}
        )

    weighted = vectors.select("embedding", "weight")
    partial_scatter = weighted.mapInArrow(
        compute_partial_scatter, "cell long, product double"
    )
    flat_indices, scatter_sums = (
        partial_scatter.groupBy("cell").sum("product").toArrow().columns
    )
    lower_triangle = np.zeros((n_dims, n_dims))
    lower_triangle.flat[flat_indices.to_numpy()] = scatter_sums.to_numpy() / weight
    return Moments(weight, sums, lower_triangle + np.tril(lower_triangle, -1).T)


def _embedding_join_key() -> Column:
    """Return a 128-bit hash of ``embedding`` for use as a join key."""
    halves = [
        F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("high", "low")
    ]
    return F.struct(*halves).alias("vector_key")


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep finite vectors, casting integer elements to long and all others to double."""
    is_integral = (
        embeddings.schema["embedding"]
        .dataType.elementType.simpleString()
        .endswith("int")
    )
    widened = F.col("embedding").cast("array<long>" if is_integral else "array<double>")
    return filter_finite_vectors(embeddings).withColumn("embedding", widened)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    return stored(
        rows.groupBy("embedding").agg(F.count("*").alias("n_copies")), "vectors"
    )


def _with_join_key(vectors: DataFrame, n_dims: int) -> DataFrame:
    return vectors.filter(F.size("embedding") == max(n_dims, 1)).select(
        "*", _embedding_join_key()
    )


def _with_weights(
    distinct_vectors: DataFrame, n_dims: int, count_copies: bool
) -> DataFrame:
    weight = F.col("n_copies") if count_copies else F.lit(1).cast("long")
    return _with_join_key(distinct_vectors, n_dims).withColumn("weight", weight)


def _whiten_and_join(
    whitener: Whitener, rows: DataFrame, weighted: DataFrame
) -> WhiteningResult:
    """Whiten each distinct vector once and join the result back to all matching rows."""
    whitened = stored(whitener.transform(weighted), "whitened")
    keyed = _with_join_key(rows, len(whitener.moments.sums))
    joined = salted_join(keyed, whitened, ["vector_key"], "inner", row_id="vec_id")
    return WhiteningResult(
        whitener, joined.select(*rows.columns, "n_copies", "whitened"), whitened
    )


def _most_common_dimension(distinct_vectors: DataFrame) -> tuple[int, int]:
    """Return the most common vector length by row count, and its number of distinct vectors."""
    length_counts = distinct_vectors.groupBy(F.size("embedding").alias("width")).agg(
        F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_distinct")
    )
    most_common = (
        length_counts.filter("width > 0")
        .orderBy(F.desc("n_rows"), F.desc("width"))
        .first()
    )
    if most_common and most_common.width > MAX_DIMENSIONS:
        raise ValueError(
            f"cannot whiten {most_common.width} dimensions, only up to {MAX_DIMENSIONS}"
        )
    return (most_common.width, most_common.n_distinct) if most_common else (0, 0)


def whiten(
    embeddings: DataFrame, n_components: int | None = None, count_copies: bool = True
) -> WhiteningResult:
    """Fit a whitener to rows with ``vec_id`` and ``embedding``, and apply it to all of them.

    Each distinct vector is weighted by its number of copies. If ``count_copies`` is False, each has
    weight one, so that duplicated boilerplate cannot bias the axes. The result's rows have
    ``vec_id``, ``embedding``, ``n_copies`` and ``whitened``, which has up to ``n_components``
    elements. Zero-variance directions are dropped, so if all vectors are identical the whitened
    vectors are empty. Tied variances get arbitrary orthogonal axes, consistent across rows.

    A vector is excluded if it is null or empty, contains a null or non-finite element, or does not
    have the most common length (ties go to the longest). Duplicate rows and null ids are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    rows = _prepare_embeddings(embeddings)
    distinct_vectors = _deduplicate_vectors(rows)
    n_dims, n_distinct = _most_common_dimension(distinct_vectors)
    weighted = _with_weights(distinct_vectors, n_dims, count_copies)
    whitener = Whitener.of(
        compute_moments(weighted, n_dims), n_components if n_distinct > 1 else 0
    )
    return _whiten_and_join(whitener, rows, weighted)
