"""Document clustering by vocabulary similarity.

Documents on the same topic share few words, so k-means on raw TF-IDF vectors mostly fits noise.
The vectors are first projected onto the top singular vectors (latent semantic analysis).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.base import JobResult, job, publish_table
from linemill.jobs.index import index_documents
from linemill.models.term_matrix import (
    TermMatrix,
    sum_by_word,
    matrix_to_arrays,
    constant_array,
    factor_column_names,
    get_distinctive_words,
    term_matrix,
)
from linemill.operators.blocks import Block
from linemill.plans.materialize import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from linemill.sources.inputs import read_line_source

ASSIGNMENTS_SCHEMA = "doc string, cluster_no int"

# Subspace iteration converges in a few passes when oversampled with extra dimensions (Halko,
# Martinsson and Tropp, "Finding structure with randomness", 2011).
SUBSPACE_PASSES = 4
SVD_OVERSAMPLING = 8

# Projections are summed in fixed point, in units of 1/_SCALE. This makes sums exact and
# order-independent, so identical documents map to the same point.
_SCALE = 2**30

_POINTS_PER_TASK = 50_000


def find_clusters(
    matrix: TermMatrix, clusters: int = 8, seed: int = 1
) -> MaterializedFrame:
    """Return cluster assignments `(doc, cluster_no, block)` for a non-empty matrix.

    Documents with identical word counts are assigned to the same cluster.
    """
    projected = matrix.multiply(
        _compute_singular_vectors(matrix, clusters, seed),
        F.array(*factor_column_names(clusters)),
        _project_documents,
        "doc string, block bigint, point array<double>",
    )
    # K-means picks initial centroids by row position, which must not depend on block boundaries.
    num_partitions = matrix.documents // _POINTS_PER_TASK + 1
    points = materialize(
        projected.repartition(num_partitions, "doc").sortWithinPartitions("doc")
    )
    squared_diffs = (
        F.zip_with("point", constant_array(centroid), lambda x, y: (x - y) ** 2)
        for centroid in _fit_centroids(points, clusters, seed)
    )
    distances = F.array(
        *(F.aggregate(s, F.lit(0.0), lambda acc, x: acc + x) for s in squared_diffs)
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return materialize_with_stats(
        points.select("doc", nearest.cast("int").alias("cluster_no"), "block")
    )


def count_words_by_cluster(
    matrix: TermMatrix, assignments: MaterializedFrame, clusters: int
) -> MaterializedFrame:
    """Return a word factor holding each word's count per cluster."""

    def count_block_words(block: Block, block_assignments: pa.Table) -> pa.Table:
        cluster = (
            block_assignments["cluster_no"]
            .take(pc.index_in(block.docs, block_assignments["doc"]))
            .to_numpy()
        )
        flat_index = block.slot * clusters + cluster[block.row]
        counts = np.bincount(flat_index, block.tf, len(block.words) * clusters).astype(
            np.int64
        )
        return pa.table(
            {
                "word": block.words,
                "numbers": matrix_to_arrays(counts.reshape(-1, clusters).T),
            }
        )

    partial_counts = matrix.blocks.apply(
        count_block_words, assignments.frame, "word string, numbers array<bigint>"
    )
    return sum_by_word(partial_counts, clusters)


@job
def cluster_documents(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    clusters: int = 8,
    seed: int = 1,
) -> JobResult:
    """Write each document's cluster, and report each cluster's size and most distinctive words."""
    with term_matrix(index_documents(read_line_source(spark, input_path))) as matrix:
        if not matrix.documents:
            return publish_table(
                spark.createDataFrame([], ASSIGNMENTS_SCHEMA), output_path, clusters=[]
            )
        assignments = find_clusters(matrix, clusters, seed)
        top_words = get_distinctive_words(
            count_words_by_cluster(matrix, assignments, clusters)
        )
    sizes = assignments.frame.groupBy("cluster_no").agg(F.count("*").alias("size"))
    summaries = sorted(
        sizes.join(top_words.toDF("cluster_no", "words"), "cluster_no").collect()
    )
    output_df = assignments.frame.drop("block")
    return publish_table(
        output_df, output_path, clusters=[row.asDict() for row in summaries]
    )


def _fit_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    distinct_points = points.select("point").distinct().take(clusters + 1)
    if len(distinct_points) <= clusters:
        return sorted(row.point for row in distinct_points)
    features = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=clusters, tol=0.01, seed=seed).fit(features)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _compute_singular_vectors(
    matrix: TermMatrix, rank: int, seed: int
) -> MaterializedFrame:
    """Return the top right singular vectors of the row-normalised matrix as a word factor."""
    col_names = factor_column_names(rank + SVD_OVERSAMPLING)
    random_init = [
        F.xxhash64("word", F.lit(seed), F.lit(name)) / 2.0**63 for name in col_names
    ]
    basis = None
    schema = "word string, numbers array<float>"
    for _ in range(SUBSPACE_PASSES):
        # Single precision halves the shuffle size, and its rounding error is far below the
        # convergence error after a few passes.
        word_vector = F.array(*(col_names if basis else random_init)).cast(
            "array<float>"
        )
        partial_products = matrix.multiply(
            basis, word_vector, _multiply_by_gram_matrix, schema
        )
        basis = _orthonormalize(sum_by_word(partial_products, len(col_names)))
    return basis.select("word", *col_names[:rank])


def _multiply_by_gram_matrix(
    block: Block, weight: np.ndarray, basis: np.ndarray
) -> pa.Table:
    """Multiply each basis vector by the row-normalised block, then by its transpose."""
    squared_norms = block.sum_by_doc(weight * weight)
    product = np.empty(basis.shape, np.float32)
    for i, vector in enumerate(basis):
        doc_projections = block.sum_by_doc(weight * vector[block.slot]) / squared_norms
        product[i] = block.sum_by_word(weight * doc_projections[block.row])
    return pa.table({"word": block.words, "numbers": matrix_to_arrays(product)})


def _project_documents(block: Block, weight: np.ndarray, basis: np.ndarray) -> pa.Table:
    """Project each document onto the basis, and L2-normalise the resulting `point`."""
    sums = np.array(
        [block.sum_by_doc(np.trunc(weight * x[block.slot] * _SCALE)) for x in basis]
    )
    points = matrix_to_arrays(sums / np.maximum(np.sqrt(sum(sums * sums)), 1.0))
    return pa.table(
        {"doc": block.docs, "block": np.full(len(points), block.key), "point": points}
    )


def _orthonormalize(factor: MaterializedFrame) -> MaterializedFrame:
    """Return a word factor's left singular vectors, ordered by descending singular value.

    Only the Gram matrix is collected to the driver.
    """
    col_names = list(factor.figures)
    columns_ddl = ", ".join(f"{name} double" for name in col_names)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(col_names), len(col_names)))
        for batch in batches:
            rows = np.column_stack(batch.columns)
            total += rows.T @ rows
        yield pa.record_batch(
            [np.arange(len(col_names)), *total.T], ["number", *col_names]
        )

    partial_grams = factor.frame.select(*col_names).mapInArrow(
        compute_partial_gram, f"number bigint, {columns_ddl}"
    )
    gram = np.array(sorted(partial_grams.groupBy("number").sum(*col_names).collect()))[
        :, 1:
    ]
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram)
    # A small corpus has a lower rank than requested; the remaining components are rounding noise.
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[0], eigenvalues, np.inf)
    )

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack(batch.columns[1:]) @ whitening
            yield pa.record_batch([batch["word"], *rows.T], ["word", *col_names])

    return factor.updated(
        factor.frame.mapInArrow(whiten, f"word string, {columns_ddl}")
    )
