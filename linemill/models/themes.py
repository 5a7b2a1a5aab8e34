"""Topic modelling with probabilistic latent semantic analysis (Hofmann, 1999).

A theme (latent topic) is a distribution over words, and a document is a mixture of themes. The two
are fitted alternately by expectation-maximisation (EM) over the full corpus. EM is initialised from
the document clusters, because random initialisation would take dozens of passes to converge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.base import JobResult, job, publish_table
from linemill.jobs.index import index_documents
from linemill.models.clusters import count_words_by_cluster, find_clusters
from linemill.models.term_matrix import (
    TermMatrix,
    sum_by_word,
    matrix_to_arrays,
    arrays_to_matrix,
    get_distinctive_words,
    term_matrix,
)
from linemill.operators.blocks import Block
from linemill.operators.skew import lookup_join
from linemill.plans.materialize import MaterializedFrame, materialize_as_table
from linemill.sources.inputs import read_line_source

THEMES_SCHEMA = "theme_no int, main_words string"
MIXTURES_SCHEMA = "doc string, theme_no int, share double"

# Added to every expected count, so that no word or theme ever has zero probability.
PSEUDO_COUNT = 0.01


def fit_topic_model(
    matrix: TermMatrix, themes: int = 8, iterations: int = 3, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return top words per theme (`THEMES_SCHEMA`) and document mixtures (`MIXTURES_SCHEMA`)."""
    spark = matrix.vocabulary.sparkSession
    if not matrix.documents:
        return spark.createDataFrame([], THEMES_SCHEMA), spark.createDataFrame(
            [], MIXTURES_SCHEMA
        )
    assignments = find_clusters(matrix, themes, seed)
    word_counts = count_words_by_cluster(matrix, assignments, themes)
    initial_weights = [
        (F.col("cluster_no") == i).cast("int") + 1 / themes for i in range(themes)
    ]
    doc_counts = assignments.frame.select(
        "doc", "block", F.array(*initial_weights).alias("numbers")
    )
    for _ in range(iterations):
        word_counts, doc_counts = _compute_expected_counts(
            matrix, word_counts, doc_counts
        )

    theme_ids = spark.range(themes).select(F.col("id").cast("int").alias("number"))
    theme_words = theme_ids.join(get_distinctive_words(word_counts), "number", "left")
    counts = [F.col("numbers")[i] for i in range(themes)]
    total = sum(counts) + themes * PSEUDO_COUNT
    shares = F.array(*((count + PSEUDO_COUNT) / total for count in counts))
    return (
        theme_words.select("number", F.concat_ws(" ", "words")).toDF(
            "theme_no", "main_words"
        ),
        doc_counts.select("doc", F.posexplode(shares).alias("theme_no", "share")),
    )


@job
def model_themes(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    themes: int = 8,
    iterations: int = 3,
    seed: int = 1,
) -> JobResult:
    """Write each theme's top words to `themes`, and each document's mixture to `mixtures`.

    Returns `(doc, theme_no, share, main_words)`; each document's shares sum to 1.
    """
    with term_matrix(index_documents(read_line_source(spark, input_path))) as matrix:
        themes_df, mixtures_df = fit_topic_model(matrix, themes, iterations, seed)
    themes_df = publish_table(themes_df, f"{output_path}/themes").rows
    mixtures_result = publish_table(mixtures_df, f"{output_path}/mixtures")
    joined = lookup_join(mixtures_result.rows, themes_df, ["theme_no"])
    return JobResult(
        joined.select("doc", "theme_no", "share", "main_words"), mixtures_result.report
    )


def _compute_expected_counts(
    matrix: TermMatrix, word_counts: MaterializedFrame, doc_counts: DataFrame
) -> tuple[MaterializedFrame, DataFrame]:
    """Run one EM iteration: split each count across themes by posterior probability, then sum.

    A single pass updates the document counts `(doc, block, numbers)`, then uses the new values to
    update the word counts.
    """
    totals = np.array(
        [
            [total + word_counts.rows * PSEUDO_COUNT]
            for total in word_counts.figures.values()
        ]
    )

    def run_em_step(block: Block, block_rows: pa.Table) -> pa.Table:
        rows = block_rows.sort_by("slot")
        word_rows = rows[: len(block.words)]
        doc_rows = rows[len(block.words) :]
        word_probs = (arrays_to_matrix(word_rows["numbers"]) + PSEUDO_COUNT) / totals
        mixtures = arrays_to_matrix(
            doc_rows["numbers"].take(pc.index_in(block.docs, doc_rows["doc"]))
        )

        def compute_scale(doc_weights: np.ndarray) -> np.ndarray:
            return block.tf / sum(
                x[block.row] * y[block.slot] for x, y in zip(doc_weights, word_probs)
            )

        doc_weights = mixtures + PSEUDO_COUNT
        scale = compute_scale(doc_weights)
        mixtures = doc_weights * [
            block.sum_by_doc(scale * theme[block.slot]) for theme in word_probs
        ]
        doc_weights = mixtures + PSEUDO_COUNT
        scale = compute_scale(doc_weights)
        counts = word_probs * [
            block.sum_by_word(scale * theme[block.row]) for theme in doc_weights
        ]
        block_keys = np.full(len(block.docs), block.key)
        tables = [
            pa.table(
                {
                    "doc": block.docs,
                    "block": block_keys,
                    "numbers": matrix_to_arrays(mixtures),
                }
            ),
            pa.table({"numbers": matrix_to_arrays(counts), "word": block.words}),
        ]
        return pa.concat_tables(tables, promote_options="default")

    word_vector = F.array(*word_counts.figures).cast("array<double>").alias("numbers")
    vectors_df = matrix.by_word.join(word_counts).select("block", "slot", word_vector)
    updated_counts = materialize_as_table(
        matrix.blocks.apply(
            run_em_step,
            vectors_df.unionByName(doc_counts, allowMissingColumns=True),
            "doc string, block bigint, numbers array<double>, word string",
        )
    )
    is_word = F.col("word").isNotNull()
    return sum_by_word(
        updated_counts.where(is_word), len(totals)
    ), updated_counts.where(~is_word).drop("word")
