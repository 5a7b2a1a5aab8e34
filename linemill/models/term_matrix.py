"""The flat index as a sparse document-term matrix over the full vocabulary.

A *factor* is a table keyed by `doc` or `word` with numeric columns `x0`, `x1`, etc. The matrix is
stored in blocks of documents. To multiply by a factor, each block receives the factor rows for its
own words, and the per-block results are summed. Matrix entries are therefore never reshuffled, and
nothing the size of the vocabulary or the corpus is collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.aggregates import top_per_group
from linemill.operators.blocks import ENTRIES_PER_ROW, Block, IndexBlocks
from linemill.operators.skew import FactTable, lookup_join
from linemill.plans.materialize import (
    MaterializedFrame,
    materialize_as_table,
    materialize_with_stats,
)

TOP_WORD_COUNT = 10


@dataclass(frozen=True)
class TermMatrix:
    """A block-partitioned TF-IDF matrix.

    `vocabulary` is `(block, slot, word, rarity)`, where `rarity` is the IDF weight. `by_word` is
    the same table prepared for joins on `word`.
    """

    blocks: IndexBlocks
    documents: int
    vocabulary: DataFrame
    by_word: FactTable

    def multiply(
        self,
        factor: MaterializedFrame | None,
        word_vector: Column,
        func: Callable[[Block, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `func` with each block, its TF-IDF weights and a matrix with one column per word.

        `word_vector` is an array expression computed from the word's row in `factor`, or from the
        word alone if `factor` is None.
        """

        def process_block(block: Block, word_rows: pa.Table) -> pa.Table:
            words = word_rows.sort_by("slot")
            tfidf = (1 + np.log(block.tf)) * words["rarity"].to_numpy()[block.slot]
            return func(block, tfidf, arrays_to_matrix(words["numbers"]))

        words_df = self.by_word.join(factor) if factor else self.vocabulary
        vectors_df = words_df.select(
            "block", "slot", "rarity", word_vector.alias("numbers")
        )
        return self.blocks.apply(process_block, vectors_df, schema)


@contextmanager
def term_matrix(index: DataFrame) -> Iterator[TermMatrix]:
    """Build the TF-IDF matrix of a flat index. Its entries are shuffled only once.

    Very common words do not discriminate between documents and very rare words do not relate them,
    so both are down-weighted, but no word is dropped.
    """
    # Larger blocks repeat fewer words across blocks, which reduces the shuffle on every pass.
    blocks = IndexBlocks(index, 2 * ENTRIES_PER_ROW)
    doc_freq = F.col("spread")
    idf = F.log((blocks.documents + 1) / doc_freq) * doc_freq / (doc_freq + 2)
    word_idf = blocks.spreads().select("word", idf.alias("rarity"))
    vocabulary = materialize_as_table(
        lookup_join(blocks.vocabulary.drop("spread"), word_idf, ["word"])
    )
    with FactTable(vocabulary, ["word"]) as by_word:
        yield TermMatrix(blocks, blocks.documents, vocabulary, by_word)


def arrays_to_matrix(arrays: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one column per array."""
    values = arrays.combine_chunks().flatten().to_numpy()
    return np.ascontiguousarray(values.reshape(len(arrays), -1).T, np.float64)


def matrix_to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to one array per column; the inverse of `arrays_to_matrix`."""
    offsets = np.arange(0, matrix.size + 1, len(matrix))
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def factor_column_names(width: int) -> list[str]:
    """Return the names of a factor's numeric columns."""
    return [f"x{i}" for i in range(width)]


def sum_by_key(df: DataFrame, key: str, values: Sequence[Column]) -> MaterializedFrame:
    """Sum `values` by `key` into a factor whose `figures` are the column totals."""
    col_names = factor_column_names(len(values))
    sums = df.groupBy(key).agg(
        *(F.sum(value).alias(name) for name, value in zip(col_names, values))
    )
    return materialize_with_stats(sums, **{name: F.sum(name) for name in col_names})


def sum_by_word(partial_sums: DataFrame, width: int) -> MaterializedFrame:
    """Sum per-block `(word, numbers)` results into a word factor."""
    # Each block emits a word only once, so map-side aggregation would not reduce the shuffle.
    partitioned = partial_sums.select("word", "numbers").repartition("word")
    return sum_by_key(partitioned, "word", [F.col("numbers")[i] for i in range(width)])


def constant_array(values: Sequence[float]) -> Column:
    """Build a constant array column. Unlike literals, new values do not trigger recompilation."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def get_distinctive_words(counts: MaterializedFrame) -> DataFrame:
    """Return `(number, words)`: the most distinctive words for each column of word counts."""
    totals = list(counts.figures.values())
    corpus_prob = F.expr(" + ".join(counts.figures)) / sum(totals)
    exploded_counts = F.posexplode(F.array(*counts.figures)).alias("number", "count")
    group_prob = F.col("count") / constant_array(totals)[F.col("number")]
    scored = (
        counts.frame.select("word", corpus_prob.alias("overall"), exploded_counts)
        .where(F.col("count") > 0)
        .withColumn("score", group_prob * F.log(group_prob / F.col("overall")))
    )
    top_words = top_per_group(
        scored, ["number"], [F.desc("score"), "word"], TOP_WORD_COUNT
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("position", "word")))
    return top_words.groupBy("number").agg(ranked_words["word"].alias("words"))
