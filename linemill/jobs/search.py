"""Search, keyword extraction and related documents over the flat index `(word, doc, tf)`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import words
from linemill.jobs.base import JobResult, job, publish_table
from linemill.jobs.index import TERM_FREQUENCIES_SCHEMA
from linemill.jobs.text_files import documents
from linemill.operators.aggregates import top_per_group
from linemill.operators.blocks import Block, IndexBlocks
from linemill.operators.pairs import explode_pairs
from linemill.operators.skew import lookup_join
from linemill.operators.tokens import tokenize_with_context
from linemill.plans.materialize import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from linemill.sources.inputs import read_table
from linemill.sources.schemas import SEARCHES_SCHEMA

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Scores are compared at this precision so floating-point summation order cannot change a ranking.
SCORE_DECIMALS = 6


def match_all_words(index: DataFrame, searches: DataFrame) -> DataFrame:
    """Return `(search_id, doc, weight)` for the documents that contain every term of a search.

    `weight` is the total frequency of those terms in the document.
    """
    terms = _extract_search_terms(searches)
    return (
        lookup_join(_get_postings(index, terms), terms, ["word"])
        .groupBy("search_id", "doc", "wanted")
        .agg(F.sum("tf").alias("weight"), F.count("*").alias("found"))
        .where(F.col("found") == F.col("wanted"))
        .select("search_id", "doc", "weight")
    )


def rank_documents(
    term_counts: DataFrame, searches: DataFrame, top: int = 10
) -> DataFrame:
    """Return `(search_id, position, doc, score)` for each search's `top` documents by BM25.

    `term_counts` is `(word, doc, tf)` and need not be pre-aggregated. It is scanned once: words that
    appear in no search only contribute to document length, so they are grouped under a null word.
    """
    terms = _extract_search_terms(searches)
    distinct_terms = terms.frame.select(
        "word", F.col("word").alias("searched")
    ).distinct()
    flagged_counts = lookup_join(
        term_counts, terms.updated(distinct_terms), ["word"], "left"
    )
    grouped = flagged_counts.groupBy(F.col("searched").alias("word"), "doc")
    index = materialize(grouped.agg(F.sum("tf").alias("tf")))
    doc_lengths = index.groupBy("doc").agg(F.sum("tf").alias("length"))
    corpus = materialize_with_stats(doc_lengths, mean_length=F.avg("length"))
    postings = index.where(F.col("word").isNotNull())
    doc_freq = F.count("*")
    idf = postings.groupBy("word").agg(
        F.log(1 + (corpus.rows - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    with_lengths = lookup_join(postings, corpus, ["doc"])
    weighted_terms = lookup_join(terms.frame, idf, ["word"])
    matches = lookup_join(with_lengths, weighted_terms, ["word"], skewed_like=postings)
    relative_length = F.col("length") / F.lit(corpus.figures["mean_length"])
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    term_score = (
        F.col("rarity") * (BM25_K1 + 1) * F.col("tf") / (F.col("tf") + length_norm)
    )
    scores = matches.groupBy("search_id", "doc").agg(F.sum(term_score).alias("score"))
    top_docs = top_per_group(
        scores, ["search_id"], [_rounded_score_desc("score"), "doc"], top
    )
    return top_docs.select("search_id", "position", "doc", "score")


def match_phrases(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return `(search_id, doc, hits)`, counting exact phrase matches within a line.

    Only tokens that match a phrase's first word are compared further. Overlapping matches all count.
    """
    phrases = materialize_with_stats(
        searches.select("search_id", words("terms").alias("phrase"))
        .where(F.array_size("phrase") > 0)
        .withColumn("word", F.get("phrase", 0)),
        longest=F.max(F.array_size("phrase")),
    )
    lookahead = F.slice("words", F.col("index") + 1, phrases.figures["longest"] or 1)
    tokens = (
        tokenize_with_context(documents(lines))
        .withColumn("ahead", lookahead)
        .drop("words")
    )
    # With a plain `==`, Spark would infer a null check that computes the `ahead` slice for every token.
    return (
        lookup_join(tokens, phrases, ["word"])
        .where(F.slice("ahead", 1, F.array_size("phrase")).eqNullSafe(F.col("phrase")))
        .groupBy("search_id", "doc")
        .agg(F.count("*").alias("hits"))
    )


def extract_keywords(index: DataFrame, top: int = 5) -> DataFrame:
    """Return `(doc, position, word, tf, df, weight)` for each document's `top` words by TF-IDF.

    Words that cannot rank in their document's `top`, even after rounding, are pruned before the shuffle.
    """
    blocks = IndexBlocks(index)
    corpus_size = blocks.documents

    def select_candidates(block: Block, block_doc_freqs: pa.Table) -> pa.Table:
        doc_freq = block_doc_freqs.sort_by("slot")["spread"].to_numpy()
        weight = block.tf * np.log(corpus_size / doc_freq)[block.slot]
        threshold = _nth_highest_weight(block, weight, top) - 2 * 10.0**-SCORE_DECIMALS
        indices = np.flatnonzero(weight >= threshold[block.row])
        row = block.row[indices]
        slot = block.slot[indices]
        columns = [
            block.docs.take(row),
            block.words.take(slot),
            block.tf[indices],
            doc_freq[slot],
        ]
        return pa.table(columns, ["doc", "word", "tf", "df"])

    doc_freqs = blocks.address(blocks.spreads())
    candidates = blocks.apply(
        select_candidates, doc_freqs, "doc string, word string, tf bigint, df bigint"
    )
    weighted = candidates.withColumn(
        "weight", F.col("tf") * F.log(corpus_size / F.col("df"))
    )
    keywords = top_per_group(
        weighted, ["doc"], [_rounded_score_desc("weight"), "word"], top
    )
    return keywords.select("doc", "position", "word", "tf", "df", "weight")


def find_related_documents(
    index: DataFrame, max_doc_freq: int = 20, top: int = 5
) -> DataFrame:
    """Return `(doc, position, related_doc, shared_words)`, ranked by the number of shared rare words.

    A word is rare if it occurs in at most `max_doc_freq` documents, which also bounds its pair count.
    """
    # One document over the limit is enough to exclude a word, so its other postings are not shuffled.
    capped_postings = top_per_group(
        index.select("word", "doc"), ["word"], ["doc"], max_doc_freq + 1
    )
    docs_per_word = capped_postings.groupBy("word").agg(
        F.sort_array(F.collect_list("doc")).alias("items")
    )
    rare_word_docs = docs_per_word.where(
        F.array_size("items").between(2, max_doc_freq)
    ).select("items")
    pair_counts = (
        explode_pairs(rare_word_docs)
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared_words"))
    )
    symmetric_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias("doc", "related_doc")
    sort_order = [F.desc("shared_words"), "related_doc"]
    top_related = top_per_group(
        pair_counts.select(symmetric_pairs, "shared_words"), ["doc"], sort_order, top
    )
    return top_related.select("doc", "position", "related_doc", "shared_words")


@job
def search_index(
    spark: SparkSession,
    index_path: str,
    searches_path: str,
    output_path: str,
    *,
    ranked: bool = False,
    top: int = 10,
) -> JobResult:
    """Run a table of searches against a stored flat index, and write the matches as a table.

    A document matches if it contains all search terms or, with `ranked`, is in the `top` by BM25.
    """
    index = read_table(spark, index_path, TERM_FREQUENCIES_SCHEMA)
    searches = read_table(spark, searches_path, SEARCHES_SCHEMA)
    matches = (
        rank_documents(index, searches, top)
        if ranked
        else match_all_words(index, searches)
    )
    return publish_table(matches, output_path)


def _extract_search_terms(searches: DataFrame) -> MaterializedFrame:
    """Return `(search_id, wanted, word)` per distinct term; `wanted` is the search's term count."""
    distinct_terms = F.array_distinct(words("terms"))
    term_count = F.array_size(distinct_terms).alias("wanted")
    return materialize_with_stats(
        searches.select(
            "search_id", term_count, F.explode(distinct_terms).alias("word")
        )
    )


def _get_postings(index: DataFrame, terms: MaterializedFrame) -> DataFrame:
    """Filter the index to the rows that match a search term."""
    return lookup_join(index, terms.select("word"), ["word"], "left_semi")


def _nth_highest_weight(block: Block, weight: np.ndarray, n: int) -> np.ndarray:
    """Return each document's `n`th highest weight, or its lowest if it has fewer than `n` entries."""
    entries_per_doc = np.bincount(block.row)
    # Complex numbers sort by real part first, so one sort orders by document, then descending weight.
    sorted_weights = -np.sort(block.row - 1j * weight).imag
    return sorted_weights[
        np.cumsum(entries_per_doc)
        - entries_per_doc
        + np.clip(n, 1, entries_per_doc)
        - 1
    ]


def _rounded_score_desc(score_col: str) -> Column:
    return F.round(score_col, SCORE_DECIMALS).desc()
