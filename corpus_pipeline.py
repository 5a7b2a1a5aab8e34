"""Corpus pipeline: filter toxic text, deduplicate, decontaminate, then encode to token ids.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the labels
and the benchmark. The first four stages only filter rows and preserve all columns. Null text is
treated as empty, so only one of all null, empty and blank texts is retained. Repeated rows are
treated as ordinary duplicates, rows with a null id have the lowest priority during deduplication,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.llm.corpus import materialize
from linemill.llm.decontamination import drop_contaminated
from linemill.llm.exact_dedup import drop_duplicates
from linemill.llm.queries import encode_and_decode, fit_toxicity_model
from linemill.llm.simhash import drop_near_duplicates
from linemill.llm.tables import load
from linemill.llm.toxicity import drop_toxic
from linemill.sources.inputs import repartition_small_scan, table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates by text, keeping the row with the largest id."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a 10-word n-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token `ids`, with a token count and verification digests."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark_text),
    ("byte_level_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    path = table_path(sf_dir, "documents")
    docs = repartition_small_scan(spark.read.parquet(path), path)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
