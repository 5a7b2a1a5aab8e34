"""Tokenization, word counts and term frequencies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.functions.text import (
    NON_SPACE_SEPARATORS,
    identifiers,
    matches_fully,
    words,
)
from linemill.operators.packing import coalesce_batches
from linemill.operators.skew import null_safe_join, repartition_if_large
from linemill.plans.limits import get_rows_per_task, estimate_num_partitions
from linemill.plans.materialize import materialize_with_stats

# Approximate bytes of input text per output row of counts.
_BYTES_PER_COUNT = 8

# Several documents can hash to one partition, so each must be well below the target partition size.
_DOCUMENTS_PER_TASK = 4

_COUNTS_PER_BATCH = 50_000
_SEPARATOR_TRANSLATION = bytes.maketrans(
    NON_SPACE_SEPARATORS.encode(), b" " * len(NON_SPACE_SEPARATORS)
)


def tokenize(df: DataFrame, text: str = "line") -> DataFrame:
    """Explode `text` into a `word` column, with one row per whitespace-separated token."""
    return df.select(*_other_columns(df, text), F.explode(words(text)).alias("word"))


def tokenize_with_context(df: DataFrame, text: str = "line") -> DataFrame:
    """Like `tokenize`, but also return the text's `words` array and each word's `index` in it.

    Extract what you need from the array before the next shuffle, which would copy it for each word.
    """
    tokenized = df.select(*_other_columns(df, text), words(text).alias("words"))
    # With a non-outer generator, Spark would infer a filter on the array and split the text twice more.
    exploded = tokenized.select("*", F.posexplode_outer("words").alias("index", "word"))
    return exploded.where(F.col("word").isNotNull())


def split_words(df: DataFrame, text: str = "line", delimiter: str = r"\W") -> DataFrame:
    """Split `text` on the regex `delimiter` into a `word` column, one row per non-empty token.

    By default anything but an ASCII letter, digit or underscore is a delimiter.
    """
    tokens = F.explode(F.split(text, delimiter)).alias("word")
    return df.select(*_other_columns(df, text), tokens).where(F.col("word") != "")


def filter_matching(
    df: DataFrame, column: str = "word", pattern: str = r"[A-Z]\w*"
) -> DataFrame:
    """Keep the rows whose `column` fully matches `pattern`; by default, capitalized words."""
    return df.where(matches_fully(column, pattern))


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """Return `(word, count)` over all rows.

    Batch input is pre-aggregated in chunks of a few megabytes, so only partial counts become rows.
    """
    if df.isStreaming:
        return tokenize(df.select(text), text).groupBy("word").count()
    chunk_bytes = _get_chunk_bytes(df)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, chunk_bytes, attrgetter("nbytes")):
            tokens, counts = _split(chunk["text"]).flatten().value_counts().flatten()
            yield pa.record_batch({"word": tokens, "count": counts}).filter(
                pc.not_equal(tokens, "")
            )

    partial_counts = df.select(_sanitize_utf8(text)).mapInArrow(
        count_words, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("count")
    )


def identifier_count(
    df: DataFrame, text: str = "line", pattern: str | None = None
) -> DataFrame:
    """Return `(word, count)` for capitalized identifiers, or for those matching `pattern`."""
    if pattern is None:
        matches = df.select(F.explode(identifiers(text)).alias("word"))
    else:
        matches = filter_matching(split_words(df.select(text), text), pattern=pattern)
    return matches.groupBy("word").count()


def term_frequency(
    df: DataFrame,
    doc: str = "doc",
    text: str = "line",
    lengths: DataFrame | None = None,
) -> DataFrame:
    """Return `(word, doc, tf)`: the count of each word in each document that contains it.

    A first pass measures the documents. The text is then shuffled by document into partitions of a
    few megabytes, whose counts are final. Only oversized documents are split and re-aggregated.
    Pass the document `lengths` as `(doc, bytes)` to skip the first pass.
    """
    spark = df.sparkSession
    texts = df.select(doc, text)
    simple_counts = (
        tokenize(texts, text).groupBy("word", doc).agg(F.count("*").alias("tf"))
    )
    if df.isStreaming:
        return simple_counts
    if lengths is None:
        lengths = texts.select(doc, F.octet_length(text).alias("bytes"))
    size, is_doc = F.col("_size"), F.col("_is_doc")
    split_size = get_rows_per_task(spark) / _DOCUMENTS_PER_TASK
    sizes = materialize_with_stats(
        lengths.select(doc, (F.col("bytes") / _BYTES_PER_COUNT).alias("_size"))
        .groupingSets([[doc], []], doc)
        .agg(F.sum(size).alias("_size"), (F.grouping_id() == 0).alias("_is_doc"))
        .where(size > split_size),
        total=F.max(size),
        large=F.sum(F.when(is_doc, size)),
    )
    total_rows, large_doc_rows = (
        sizes.figures[name] or 0 for name in ("total", "large")
    )
    if total_rows <= get_rows_per_task(spark):
        return simple_counts

    def count_terms(
        texts_df: DataFrame, keys: list[str | Column], estimated_rows: float
    ) -> DataFrame:
        num_partitions = estimate_num_partitions(spark, estimated_rows)
        partition_id = (
            F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int").alias("_task")
        )
        partitioned = texts_df.select(doc, text, partition_id).repartitionById(
            num_partitions, "_task"
        )
        return _count_terms_per_partition(partitioned, doc, text)

    if not large_doc_rows:
        return count_terms(texts, [doc], total_rows)
    large_docs = F.broadcast(sizes.frame.where(is_doc))
    regular_counts = count_terms(
        null_safe_join(texts, large_docs, [doc], "left_anti"),
        [doc],
        total_rows - large_doc_rows,
    )
    salt = F.pmod(F.xxhash64(text), F.ceil(size / split_size))
    partial_counts = count_terms(
        null_safe_join(texts, large_docs, [doc], "inner"), [doc, salt], large_doc_rows
    )
    grouped = repartition_if_large(
        partial_counts, ["word", doc], large_doc_rows
    ).groupBy("word", doc)
    return regular_counts.union(grouped.agg(F.sum("tf")))


def _count_terms_per_partition(df: DataFrame, doc: str, text: str) -> DataFrame:
    """Return `(word, doc, tf)` within each partition, without exploding to one row per token.

    Each task tokenizes a few megabytes of text at a time and keeps only the counts.
    """
    chunk_bytes = _get_chunk_bytes(df)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = vocabulary = None
        pairs = tf = np.empty(0, np.int64)
        for chunk in coalesce_batches(batches, chunk_bytes, attrgetter("nbytes")):
            tokens = _split(chunk["text"])
            docs, doc_indices = _dictionary_encode(chunk["doc"], docs)
            vocabulary, word_indices = _dictionary_encode(tokens.flatten(), vocabulary)
            chunk_pairs = (
                doc_indices[pc.list_parent_indices(tokens).to_numpy()] * 2**32
                + word_indices
            )
            unique_pairs, counts = np.unique(chunk_pairs, return_counts=True)
            if len(pairs):
                unique_pairs, inverse = np.unique(
                    np.append(pairs, unique_pairs), return_inverse=True
                )
                counts = np.bincount(inverse, np.append(tf, counts)).astype(np.int64)
            pairs, tf = unique_pairs, counts
        for start in range(0, len(pairs), _COUNTS_PER_BATCH):
            batch_slice = slice(start, start + _COUNTS_PER_BATCH)
            doc_indices, word_indices = np.divmod(pairs[batch_slice], 2**32)
            columns = {
                "word": vocabulary.take(word_indices),
                doc: docs.take(doc_indices),
                "tf": tf[batch_slice],
            }
            yield pa.record_batch(columns).filter(pc.not_equal(columns["word"], ""))

    texts = df.select(F.col(doc).alias("doc"), _sanitize_utf8(text))
    schema = StructType().add("word", "string").add(doc, texts.schema["doc"].dataType)
    return texts.mapInArrow(count_partition, schema.add("tf", "long"))


def _get_chunk_bytes(df: DataFrame) -> int:
    """Return the bytes to tokenize per chunk; a partition of whole documents usually fits in one."""
    return 2 * _BYTES_PER_COUNT * get_rows_per_task(df.sparkSession)


def _sanitize_utf8(text: str) -> Column:
    """Return the column aliased as `text`, with invalid UTF-8 bytes replaced as in `words`."""
    original = F.col(text).cast("string")
    repaired = F.array_join(words(text), " ")
    return F.when(F.is_valid_utf8(original), original).otherwise(repaired).alias("text")


def _split(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. Leading, trailing and repeated separators produce empty tokens."""
    # The separators are ASCII, so their bytes never occur inside a multi-byte character.
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_SEPARATOR_TRANSLATION)),
    ]
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    return pc.split_pattern(normalized, " ")


def _dictionary_encode(
    values: pa.Array, dictionary: pa.Array | None
) -> tuple[pa.Array, np.ndarray]:
    """Return `dictionary` with any new values appended, and the index of each value in it."""
    dictionary = values[:0] if dictionary is None else dictionary
    encoded = pa.concat_arrays([dictionary, values]).dictionary_encode("encode")
    return encoded.dictionary, encoded.indices.to_numpy()[len(dictionary) :].astype(
        np.int64
    )


def _other_columns(df: DataFrame, column: str) -> list[str]:
    return [name for name in df.columns if name != column]
