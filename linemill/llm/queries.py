"""Predefined queries that run each corpus operator on a data folder with default settings.

The queries return digests instead of texts and token lists, so that runs can be compared. Where a
result can be expressed in plain SQL, a constant next to the query holds the DuckDB reference query
used by the tests.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import (
    bpe,
    decontamination,
    exact_dedup,
    licenses,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from linemill.llm.corpus import select_texts
from linemill.llm.tables import load, load_documents
from linemill.llm.toxicity_training import train_toxicity
from linemill.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages, build_rule_table

SHARDS = 16

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    doc_metadata = select_texts(load(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    sharded = sharding.assign_shards(
        doc_metadata,
        SHARDS,
        group=F.col("text_sha256"),
        size=F.col("size"),
        order=F.col("doc_id"),
    )
    return sharded.drop("text_sha256").withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.mark_duplicates(load(spark, folder, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 20-word passages that first occur earlier."""
    cleaned = substring_dedup.remove_repeated_passages(load_documents(spark, folder))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


KEPT_WORDS_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM docs),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, i) > 1),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY i) AS text FROM words
    ANTI JOIN (SELECT doc_id, unnest(range(i, i + 20)) AS i FROM repeats) USING (doc_id, i)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return suffix_dedup.remove_repeated_bytes(load_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's 10-gram word overlap with the benchmark items."""
    docs = load_documents(spark, folder)
    items = load(spark, folder, "benchmark")
    return decontamination.report_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_HITS_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS (
    SELECT item, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(w) - n + 2)) AS i FROM items WHERE n > 0)
),
ahead AS (
    SELECT doc_id, i,
           list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
               AS w
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM docs)
),
stretches AS (
    SELECT doc_id, i, n, array_to_string(w[:n], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT n FROM items) ON n <= len(w)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT *, unnest(range(i, i + n)) AS place FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses: mentioned (`base_labels`), mentioned or declared (`labels`)."""
    mentioned_labels = F.sort_array(F.array_distinct("mentions.label"))
    return licenses.scan_licenses(load_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.start").cast("bigint").alias("first_word"),
        F.array_max("mentions.start").cast("bigint").alias("last_word"),
        F.array_join(mentioned_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    grouped = simhash.group_near_duplicates(load_documents(spark, folder))
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return encode_and_decode(load_documents(spark, folder)).drop("ids")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by matching `URL_RULES` on its URL, falling back to its aliases."""
    return classify_pages(
        load(spark, folder, "pages"), build_rule_table(spark, URL_RULES)
    ).drop("url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored = toxicity.score_toxicity(
        load_documents(spark, folder), fit_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def fit_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on a data folder's labels, holding out 20% as a test set."""
    train_labels = load(spark, folder, "labels").where(~_is_held_out())
    return train_toxicity(load_documents(spark, folder), train_labels)


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Round-trip documents through BPE with the multilingual vocabulary.

    Returns `(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)`.
    """
    return bpe.round_trip(docs, bpe.read_ranks()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
