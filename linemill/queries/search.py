"""Queries for full-text search, keyword extraction and document similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs import search
from linemill.jobs.index import index_documents
from linemill.jobs.text_files import documents
from linemill.operators.tokens import tokenize
from linemill.queries import sql
from linemill.sources.inputs import load_lines, load_table

_TERMS_CTE = f"""
terms AS (SELECT DISTINCT search_id, unnest({sql.tokens_expr("terms")}) AS word FROM saved_searches)"""


def search_all_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each saved search, return the documents that contain all of its terms."""
    index = index_documents(load_lines(spark, sf_dir, "text_lines"))
    return search.match_all_words(index, load_table(spark, sf_dir, "saved_searches"))


ALL_WORD_MATCHES_SQL = f"""
WITH {sql.POSTINGS_CTE}, {_TERMS_CTE}
SELECT search_id, doc, sum(tf)::BIGINT AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS wanted FROM terms)
JOIN postings USING (word)
GROUP BY search_id, doc, wanted HAVING count(*) = wanted
"""


def search_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each saved search, return the top ten documents by BM25 score."""
    lines = documents(load_lines(spark, sf_dir, "text_lines")).select("doc", "line")
    occurrences = tokenize(lines).withColumn("tf", F.lit(1))
    return search.rank_documents(
        occurrences, load_table(spark, sf_dir, "saved_searches")
    )


RANKED_MATCHES_SQL = f"""
WITH {sql.POSTINGS_CTE}, {_TERMS_CTE},
lengths AS (
    SELECT doc, sum(tf) / avg(sum(tf)) OVER () AS relative_length, count(*) OVER () AS n
    FROM postings GROUP BY doc
),
scored AS (
    SELECT search_id, doc,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
               / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM postings)
    JOIN terms USING (word) JOIN lengths USING (doc)
    GROUP BY ALL
)
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc))::INT
           AS position,
       doc, score
FROM scored QUALIFY position <= 10
"""


def search_phrase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each saved search, return the documents that contain it as an exact phrase."""
    lines = load_lines(spark, sf_dir, "text_lines")
    return search.match_phrases(lines, load_table(spark, sf_dir, "saved_searches"))


PHRASE_MATCHES_SQL = f"""
WITH starts AS (
    SELECT *, unnest(t) AS word, generate_subscripts(t, 1) AS n
    FROM (SELECT {sql.BASE_NAME_EXPR} AS doc, {sql.tokens_expr("line")} AS t FROM text_lines)
)
SELECT search_id, doc, count(*) AS hits
FROM starts
JOIN (SELECT search_id, {sql.tokens_expr("terms")} AS phrase FROM saved_searches) ON word = phrase[1]
WHERE t[n : n + len(phrase) - 1] = phrase GROUP BY ALL
"""


def document_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's top five keywords by TF-IDF."""
    return search.extract_keywords(
        index_documents(load_lines(spark, sf_dir, "text_lines"))
    )


KEYWORDS_SQL = f"""
WITH {sql.POSTINGS_CTE},
weighted AS (
    SELECT *, tf * ln((SELECT count(DISTINCT doc) FROM postings) / df) AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM postings)
)
SELECT doc,
       (row_number() OVER (PARTITION BY doc ORDER BY round(weight, 6) DESC, word))::INT AS position,
       word, tf, df, weight
FROM weighted QUALIFY position <= 5
"""


def related_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, return the five documents that share the most rare words with it."""
    return search.find_related_documents(
        index_documents(load_lines(spark, sf_dir, "text_lines"))
    )


RELATED_DOCUMENTS_SQL = f"""
WITH {sql.POSTINGS_CTE},
rare AS (FROM postings QUALIFY count(*) OVER (PARTITION BY word) <= 20)
SELECT a.doc,
       (row_number() OVER (PARTITION BY a.doc ORDER BY count(*) DESC, b.doc))::INT AS position,
       b.doc AS related_doc, count(*) AS shared_words
FROM rare a JOIN rare b USING (word) WHERE a.doc <> b.doc
GROUP BY a.doc, b.doc QUALIFY position <= 5
"""
