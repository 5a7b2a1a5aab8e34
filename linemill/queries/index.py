"""Queries that build, store and update the inverted index."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import index
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import table_path
from linemill.streaming.index import stream_index

_POSTING_LIST_EXPR = "string_agg(doc || ':' || tf || ';', '' ORDER BY doc) AS postings"


def inverted_index_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each word's posting list of documents and counts, and write them as sorted text."""
    output_path = new_scratch_path(spark, "index")
    return index.build_index(spark, table_path(sf_dir, "text_lines"), output_path).rows


POSTING_LISTS_SQL = f"WITH {sql.POSTINGS_CTE} SELECT word, {_POSTING_LIST_EXPR} FROM postings GROUP BY word"


def term_frequency_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the index as a flat term frequency table."""
    output_path = new_scratch_path(spark, "term_frequencies")
    return index.store_term_frequencies(
        spark, table_path(sf_dir, "text_lines"), output_path
    ).rows


TERM_FREQUENCIES_SQL = f"WITH {sql.POSTINGS_CTE} SELECT * FROM postings"


def index_posting_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the posting lists in blocks of up to 128 documents."""
    output_path = new_scratch_path(spark, "posting_blocks")
    return index.store_posting_blocks(
        spark, table_path(sf_dir, "text_lines"), output_path
    ).rows


POSTING_BLOCKS_SQL = f"""
WITH {sql.POSTINGS_CTE}
SELECT word, ((place + 127) // 128)::INT AS block_no, count(*)::INT AS docs,
       min(doc) AS first_doc, max(doc) AS last_doc, {_POSTING_LIST_EXPR}
FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY doc) AS place FROM postings)
GROUP BY word, block_no
"""


def positional_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the positions of each word in each document."""
    output_path = new_scratch_path(spark, "word_positions")
    return index.store_word_positions(
        spark, table_path(sf_dir, "text_lines"), output_path
    ).rows


WORD_POSITIONS_SQL = f"""
SELECT word, doc,
       row_number() OVER (PARTITION BY doc ORDER BY file_path, byte_offset, n) AS position
FROM (
    SELECT file_path, byte_offset, {sql.BASE_NAME_EXPR} AS doc,
           unnest(t) AS word, generate_subscripts(t, 1) AS n
    FROM (SELECT *, {sql.tokens_expr("line")} AS t FROM text_lines)
)
"""


def index_text_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the index as text, read it back and summarise each document."""
    output_path = new_scratch_path(spark, "index")
    return index.export_and_reload_index(
        spark, table_path(sf_dir, "text_lines"), output_path
    ).rows


DOCUMENT_SUMMARIES_SQL = rf"""
WITH {sql.POSTINGS_CTE}
SELECT doc, count(*) AS distinct_words, sum(tf)::BIGINT AS total_words,
       first(word ORDER BY tf DESC, word) AS top_word
FROM postings WHERE NOT regexp_matches(doc, '[;\t\n\r]') GROUP BY doc
"""


def stream_index_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the file updates as a stream and return the updated term frequencies."""
    text_path = table_path(sf_dir, "text_lines")
    updates_path = table_path(sf_dir, "text_updates")
    return stream_index(
        spark, text_path, updates_path, new_scratch_path(spark, "index_stream")
    ).rows


UPDATED_TERM_FREQUENCIES_SQL = f"""
WITH {sql.UPDATED_WORDS_CTE} SELECT word, doc, count(*) AS tf FROM updated_words GROUP BY ALL
"""


def index_update_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the file updates into a persisted index and return its posting lists."""
    text_path = table_path(sf_dir, "text_lines")
    updates_path = table_path(sf_dir, "text_updates")
    result = index.update_index(
        spark, text_path, updates_path, new_scratch_path(spark, "index"), "updates"
    )
    return index.posting_lists(result.rows)


UPDATED_POSTING_LISTS_SQL = f"""
SELECT word, {_POSTING_LIST_EXPR} FROM ({UPDATED_TERM_FREQUENCIES_SQL}) GROUP BY word
"""
