"""Word-level queries over the text corpus."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import words
from linemill.operators.tokens import tokenize, word_count
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import load_lines, table_path
from linemill.streaming.counts import stream_word_counts


def word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per token in the corpus, with the file path and byte offset of its line."""
    return tokenize(load_lines(spark, sf_dir, "text_lines").drop("arrived_at"))


WORD_TOKENS_SQL = f"WITH {sql.WORDS_CTE} SELECT file_path, byte_offset, word FROM words"


def word_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each word, and also write the counts as sorted text."""
    output_path = new_scratch_path(spark, "word_counts")
    return words.count_words(spark, table_path(sf_dir, "text_lines"), output_path).rows


WORD_COUNTS_SQL = (
    f"WITH {sql.WORDS_CTE} SELECT word, count(*) AS count FROM words GROUP BY word"
)


def word_frequency_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the vocabulary by frequency, with the cumulative corpus coverage at each rank."""
    output_path = new_scratch_path(spark, "vocabulary")
    return words.rank_vocabulary(
        spark, table_path(sf_dir, "text_lines"), output_path, "first"
    ).rows


WORD_RANKING_SQL = f"""
SELECT *, row_number() OVER ranking AS position,
       sum(count) OVER ranking / sum(count) OVER () AS coverage
FROM ({WORD_COUNTS_SQL}) WINDOW ranking AS (ORDER BY count DESC, word)
"""


def word_count_update_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge file updates into a stored word count table and return the counts that changed."""
    text_path = table_path(sf_dir, "text_lines")
    updates_path = table_path(sf_dir, "text_updates")
    output_path = new_scratch_path(spark, "word_counts")
    return words.update_word_counts(
        spark, text_path, updates_path, output_path, "updates"
    ).rows


CHANGED_COUNTS_SQL = f"""
WITH {sql.WORDS_CTE}, {sql.UPDATED_WORDS_CTE}
SELECT word, count(*) FILTER (was) AS old_count, count(*) FILTER (NOT was) AS new_count
FROM (SELECT word, true AS was FROM words UNION ALL SELECT word, false FROM updated_words)
GROUP BY word HAVING old_count <> new_count
"""


def next_word_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count of each bigram and its relative frequency given the first word."""
    return words.count_bigrams(load_lines(spark, sf_dir, "text_lines"))


NEXT_WORDS_SQL = f"""
WITH adjacent AS (
    SELECT unnest(t) AS word, unnest(t[2:]) AS next_word
    FROM (SELECT {sql.tokens_expr("line")} AS t FROM text_lines)
)
SELECT word, next_word, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM adjacent WHERE next_word IS NOT NULL GROUP BY word, next_word
"""


def word_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word pairs that co-occur in at least five lines, with their lift."""
    return words.find_cooccurring_words(load_lines(spark, sf_dir, "text_lines"))


COOCCURRING_WORDS_SQL = f"""
WITH {sql.WORDS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS lines
    FROM (SELECT DISTINCT file_path, byte_offset, word FROM words)
)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS line_count,
       count(*) * (SELECT count(DISTINCT (file_path, byte_offset)) FROM members)
           / (a.lines * b.lines) AS lift
FROM members a JOIN members b USING (file_path, byte_offset) WHERE a.word < b.word
GROUP BY a.word, b.word, a.lines, b.lines HAVING count(*) >= 5
"""


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the heavy hitters (at least 0.1% of all tokens) without counting every word."""
    return words.estimate_frequent_words(load_lines(spark, sf_dir, "text_lines"))


FREQUENT_WORDS_SQL = f"""
SELECT word, count AS estimate, (sum(count) OVER ())::BIGINT AS total_words
FROM ({WORD_COUNTS_SQL}) QUALIFY 1000 * estimate >= total_words
"""


def stream_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the corpus and return the running word counts."""
    output_path = new_scratch_path(spark, "word_stream")
    return stream_word_counts(spark, table_path(sf_dir, "text_lines"), output_path).rows


RUNNING_COUNTS_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT word, count(*) AS count, max(arrived_at) AS last_seen FROM words GROUP BY word
"""


def spelling_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each word, suggest the most frequent word at edit distance 1 that has a higher count."""
    return words.suggest_spellings(word_count(load_lines(spark, sf_dir, "text_lines")))


SUGGESTIONS_SQL = f"""
WITH {sql.WORDS_CTE},
counts AS (SELECT word, count(*) AS count FROM words GROUP BY word),
shortened AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM counts)
),
neighbours AS (
    SELECT a.word, b.word AS suggestion FROM shortened a JOIN shortened b USING (place, rest)
    UNION ALL SELECT word, rest FROM shortened
    UNION ALL SELECT rest, word FROM shortened
)
SELECT n.word, own.count, suggestion, other.count AS suggestion_count
FROM neighbours n
JOIN counts own ON own.word = n.word JOIN counts other ON other.word = n.suggestion
WHERE other.count > own.count
QUALIFY row_number() OVER (PARTITION BY n.word ORDER BY other.count DESC, suggestion) = 1
"""
