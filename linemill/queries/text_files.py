"""Queries that ingest, update, sort and validate text files."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import text_files, validation
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import table_path


def text_folder_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the incoming text files and return their lines with document names and byte offsets."""
    result = text_files.ingest_text(
        spark, table_path(sf_dir, "text_updates"), new_scratch_path(spark, "lines")
    )
    return result.rows.select("update_id", "doc", "byte_offset", "line")


INGESTED_LINES_SQL = rf"""
WITH files AS (
    SELECT DISTINCT update_id, {sql.BASE_NAME_EXPR} AS doc,
           regexp_extract_all(body, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS pieces
    FROM text_updates
),
lines AS (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS n FROM files)
SELECT update_id, doc,
       (sum(strlen(piece)) OVER (PARTITION BY update_id ORDER BY n) - strlen(piece))::BIGINT
           AS byte_offset,
       regexp_extract(piece, '^[^\r\n]*') AS line
FROM lines
"""


def corpus_current_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the file updates to a persisted copy of the corpus and return its current lines."""
    text_path = table_path(sf_dir, "text_lines")
    updates_path = table_path(sf_dir, "text_updates")
    result = text_files.update_text(
        spark, text_path, updates_path, new_scratch_path(spark, "text"), "updates"
    )
    return result.rows.drop("arrived_at")


CURRENT_LINES_SQL = f"""
WITH latest AS (
    FROM text_updates
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT file_path, byte_offset, line, update_id
FROM latest JOIN ({INGESTED_LINES_SQL}) USING (update_id)
UNION ALL
SELECT file_path, byte_offset, line, NULL FROM text_lines ANTI JOIN text_updates USING (file_path)
"""


def text_line_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all corpus lines, numbered in lexicographic order."""
    output_path = new_scratch_path(spark, "sorted_lines")
    return text_files.sort_text_lines(
        spark, table_path(sf_dir, "text_lines"), output_path
    ).rows


SORTED_LINES_SQL = """
SELECT row_number() OVER (ORDER BY line NULLS FIRST) AS position, line FROM text_lines
"""


def rejected_lines_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines that each of the four parsing jobs would reject, with the reason."""
    input_paths = (
        table_path(sf_dir, name)
        for name in ("score_lines", "number_lines", "pair_lines")
    )
    return validation.validate_inputs(
        spark, *input_paths, new_scratch_path(spark, "quarantine")
    ).rows


REJECTED_LINES_SQL = f"""
WITH inputs AS (
    SELECT 'score_average' AS job, * FROM score_lines
    UNION ALL SELECT 'integer_sort', * FROM number_lines
    UNION ALL SELECT 'pair_text_sort', * FROM pair_lines
    UNION ALL SELECT 'pair_report', * FROM pair_lines
),
parsed AS (SELECT *, [{sql.integer_expr("x")} FOR x IN {sql.tokens_expr("line")}] AS n FROM inputs),
faults AS (SELECT *, [i FOR i IN range(1, len(n) + 1) IF n[i] IS NULL] AS bad FROM parsed)
SELECT job, file_path, byte_offset, line,
       CASE
           WHEN job IN ('score_average', 'pair_text_sort') AND len(n) % 2 = 1 THEN 'odd_tokens'
           WHEN job = 'score_average' AND len([i FOR i IN bad IF i % 2 = 0]) > 0
             OR job = 'integer_sort' AND line <> '' AND {sql.integer_expr("line")} IS NULL
             OR job = 'pair_text_sort' AND len(bad) > 0
             OR job = 'pair_report' AND bad[1] <= 2 THEN 'bad_integer'
       END AS reason
FROM faults WHERE reason IS NOT NULL
"""
