"""Pieces shared by the DuckDB statements beside the queries. Most are common table expressions."""


def tokens_expr(text: str) -> str:
    """The list of the white-space-separated tokens of a text."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


def integer_expr(text: str) -> str:
    """The 32-bit integer that a text spells, or null."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INT) END"


BASE_NAME_EXPR = "string_split(file_path, '/')[-1]"
FOLDER_EXPR = "regexp_extract(file_path, '(?s)^(.*)/', 1)"

WORDS_CTE = f"""
words AS (SELECT *, {BASE_NAME_EXPR} AS doc, unnest({tokens_expr("line")}) AS word FROM text_lines)"""

POSTINGS_CTE = f"""{WORDS_CTE},
postings AS (SELECT word, doc, count(*) AS tf FROM words GROUP BY ALL)"""

UPDATED_WORDS_CTE = f"""
updated_text AS (
    SELECT file_path, line FROM text_lines ANTI JOIN text_updates USING (file_path)
    UNION ALL
    SELECT file_path, body FROM text_updates
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, update_id DESC) = 1
),
updated_words AS (SELECT {BASE_NAME_EXPR} AS doc, unnest({tokens_expr("line")}) AS word FROM updated_text)"""

IDENTIFIERS_CTE = """
identifiers AS (
    FROM (SELECT *, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM source_lines)
    WHERE regexp_matches(word, '^[A-Z]')
)"""

SCORES_CTE = rf"""
score_pairs AS (
    SELECT file_path, byte_offset, unnest(range(1, len(t) // 2 + 1))::INT AS pair_no,
           unnest(t[1:-:2]) AS name, unnest(t[2:-:2]) AS written
    FROM (SELECT *, {tokens_expr("line")} AS t FROM score_lines) WHERE len(t) % 2 = 0
),
scores AS (
    SELECT file_path, byte_offset, pair_no, regexp_replace({BASE_NAME_EXPR}, '\.txt$', '') AS subject,
           name, {integer_expr("written")} AS score
    FROM score_pairs
    QUALIFY bool_and(score IS NOT NULL) OVER (PARTITION BY file_path, byte_offset)
)"""

INTEGERS_CTE = f"""
integers AS (SELECT *, {integer_expr("line")} AS value FROM number_lines WHERE value IS NOT NULL)"""

FIRST_PAIRS_CTE = f"""
pairs AS (
    SELECT file_path, byte_offset,
           {integer_expr("t[1]")} AS "first", {integer_expr("coalesce(t[2], '0')")} AS "second"
    FROM (SELECT *, {tokens_expr("line")} AS t FROM pair_lines)
    WHERE "first" IS NOT NULL AND "second" IS NOT NULL
)"""

LAST_PAIRS_CTE = f"""
pairs AS (
    SELECT file_path, byte_offset, n[-2] AS "first", n[-1] AS "second"
    FROM (SELECT *, [{integer_expr("x")} FOR x IN {tokens_expr("line")}] AS n FROM pair_lines)
    WHERE len(n) > 0 AND len(n) % 2 = 0 AND list_count(n) = len(n)
)"""

VISITS_CTE = f"""
visits AS (
    SELECT try_cast(t[1] AS DATE) AS "day", t[2] AS address, arrived_at
    FROM (SELECT DISTINCT *, {tokens_expr("line")} AS t FROM visit_lines)
    WHERE len(t) = 2 AND regexp_full_match(t[1], '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
      AND "day" >= DATE '0001-01-01'
)"""


def latest_cells_cte(cells: str = "student_cells") -> str:
    """`newest`: the highest version of each cell of a table."""
    return f"""
newest AS (
    FROM {cells}
    QUALIFY version = max(version) OVER (PARTITION BY row_key, family, qualifier)
)"""


def student_rows_cte(cells: str = "student_cells") -> str:
    """`people`, one row per row key with `info` cells, and the complete ones as `students`."""
    return f"""{latest_cells_cte(cells)},
people AS (
    SELECT row_key,
           max(value) FILTER (lower(qualifier) = 'name') AS name,
           max({integer_expr("value")}) FILTER (qualifier = 'Age') AS age,
           max(value) FILTER (qualifier = 'Class') AS class_name
    FROM newest WHERE family = 'info' GROUP BY row_key
),
students AS (FROM people WHERE name IS NOT NULL AND age IS NOT NULL)"""


EDITED_CELLS_CTE = """
edits AS (
    FROM student_edits
    WHERE op IN ('put', 'delete') AND row_key || family || qualifier || version IS NOT NULL
),
written AS (
    FROM (FROM student_cells UNION ALL BY NAME FROM edits WHERE op = 'put')
    QUALIFY row_number() OVER (
        PARTITION BY row_key, family, qualifier, version ORDER BY edit_id DESC NULLS LAST
    ) = 1
),
edited AS (
    SELECT row_key, family, qualifier, version, value FROM written w
    WHERE NOT EXISTS (
        FROM edits d
        WHERE d.op = 'delete' AND d.version >= w.version
          AND d.row_key = w.row_key AND d.family = w.family AND d.qualifier = w.qualifier
    )
)"""
