"""Source code queries: identifier statistics and class dependencies."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import code
from linemill.operators.graph import Graph
from linemill.operators.tokens import filter_matching, split_words
from linemill.plans.workspace import new_scratch_path
from linemill.queries import sql
from linemill.sources.inputs import load_lines, table_path
from linemill.streaming.counts import stream_identifier_counts

_CLASS_NAME_EXPR = f"{sql.BASE_NAME_EXPR}[:-6] AS class_name"

_CLASS_USES_CTE = f"""{sql.IDENTIFIERS_CTE},
classes AS (
    SELECT {_CLASS_NAME_EXPR}, count(DISTINCT file_path) AS files, count(*) AS line_count
    FROM source_lines WHERE file_path LIKE '%.java' GROUP BY class_name
),
uses AS (
    SELECT {_CLASS_NAME_EXPR}, word AS used_class, count(*) AS mentions
    FROM identifiers
    WHERE file_path LIKE '%.java' AND word <> class_name
      AND word IN (SELECT c.class_name FROM classes c)
    GROUP BY ALL
)"""


def code_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per token (ASCII letters, digits and underscores), with its line location."""
    return split_words(load_lines(spark, sf_dir, "source_lines").drop("arrived_at"))


CODE_TOKENS_SQL = """
SELECT file_path, byte_offset, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word
FROM source_lines
"""


def capitalised_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter `code_tokens` to tokens that start with an uppercase letter."""
    return filter_matching(code_tokens(spark, sf_dir))


CAPITALISED_TOKENS_SQL = f"""
WITH {sql.IDENTIFIERS_CTE} SELECT file_path, byte_offset, word FROM identifiers
"""


def identifier_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the count of each capitalised identifier to a cell table and return the cells."""
    output_path = new_scratch_path(spark, code.COUNT_TABLE)
    cells = code.count_identifiers(
        spark, table_path(sf_dir, "source_lines"), output_path
    ).rows
    return cells.drop("version")


def stream_identifier_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the source files and return the latest version of each identifier-count cell."""
    output_path = new_scratch_path(spark, "identifier_stream")
    cells = stream_identifier_counts(
        spark, table_path(sf_dir, "source_lines"), output_path
    ).rows
    return cells.drop("version")


IDENTIFIER_CELLS_SQL = f"""
WITH {sql.IDENTIFIERS_CTE}
SELECT word AS row_key, 'result' AS family, 'connt' AS qualifier, count(*)::TEXT AS value
FROM identifiers GROUP BY word
"""


def identifier_cross_reference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the reference count and first offset for each identifier and file."""
    output_path = new_scratch_path(spark, "mentions")
    return code.store_identifier_mentions(
        spark, table_path(sf_dir, "source_lines"), output_path
    ).rows


IDENTIFIER_MENTIONS_SQL = f"""
WITH {sql.IDENTIFIERS_CTE}
SELECT word AS identifier, file_path, count(*) AS mentions,
       count(DISTINCT byte_offset) AS line_count, min(byte_offset) AS first_offset,
       count(*) OVER (PARTITION BY word) AS files
FROM identifiers GROUP BY word, file_path
"""


def top_identifiers_per_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent identifiers in each source folder."""
    return code.get_top_identifiers(load_lines(spark, sf_dir, "source_lines"))


TOP_IDENTIFIERS_SQL = f"""
WITH {sql.IDENTIFIERS_CTE}
SELECT folder,
       (row_number() OVER (PARTITION BY folder ORDER BY mentions DESC, word))::INT AS position,
       word AS identifier, mentions
FROM (SELECT {sql.FOLDER_EXPR} AS folder, word, count(*) AS mentions FROM identifiers GROUP BY ALL)
QUALIFY position <= 10
"""


def class_dependencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the class dependency edges with their reference counts."""
    return code.find_class_dependencies(load_lines(spark, sf_dir, "source_lines"))


CLASS_USES_SQL = f"WITH {_CLASS_USES_CTE} SELECT * FROM uses"


def unused_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classes that no other class references, as candidates for removal."""
    return code.find_unused_classes(load_lines(spark, sf_dir, "source_lines"))


UNUSED_CLASSES_SQL = f"""
WITH {_CLASS_USES_CTE} SELECT * FROM classes WHERE class_name NOT IN (SELECT used_class FROM uses)
"""


def class_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each class's PageRank score after 20 iterations."""
    return code.rank_classes(_load_class_graph(spark, sf_dir))


CLASS_RANKS_SQL = f"""
WITH RECURSIVE {_CLASS_USES_CTE},
nodes AS (
    SELECT class_name, count(used_class) AS degree, count(*) OVER () AS n
    FROM classes LEFT JOIN uses USING (class_name) GROUP BY class_name
),
ranks AS (
    SELECT 0 AS step, class_name, degree, n, 1 / n AS importance FROM nodes
    UNION ALL
    SELECT step + 1, class_name, degree, n,
           0.15 / n
           + 0.85 * (coalesce(received, 0) + sum(if(degree = 0, importance, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT used_class, sum(importance / degree) AS received
        FROM ranks JOIN uses USING (class_name) GROUP BY used_class
    ) ON used_class = class_name
    WHERE step < 20
)
SELECT class_name, importance FROM ranks WHERE step = 20
"""


def class_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weakly connected components of the class dependency graph."""
    return code.find_class_components(_load_class_graph(spark, sf_dir))


CLASS_GROUPS_SQL = f"""
WITH RECURSIVE {_CLASS_USES_CTE},
links AS (
    SELECT class_name AS near, used_class AS far FROM uses
    UNION SELECT used_class, class_name FROM uses
),
reached AS (
    SELECT class_name AS origin, class_name AS near FROM classes
    UNION
    SELECT origin, far FROM reached JOIN links USING (near) WHERE origin < far
)
SELECT near AS class_name, min(origin) AS group_name,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY near
"""


def class_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classes with circular dependencies, labelled by strongly connected component."""
    return code.find_circular_dependencies(_load_class_graph(spark, sf_dir))


CLASS_CYCLES_SQL = f"""
WITH RECURSIVE {_CLASS_USES_CTE},
reached AS (
    SELECT class_name AS origin, used_class AS class_name FROM uses
    UNION
    SELECT origin, used_class FROM reached JOIN uses USING (class_name)
)
SELECT class_name, min(origin) AS cycle_name, count(*) AS cycle_size
FROM (FROM reached INTERSECT SELECT class_name, origin FROM reached) GROUP BY class_name
"""


def class_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transitive dependents of the five most used classes, with shortest distances."""
    return code.compute_change_impact(_load_class_graph(spark, sf_dir))


CHANGE_IMPACT_SQL = f"""
WITH RECURSIVE {_CLASS_USES_CTE},
changed AS (SELECT used_class FROM uses GROUP BY ALL ORDER BY count(*) DESC, used_class LIMIT 5),
reached(changed_class, class_name, distance) USING KEY (changed_class, class_name) AS (
    SELECT used_class, used_class, 0 FROM changed
    UNION ALL
    SELECT DISTINCT r.changed_class, u.class_name, r.distance + 1
    FROM reached r JOIN uses u ON u.used_class = r.class_name
    ANTI JOIN recurring.reached known
        ON known.changed_class = r.changed_class AND known.class_name = u.class_name
)
SELECT * FROM reached WHERE distance > 0
"""


def _load_class_graph(spark: SparkSession, sf_dir: str) -> Graph:
    return code.build_class_graph(load_lines(spark, sf_dir, "source_lines"))


def table_storage_reclaim(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the identifier counts per month and report each load's written and retained cells."""
    input_path = table_path(sf_dir, "source_lines")
    output_path = new_scratch_path(spark, code.COUNT_TABLE)
    return code.recount_identifiers_monthly(spark, input_path, output_path).rows


MONTHLY_LOADS_SQL = f"""
WITH {sql.IDENTIFIERS_CTE},
months AS (SELECT DISTINCT date_trunc('month', arrived_at)::DATE AS load_month FROM source_lines)
SELECT load_month, count(DISTINCT word) AS cells_written, count(word) AS mentions,
       if(load_month = max(load_month) OVER (), count(DISTINCT word), 0) AS cells_left
FROM months LEFT JOIN identifiers ON date_trunc('month', arrived_at) <= load_month
GROUP BY load_month
"""
