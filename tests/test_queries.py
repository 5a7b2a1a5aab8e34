"""Compare every query that can be expressed in SQL with its DuckDB reference query."""

import pytest

from linemill.cli import get_available_queries
from linemill.plans.materialize import materialize
from linemill.queries import (
    cells,
    code,
    dedup,
    index,
    integers,
    pairs,
    scores,
    search,
    students,
    text_files,
    visits,
    words,
)
from tests.helpers import assert_matches_sql, plans_run, settings

QUERIES_WITH_SQL = [
    (words.word_tokens, words.WORD_TOKENS_SQL),
    (words.word_count_job, words.WORD_COUNTS_SQL),
    (words.word_frequency_ranking, words.WORD_RANKING_SQL),
    (words.word_count_update_merge, words.CHANGED_COUNTS_SQL),
    (words.next_word_frequencies, words.NEXT_WORDS_SQL),
    (words.word_cooccurrence, words.COOCCURRING_WORDS_SQL),
    (words.approx_frequent_words, words.FREQUENT_WORDS_SQL),
    (words.spelling_suggestions, words.SUGGESTIONS_SQL),
    (words.stream_word_count, words.RUNNING_COUNTS_SQL),
    (index.inverted_index_job, index.POSTING_LISTS_SQL),
    (index.term_frequency_table, index.TERM_FREQUENCIES_SQL),
    (index.index_posting_blocks, index.POSTING_BLOCKS_SQL),
    (index.positional_index, index.WORD_POSITIONS_SQL),
    (index.index_text_reload, index.DOCUMENT_SUMMARIES_SQL),
    (index.stream_index_updates, index.UPDATED_TERM_FREQUENCIES_SQL),
    (index.index_update_merge, index.UPDATED_POSTING_LISTS_SQL),
    (search.search_all_words, search.ALL_WORD_MATCHES_SQL),
    (search.search_ranked, search.RANKED_MATCHES_SQL),
    (search.search_phrase, search.PHRASE_MATCHES_SQL),
    (search.document_keywords, search.KEYWORDS_SQL),
    (search.related_documents, search.RELATED_DOCUMENTS_SQL),
    (text_files.text_folder_ingest, text_files.INGESTED_LINES_SQL),
    (text_files.corpus_current_text, text_files.CURRENT_LINES_SQL),
    (text_files.text_line_sort, text_files.SORTED_LINES_SQL),
    (text_files.rejected_lines_report, text_files.REJECTED_LINES_SQL),
    (scores.score_average_job, scores.MEAN_SCORES_SQL),
    (scores.score_table_load, scores.SCORE_TABLE_SQL),
    (scores.score_leaderboard, scores.LEADERBOARD_SQL),
    (scores.subject_score_summary, scores.SUBJECT_SUMMARIES_SQL),
    (scores.subject_top_names, scores.TOP_NAMES_SQL),
    (scores.adjusted_score_averages, scores.ADJUSTED_SCORES_SQL),
    (scores.stream_score_average, scores.RUNNING_MEANS_SQL),
    (integers.parsed_integers, integers.PARSED_INTEGERS_SQL),
    (integers.integer_sort_job, integers.SORTED_INTEGERS_SQL),
    (integers.integer_percentiles, integers.PERCENTILES_SQL),
    (integers.integer_runs, integers.CONSECUTIVE_RUNS_SQL),
    (integers.sort_order_validation, integers.DESCENTS_SQL),
    (integers.sorted_output_merge, integers.MERGED_INTEGERS_SQL),
    (pairs.parsed_first_pairs, pairs.FIRST_PAIRS_SQL),
    (pairs.parsed_last_pairs, pairs.LAST_PAIRS_SQL),
    (pairs.pair_text_sort_job, pairs.PAIRS_IN_TEXT_ORDER_SQL),
    (pairs.pair_report_job, pairs.PAIR_REPORT_SQL),
    (pairs.pair_report_by_first, pairs.REPORT_BY_FIRST_SQL),
    (pairs.pair_secondary_sort, pairs.NUMBERED_VALUES_SQL),
    (pairs.pair_value_lists, pairs.VALUE_LISTS_SQL),
    (pairs.pair_top_values, pairs.TOP_VALUES_SQL),
    (dedup.line_dedup_job, dedup.DISTINCT_LINES_SQL),
    (dedup.stream_line_dedup, dedup.DISTINCT_LINES_SQL),
    (dedup.line_dedup_incremental, dedup.FIRST_MONTHS_SQL),
    (dedup.duplicate_line_report, dedup.DUPLICATE_LINES_SQL),
    (dedup.folder_line_overlap, dedup.FOLDER_OVERLAP_SQL),
    (visits.visit_table_load, visits.VISIT_TABLE_SQL),
    (visits.daily_visitors, visits.DAILY_VISITORS_SQL),
    (visits.visit_streaks, visits.STREAKS_SQL),
    (visits.stream_daily_visitors, visits.ON_TIME_VISITORS_SQL),
    (cells.newest_cell_scan, cells.LATEST_INFO_CELLS_SQL),
    (cells.cell_edits_merge, cells.EDITED_CELLS_SQL),
    (cells.cell_changes_since, cells.CHANGED_CELLS_SQL),
    (cells.cell_value_history, cells.VALUE_HISTORY_SQL),
    (cells.cell_version_retention, cells.RETAINED_VERSIONS_SQL),
    (cells.cell_text_export, cells.EXPORTED_LINES_SQL),
    (cells.cell_table_bulk_load, cells.CELLS_IN_KEY_ORDER_SQL),
    (cells.cell_table_catalog, cells.PUBLISHED_FAMILIES_SQL),
    (cells.cell_column_profile, cells.COLUMN_PROFILE_SQL),
    (students.student_rows, students.STUDENT_ROWS_SQL),
    (students.complete_students, students.COMPLETE_STUDENTS_SQL),
    (students.student_average_age_job, students.MEAN_AGE_CELL_SQL),
    (students.average_age_by_class, students.AGES_BY_CLASS_SQL),
    (students.score_average_by_age, students.SCORES_BY_AGE_SQL),
    (students.roster_reconciliation, students.UNMATCHED_NAMES_SQL),
    (students.score_averages_upsert, students.MEAN_SCORE_CELLS_SQL),
    (students.stream_student_average_age, students.EDITED_MEAN_AGE_SQL),
    (code.code_tokens, code.CODE_TOKENS_SQL),
    (code.capitalised_tokens, code.CAPITALISED_TOKENS_SQL),
    (code.identifier_count_job, code.IDENTIFIER_CELLS_SQL),
    (code.table_storage_reclaim, code.MONTHLY_LOADS_SQL),
    (code.stream_identifier_cells, code.IDENTIFIER_CELLS_SQL),
    (code.identifier_cross_reference, code.IDENTIFIER_MENTIONS_SQL),
    (code.top_identifiers_per_folder, code.TOP_IDENTIFIERS_SQL),
    (code.class_dependencies, code.CLASS_USES_SQL),
    (code.unused_classes, code.UNUSED_CLASSES_SQL),
    (code.class_rank, code.CLASS_RANKS_SQL),
    (code.class_groups, code.CLASS_GROUPS_SQL),
    (code.class_cycles, code.CLASS_CYCLES_SQL),
    (code.class_change_impact, code.CHANGE_IMPACT_SQL),
]

# These are tested by their error bounds, their held-out accuracy or their run ledger.
QUERIES_WITHOUT_SQL = {
    "all_jobs_resumable_run",
    "approx_distinct_visitors",
    "approx_pair_percentiles",
    "approx_seen_lines",
    "approx_sort_boundaries",
    "corpus_topic_model",
    "document_clusters",
    "document_topic_classifier",
    "score_prediction",
}

DISALLOWED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)


def find_disallowed_operators(plans):
    return [
        name for name in DISALLOWED_OPERATORS if any(name in plan for plan in plans)
    ]


def test_all_queries_are_covered():
    names_with_sql = {query.__name__ for query, _ in QUERIES_WITH_SQL}
    assert names_with_sql | QUERIES_WITHOUT_SQL == set(get_available_queries())


@parametrize_queries
def test_query_matches_sql_on_sample_data(spark, data_dir, query, sql):
    sample_dir = str(data_dir / "sf0.001")
    with plans_run(spark) as plans:
        assert_matches_sql(query(spark, sample_dir), sql, sample_dir)
    assert not find_disallowed_operators(plans)


def test_plan_check_detects_operators_before_checkpoint(spark):
    with plans_run(spark) as plans:
        materialize(spark.range(3).crossJoin(spark.range(2).toDF("other"))).collect()
    assert find_disallowed_operators(plans) == ["BroadcastNestedLoopJoin"]


@parametrize_queries
def test_query_matches_sql_on_edge_cases_with_large_data_settings(
    spark, awkward_dir, as_if_large, query, sql
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
