"""Check that index export avoids shuffles and materialization its only consumer does not need."""

from linemill.jobs import index
from linemill.plans.limits import TASK_ROWS_KEY
from tests.helpers import (
    to_multiset,
    make_line_rows,
    plans_run,
    settings,
    write_parquet,
    read_output_lines,
)


def test_blocks_are_shuffled_once_and_posting_lists_are_written_directly(
    spark, tmp_path
):
    text_path = write_parquet(
        tmp_path / "text.parquet", make_line_rows(["red fox red a b c"], "/t/D1")
    )
    with settings(spark, {TASK_ROWS_KEY: "1"}), plans_run(spark) as plans:
        actual = index.export_and_reload_index(
            spark, text_path, tmp_path / "out"
        ).rows.collect()
    assert actual == [("D1", 5, 6, "red")]
    (shuffle_plan,) = (plan for plan in plans if "hashpartitioning(block" in plan)
    assert "FlatMapGroupsInArrow" not in shuffle_plan
    (aggregation_plan,) = (plan for plan in plans if "collect_list" in plan)
    assert "WriteFiles" in aggregation_plan


def test_multi_batch_blocks_preserve_duplicate_and_edge_case_lines(spark, tmp_path):
    rows = make_line_rows(["red fox red", None, "", "a:1; \tb"], "/t/D1") * 2
    rows += make_line_rows(["fox fox fox"], "/old/D1") + make_line_rows(
        [None, " "], "/t/blank"
    )
    rows += make_line_rows(["red b"], "/t/x:y") + make_line_rows(["left out"], "/t/x;y")
    text_path = write_parquet(tmp_path / "text.parquet", rows)
    with settings(
        spark, {TASK_ROWS_KEY: "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        result = index.export_and_reload_index(spark, text_path, tmp_path / "out")
    assert to_multiset(result.rows) == to_multiset(
        [("D1", 4, 13, "fox"), ("x:y", 2, 2, "b")]
    )
    assert result.report == {"rows_written": 4}
    assert read_output_lines(tmp_path / "out") == [
        "a:1;\tD1:2;",
        "b\tD1:2;x:y:1;",
        "fox\tD1:5;",
        "red\tD1:4;x:y:1;",
    ]


def test_text_without_words_produces_empty_index(spark, tmp_path):
    text_path = write_parquet(tmp_path / "text.parquet", make_line_rows([None, ""]))
    result = index.export_and_reload_index(spark, text_path, tmp_path / "out")
    assert not result.rows.collect() and result.report == {"rows_written": 0}
