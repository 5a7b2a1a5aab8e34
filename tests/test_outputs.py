import pytest
from pyspark.sql import functions as F

from linemill.errors import OutputConflictError
from linemill.sources import outputs
from linemill.sources.filesystem import is_write_complete
from linemill.sources.text import read_key_values
from tests.helpers import to_multiset, frame, settings, write_files, read_output_lines

KEY_VALUE_SCHEMA = "key string, value string"


def test_key_values_round_trip_without_quoting(spark, tmp_path):
    rows = [('say "hi"', "a\tb"), ("empty", ""), ("null", None), ("", "v")]
    path = str(tmp_path / "out")
    assert (
        outputs.write_key_values(
            frame(spark, rows, KEY_VALUE_SCHEMA), path, "key", "value"
        )
        == 4
    )
    assert read_output_lines(path) == ['say "hi"\ta\tb', "empty\t", "null", "\tv"]
    assert to_multiset(read_key_values(spark, path)) == to_multiset(rows)


def test_leading_byte_order_mark_in_key_is_preserved(spark, tmp_path):
    rows = [(f"\ufeff{number}", "v") for number in range(6)]
    path = str(tmp_path / "out")
    outputs.write_key_values(
        frame(spark, rows, KEY_VALUE_SCHEMA).repartition(2), path, "key", "value"
    )
    assert to_multiset(read_key_values(spark, path)) == to_multiset(rows)


def test_overwrite_removes_all_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    outputs.write_lines(frame(spark, [("old",)] * 4, "line string"), path)
    outputs.write_lines(frame(spark, [("new",)], "line string"), path)
    assert read_output_lines(path) == ["new"]


@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, target):
    write_files(tmp_path, {"notes.txt": ["keep"]})
    with pytest.raises(OutputConflictError):
        outputs.write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep\n"


def test_success_marker_is_written_even_if_disabled_in_config(spark, tmp_path):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        outputs.write_table(spark.range(1), str(tmp_path / "out"))
    assert is_write_complete(spark, str(tmp_path / "out"))


def test_failed_write_is_not_marked_complete_and_can_be_retried(spark, tmp_path):
    path = str(tmp_path / "out")
    outputs.write_table(spark.range(8), path)
    failing_df = spark.range(8).where(F.assert_true(F.col("id") < 7, "lost").isNull())
    with pytest.raises(Exception, match="lost"):
        outputs.write_table(failing_df, path)
    assert not is_write_complete(spark, path)
    assert outputs.write_table(spark.range(3), path) == 3
