from pathlib import Path

import pytest

from linemill.sources.layouts import Buckets, Folders, Plain
from linemill.sources.versioned import VersionedTable
from tests.helpers import to_multiset, frame, get_executed_plan, stopped_at

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, pairs, SCHEMA)


@pytest.fixture(
    params=[Plain(), Folders("key"), Buckets("key", 3)], ids=lambda x: type(x).__name__
)
def table(spark, tmp_path, request):
    path = str(tmp_path / "it's 100% odd" / "table")
    return VersionedTable(spark, path, SCHEMA, key=["key"], layout=request.param)


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert table.read().collect() == []


def test_commits_upsert_delete_and_reinsert_keys(table, rows):
    table.replace(rows(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    assert (
        table.upsert(
            rows(("a", 2), (None, 2)), "first", delete=rows(("b", 0), ("c", 0))
        )
        == 4
    )
    table.upsert(rows(("b", 3)), "second")
    table.append(rows(("d", 4)))
    expected = to_multiset([("a", 2), (None, 2), ("b", 3), ("d", 4)])
    assert to_multiset(table.read()) == expected
    assert to_multiset(table.read(before="second")) == to_multiset(
        [("a", 2), (None, 2)]
    )
    assert to_multiset(table.written_by("first")) == to_multiset([("a", 2), (None, 2)])

    table.compact()
    assert len(table.log.live()) == 1
    assert to_multiset(table.read()) == expected
    assert table.has("first")


def test_compacts_early_when_updates_exceed_base_table_size(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key=["key"])
    live_commit_counts = []
    for value in range(6):
        table.upsert(rows(("a", value)))
        table.compact(min_commits=100)
        live_commit_counts.append(len(table.log.live()))
    assert live_commit_counts == [1, 2, 3, 4, 5, 1] and table.read().collect() == [
        ("a", 5)
    ]


def test_replace_removes_all_existing_rows(table, rows):
    table.replace(rows(("old", 1)))
    table.replace(rows())
    assert table.exists() and table.read().collect() == []


def test_append_with_same_label_is_idempotent(table, rows):
    assert [table.append(rows(("a", 1)), "batch") for _ in range(2)] == [1, 0]
    assert table.read().count() == 1


def test_interrupted_commit_is_invisible_until_retried(table, rows):
    table.replace(rows(("a", 1)))
    with stopped_at("table", "change"):
        table.upsert(rows(("a", 2)), "change")
    assert table.read().collect() == [("a", 1)]
    table.upsert(rows(("a", 2)), "change")
    assert table.read().collect() == [("a", 2)]


def test_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


def test_read_prunes_unrequested_partitions(spark, tmp_path, rows):
    keys = ["info", "Info", "", None, "a/b=c", "漢" * 200]
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], Folders("key"))
    table.replace(rows(*((key, 1) for key in [*keys, "other"])))
    table.upsert(rows(("info", 2), ("other", 2)))
    # Deliberately corrupt this partition so that the read fails unless it is pruned.
    for file in tmp_path.glob("*/part=other_*/*.parquet"):
        file.write_bytes(b"not Parquet")
    for key in keys:
        pruned_df = VersionedTable.open(spark, str(tmp_path)).read(only=rows((key, 0)))
        assert pruned_df.collect() == [(key, 2 if key == "info" else 1)]


@pytest.mark.parametrize("touched", [1, 2000])
def test_batch_join_does_not_shuffle_bucketed_table(
    spark, tmp_path, as_if_large, touched
):
    source_df = spark.range(3000).selectExpr("string(id) AS key", "1 AS value")
    table = VersionedTable(spark, str(tmp_path), SCHEMA, layout=Buckets("key", 4))
    for split_df in source_df.randomSplit([1.0, 1.0], seed=1):
        table.append(split_df)
    batch_df = spark.range(touched).selectExpr("string(id) AS key")
    joined_df = batch_df.join(table.read(only=batch_df), "key")
    assert len(joined_df.collect()) == touched
    final_plan_lines = (
        get_executed_plan(joined_df).partition("== Initial Plan")[0].splitlines()
    )
    scan_to_root, depth = [], None
    for line in reversed(final_plan_lines):
        indent = len(line) - len(line.lstrip(" :+-"))
        if "FileScan" in line or depth is not None and indent < depth:
            scan_to_root, depth = [*scan_to_root, line], indent
    assert "Bucketed: true" in scan_to_root[0] and not [
        line for line in scan_to_root if "Exchange" in line
    ]
    assert ("SelectedBucketsCount: 1 out of 4" in scan_to_root[0]) == (touched == 1)


def test_published_table_reflects_commits_from_other_writers(spark, table, rows):
    table.replace(rows(("old", 1)))
    table.publish("published")
    VersionedTable.open(spark, table.log.path).replace(rows(("new", 2)))
    assert spark.sql("SELECT * FROM published").collect() == [("new", 2)]


def test_vacuums_only_replaced_commits_from_current_run(spark, table, rows):
    table.replace(rows(("earlier run", 1)), "foreign")
    writer = VersionedTable.open(spark, table.log.path)
    writer.replace(rows(("replaced", 1)), "first")
    writer.replace(rows(("current", 1)), "second")
    assert writer.log.free_replaced() > 0 and writer.log.free_replaced() == 0
    assert [
        path.name for path in Path(writer.log.find("first").path).glob("[!.]*")
    ] == ["_SUCCESS"]
    assert [writer.written_by(label).count() for label in writer.log.labels()] == [
        1,
        0,
        1,
    ]
    assert writer.read().collect() == [("current", 1)]
