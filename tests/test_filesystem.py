from threading import get_ident

from linemill.sources.filesystem import list_child_names
from linemill.sources.versioned import CommitLog
from tests.helpers import write_files


def test_list_child_names_preserves_special_characters(spark, tmp_path):
    names = ["a b", "a, b", "100%25", "x+y#z?", "line\nbreak", "漢字", "back\\slash"]
    assert (
        list_child_names(spark, str(tmp_path))
        == list_child_names(spark, f"{tmp_path}/absent")
        == []
    )
    write_files(tmp_path, dict.fromkeys([*names, "folder/inner"], []))
    assert sorted(list_child_names(spark, str(tmp_path))) == sorted([*names, "folder"])


def test_latest_commit_lookup_makes_few_py4j_calls_on_long_log(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path, {f"{n:08d}-append-{n}/_SUCCESS": [] for n in range(1, 501)})
    (tmp_path / "00000501-append-stopped").mkdir()
    client = spark.sparkContext._gateway._gateway_client
    caller_thread_ids = []
    original_send_command = client.send_command

    def send_command_spy(*args, **kwargs):
        caller_thread_ids.append(get_ident())
        return original_send_command(*args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    assert CommitLog(spark, str(tmp_path)).latest().label == "500"
    assert 0 < caller_thread_ids.count(get_ident()) < 200
