from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from linemill.errors import LinemillError
from linemill.plans.materialize import materialize_with_stats
from linemill.plans.workspace import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    ensure_checkpoint_dir,
)
from tests.helpers import frame


def make_fake_cluster_session(conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    paths = {new_scratch_path(session, "x"), new_scratch_path(session, "x")}
    assert len(paths) == 2 and all(path.startswith("hdfs:///shared/") for path in paths)


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(LinemillError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(make_fake_cluster_session({}))


@pytest.mark.parametrize("as_table", [False, True])
def test_size_estimate_includes_nested_strings(spark, as_table):
    df = frame(
        spark, [(1, ["é" * 500, None]), (2, None)], "id int, texts array<string>"
    )
    materialized = materialize_with_stats(
        df.select("id", F.struct("texts")), as_table=as_table, top=F.max("id")
    )
    assert (materialized.rows, materialized.figures, materialized.frame.count()) == (
        2,
        {"top": 2},
        2,
    )
    assert 1000 < materialized.size_in_bytes < 1200
