"""Helpers for building test inputs and inspecting outputs."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linemill.sources import schemas
from linemill.sources.versioned import CommitLog

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
BASE_TIMESTAMP = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def make_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_line_rows(texts, file_path="/in/a.txt", arrived_at=BASE_TIMESTAMP):
    return [(file_path, 100 * i, text, arrived_at) for i, text in enumerate(texts)]


def make_lines_df(spark, texts):
    return frame(spark, make_line_rows(texts), schemas.LINES_SCHEMA)


def write_parquet(path, rows, schema=schemas.LINES_SCHEMA):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_files(output_dir, lines_by_name):
    for name, lines in lines_by_name.items():
        path = Path(output_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(output_dir)


def read_output_lines(output_dir):
    """Return the lines of a completed text output, reading part files in name order."""
    assert Path(output_dir, "_SUCCESS").exists()
    content = b"".join(
        path.read_bytes() for path in sorted(Path(output_dir).glob("part-*"))
    )
    return content.decode().split("\n")[:-1]


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a Counter for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark):
    """Yield a list populated on exit with the final physical plan of each query in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plans, previous_id = [], get_last_execution_id()
    yield plans
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextmanager
def stages_run(spark):
    """Yield a list populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages += map(status_store.lastStageAttempt, stage_ids)


def assert_matches_sql(df, sql, data_dir, tables=schemas.TABLE_SCHEMAS):
    """Assert that `df` matches the DuckDB result in schema and rows, with tolerance for doubles."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in set(actual.schema.names) - set(exact_columns):
        np.testing.assert_allclose(actual[name], expected[name], rtol=1e-9, atol=1e-12)


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(table, label, after_commit=False):
    """Inject and expect a crash during, or just after, the commit of `label` to `table`."""
    original_commit = CommitLog.commit

    def make_incomplete_write(write):
        def write_without_marker(attempt):
            write(attempt)
            Path(attempt.path, "_SUCCESS").unlink()

        return write_without_marker

    def commit_and_crash(log, commit_label, kind, write):
        if (Path(log.path).name, commit_label) != (table, label):
            return original_commit(log, commit_label, kind, write)
        original_commit(
            log,
            commit_label,
            kind,
            write if after_commit else make_incomplete_write(write),
        )
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "commit", commit_and_crash)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
