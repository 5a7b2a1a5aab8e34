"""Versioned tables with atomic commits: a crash leaves either the old or the new state.

Each commit is a regular Spark write to a new subdirectory, `<number>-<kind>-<label>`, and becomes
visible once that directory has its `_SUCCESS` marker. The label is an idempotency key, such as a
batch ID: a write whose label is already committed is skipped, which makes restarts safe. Data is
never rewritten, and is deleted only when a run explicitly cleans up its own superseded commits.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.errors import LinemillError
from linemill.operators.cells import CELL_VERSION_KEY
from linemill.sources import schemas
from linemill.sources.filesystem import (
    list_child_names,
    is_write_complete,
    read_small_file,
    remove_data_files,
    size_in_bytes,
    write_small_file,
)
from linemill.sources.layouts import LAYOUTS, Folders, Layout, Plain, RowFilter

FULL = "full"
APPEND = "append"
MERGE = "merge"

_UPDATES_PER_BASE = 4
_TABLE_METADATA_FILE = "_table.json"
_NAME_FILE = "_name"
_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_COMMIT_DIR_PATTERN = re.compile(rf"(\d+)-({FULL}|{APPEND}|{MERGE})-({_LABEL_PATTERN})")


@dataclass(frozen=True, order=True)
class Commit:
    """Metadata for a single write to a table."""

    number: int
    kind: str
    label: str
    path: str


class CommitLog:
    """A log of commits stored as numbered subdirectories, independent of the file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._own: list[Commit] = []

    def latest(self) -> Commit | None:
        """Return the latest completed commit, or None."""
        return next(self._finished(reversed(self._attempts())), None)

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with this label, or None."""
        attempts = (commit for commit in self._attempts() if commit.label == label)
        return next(self._finished(attempts), None)

    def labels(self, kind: str | None = None) -> list[str]:
        """Return the labels of completed commits, even superseded ones, optionally by `kind`."""
        commits = (commit for commit in self._attempts() if kind in (None, commit.kind))
        return [commit.label for commit in self._finished(commits)]

    def live(self, before: str | None = None) -> list[Commit]:
        """Return the completed commits starting at the latest full snapshot, oldest first.

        If `before` is set, use the state of the log just before that label was committed.
        """
        cutoff = self.find(before) if before else None
        commits = []
        for commit in reversed(self._attempts()):
            if (cutoff is None or commit < cutoff) and is_write_complete(
                self.spark, commit.path
            ):
                commits.append(commit)
                if commit.kind == FULL:
                    break
        return commits[::-1]

    def commit(self, label: str, kind: str, write: Callable[[Commit], int]) -> int:
        """Run `write` for a new commit unless `label` is committed. Return the rows written."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label takes only letters, digits, '_', '.' and '-': {label!r}"
            )
        attempts = self._attempts()
        if any(
            self._finished(attempt for attempt in attempts if attempt.label == label)
        ):
            return 0
        number = 1 + max((attempt.number for attempt in attempts), default=0)
        commit = Commit(number, kind, label, f"{self.path}/{number:08d}-{kind}-{label}")
        rows_written = write(commit)
        self._own.append(commit)
        return rows_written

    def free_replaced(self) -> int:
        """Delete the data files of superseded commits that were written through this instance.

        Their labels stay in the log, and commits from other runs are not touched. DataFrames that
        reference the deleted data become invalid. Return the number of files and directories
        removed.
        """
        live_commits = self.live()
        superseded = [
            commit for commit in self._own if live_commits and commit < live_commits[0]
        ]
        return sum(remove_data_files(self.spark, commit.path) for commit in superseded)

    def _finished(self, attempts: Iterable[Commit]) -> Iterator[Commit]:
        return (
            commit for commit in attempts if is_write_complete(self.spark, commit.path)
        )

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None,
            map(_COMMIT_DIR_PATTERN.fullmatch, list_child_names(self.spark, self.path)),
        )
        return sorted(
            Commit(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches
        )


class VersionedTable:
    """A keyed, merge-on-read Parquet table backed by a `CommitLog`.

    An update writes only the changed rows. Reads drop rows whose key was upserted or deleted by a
    later commit, and `compact` merges the updates into a new full snapshot. Write methods return
    the number of rows written, or 0 if the label was already committed. Writes without a label are
    always applied. The layout is fixed by the table's first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        layout: Layout = Plain(),
    ) -> None:
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _action string, _commit bigint"
        )
        self._declared = {
            "schema": schema,
            "key": self.key,
            "layout": [type(layout).__name__, asdict(layout)],
        }

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table using the schema and key stored in its metadata."""
        if not CommitLog(spark, path).latest():
            raise LinemillError(f"no versioned table at {path}")
        metadata = json.loads(read_small_file(spark, f"{path}/{_TABLE_METADATA_FILE}"))
        return cls(spark, path, metadata["schema"], metadata["key"])

    def publish(self, name: str) -> None:
        """Register the table as a temporary view that every writer refreshes after a commit."""
        self.read().createOrReplaceTempView(name)
        write_small_file(self.spark, f"{self.log.path}/{_NAME_FILE}", name)

    def exists(self) -> bool:
        """Return whether the table has any completed commit."""
        return self.log.latest() is not None

    def has(self, label: str) -> bool:
        """Return whether this label has been committed."""
        return self.log.find(label) is not None

    def read(
        self, before: str | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of just before the commit labeled `before`.

        If the table is partitioned or bucketed by a column, `only` restricts the result to that
        DataFrame's values in the column. Other rows are filtered out before commits are merged,
        and most are never scanned.
        """
        commits = self.log.live(before)
        row_filter = (
            self._layout().restriction(only) if commits and only is not None else None
        )
        df = self._stored(commits, row_filter).where(F.col("_action") != "delete")
        merge_commits = [commit for commit in commits[1:] if commit.kind == MERGE]
        if merge_commits:
            changes_df = self._stored(merge_commits, row_filter)
            later_df = changes_df.where(F.col("_action") != "add").alias("later")
            join_conditions = [
                F.col(f"row.{k}").eqNullSafe(F.col(f"later.{k}")) for k in self.key
            ]
            join_conditions.append(F.col("row._commit") < F.col("later._commit"))
            df = df.alias("row").join(later_df, join_conditions, "left_anti")
        return df.select(*self.schema.names)

    def written_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the commit with this label."""
        commit = self.log.find(label)
        stored_df = self._stored([commit] if commit else [])
        return stored_df.where(F.col("_action") != "delete").select(*self.schema.names)

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with `df`."""
        return self._commit(label, FULL, add=df)

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append `df` without modifying existing rows."""
        return self._commit(label, APPEND, add=df)

    def upsert(
        self, df: DataFrame, label: str | None = None, delete: DataFrame | None = None
    ) -> int:
        """Insert the rows of `df`, replacing existing rows with the same key.

        Rows whose keys appear in `delete` are removed in the same commit.
        """
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        return self._commit(label, MERGE, put=df, delete=delete)

    def compact(self, min_commits: int = 2) -> None:
        """Write the current rows as a full snapshot if a read spans at least `min_commits` commits.

        Compact earlier if the updates are several times the size of the base commit, since reads
        would then discard most of the rows they scan. Data files from earlier commits are not
        read after compaction.
        """
        commits = self.log.live()
        if len(commits) >= max(2, min_commits) or self._is_mostly_updates(commits):
            self.replace(self.read(), f"compacted-{commits[-1].number}")

    def _is_mostly_updates(self, commits: Sequence[Commit]) -> bool:
        updates = [commit for commit in commits[1:] if commit.kind == MERGE]
        if len(updates) <= _UPDATES_PER_BASE:
            return False
        base_size, *update_sizes = (
            size_in_bytes(self.spark, c.path) for c in [commits[0], *updates]
        )
        return sum(update_sizes) > _UPDATES_PER_BASE * base_size

    def _commit(
        self, label: str | None, kind: str, **dfs_by_action: DataFrame | None
    ) -> int:
        def write_commit(commit: Commit) -> int:
            action_dfs = (
                self._conform(df).withColumn("_action", F.lit(action))
                for action, df in dfs_by_action.items()
                if df is not None
            )
            commit_df = (
                reduce(DataFrame.unionByName, action_dfs)
                .withMetadata("_action", {"key": " ".join(self.key)})
                .withColumn("_commit", F.lit(commit.number).cast("bigint"))
            )
            return self._layout().write(commit_df, commit.path)

        if not self.exists():
            metadata_path = f"{self.log.path}/{_TABLE_METADATA_FILE}"
            write_small_file(self.spark, metadata_path, json.dumps(self._declared))
        rows_written = self.log.commit(label or uuid.uuid4().hex, kind, write_commit)
        if view_name := read_small_file(self.spark, f"{self.log.path}/{_NAME_FILE}"):
            self.read().createOrReplaceTempView(view_name)
        return rows_written

    def _layout(self) -> Layout:
        metadata_json = read_small_file(
            self.spark, f"{self.log.path}/{_TABLE_METADATA_FILE}"
        )
        layout_name, layout_kwargs = json.loads(metadata_json)["layout"]
        return LAYOUTS[layout_name](**layout_kwargs)

    def _conform(self, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Select and cast columns to match the schema, filling missing columns with null."""
        input_columns = set(df.columns)
        return df.select(
            *(
                (F.col(field.name) if field.name in input_columns else F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in schema or self.schema
            )
        )

    def _stored(
        self, commits: Sequence[Commit], only: RowFilter | None = None
    ) -> DataFrame:
        if not commits:
            return self._conform(self.spark.range(0).limit(0), self._stored_schema)
        df = self._layout().scan(
            self.spark, self._stored_schema, [c.path for c in commits]
        )
        return only(df) if only else df


def open_cell_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a versioned table with one row per cell version, partitioned by column family."""
    layout = Folders("family", order=("row_key", "qualifier", "-version"))
    return VersionedTable(spark, path, schemas.CELLS_SCHEMA, CELL_VERSION_KEY, layout)
