"""Incrementally maintained tables of rows derived from files, such as lines or word counts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.operators.aggregates import top_per_group
from linemill.operators.skew import ROW_COUNT_COL, lookup_join
from linemill.plans.limits import get_shuffle_partitions
from linemill.plans.materialize import MaterializedFrame, materialize
from linemill.sources import schemas
from linemill.sources.layouts import Buckets
from linemill.sources.versioned import APPEND, CommitLog, VersionedTable

_REVISION_TAGS_SCHEMA = (
    "_label string, _revision struct<changed_at: timestamp_ntz, update_id: bigint>"
)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return each file's latest update by `changed_at`, then `update_id`, ignoring arrival time."""
    newest_first = [F.desc("changed_at"), F.desc("update_id")]
    return top_per_group(updates_df, ["file_path"], newest_first, 1).drop("position")


class RevisedFiles:
    """A merge-on-read table in which an update replaces all rows with the same `file_path`.

    An update appends its rows to `rows` under its label without modifying existing data. They
    become visible once `revisions`, which has one row per updated file, references that label. That
    row remains as a tombstone when the file is deleted, so duplicate or stale updates are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.rows = VersionedTable(
            spark, f"{path}/rows", f"{schema}, {_REVISION_TAGS_SCHEMA}"
        )
        self.revisions = VersionedTable(
            spark,
            f"{path}/revisions",
            f"file_path string, {_REVISION_TAGS_SCHEMA}",
            key=["file_path"],
            layout=Buckets("file_path", get_shuffle_partitions(spark)),
        )
        self._first_files = VersionedTable(
            spark, f"{path}/first_files", f"file_path string, {ROW_COUNT_COL} bigint"
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> RevisedFiles:
        """Open an existing table using its stored schema."""
        *data_fields, _, _ = VersionedTable.open(spark, f"{path}/rows").schema
        return cls(spark, path, StructType(data_fields).toDDL())

    def fill(self, df: DataFrame, file_stats: MaterializedFrame) -> None:
        """Write the initial load, along with per-file row counts estimated from `file_stats`.

        `file_stats` needs a `bytes` column and its sum as the `total` metric. The estimates let
        `sizes` avoid a scan. They share the load's label, so they are valid only for that commit.
        """
        label = uuid.uuid4().hex
        rows_per_byte = self.rows.replace(df, label) / (
            file_stats.figures["total"] or 1
        )
        estimated_rows = F.ceil(F.col("bytes") * rows_per_byte)
        self._first_files.replace(
            file_stats.frame.withColumn(ROW_COUNT_COL, estimated_rows), label
        )

    def sizes(self) -> DataFrame:
        """Return estimated `(file_path, ROW_COUNT_COL)` counts, including superseded rows."""
        counts_df = self.rows.read().withColumn(ROW_COUNT_COL, F.lit(1))
        commits = self.rows.log.live()
        if commits and self._first_files.has(commits[0].label):
            appended_df = counts_df.where(F.col("_label").isNotNull()).select(
                "file_path", ROW_COUNT_COL
            )
            counts_df = appended_df.union(
                self._first_files.written_by(commits[0].label)
            )
        return counts_df.groupBy("file_path").agg(
            F.sum(ROW_COUNT_COL).alias(ROW_COUNT_COL)
        )

    def apply(
        self,
        updates_df: DataFrame,
        label: str,
        derive_rows: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Apply updates newer than their file's revision; `derive_rows` maps them to table rows."""
        self._finish()
        if self.rows.has(label):
            return 0
        revision = F.col("_revision")
        applied_revision = F.col("applied")
        latest_df = materialize(
            get_latest_updates(updates_df).withColumn(
                "_revision", F.struct("changed_at", "update_id")
            )
        )
        applied_df = self.revisions.read(only=latest_df).select(
            "file_path", revision.alias("applied")
        )
        is_newer = applied_revision.isNull() | (revision > applied_revision)
        newer_df = latest_df.join(applied_df, "file_path", "left").where(is_newer)
        # Commit revision markers with the data so an interrupted run can recover from `rows` alone.
        batch_df = newer_df.select("file_path", revision).unionByName(
            derive_rows(newer_df.select(*updates_df.columns)), allowMissingColumns=True
        )
        row_count = self.rows.append(batch_df.withColumn("_label", F.lit(label)), label)
        self._finish()
        return row_count

    def read(
        self,
        before: str | None = None,
        only: DataFrame | None = None,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, or the snapshot preceding the commit labelled `before`.

        `only` filters the rows to its files ahead of the join with `revisions`. Passing per-file
        `sizes` saves that join an extra scan to detect skewed keys.
        """

        def read_filtered(table: VersionedTable) -> DataFrame:
            snapshot_df = table.read(before)
            return (
                snapshot_df
                if only is None
                else snapshot_df.join(only, "file_path", "left_semi")
            )

        df = read_filtered(self.rows).where(F.col("_revision").isNull())
        if append_labels := self._appended(before):
            label = F.col("_label")
            current_label = F.col("_current")
            revisions_df = read_filtered(self.revisions).where(
                label.isin(append_labels)
            )
            lookup_df = revisions_df.select("file_path", label.alias("_current"))
            df = lookup_join(
                df, lookup_df, ["file_path"], "left", skewed_like=sizes
            ).where(current_label.eqNullSafe(F.when(label.isin(append_labels), label)))
        return df.drop("_label", "_revision", "_current")

    def changes(self, label: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows replaced and the rows added by the updates with this label."""
        files_df = self.revisions.written_by(label).select("file_path")
        added_df = self.rows.written_by(label).where(F.col("_revision").isNull())
        replaced_df = lookup_join(
            self.read(before=label), files_df, ["file_path"], "left_semi"
        )
        return replaced_df, added_df.drop("_label", "_revision")

    def compact(self, min_commits: int = 2) -> None:
        """Rewrite the table without superseded rows once it has `min_commits` live commits."""
        self._finish()
        if len(self.rows.log.live()) >= max(2, min_commits):
            self.rows.replace(self.read())
        self.revisions.compact(min_commits)

    def _appended(self, before: str | None = None) -> list[str]:
        return [
            commit.label
            for commit in self.rows.log.live(before)
            if commit.kind == APPEND
        ]

    def _finish(self) -> None:
        """Upsert the last append's revision markers, if pending, to make its rows visible."""
        for label in self._appended()[-1:]:
            if not self.revisions.has(label):
                markers_df = self.rows.written_by(label).where(
                    F.col("_revision").isNotNull()
                )
                self.revisions.upsert(markers_df, label)


def is_file_revision_table(spark: SparkSession, path: str) -> bool:
    """Return whether a `RevisedFiles` exists at `path`."""
    return bool(CommitLog(spark, f"{path}/rows").live())


def open_text_table(spark: SparkSession, path: str) -> RevisedFiles:
    """Open a line table that tracks file updates. `update_id` is null for files never updated."""
    return RevisedFiles(spark, path, f"{schemas.LINES_SCHEMA}, update_id bigint")
