"""Run the nine core jobs concurrently, tracking status in a ledger so interrupted runs can resume."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from linemill.errors import JobsFailedError
from linemill.jobs import code, dedup, index, integers, pairs, scores, students, words
from linemill.jobs.base import JobResult, job
from linemill.sources.filesystem import exists, is_write_complete
from linemill.sources.inputs import read_cell_source, read_line_source, table_path
from linemill.sources.versioned import CommitLog, VersionedTable

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "job string, status string, attempts int, input_rows bigint, "
    "rejected_rows bigint, output_rows bigint, error string"
)
PENDING = "pending"
SUCCEEDED = "succeeded"
FAILED = "failed"


@dataclass(frozen=True)
class Step:
    """A pipeline step: a job and the names of its input and output datasets."""

    name: str
    run: Callable[..., JobResult]
    reads: str
    writes: str
    validates: bool = False


STEPS = (
    Step("word_count", words.recount_words, "text_lines", "word_counts"),
    Step(
        "score_average",
        scores.average_scores,
        "score_lines",
        "score_averages",
        validates=True,
    ),
    Step("line_dedup", dedup.deduplicate_lines, "visit_lines", "distinct_lines"),
    Step("inverted_index", index.build_index, "text_lines", "index"),
    Step(
        "integer_sort",
        integers.sort_integers,
        "number_lines",
        "integers",
        validates=True,
    ),
    Step(
        "pair_text_sort",
        pairs.sort_pairs_as_text,
        "pair_lines",
        "pairs",
        validates=True,
    ),
    Step(
        "pair_report", pairs.report_pairs, "pair_lines", "pair_report", validates=True
    ),
    Step("identifier_count", code.count_identifiers, "source_lines", code.COUNT_TABLE),
    Step(
        "student_average_age",
        students.average_student_age,
        "student_cells",
        students.MEAN_AGE_TABLE,
        validates=True,
    ),
)


@job
def run_all(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run_id: str,
    *,
    strict: bool = False,
    concurrency: int = 4,
) -> JobResult:
    """Run the nine core jobs on a data directory, recording each job's status and row counts.

    Each input is read from `<name>.parquet` in that directory, falling back to `<name>`. Rerunning
    with the same `run_id` retries only the incomplete jobs. A failed job does not stop the others;
    `JobsFailedError` is raised at the end. Returns the ledger.
    """
    ledger = VersionedTable(
        spark, f"{output_path}/ledger/{run_id}", LEDGER_SCHEMA, key=["job"]
    )
    previous_entries = ledger.read().collect()
    succeeded = {entry.job for entry in previous_entries if entry.status == SUCCEEDED}
    attempts = Counter({entry.job: entry.attempts for entry in previous_entries})

    def is_complete(step: Step) -> bool:
        return step.name in succeeded and _is_published(
            spark, f"{output_path}/{step.writes}"
        )

    def upsert_entries(*entries: dict[str, Any]) -> None:
        rows = [{**entry, "attempts": attempts[entry["job"]] + 1} for entry in entries]
        ledger.upsert(spark.createDataFrame(pa.Table.from_pylist(rows)))

    pending = [step for step in STEPS if not is_complete(step)]
    if pending:
        upsert_entries(*({"job": step.name, "status": PENDING} for step in pending))
    failed = []
    with ThreadPoolExecutor(concurrency) as pool:
        step_args = (spark, input_path, output_path, strict)
        futures = [
            pool.submit(inheritable_thread_target(spark)(_run_step), step, *step_args)
            for step in pending
        ]
        for future in as_completed(futures):
            entry = future.result()
            upsert_entries(entry)
            if entry["status"] == FAILED:
                failed.append(entry["job"])
    if failed:
        raise JobsFailedError(
            f"{', '.join(sorted(failed))} failed; see {ledger.log.path}"
        )
    return JobResult(ledger.read(), {"ran": [step.name for step in pending]})


def _run_step(
    step: Step, spark: SparkSession, input_path: str, output_path: str, strict: bool
) -> dict[str, Any]:
    """Run one job and return its outcome as a ledger entry."""
    source_path = table_path(input_path, step.reads)
    if not exists(spark, source_path):
        source_path = f"{input_path}/{step.reads}"
    options = {"strict": strict} if step.validates else {}
    try:
        report = step.run(
            spark, source_path, f"{output_path}/{step.writes}", **options
        ).report
        input_rows = _count_input_rows(spark, step, source_path, report)
    except Exception as error:
        logger.exception("job %s failed", step.name)
        return {
            "job": step.name,
            "status": FAILED,
            "error": str(error).partition("\n")[0],
        }
    return {
        "job": step.name,
        "status": SUCCEEDED,
        "input_rows": input_rows,
        "rejected_rows": report.get("bad_lines", 0) + report.get("bad_cells", 0),
        "output_rows": report["rows_written"],
    }


def _count_input_rows(
    spark: SparkSession, step: Step, source_path: str, report: dict[str, Any]
) -> int:
    if "good_lines" in report:
        return report["good_lines"] + report["skipped_lines"] + report["bad_lines"]
    if step.reads == "student_cells":
        return read_cell_source(spark, source_path).count()
    return read_line_source(spark, source_path, spread=False).count()


def _is_published(spark: SparkSession, path: str) -> bool:
    return is_write_complete(spark, path) or bool(CommitLog(spark, path).live())
