"""Command-line interface with one subcommand per job, plus `query` for the built-in queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from linemill import queries
from linemill.errors import LinemillError
from linemill.jobs import (
    cells,
    code,
    dedup,
    index,
    integers,
    pairs,
    run_all,
    scores,
    search,
    students,
    text_files,
    validation,
    visits,
    words,
)
from linemill.jobs.base import JobResult, job, publish_table
from linemill.models import classifier, clusters, score_levels, themes
from linemill.session import get_session
from linemill.sources.revised import RevisedFiles, is_file_revision_table
from linemill.sources.versioned import VersionedTable
from linemill.streaming.counts import stream_identifier_counts, stream_word_counts
from linemill.streaming.index import stream_index
from linemill.streaming.logs import stream_distinct_lines, stream_visitors
from linemill.streaming.scores import stream_mean_scores
from linemill.streaming.students import stream_mean_age


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, sf_dir)` functions in `linemill.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = list(inspect.signature(function).parameters) == [
                "spark",
                "sf_dir",
            ]
            if is_query and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


@job
def query(
    spark: SparkSession, name: str, input_path: str, output_path: str
) -> JobResult:
    """Run a built-in query on a data directory and write the result as a Parquet table."""
    queries_by_name = get_available_queries()
    if name not in queries_by_name:
        raise LinemillError(
            f"no query {name!r}; choose from {', '.join(sorted(queries_by_name))}"
        )
    return publish_table(queries_by_name[name](spark, input_path), output_path)


@job
def compact_table(spark: SparkSession, table_path: str) -> JobResult:
    """Compact a table, index or text store into a single snapshot for faster reads."""
    has_revisions = is_file_revision_table(spark, table_path)
    table = (RevisedFiles if has_revisions else VersionedTable).open(spark, table_path)
    table.compact()
    commits = (table.rows if has_revisions else table).log.live()
    return JobResult(table.read(), {"current": [commit.path for commit in commits]})


COMMANDS = (
    run_all.run_all,
    query,
    compact_table,
    text_files.ingest_text,
    text_files.update_text,
    text_files.sort_text_lines,
    validation.validate_inputs,
    words.count_words,
    words.recount_words,
    words.rank_vocabulary,
    words.update_word_counts,
    index.build_index,
    index.store_term_frequencies,
    index.store_posting_blocks,
    index.store_word_positions,
    index.export_and_reload_index,
    index.update_index,
    search.search_index,
    scores.average_scores,
    scores.load_scores,
    integers.sort_integers,
    integers.merge_sorted_integers,
    integers.check_sort_order,
    pairs.sort_pairs_as_text,
    pairs.report_pairs,
    dedup.deduplicate_lines,
    dedup.deduplicate_deliveries,
    dedup.summarise_history,
    dedup.screen_lines,
    visits.load_visits,
    visits.sketch_visitors,
    code.count_identifiers,
    code.recount_identifiers_monthly,
    code.store_identifier_mentions,
    cells.import_cells,
    cells.load_sorted_cells,
    cells.merge_cell_edits,
    cells.trim_cell_versions,
    cells.export_cells,
    students.average_student_age,
    students.load_students,
    students.store_mean_scores,
    classifier.train_topic_classifier,
    classifier.classify_documents,
    clusters.cluster_documents,
    themes.model_themes,
    score_levels.train_score_model,
    score_levels.predict_scores,
    stream_word_counts,
    stream_identifier_counts,
    stream_index,
    stream_distinct_lines,
    stream_visitors,
    stream_mean_scores,
    stream_mean_age,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser where required job parameters are positional and the rest are options."""
    parser = argparse.ArgumentParser(prog="linemill", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report as JSON. Exit code is 1 on failure, 2 on usage errors."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark = SparkSession.getActiveSession() or get_session(
        f"linemill {command.__name__}"
    )
    try:
        result = command(spark, **arguments)
    except (LinemillError, PySparkException) as error:
        print(f"linemill: {error}", file=sys.stderr)
        return 1
    print(json.dumps(result.report))
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    flag = f"--{parameter.name.replace('_', '-')}"
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
