"""Run a corpus query on a data folder and write its result as a Parquet table."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linemill.jobs.base import JobResult, job, publish_table
from linemill.llm import queries
from linemill.session import get_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.balanced_shards,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.repeated_bytes,
        queries.benchmark_contamination,
        queries.license_labels,
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.token_round_trip,
    )
}


@job
def write_query(
    spark: SparkSession, name: str, input_path: str, output_path: str
) -> JobResult:
    """Run the named query and write its result, overwriting any existing output."""
    return publish_table(QUERIES[name](spark, input_path), output_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given on the command line and print its report as JSON."""
    parser = argparse.ArgumentParser(prog="linemill.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("input_path")
    parser.add_argument("output_path")
    arguments = vars(parser.parse_args(argv))
    spark = SparkSession.getActiveSession() or get_session(
        f"linemill {arguments['name']}"
    )
    print(json.dumps(write_query(spark, **arguments).report))


if __name__ == "__main__":
    main()
