"""Test the built-in queries and the pipeline on sample data and edge-case tables."""

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linemill.llm import queries
from linemill.llm.__main__ import QUERIES, main
from linemill.llm.tables import TABLE_COLUMNS
from tests.helpers import assert_matches_sql, to_multiset, frame, plans_run
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    tokenize_words,
    generate_text,
    with_clashing_columns,
)

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
}

QUERIES_WITHOUT_PYTHON_UDFS = [
    queries.balanced_shards,
    queries.exact_duplicates,
    queries.url_verdicts,
]
REPORT_QUERIES = list(QUERIES.values())
SQL_BY_QUERY = {
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.repeated_passages: queries.KEPT_WORDS_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_HITS_SQL,
}


def parametrize_queries(query_functions):
    return pytest.mark.parametrize(
        "query", query_functions, ids=lambda query: query.__name__
    )


def write_tables(spark, output_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = with_clashing_columns(frame(spark, tables.get(name, []), schema))
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def nulls_dir(spark, tmp_path_factory):
    null_tables = {
        name: [(None,) * len(columns)] * 3 for name, columns in TABLE_COLUMNS.items()
    }
    return write_tables(spark, tmp_path_factory.mktemp("nulls"), **null_tables)


@parametrize_queries(SQL_BY_QUERY)
def test_query_matches_reference_sql_on_sample_data(spark, data_dir, query):
    sample_dir = str(data_dir / "sf0.001")
    assert_matches_sql(
        query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir, TABLE_COLUMNS
    )


def test_license_mentions_on_sample_data(spark, data_dir):
    expected = {}
    for doc in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist():
        text = b" %s " % b" ".join(tokenize_words(doc["text"]))
        matches = re.finditer(rb" (?=(mit|apache|general public) license )", text)
        starts = [text.count(b" ", 0, match.start()) for match in matches]
        first_and_last = (starts[0], starts[-1]) if starts else (None, None)
        expected[doc["doc_id"]] = (len(starts), *first_and_last)
    rows = queries.license_labels(spark, str(data_dir / "sf0.01")).collect()
    assert {
        row.doc_id: (row.n_base, row.first_word, row.last_word) for row in rows
    } == expected
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )


@parametrize_queries([*REPORT_QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@parametrize_queries(REPORT_QUERIES)
def test_reports_null_rows_with_clashing_columns(spark, nulls_dir, query):
    with plans_run(spark) as plans:
        assert [row[0] for row in query(spark, nulls_dir).collect()] == [None] * 3
    forbidden_operators = "Cartesian|NestedLoop|BatchEvalPython" + "|Python|Arrow" * (
        query in QUERIES_WITHOUT_PYTHON_UDFS
    )
    assert not re.findall(forbidden_operators, "\n".join(plans))


def test_cli_writes_output_table(spark, nulls_dir, tmp_path, capsys):
    main(["url_verdicts", nulls_dir, str(tmp_path / "out")])
    assert capsys.readouterr().out == '{"rows_written": 3}\n'
    assert pq.read_table(tmp_path / "out")["verdict"].to_pylist() == ["allow"] * 3


def test_pipeline_stages_drop_expected_rows_and_preserve_schema(spark, tmp_path):
    item_text = generate_text("item", 30)
    long_text = generate_text("near", 5000)
    clean_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (5, long_text),
        EDGE_CASE_DOCUMENTS[1],
    ]
    dropped_by_stage = {
        # The insult is synthetic test data.
        "toxicity": [(2, f"{generate_text(4, 50)} you stupid m0ron")],
        "exact_dedup": [
            (4, long_text),
            clean_rows[0],
            clean_rows[2],
            EDGE_CASE_DOCUMENTS[0],
        ],
        "simhash_near_dedup": [
            (6, f"{long_text.upper()} more"),
            EDGE_CASE_DOCUMENTS[2],
        ],
        "benchmark_decontamination": [(7, f"{generate_text(5, 50)} {item_text[:100]}")],
    }
    rows = clean_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]
    tables_dir = write_tables(
        spark, tmp_path, documents=rows, benchmark=[(1, item_text)]
    )
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    remaining = to_multiset(rows)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{tables_dir}/{name}")
        docs = spark.read.parquet(f"{tables_dir}/{name}")
        if name in dropped_by_stage:
            remaining -= to_multiset(dropped_by_stage[name])
            assert (
                docs.dtypes == input_dtypes
                and to_multiset(docs.select("doc_id", "text")) == remaining
            )
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in clean_rows
    ]
    assert to_multiset(docs.select("doc_id", "decoded_sha256")) == to_multiset(digests)
