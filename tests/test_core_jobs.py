"""End-to-end tests for the nine core jobs, from raw input to the exact bytes or cells written."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from linemill.errors import BadInputError, OutputConflictError
from linemill.jobs import (
    cells,
    code,
    dedup,
    index,
    integers,
    pairs,
    scores,
    students,
    words,
)
from linemill.jobs.text_files import sort_text_lines
from linemill.sources.schemas import CELLS_SCHEMA
from linemill.sources.versioned import open_cell_table
from tests.helpers import (
    to_multiset,
    make_line_rows,
    write_files,
    write_parquet,
    read_output_lines,
)

SEPARATOR_LINE = "-----------------"
REPORT_INPUT = ["2 10", "2 9 junk", "", "1", "2 9", "-2147483648 1"]

TEXT_JOBS = {
    "word count": (
        words.count_words,
        {"a": ["red fox  red", ""], "b": ["\tRed fox,", "a\x0bb"]},
        ["Red\t1", "a\x0bb\t1", "fox\t1", "fox,\t1", "red\t2"],
    ),
    "mean scores": (
        scores.average_scores,
        {
            "a": [
                "ann 80 bo -3",
                "",
                "ann 91",
                "bo -4",
                "李 +007",
                "big 2147483647 big 2147483647",
            ]
        },
        ["ann\t85", "big\t2147483647", "bo\t-3", "李\t7"],
    ),
    "distinct lines": (
        dedup.deduplicate_lines,
        {
            "a": ["2024-1-3 x", "2024-1-10 x", ""],
            "b": ["2024-1-3 x", "2024-1-3 x ", ""],
        },
        ["\t", "2024-1-10 x\t", "2024-1-3 x\t", "2024-1-3 x \t"],
    ),
    "inverted index": (
        index.build_index,
        {
            "D9.txt": ["red fox", "red"],
            "D10.txt": ["fox a:b"],
            "a+b 5%": ["red"],
            "old/D9.txt": ["fox"],
        },
        ["a:b\tD10.txt:1;", "fox\tD10.txt:1;D9.txt:2;", "red\tD9.txt:2;a+b 5%:1;"],
    ),
    "sorted integers": (
        integers.sort_integers,
        {"a": ["10", "9", ""], "b": ["-2", "9", "+007"]},
        ["-2\t1", "7\t2", "9\t3", "9\t4", "10\t5"],
    ),
    "pairs in text order": (
        pairs.sort_pairs_as_text,
        {"a": ["2 9", "2 100", "10 1", ""], "b": ["2 10", "5 5 2 007", "2 -2", "2 -1"]},
        ["2\t-1", "2\t-2", "2\t10", "2\t100", "2\t7", "2\t9", "10\t1"],
    ),
    "report by pair": (
        pairs.report_pairs,
        {"a": REPORT_INPUT},
        [
            SEPARATOR_LINE,
            "-2147483648\t1",
            SEPARATOR_LINE,
            "1\t0",
            SEPARATOR_LINE,
            "2\t9",
            "2\t9",
            SEPARATOR_LINE,
            "2\t10",
        ],
    ),
    "report by first": (
        partial(pairs.report_pairs, by_first=True),
        {"a": REPORT_INPUT},
        [
            SEPARATOR_LINE,
            "-2147483648\t1",
            SEPARATOR_LINE,
            "1\t0",
            SEPARATOR_LINE,
            "2\t9",
            "2\t9",
            "2\t10",
        ],
    ),
}

VALID_STUDENT_CELLS = [
    ("s1", "info", "Name", 1, "Ann"),
    ("s1", "info", "Age", 1, "19"),
    ("s1", "info", "Age", 2, "20"),
    ("s2", "info", "NAME", 1, ""),
    ("s2", "info", "Age", 1, "23"),
]
INVALID_STUDENT_CELLS = [
    ("s3", "info", "Name", 1, "Cy"),
    ("s3", "info", "age", 1, "90"),
    ("s4", "info", "Age", 1, "70"),
    ("s5", "info", "Name", 1, "Di"),
    ("s5", "other", "Age", 1, "80"),
    ("s6", "info", "Name", 1, "Ed"),
    ("s6", "info", "Age", 1, "60"),
    ("s6", "info", "Age", 2, "x"),
]


@pytest.mark.parametrize(
    ("run", "files", "expected"), TEXT_JOBS.values(), ids=TEXT_JOBS
)
def test_text_jobs_write_sorted_output(
    spark, tmp_path, as_if_large, run, files, expected
):
    result = run(spark, write_files(tmp_path / "in", files), tmp_path / "out")
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == expected
    assert result.report["rows_written"] == len(expected)


def test_word_count_fails_if_output_exists(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a": ["one"]})
    words.count_words(spark, f"{source}/a", tmp_path / "out")
    with pytest.raises(OutputConflictError, match="exists"):
        words.count_words(spark, source, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ["one\t1"]


@pytest.mark.parametrize(
    ("source", "output"),
    [
        ("in", "in"),
        ("in", "in/sub"),
        ("in", "."),
        ("in", "other/../in/"),
        ("i*/part-*", "in"),
    ],
)
def test_job_rejects_overlapping_input_and_output_paths(
    spark, tmp_path, source, output
):
    write_files(tmp_path / "in", {"part-00000": ["one"]})
    with pytest.raises(OutputConflictError, match="overlap"):
        dedup.deduplicate_lines(spark, f"{tmp_path}/{source}", f"{tmp_path}/{output}")


@pytest.mark.parametrize(
    ("run", "good", "bad", "reason"),
    [
        (scores.average_scores, "ann 1", "ann 1 bo", "odd_tokens"),
        (integers.sort_integers, "12345", " 5", "bad_integer"),
        (pairs.sort_pairs_as_text, "1 234", "x 2 3 4", "bad_integer"),
        (pairs.report_pairs, "1 234", "1 x", "bad_integer"),
    ],
)
def test_bad_lines_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path, run, good, bad, reason
):
    source = write_files(tmp_path / "in", {"a": [good, bad]})
    output = tmp_path / "out"
    with pytest.raises(BadInputError):
        run(spark, source, output, strict=True)
    assert not output.exists()

    report = run(spark, source, output).report
    assert (report["good_lines"], report["bad_lines"]) == (1, 1)
    assert pq.read_table(tmp_path / "out_quarantine").to_pylist() == [
        {
            "file_path": f"file:{source}/a",
            "byte_offset": 6,
            "line": bad,
            "reason": reason,
        }
    ]


def test_rerun_overwrites_output_unless_validation_fails(spark, tmp_path):
    def run_sort(*lines):
        source = write_files(tmp_path / "in", {"a": lines})
        integers.sort_integers(spark, source, tmp_path / "out", strict=True)

    run_sort("3", "1")
    run_sort("2")
    with pytest.raises(BadInputError):
        run_sort("x")
    assert read_output_lines(tmp_path / "out") == ["2\t1"]


def test_identifier_counts_overwrite_entire_table(spark, tmp_path):
    output_path = str(tmp_path / "wordcount")
    code.count_identifiers(
        spark, write_files(tmp_path / "old", {"a": ["Stale"]}), output_path
    )
    files = {"a": ["List<Row> myRow = Row.of(A1_b);", "_Hidden 9Z 一Row二 Vièle"]}
    code.count_identifiers(spark, write_files(tmp_path / "new", files), output_path)
    counts = {"A1_b": "1", "List": "1", "Row": "3", "Vi": "1"}
    expected = [(name, "result", "connt", 1, count) for name, count in counts.items()]
    assert to_multiset(open_cell_table(spark, output_path).read()) == to_multiset(
        expected
    )


def test_average_age_writes_one_cell_or_none_without_valid_students(spark, tmp_path):
    table = open_cell_table(spark, str(tmp_path / "StudentAge"))
    mixed_path = write_parquet(
        tmp_path / "all.parquet",
        VALID_STUDENT_CELLS + INVALID_STUDENT_CELLS,
        CELLS_SCHEMA,
    )
    with pytest.raises(BadInputError):
        students.average_student_age(spark, mixed_path, table.log.path, strict=True)
    assert not table.exists()

    students.average_student_age(spark, mixed_path, table.log.path)
    assert table.read().collect() == [("student_avgage", "avg_age", "age", 1, "21")]
    assert pq.read_table(tmp_path / "StudentAge_quarantine")["row_key"].to_pylist() == [
        "s6"
    ]

    invalid_path = write_parquet(
        tmp_path / "none.parquet", INVALID_STUDENT_CELLS, CELLS_SCHEMA
    )
    students.average_student_age(spark, invalid_path, table.log.path)
    assert table.read().collect() == []


def test_cell_export_sorts_by_key_and_quarantines_line_breaks(
    spark, tmp_path, as_if_large
):
    rows = [
        ("r1", "f", "q", 1, "a\tb"),
        ("r", "f", "null", 2, None),
        ("r", "f", "null", 1, "older"),
        ("r", "f", "empty", 1, ""),
        ("r", "f", "broken", 1, "a\rb"),
    ]
    cells.export_cells(
        spark,
        write_parquet(tmp_path / "c.parquet", rows, CELLS_SCHEMA),
        tmp_path / "out",
    )
    assert read_output_lines(tmp_path / "out") == [
        "r:f:empty\t",
        "r:f:null",
        "r1:f:q\ta\tb",
    ]
    assert pq.read_table(tmp_path / "out_quarantine")["qualifier"].to_pylist() == [
        "broken"
    ]


def test_sorted_lines_are_written_in_order(spark, tmp_path, as_if_large):
    sorted_lines = [None, "", "Z", "a", "a", "a b", "\ufffd", "😀"]
    source = write_parquet(tmp_path / "in.parquet", make_line_rows(sorted_lines[::-1]))
    sort_text_lines(spark, source, tmp_path / "out")
    files = sorted((tmp_path / "out").glob("part-*"))
    actual = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert actual == list(enumerate(sorted_lines, start=1))
