"""Small test cases with hand-computed results, independent of both the jobs and their SQL."""

from datetime import date, datetime
from math import log

import pytest

from linemill.jobs.dedup import deduplicate_lines
from linemill.jobs.integers import check_sort_order, sort_integers
from linemill.queries import cells, code, index, integers, scores, search, visits, words
from linemill.sources import schemas
from tests.helpers import INT_MAX, INT_MIN, make_line_rows, write_files, write_parquet


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query and returns its sorted rows.

    Each input table is given as a list of rows or as a mapping of file path to lines.
    """

    def run_query(query, **tables):
        for name, rows in tables.items():
            if isinstance(rows, dict):
                rows = [
                    row
                    for path, lines in rows.items()
                    for row in make_line_rows(lines, path)
                ]
            write_parquet(
                tmp_path / f"{name}.parquet", rows, schemas.TABLE_SCHEMAS[name]
            )
        return sorted(map(tuple, query(spark, str(tmp_path)).collect()))

    return run_query


def test_bm25(answer):
    text = {"/A": ["x x y", "z"], "/B": ["y"], "/old/B": ["z"], "/blank": [" "]}
    actual = answer(
        search.search_ranked, text_lines=text, saved_searches=[(1, "x y x"), (2, "no")]
    )
    # The two documents have 4 and 2 words, so the length normalization terms are 1.5 and 0.9.
    score_a = log(2) * 4.4 / 3.5 + log(1.2) * 2.2 / 2.5
    score_b = log(1.2) * 2.2 / 1.9
    assert actual == [
        (1, 1, "A", pytest.approx(score_a)),
        (1, 2, "B", pytest.approx(score_b)),
    ]


def test_phrase_matches_can_overlap_but_not_span_lines(answer):
    text = {"/A": ["a  a\ta", "a b"], "/B": ["b a", "a"]}
    searches = [(1, "a a"), (2, "b"), (3, " "), (4, "A")]
    actual = answer(search.search_phrase, text_lines=text, saved_searches=searches)
    assert actual == [(1, "A", 2), (2, "A", 1), (2, "B", 1)]


def test_keywords_are_ranked_by_tf_idf(answer):
    text = {"/A": ["z z f e d c b all"], "/B": ["all"]}
    actual = answer(search.document_keywords, text_lines=text)
    assert [row[2] for row in actual] == ["z", "b", "c", "d", "e", "all"]
    assert actual[0] == ("A", 1, "z", 2, 1, pytest.approx(2 * log(2)))
    assert actual[-1] == ("B", 1, "all", 1, 2, 0)


def test_related_documents_match_only_on_rare_words(answer):
    text = {f"/other{n}": ["common"] for n in range(18)}
    text |= {"/A": ["common p q q"], "/B": ["common p"], "/C": ["common p q"]}
    assert answer(search.related_documents, text_lines=text) == [
        ("A", 1, "C", 2),
        ("A", 2, "B", 1),
        ("B", 1, "A", 1),
        ("B", 2, "C", 1),
        ("C", 1, "A", 2),
        ("C", 2, "B", 1),
    ]


def test_reverted_value_starts_new_validity_period(answer):
    versions = [
        ("r", "f", "q", 10 * n, v)
        for n, v in enumerate(["a", "a", None, None, "", "a"])
    ]
    actual = [
        row[3:] for row in answer(cells.cell_value_history, student_cells=versions)
    ]
    assert actual == [
        (0, 20, "a", 2),
        (20, 40, None, 2),
        (40, 50, "", 1),
        (50, None, "a", 1),
    ]


def test_visit_streaks_span_leap_day(answer):
    days = ["2024-2-28", "2024-02-29", "2024-2-29", "2024-2-30", "2024-3-1", "2024-3-4"]
    assert answer(
        visits.visit_streaks, visit_lines={"/l": [f"{day} a" for day in days]}
    ) == [
        ("a", date(2024, 2, 28), date(2024, 3, 1), 3, None),
        ("a", date(2024, 3, 4), date(2024, 3, 4), 1, 2),
    ]


def test_integer_runs_do_not_overflow(answer):
    lines = [str(INT_MIN), "+0", "-1", "00", "1", " 2", str(INT_MAX)]
    assert answer(integers.integer_runs, number_lines={"/n": lines}) == [
        (INT_MIN, INT_MIN, 1, 2**31 - 2),
        (-1, 1, 4, 2**31 - 3),
        (INT_MAX, INT_MAX, 1, None),
    ]


def test_token_positions_continue_across_lines_and_files(answer):
    actual = answer(
        index.positional_index, text_lines={"/b/D": ["z"], "/a/D": ["y x", None, "y"]}
    )
    assert actual == [("x", "D", 2), ("y", "D", 1), ("y", "D", 3), ("z", "D", 4)]


def test_posting_blocks_hold_128_documents_in_lexicographic_order(answer):
    text = {f"/{n}": ["w w"] for n in range(130)}
    first_block, second_block = answer(index.index_posting_blocks, text_lines=text)
    assert first_block[:5] == ("w", 1, 128, "0", "97") and first_block[5].startswith(
        "0:2;1:2;10:2;100:2;"
    )
    assert second_block == ("w", 2, 2, "98", "99", "98:2;99:2;")


def test_adjusted_scores(answer):
    score_files = {"/easy.txt": ["both 80 one 90", "one 101"], "/hard.txt": ["both 40"]}
    # Each iteration updates the gap between the two offsets to 30 + gap / 4.
    gap = 40 * (1 - 0.25**9)
    assert answer(scores.adjusted_score_averages, score_lines=score_files) == [
        ("both", 2, pytest.approx(60 + gap / 6)),
        ("one", 1, pytest.approx(90 - gap / 3)),
    ]


def test_spelling_suggestions(answer):
    long_word = "ab" * 20_000
    counts = {
        "cat": 3,
        "cot": 3,
        "cut": 1,
        "at": 2,
        "cart": 1,
        "act": 1,
        "c😀t": 1,
        "a": 1,
    }
    counts |= {
        "tac": 1,
        "x": 1,
        "y": 1,
        long_word: 2,
        long_word[:9000] + long_word[9001:]: 1,
    }
    text = {"/A": [word for word, count in counts.items() for _ in range(count)]}
    suggestions = {
        row[0]: row[2] for row in answer(words.spelling_suggestions, text_lines=text)
    }
    assert suggestions.pop(long_word[:9000] + long_word[9001:]) == long_word
    assert suggestions == {
        "cut": "cat",
        "at": "cat",
        "cart": "cat",
        "c😀t": "cat",
        "act": "at",
        "a": "at",
    }


def test_detects_out_of_order_values_within_and_between_files(answer):
    files = {
        "/a": ["1", "5", "5"],
        "/b": ["x"],
        "/c": ["4", "9"],
        "/d": ["9", "no", "8", "7"],
    }
    assert answer(integers.sort_order_validation, number_lines=files) == [
        ("/a", 3, 11, 0, None, True),
        ("/b", 0, 0, 0, None, True),
        ("/c", 2, 13, 1, 0, True),
        ("/d", 3, 24, 2, 200, False),
    ]


def test_sort_orders_values_and_preserves_count_and_sum(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a": [INT_MAX, 3], "b": [INT_MAX, -4]})
    sort_integers(spark, source, tmp_path / "sorted")
    before = check_sort_order(spark, source, tmp_path / "before").report
    after = check_sort_order(
        spark, tmp_path / "sorted", tmp_path / "after", numbered=True
    ).report
    assert before == {"value_count": 4, "value_sum": 2 * INT_MAX - 1, "sorted": False}
    assert after == before | {"sorted": True}


def test_storage_reclaim_retains_only_latest_monthly_load(answer):
    line_by_month = {1: None, 2: "Foo Foo bar", 4: "Foo Bar"}
    rows = [
        (f"/{month}", 0, line, datetime(2024, month, 9))
        for month, line in line_by_month.items()
    ]
    assert answer(code.table_storage_reclaim, source_lines=rows) == [
        (date(2024, 1, 1), 0, 0, 0),
        (date(2024, 2, 1), 1, 2, 0),
        (date(2024, 4, 1), 2, 4, 2),
    ]


def test_deduplicates_non_utf8_lines_by_raw_bytes(spark, tmp_path):
    lines = [
        *(text.encode("latin-1") for text in "éè"),
        *(text.encode("gbk") for text in "汉字"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "log").write_bytes(b"\n".join(lines * 2))
    deduplicate_lines(spark, tmp_path / "in", tmp_path / "out")
    output_bytes = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "out").glob("part-*"))
    )
    assert output_bytes == b"".join(line + b"\t\n" for line in sorted(lines))
