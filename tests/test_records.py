from datetime import date

import pytest

from linemill.operators import records
from linemill.operators.records import (
    BAD_DATE,
    BAD_INTEGER,
    ODD_TOKEN_COUNT,
    WRONG_TOKEN_COUNT,
)
from tests.helpers import to_multiset, make_lines_df, get_executed_plan

# For each parser, maps an input line to its expected records or its rejection reason.
EXPECTED_BY_PARSER = {
    records.parse_scores: {
        None: [],
        " \t": [],
        "ann +007\tbo -3 ": [(1, "ann", 7), (2, "bo", -3)],
        "ann": ODD_TOKEN_COUNT,
        "ann x bo": ODD_TOKEN_COUNT,
        "ann 1 bo 8.5": BAD_INTEGER,
    },
    records.parse_integers: {
        None: [],
        "": [],
        "-0": [(0,)],
        " ": BAD_INTEGER,
        " 5": BAD_INTEGER,
        "1 2": BAD_INTEGER,
    },
    records.parse_first_pairs: {
        None: [],
        " ": [],
        "1": [(1, 0)],
        " 2 9 junk": [(2, 9)],
        "1 x": BAD_INTEGER,
        "x": BAD_INTEGER,
    },
    records.parse_last_pairs: {
        None: [],
        " ": [],
        "5 5 2 007": [(2, 7)],
        "1 2 x": ODD_TOKEN_COUNT,
        "x 2 3 4": BAD_INTEGER,
    },
    records.parse_visits: {
        None: [],
        "\f": [],
        " 2024-1-5\t::1 ": [(date(2024, 1, 5), "::1")],
        "2024-1-5": WRONG_TOKEN_COUNT,
        "2024-1-5 a b": WRONG_TOKEN_COUNT,
        "2024-2-30 a": BAD_DATE,
    },
}

parametrize_parsers = pytest.mark.parametrize(
    "parse", EXPECTED_BY_PARSER, ids=lambda parse: parse.__name__
)


@parametrize_parsers
def test_each_line_is_accepted_skipped_or_rejected(spark, parse):
    outcomes = EXPECTED_BY_PARSER[parse]
    invalid = {
        line: outcome for line, outcome in outcomes.items() if isinstance(outcome, str)
    }
    valid = [
        outcome for line, outcome in outcomes.items() if outcome and line not in invalid
    ]
    parsed = parse(make_lines_df(spark, outcomes))
    *split_dfs, counts = parsed.sift()

    for accepted_df, rejected_df in (split_dfs, (parsed.accepted(), parsed.rejected())):
        fields_df = accepted_df.drop(
            "file_path", "byte_offset", "arrived_at", records.RECORD_ID_COL
        )
        assert to_multiset(fields_df) == to_multiset(sum(valid, []))
        assert to_multiset(rejected_df.select("line", "reason")) == to_multiset(
            invalid.items()
        )
    assert counts == {
        "good_lines": len(valid),
        "skipped_lines": 2,
        "bad_lines": len(invalid),
    }


@parametrize_parsers
def test_line_is_split_at_most_once(spark, data_dir, parse):
    parsed = parse(spark.read.parquet(str(data_dir / "sf0.001" / "pair_lines.parquet")))
    assert get_executed_plan(parsed.accepted()).count("split(") <= 1
    assert get_executed_plan(parsed.rejected()).count("split(") <= 1


def test_very_long_score_line_is_fully_parsed(spark):
    long_line = " ".join(f"n{i} {i}" for i in range(50_000))
    parsed = records.parse_scores(
        make_lines_df(spark, [long_line, f"{long_line} last x"])
    )
    assert (parsed.accepted().count(), parsed.rejected().count()) == (50_000, 1)
