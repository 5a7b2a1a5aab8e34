"""Test that batched word counting matches exploding to one row per word and aggregating."""

import pytest
from pyspark.sql import functions as F

from linemill.operators.tokens import term_frequency, tokenize, word_count
from linemill.plans.limits import TASK_ROWS_KEY
from tests.helpers import to_multiset, frame, plans_run, settings

# These strings and the invalid UTF-8 bytes below are synthetic test data.
TEXTS = [
    "red fox  red",
    " a\tb\nc\rd\fe ",
    "no\x0bbreak no break　here nul\x00led",
    "é é 中文 \U0001f98a a:1; Red",
    " \t ",
    "",
    None,
]
INVALID_UTF8 = b"red \xff\xfe fox\xe4\xb8 \xed\xa0\x80\tred"


@pytest.fixture
def texts(spark):
    """Yield small documents, one with a null name, a blank one and a large one of repeated lines."""
    rows = [(doc, text) for doc in [None, *"abcdefgh"] for text in TEXTS]
    rows += [("journal", text) for text in TEXTS] * 200
    rows += [("blank", None), ("blank", "")] * 300
    rows += [("gaps", text) for text in ["red", *[""] * 500, "red fox"]]
    invalid_utf8_df = spark.range(1).select(
        F.lit("a"), F.lit(INVALID_UTF8).cast("string")
    )
    small_batch_conf = {
        TASK_ROWS_KEY: "100",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with settings(spark, small_batch_conf):
        yield frame(spark, rows, "name string, body string").union(invalid_utf8_df)


def test_word_count_does_not_explode_tokens(spark, texts):
    with plans_run(spark) as plans:
        actual = to_multiset(word_count(texts, "body"))
    assert actual == to_multiset(tokenize(texts, "body").groupBy("word").count())
    assert plans and not any("Generate" in plan for plan in plans)


def test_term_frequency_does_not_explode_tokens(spark, texts):
    with plans_run(spark) as plans:
        counts_df = term_frequency(texts, "name", "body")
        actual = to_multiset(counts_df)
    assert counts_df.dtypes == [
        ("word", "string"),
        ("name", "string"),
        ("tf", "bigint"),
    ]
    assert actual == to_multiset(
        tokenize(texts, "body").groupBy("word", "name").count()
    )
    assert plans and not any("Generate" in plan for plan in plans)


@pytest.mark.parametrize("wordless", [[], [None], [""], [" \t"]])
def test_word_count_is_empty_for_blank_input(spark, wordless):
    assert not word_count(
        frame(spark, [(text,) for text in wordless], "line string")
    ).collect()
