import random

import pytest

from linemill.llm import decontamination
from linemill.llm.decontamination import (
    PositionalIndex,
    drop_contaminated,
    report_contamination,
)
from tests.helpers import to_multiset, frame
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    tokenize_words,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_matches(rows, items, window, slop):
    matches = set()
    for item_id, item_text in items:
        words = tokenize_words(item_text)
        windows = {
            tuple(words[n : n + window]) for n in range(max(1, len(words) - window + 1))
        }
        for doc_id, text in rows:
            text = tokenize_words(text)
            for phrase in filter(None, windows):
                for start in (
                    pos for pos, word in enumerate(text) if word == phrase[0]
                ):
                    remaining = list(phrase)
                    for span_len, word in enumerate(
                        text[start : start + len(phrase) + slop], 1
                    ):
                        if word == remaining[0] and not (remaining := remaining[1:]):
                            matches.add(
                                (
                                    doc_id,
                                    str(item_id),
                                    start,
                                    start + span_len,
                                    span_len - len(phrase),
                                )
                            )
                            break
    return matches


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory):
    """Index a corpus with a tiny vocabulary, so almost every phrase has a near match."""
    rows = [(n, generate_text(n, n % 60, vocabulary=5)) for n in range(80)]
    items = [(n, generate_text(f"item {n}", n, vocabulary=6)) for n in range(14)]
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PositionalIndex.build(documents(spark, rows), path)
    return rows, items, PositionalIndex.open(spark, path)


@pytest.mark.parametrize("window, slop", [(4, 0), (4, 2), (1, 1), (10, 9)])
def test_phrase_and_proximity_search_matches_brute_force(spark, dense, window, slop):
    rows, items, index = dense
    matches = index.search(frame(spark, items, BENCHMARK_SCHEMA), window, slop).drop(
        "number"
    )
    assert set(to_multiset(matches)) == brute_force_matches(rows, items, window, slop)


def test_batching_items_and_candidates_does_not_change_results(
    spark, dense, monkeypatch
):
    monkeypatch.setattr(decontamination, "_CANDIDATES_AT_ONCE", 200)
    rows, items, index = dense
    matches = index.search(
        frame(spark, items, BENCHMARK_SCHEMA), 3, 1, block_bytes=250
    ).drop("number")
    assert set(to_multiset(matches)) == brute_force_matches(rows, items, 3, 1)


def test_contamination_report_matches_brute_force(spark, either_size):
    rng = random.Random(4)
    items = [(n, generate_text(f"item {n}", 25)) for n in range(8, 13)]
    items += [
        (1, "La, LA!"),
        (2, None),
        (3, "?!"),
        (4, "漢字 😀"),
        (9, generate_text("second text", 12)),
    ]
    rows = list(EDGE_CASE_DOCUMENTS)
    for doc_id in range(60):
        excerpts = [
            rng.choice(items[:5])[1].split()[rng.randrange(19) :] for _ in range(2)
        ]
        rows.append(
            (
                doc_id,
                f"{'-'.join(excerpts[0]).upper()} own words {' '.join(excerpts[1])}",
            )
        )
    matches = brute_force_matches(rows, items, 10, 0)
    expected = {}
    for doc_id, text in rows:
        doc_matches = [match for match in matches if match[0] == doc_id]
        hit_positions = {pos for match in doc_matches for pos in range(*match[2:4])}
        item_ids = sorted({match[1] for match in doc_matches})
        expected[doc_id] = (
            len(tokenize_words(text)),
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )
    report = report_contamination(
        documents(spark, rows), frame(spark, items * 2, BENCHMARK_SCHEMA)
    )
    assert {row[0]: row[1:] for row in report.collect()} == expected


def test_matches_do_not_cross_document_boundaries(spark):
    docs = frame(
        spark, [(1, "a b"), (2, "c d"), (3, "b c")], "doc_id bigint, text string"
    )
    clean_docs = drop_contaminated(
        docs.coalesce(1), frame(spark, [(1, "b c")], BENCHMARK_SCHEMA)
    )
    assert to_multiset(clean_docs.select("doc_id")) == to_multiset([(1,), (2,)])


def test_handles_null_ids_duplicate_rows_and_empty_benchmark(spark):
    docs = documents(spark, [(None, "a b c"), (1, "a b"), (1, "a b"), (1, "c")])
    report = report_contamination(docs, frame(spark, [(None, "a b")], BENCHMARK_SCHEMA))
    assert to_multiset(
        report.selectExpr("doc_id", "n_hit", "size(item_ids)")
    ) == to_multiset([(None, 2, 0), (1, 2, 0), (1, 2, 0), (1, 0, 0)])
    assert drop_contaminated(docs, frame(spark, [], BENCHMARK_SCHEMA)).count() == 4
