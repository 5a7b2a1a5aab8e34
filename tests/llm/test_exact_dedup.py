from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linemill.llm.exact_dedup import (
    Bucket,
    drop_duplicates,
    build_directory,
    mark_duplicates,
)
from tests.helpers import to_multiset
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

ROWS = (
    [(n, "the same" if n % 3 == 0 else generate_text(n % 170, 6)) for n in range(600)]
    + [(700, "The same"), (701, "the same "), (702, "é"), (703, "e\u0301")]
    + EDGE_CASE_DOCUMENTS
)


def brute_force_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return to_multiset(
        (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            sha256(text.encode()).hexdigest(),
        )
        for text, group in ids_by_text.items()
        for doc_id in group
    )


def test_directory_doubles_and_splits_only_overflowing_buckets():
    assert build_directory([1, 1, 1, 1], capacity=4) == [Bucket(0, 0)]
    assert build_directory([1, 0, 1, 1, 4, 4, 1, 1], capacity=4) == (
        [Bucket(0, 1)] * 4 + [Bucket(4, 3), Bucket(5, 3)] + [Bucket(3, 2)] * 2
    )
    assert build_directory([9, 0], capacity=4) == [Bucket(0, 1), Bucket(1, 1)]


def test_groups_match_brute_force(spark):
    assert to_multiset(
        mark_duplicates(documents(spark, ROWS))
    ) == brute_force_duplicates(ROWS)


def test_small_buckets_and_hot_key_do_not_change_results(spark, as_if_large):
    marked = mark_duplicates(documents(spark, ROWS[:600]), bucket_bytes=100)
    assert to_multiset(marked) == brute_force_duplicates(ROWS[:600])


@pytest.mark.parametrize("key", [F.length, lambda text: F.lit(-1)], ids=["some", "all"])
def test_key_collisions_do_not_merge_distinct_texts(spark, key):
    assert to_multiset(
        mark_duplicates(documents(spark, ROWS), key=key)
    ) == brute_force_duplicates(ROWS)


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "c"), (None, "c")]
    )
    assert to_multiset(mark_duplicates(docs).drop("text_sha256")) == to_multiset(
        [
            (1, 1, 3, True),
            (1, 1, 3, False),
            (None, 1, 3, False),
            (1, 1, 1, True),
            (None, None, 2, True),
            (None, None, 2, False),
        ]
    )
    assert to_multiset(drop_duplicates(docs)) == to_multiset(
        [(1, "a"), (1, "b"), (None, "c")]
    )


def test_drop_duplicates_preserves_extra_columns(spark):
    extra_columns = [
        "map('id', doc_id) AS tags",
        "array(named_struct('a', doc_id)) AS `a``b`",
    ]
    docs = documents(spark, [(1, "a"), (2, "a"), (3, ""), (4, None)]).selectExpr(
        "*", *extra_columns
    )
    assert sorted(drop_duplicates(docs).collect()) == [
        (2, "a", {"id": 2}, [(2,)]),
        (4, None, {"id": 4}, [(4,)]),
    ]
