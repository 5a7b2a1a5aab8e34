"""Test that task counts scale past the session's shuffle partitions when there are many buckets."""

import re

from linemill.llm.exact_dedup import drop_duplicates
from linemill.llm.substring_dedup import remove_repeated_passages
from tests.helpers import plans_run
from tests.llm.corpora import documents

ROWS = [(n, f"{n:099d}") for n in range(100)]


def get_shuffle_partition_counts(plans, partition_key):
    partition_counts = re.findall(
        rf"hashpartitioning\({partition_key}#[^)]*?(\d+)\)", "".join(plans)
    )
    return set(map(int, partition_counts))


def test_exact_dedup_partition_count_scales_with_corpus_size(spark):
    with plans_run(spark) as plans:
        assert drop_duplicates(
            documents(spark, ROWS), bucket_bytes=1000
        ).count() == len(ROWS)
    assert get_shuffle_partition_counts(plans, "bucket") == {10}


def test_passage_dedup_partition_count_scales_with_corpus_size(spark):
    with plans_run(spark) as plans:
        cleaned = remove_repeated_passages(
            documents(spark, ROWS), 1, text_bytes_per_bucket=60
        )
        assert cleaned.where("n_removed = 0").count() == len(ROWS)
    assert get_shuffle_partition_counts(plans, "key") == {6}
