"""Test that index jobs shuffle rows per word or document, not per (word, document) posting."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from linemill.jobs import index, search, words
from linemill.jobs.run_all import run_all
from linemill.models import classifier, clusters, themes
from linemill.plans.limits import BROADCAST_THRESHOLD_KEY, TASK_ROWS_KEY
from linemill.sources import schemas
from linemill.sources.inputs import read_line_source
from tests.helpers import (
    BASE_TIMESTAMP,
    to_multiset,
    make_line_rows,
    settings,
    stages_run,
    write_files,
    write_parquet,
    read_output_lines,
)

ROWS_PER_TASK = 4_000


class SyntheticCorpus:
    """400 synthetic documents on two topics, with many postings but a small vocabulary."""

    def __init__(self, folder):
        rng = random.Random(5)
        self.texts = {
            f"{topic}{i}": [f"{topic}-{rng.randrange(120):03d}" for _ in range(130)]
            for topic in ("sea", "sky")
            for i in range(200)
        }
        self.counts = Counter(
            (word, doc) for doc, text in self.texts.items() for word in text
        )
        self.entries = len(self.counts)
        self.holders = defaultdict(list)
        for word, doc in sorted(self.counts):
            self.holders[word].append(doc)
        rows = [
            make_line_rows([" ".join(text)], f"/t/{doc}")[0]
            for doc, text in self.texts.items()
        ]
        self.folder = folder
        self.path = write_parquet(folder / "text_lines.parquet", rows)

    def postings(self, word, docs):
        return "".join(f"{doc}:{self.counts[word, doc]};" for doc in docs)

    def posting_lists(self):
        return {word: self.postings(word, docs) for word, docs in self.holders.items()}

    def index_lines(self):
        return ["\t".join(entry) for entry in self.posting_lists().items()]


@pytest.fixture
def corpus(spark, tmp_path):
    with settings(
        spark, {TASK_ROWS_KEY: str(ROWS_PER_TASK), BROADCAST_THRESHOLD_KEY: "1k"}
    ):
        yield SyntheticCorpus(tmp_path / "data")


def get_max_shuffle_records(stages):
    return max(stage.shuffleWriteRecords() for stage in stages)


def test_topic_modelling_does_not_shuffle_postings(spark, tmp_path, corpus):
    with stages_run(spark) as stages:
        rows = themes.model_themes(
            spark, corpus.path, tmp_path / "out", themes=2
        ).rows.collect()
    true_topic_shares = [row.share for row in rows if row.main_words[:3] == row.doc[:3]]
    assert len(true_topic_shares) == len(corpus.texts) and min(true_topic_shares) > 0.99
    assert get_max_shuffle_records(stages) < corpus.entries / 10


def test_clustering_does_not_shuffle_postings(spark, tmp_path, corpus):
    with stages_run(spark) as stages:
        result = clusters.cluster_documents(
            spark, corpus.path, tmp_path / "out", clusters=2
        )
    assert (
        len({(doc[:3], cluster_id) for doc, cluster_id in result.rows.collect()}) == 2
    )
    assert [cluster["size"] for cluster in result.report["clusters"]] == [200, 200]
    assert get_max_shuffle_records(stages) < corpus.entries / 10


def test_index_update_aggregates_only_files_with_same_name(spark, tmp_path, corpus):
    update = (
        1,
        "/other/sea0",
        f"new {corpus.texts['sea0'][0]}",
        BASE_TIMESTAMP,
        BASE_TIMESTAMP,
    )
    updates_path = write_parquet(
        tmp_path / "updates.parquet", [update], schemas.TEXT_UPDATES_SCHEMA
    )
    with stages_run(spark) as stages:
        result = index.update_index(
            spark, corpus.path, updates_path, tmp_path / "out", "first"
        )
        posting_lists = dict(index.posting_lists(result.rows).collect())
    corpus.counts[corpus.texts["sea0"][0], "sea0"] += 1
    assert posting_lists == corpus.posting_lists() | {"new": "sea0:1;"}
    assert get_max_shuffle_records(stages) < corpus.entries / 10


def test_cooccurrence_does_not_shuffle_individual_pairs(spark, corpus):
    word_sets = map(set, corpus.texts.values())
    pair_counts = Counter(
        pair for word_set in word_sets for pair in combinations(sorted(word_set), 2)
    )
    with settings(spark, {TASK_ROWS_KEY: "50000"}), stages_run(spark) as stages:
        rows = words.find_cooccurring_words(
            read_line_source(spark, corpus.path), min_lines=105
        ).collect()
    assert {row[:2]: row.line_count for row in rows} == {
        pair: count for pair, count in pair_counts.items() if count >= 105
    }
    assert rows and get_max_shuffle_records(stages) < len(pair_counts) / 10


def test_keyword_extraction_shuffles_only_candidates(spark, corpus):
    with stages_run(spark) as stages:
        rows = search.extract_keywords(
            index.index_documents(read_line_source(spark, corpus.path))
        ).collect()
    scores_by_doc = defaultdict(list)
    for (word, doc), tf in corpus.counts.items():
        doc_freq = len(corpus.holders[word])
        scores_by_doc[doc].append(
            (-round(tf * math.log(len(corpus.texts) / doc_freq), 6), word, tf, doc_freq)
        )
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (doc, rank, *entry[1:])
        for doc, entries in scores_by_doc.items()
        for rank, entry in enumerate(sorted(entries)[:5], 1)
    )
    assert get_max_shuffle_records(stages) < corpus.entries / 10


def test_classification_does_not_shuffle_postings(spark, tmp_path, corpus):
    label_rows = [(doc, doc[:3], doc.endswith("0")) for doc in corpus.texts]
    labels_path = write_parquet(
        tmp_path / "labels.parquet", label_rows, schemas.TOPIC_LABELS_SCHEMA
    )
    model_path = tmp_path / "model"
    classifier.train_topic_classifier(spark, corpus.path, labels_path, model_path)
    with stages_run(spark) as stages:
        result = classifier.classify_documents(
            spark, corpus.path, model_path, tmp_path / "out"
        )
    assert dict(result.rows.collect()) == {doc: doc[:3] for doc in corpus.texts}
    assert get_max_shuffle_records(stages) < corpus.entries / 10


def test_posting_blocks_span_stored_block_boundaries(spark, tmp_path, corpus):
    with stages_run(spark) as stages:
        result = index.store_posting_blocks(
            spark, corpus.path, tmp_path / "out", block_size=50
        )
    assert to_multiset(result.rows) == to_multiset(
        (
            word,
            start // 50 + 1,
            len(block),
            block[0],
            block[-1],
            corpus.postings(word, block),
        )
        for word, docs in corpus.holders.items()
        for start in range(0, len(docs), 50)
        for block in [docs[start : start + 50]]
    )
    assert get_max_shuffle_records(stages) < corpus.entries / 10


def test_reloaded_index_is_summarised_in_bounded_partitions(spark, tmp_path, corpus):
    summaries_df = index.export_and_reload_index(
        spark, corpus.path, tmp_path / "out"
    ).rows
    assert to_multiset(summaries_df) == to_multiset(
        (doc, len(set(text)), len(text), max(sorted(text), key=text.count))
        for doc, text in corpus.texts.items()
    )
    partitions = summaries_df.rdd.glom().collect()
    assert (
        max(sum(row.distinct_words for row in partition) for partition in partitions)
        < 2.5 * ROWS_PER_TASK
    )


def test_posting_lists_are_preaggregated_before_shuffle(spark, tmp_path, corpus):
    with stages_run(spark) as stages:
        index.build_index(spark, corpus.path, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == corpus.index_lines()
    assert get_max_shuffle_records(stages) < corpus.entries / 10


def test_long_posting_lists_of_adjacent_words_are_spread_across_partitions(
    spark, tmp_path
):
    common_words = [f"all{n}" for n in range(8)]
    docs = [f"d{n:05d}" for n in range(16_000)]
    rows = [make_line_rows([" ".join(common_words)], f"/t/{doc}")[0] for doc in docs]
    rows += [make_line_rows([f"only-{doc}"], f"/u/{doc}")[0] for doc in docs[::16]]
    with settings(spark, {TASK_ROWS_KEY: str(ROWS_PER_TASK)}):
        index.build_index(
            spark, write_parquet(tmp_path / "text.parquet", rows), tmp_path / "out"
        )
    common_postings = "".join(f"{doc}:1;" for doc in docs)
    assert read_output_lines(tmp_path / "out") == [
        *(f"{word}\t{common_postings}" for word in common_words),
        *(f"only-{doc}\t{doc}:1;" for doc in docs[::16]),
    ]
    file_sizes = [part.stat().st_size for part in (tmp_path / "out").glob("part-*")]
    assert max(file_sizes) < sum(file_sizes) / 2


def test_term_count_partitions_stay_bounded_with_large_document(
    spark, tmp_path, corpus
):
    journal = [
        " ".join(["day", *(f"{day:03d}-{n:03d}" for n in range(40))])
        for day in range(500)
    ]
    journal_path = write_parquet(
        tmp_path / "journal.parquet", make_line_rows([*journal, None], "/t/journal")
    )
    counts_df = index.index_documents(
        read_line_source(spark, corpus.path).union(
            read_line_source(spark, journal_path)
        )
    )
    partitions = counts_df.rdd.glom().collect()
    expected = corpus.counts + Counter(
        (word, "journal") for word in " ".join(journal).split()
    )
    assert to_multiset(row for part in partitions for row in part) == to_multiset(
        (*k, n) for k, n in expected.items()
    )
    assert max(map(len, partitions)) < 1.5 * ROWS_PER_TASK


def test_word_count_update_does_not_shuffle_postings(spark, tmp_path, corpus):
    deletion = (1, "/t/sea0", None, BASE_TIMESTAMP, BASE_TIMESTAMP)
    updates_path = write_parquet(
        tmp_path / "updates.parquet", [deletion], schemas.TEXT_UPDATES_SCHEMA
    )
    with stages_run(spark) as stages:
        result = words.update_word_counts(
            spark, corpus.path, updates_path, tmp_path / "out", "first"
        )
    old = Counter(word for text in corpus.texts.values() for word in text)
    deleted = Counter(corpus.texts["sea0"])
    assert to_multiset(result.rows) == to_multiset(
        (word, old[word], old[word] - n) for word, n in deleted.items()
    )
    assert get_max_shuffle_records(stages) < corpus.entries / 10


def test_run_all_does_not_shuffle_postings(spark, tmp_path, corpus):
    other_inputs = {
        "score_lines/art.txt": ["ann 80"],
        "visit_lines/a.log": ["2024-1-3 x"],
        "number_lines/a.txt": ["2"],
        "pair_lines/a.txt": ["1 2"],
        "source_lines/A.java": ["class A"],
    }
    student_cells = [("s", "info", "Name", 1, "Ann"), ("s", "info", "Age", 1, "20")]
    write_parquet(
        corpus.folder / "student_cells.parquet", student_cells, schemas.CELLS_SCHEMA
    )
    with stages_run(spark) as stages:
        run_all(
            spark, write_files(corpus.folder, other_inputs), tmp_path / "out", "first"
        )
    assert read_output_lines(tmp_path / "out" / "index") == corpus.index_lines()
    assert get_max_shuffle_records(stages) < corpus.entries / 10
