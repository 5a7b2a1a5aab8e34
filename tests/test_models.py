"""Evaluate models on held-out data and check that saved models predict like newly trained ones."""

import math
import random
from collections import Counter, defaultdict

import pytest

from linemill.models import classifier, clusters, score_levels, themes
from linemill.queries import scores, topics
from linemill.sources.inputs import load_table, table_path
from linemill.sources.schemas import TOPIC_LABELS_SCHEMA
from tests.helpers import to_multiset, make_line_rows, write_parquet

TOPICS = ("sea", "sky")


def purity(cluster_topic_pairs):
    counts = defaultdict(Counter)
    for cluster, topic in cluster_topic_pairs:
        if topic is not None:
            counts[cluster][topic] += 1
    return sum(max(c.values()) for c in counts.values()) / sum(
        c.total() for c in counts.values()
    )


@pytest.fixture
def corpus(tmp_path):
    """Write 40 documents named by topic, two with the same bag of words, and three (near-)empty."""
    rng = random.Random(9)
    texts = {
        f"{topic}-{number}": [
            " ".join(f"the {topic}{rng.randrange(20)}" for _ in range(15)),
            None,
        ]
        for topic in TOPICS
        for number in range(20)
    }
    texts |= {"twin-a": ["sea1 sky1", "sea2 sky2"], "twin-b": ["sky2 sea2 sky1 sea1"]}
    texts |= {"alien": ["unheard-of"], "blank": [" "], "unreadable": [None]}
    rows = [
        row
        for doc, lines in texts.items()
        for row in make_line_rows(lines, f"/t/{doc}")
    ]
    return write_parquet(tmp_path / "text.parquet", rows)


def labels(tmp_path, held_out_label_func):
    rows = [
        (
            f"{topic}-{number}",
            held_out_label_func(topic) if number >= 10 else topic,
            number >= 10,
        )
        for topic in TOPICS
        for number in range(20)
    ]
    return write_parquet(
        tmp_path / "labels.parquet",
        [*rows, ("alien", None, False)],
        TOPIC_LABELS_SCHEMA,
    )


def test_classifier_labels_non_training_documents_consistently_after_reload(
    spark, tmp_path, corpus
):
    model_path = tmp_path / "model"
    result = classifier.train_topic_classifier(
        spark, corpus, labels(tmp_path, str), model_path
    )
    predictions = dict(result.rows.drop("known_topic").collect())
    assert result.report == {"held_out": 20, "accuracy": 1.0}
    assert len(predictions) == 23 and set(predictions.values()) == set(TOPICS)
    assert predictions["twin-a"] == predictions["twin-b"]
    reloaded_predictions_df = classifier.classify_documents(
        spark, corpus, model_path, tmp_path / "out"
    ).rows
    assert dict(reloaded_predictions_df.collect()).items() >= predictions.items()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, corpus):
    wrong_labels_path = labels(tmp_path, lambda _: "wrong")
    result = classifier.train_topic_classifier(
        spark, corpus, wrong_labels_path, tmp_path / "model"
    )
    assert result.report == {"held_out": 20, "accuracy": 0.0}


def test_classifier_returns_no_predictions_without_training_labels(
    spark, tmp_path, corpus
):
    unusable_labels = [("sea-1", "sea", True), ("blank", "sea", False)]
    labels_path = write_parquet(
        tmp_path / "labels.parquet", unusable_labels, TOPIC_LABELS_SCHEMA
    )
    assert (
        classifier.train_topic_classifier(
            spark, corpus, labels_path, tmp_path / "m"
        ).rows.count()
        == 0
    )


def test_classifier_supports_high_cardinality_labels(spark, tmp_path, either_size):
    label_rows = [
        (f"{n}-{held_out}", f"topic {n}", held_out)
        for n in range(501)
        for held_out in (False, True)
    ]
    rows = [
        row
        for doc, topic, _ in label_rows
        for row in make_line_rows([f"on {topic}"], f"/t/{doc}")
    ]
    text_path = write_parquet(tmp_path / "text.parquet", rows)
    labels_path = write_parquet(
        tmp_path / "labels.parquet", label_rows, TOPIC_LABELS_SCHEMA
    )
    result = classifier.train_topic_classifier(
        spark, text_path, labels_path, tmp_path / "model"
    )
    assert result.report == {"held_out": 501, "accuracy": 1.0}


def test_classifier_accuracy_on_sample_data(spark, data_dir):
    rows = (
        topics.document_topic_classifier(spark, str(data_dir / "sf0.01"))
        .dropna()
        .collect()
    )
    assert (
        sum(row.predicted_topic == row.known_topic for row in rows)
        >= 0.8 * len(rows)
        > 40
    )


def test_clustering_recovers_topics_and_top_words(spark, tmp_path, corpus, either_size):
    result = clusters.cluster_documents(spark, corpus, tmp_path / "out", clusters=2)
    assignments = dict(result.rows.collect())
    assert len(assignments) == 43 and assignments["twin-a"] == assignments["twin-b"]
    assert (
        purity(
            (cluster_no, doc[:3])
            for doc, cluster_no in assignments.items()
            if doc[:3] in TOPICS
        )
        == 1
    )
    summaries = result.report["clusters"]
    assert sum(cluster["size"] for cluster in summaries) == 43
    assert sorted(
        "".join({w[:3] for w in cluster["words"]}) for cluster in summaries
    ) == [*TOPICS]


@pytest.mark.parametrize("texts", [[], ["same words"], ["same words", "words same"]])
def test_degenerate_corpus_is_assigned_to_single_cluster(spark, tmp_path, texts):
    rows = [
        row for n, text in enumerate(texts) for row in make_line_rows([text], f"/t/{n}")
    ]
    source = write_parquet(tmp_path / "text.parquet", rows)
    assignments_df = clusters.cluster_documents(spark, source, tmp_path / "out").rows
    assert [row.cluster_no for row in assignments_df.collect()] == [0] * len(texts)


def test_clustering_separates_topics_with_imbalanced_sizes_and_vocabularies(
    spark, tmp_path
):
    rng = random.Random(3)
    topic_sizes = [(120, 3000, 400)] * 3 + [(40, 300, 40)] * 5
    texts = {
        f"{topic}-{number}": " ".join(
            f"t{topic}w{rng.randrange(vocab_size)}" for _ in range(doc_length)
        )
        for topic, (num_docs, vocab_size, doc_length) in enumerate(topic_sizes)
        for number in range(num_docs)
    }
    rows = [
        row
        for doc, text in texts.items()
        for row in make_line_rows([text], f"/t/{doc}")
    ]
    source = write_parquet(tmp_path / "text.parquet", rows)
    assignments = clusters.cluster_documents(
        spark, source, tmp_path / "out"
    ).rows.collect()
    assert purity((row.cluster_no, row.doc[0]) for row in assignments) == 1


def test_cluster_purity_on_sample_data(spark, data_dir):
    rows = topics.document_clusters(spark, str(data_dir / "sf0.01")).collect()
    assert {row.cluster_no for row in rows} <= set(range(8))
    assert purity((row.cluster_no, row.known_topic) for row in rows) >= 0.7


def test_topic_model_separates_topics_and_shares_sum_to_one(spark, tmp_path, corpus):
    mixtures = defaultdict(dict)
    for row in themes.model_themes(
        spark, corpus, tmp_path / "out", themes=2
    ).rows.collect():
        mixtures[row.doc][row.main_words] = row.share
    assert len(mixtures) == 43
    for doc, shares in mixtures.items():
        assert sum(shares.values()) == pytest.approx(1)
        if doc[:3] in TOPICS:
            assert {word[:3] for word in max(shares, key=shares.get).split()} == {
                doc[:3]
            }


def test_dominant_themes_match_labels_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    rows = sorted(
        topics.corpus_topic_model(spark, sample_dir).collect(),
        key=lambda row: row.share,
    )
    dominant_theme_by_doc = {row.doc: row.theme_no for row in rows}
    label_rows = load_table(spark, sample_dir, "topic_labels").collect()
    assert (
        purity(
            (dominant_theme_by_doc.get(label.doc), label.topic) for label in label_rows
        )
        >= 0.7
    )


def test_saved_score_model_predicts_missing_scores(spark, tmp_path):
    offsets = {"easy": 25, "hard": -15}
    levels = {f"n{number}": 30 + number for number in range(45)}
    rows = [
        (
            f"/s/{subject}.txt",
            1000 * level + attempt,
            f"{name} {level + offset} {name} 999",
            None,
        )
        for subject, offset in offsets.items()
        for name, level in levels.items()
        for attempt in range(10)
    ]
    scores_path = write_parquet(tmp_path / "sheets.parquet", rows)
    model_path = tmp_path / "model"
    report = score_levels.train_score_model(spark, scores_path, model_path).report
    assert report["held_out"] == len(rows) // 5
    assert report["error"] < 1 and report["error_of_mean"] > 20

    exam_rows = [("n22", "hard"), ("stranger", "easy"), ("n22", "new"), (None, None)]
    exams_path = write_parquet(
        tmp_path / "exams.parquet", exam_rows, "name string, subject string"
    )
    predictions = score_levels.predict_scores(
        spark, exams_path, model_path, tmp_path / "out"
    ).rows.collect()
    assert {row[:2]: row.predicted for row in predictions} == pytest.approx(
        dict(zip(exam_rows, [37, 77, 57, 57])), abs=0.5
    )


def test_score_model_outperforms_mean_baseline_on_sample_data(
    spark, data_dir, tmp_path
):
    sample_dir = str(data_dir / "sf0.01")
    rows = scores.score_prediction(spark, sample_dir).collect()
    assert all(0 <= row.predicted <= 100 and row.byte_offset % 5 == 0 for row in rows)
    assert max(to_multiset(row[:3] for row in rows).values()) == 1
    scores_path = table_path(sample_dir, "score_lines")
    report = score_levels.train_score_model(spark, scores_path, tmp_path).report
    rmse = math.sqrt(sum((row.score - row.predicted) ** 2 for row in rows) / len(rows))
    assert rmse == pytest.approx(report["error"])
    assert rmse <= 0.75 * report["error_of_mean"]
