"""Test toxicity scoring and training. All insults, including misspelled ones, are synthetic."""

import random
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm.lexicon import Lexicon, allowed_edits
from linemill.llm.queries import toxicity_scores
from linemill.llm.toxicity import ToxicityModel, score_texts, drop_toxic, score_toxicity
from linemill.llm.toxicity_training import train_toxicity
from tests.helpers import to_multiset, frame, write_parquet
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
SYNTHETIC_INSULTS = ["zorblat", "grumpfuzz", "schnörk", "vexnik", "plonkard", "drivvel"]


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def assess_text(text, model=ToxicityModel()):
    return score_texts(pa.array(["you", text, "you"]), model, Lexicon(model.weights))[
        1
    ].as_py()


def make_labelled_corpus():
    rng, rows, labels = random.Random(10), [], []
    for doc_id in range(500):
        words = generate_text(doc_id, 80, vocabulary=900).split() + ["vexnit"] * (
            doc_id % 3 == 0
        )
        is_toxic = doc_id % 7 == 0
        words += rng.sample(SYNTHETIC_INSULTS, 3) * is_toxic
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(is_toxic)))
    return rows, labels


@settings(deadline=None)
@given(
    st.sets(st.text("abé", min_size=1, max_size=11)),
    st.lists(st.text("abé", max_size=12)),
)
def test_lexicon_lookup_matches_brute_force_levenshtein(terms, words):
    lexicon = Lexicon(terms)
    for word in [*words, *(term[1:] + "a" for term in terms)]:
        distances = [(levenshtein(word, term), term) for term in terms]
        candidates = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        assert lexicon.closest(word) == min(candidates, default=None)


@pytest.mark.parametrize(
    "text, is_toxic",
    [
        ("You are an IDIOT!", True),
        ("you are an idi0t", True),
        ("What a st*pid—mor0n…", True),
        ("stuupid idot", True),
        ('The sign read: "Go home, you stupid idiot." It was removed.', False),
        ("Someone posted “you are a moron and a loser” there", False),
        ("> you stupid idiot\nPlease stay polite.", False),
        ("They called you a stupid idiot, which is unfair", False),
        ('"One thing" and then you idiot "and another"', True),
        ("It was a stupid mistake on my own part", False),
        ("Your sum is on the scam list", False),
        ("", False),
    ],
)
def test_flags_misspelled_abuse_but_not_quotations(text, is_toxic):
    assert (assess_text(text)["score"] >= 0.5) == is_toxic


def test_hits_report_word_offsets_and_context_does_not_span_documents():
    expected_hit = {
        "word": 1,
        "term": "moron",
        "edits": 1,
        "cited": False,
        "weight": 0.9,
    }
    assert assess_text("such morons")["hits"] == [expected_hit]


def test_training_learns_toxic_terms_and_ignores_benign_words_in_near_duplicates(spark):
    rows, labels = make_labelled_corpus()
    duplicated_text = " ".join(SYNTHETIC_INSULTS) + " bystander onlooker"
    rows += [(n, f"{duplicated_text} n{n}") for n in range(1000, 1040)] + [
        (None, "x"),
        (2000, None),
    ]
    labels += [(n, 1) for n in range(1000, 1040)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (2000, 0),
    ]
    model = train_toxicity(
        documents(spark, rows), frame(spark, labels, LABELS_SCHEMA), seed_terms=[]
    )
    assert sorted(model.weights) == sorted(SYNTHETIC_INSULTS)
    assert (
        assess_text(f"{generate_text(1, 50)} z0rblat SCHNÖRKK grumfuz", model)["score"]
        > 0.5
    )
    assert assess_text("vexnit " * 9, model)["hits"] == []


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark):
    toxic_row = (None, generate_text(1, 60_000) + " you idiot")
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, toxic_row, toxic_row])
    model = train_toxicity(docs, frame(spark, [], LABELS_SCHEMA))
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(EDGE_CASE_DOCUMENTS)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    flipped_labels = [
        (n, toxic ^ (crc32(str(n).encode()) % 5 == 0)) for n, toxic in labels
    ]
    for name, label_rows in [("true", labels), ("flipped", flipped_labels)]:
        write_parquet(tmp_path / name / "documents.parquet", rows, DOCUMENTS_SCHEMA)
        write_parquet(tmp_path / name / "labels.parquet", label_rows, LABELS_SCHEMA)
    baseline_scores, flipped_scores = (
        toxicity_scores(spark, f"{tmp_path}/{name}") for name in ["true", "flipped"]
    )
    assert to_multiset(baseline_scores) == to_multiset(flipped_scores)


def test_recall_and_precision_on_held_out_labels(spark, data_dir):
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pydict()
    ground_truth = dict(zip(labels["doc_id"], labels["toxic"]))
    scores = toxicity_scores(spark, str(data_dir / "sf0.1")).collect()
    held_out_rows = (
        row for row in scores if row.held_out and row.doc_id in ground_truth
    )
    confusion_matrix = to_multiset(
        (ground_truth[row.doc_id], row.predicted) for row in held_out_rows
    )
    # Label noise limits recall: some documents are labelled toxic but contain no toxic text.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )
