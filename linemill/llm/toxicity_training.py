"""Train a `ToxicityModel` on labelled documents in any language.

1. Spark counts each word's document frequency in toxic and clean documents. A word is a candidate
   if its counts are much more likely for an abusive word than for a benign one. A rare word needs
   less evidence if other words with the same stem are abusive, which covers inflected forms.
2. Duplicates of a toxic document make all its rare words look abusive. A candidate therefore
   becomes a term only if it ranks among the top candidates of some toxic document. A low-confidence
   candidate also requires that document to have fewer than two high-confidence terms, which would
   already explain its label.
3. Words from clean documents that fuzzy-match a term are added to an allowlist.
4. A logistic regression is fitted to the evidence that the terms give for the labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import Batches, map_batches, map_texts, run_offsets
from linemill.llm.corpus import materialize, materialize_with_metrics, select_texts
from linemill.llm.lexicon import Lexicon
from linemill.llm.toxicity import (
    INSULTS,
    ToxicityModel,
    build_features,
    sigmoid,
    score_toxicity,
    split_words,
)
from linemill.operators.skew import lookup_join
from linemill.plans.materialize import MaterializedFrame

MAX_LABELS = 500_000

# Priors: the expected number of abusive words, and the fraction of their uses that are abusive.
_EXPECTED_TERMS = 100
_ABUSIVE_SHARE = 0.95

_CONFIDENT_LOG_ODDS = 4.0
_MIN_LOG_ODDS = -2.0
_TERMS_PER_DOCUMENT = 5
_STEM_LETTERS = 5
_MAX_TERM_BYTES = 64
_PRIOR_STRENGTH = 0.5


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = INSULTS,
    max_labels: int = MAX_LABELS,
) -> ToxicityModel:
    """Fit a model to the documents that have a row in `labels`, which is `(doc_id, toxic)`.

    At most `max_labels` labelled ids are used, sampled by hash; this also bounds the broadcast size
    and the model size. `seed_terms` are treated as abusive unless the labels contradict them.
    Labels containing a null are ignored, and conflicting labels resolve to toxic. With no labels,
    the model has the seed terms and the default coefficients.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    )
    training_docs = select_texts(docs).join(F.broadcast(doc_labels), "doc_id")

    word_counts = _count_words_by_label(training_docs)
    candidate_log_odds, weights = _score_candidates(word_counts, seed_terms)
    terms = _select_strongest_terms(
        training_docs.where("toxic"), candidate_log_odds
    ) | set(seed_terms)
    term_weights = {term: weight for term, weight in weights.items() if term in terms}
    model = _build_model_with_allowlist(term_weights, word_counts.frame)
    return replace(model, curve=_fit_logistic_regression(training_docs, model))


def _count_words_by_label(training_docs: DataFrame) -> MaterializedFrame:
    """Return document frequencies as `(word, toxic, clean)`, with both column totals as metrics."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["text"])
            codes, vocabulary = words.encode()
            doc_word_pairs = np.sort(
                np.repeat(np.arange(len(batch)) << 32, words.counts) | codes
            )
            doc_indices, codes = np.divmod(
                doc_word_pairs[run_offsets(doc_word_pairs)[:-1]], 2**32
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            columns = {
                "word": vocabulary.cast(pa.string()),
                "toxic": np.bincount(codes[is_toxic], minlength=len(vocabulary)),
                "clean": np.bincount(codes[~is_toxic], minlength=len(vocabulary)),
            }
            yield pa.record_batch(columns)

    totals = {"toxic": F.sum("toxic"), "clean": F.sum("clean")}
    partial_counts = map_texts(
        training_docs, count_words, "word string, toxic bigint, clean bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return materialize_with_metrics(word_counts, **totals)


def _score_candidates(
    word_counts: MaterializedFrame, seed_terms: Sequence[str]
) -> tuple[dict[str, float], dict[str, float]]:
    """Return each candidate's log odds of being abusive, and its weight if selected as a term."""
    toxic_total, clean_total = (
        word_counts.figures[label] or 0 for label in ("toxic", "clean")
    )
    usual_share = min(
        (toxic_total + 1) / (toxic_total + clean_total + 10), _ABUSIVE_SHARE
    )
    prior = math.log(_EXPECTED_TERMS / max(word_counts.rows, 100 * _EXPECTED_TERMS))
    compute_llr = partial(_log_likelihood_ratio, usual_share)
    llr = compute_llr(F.col("toxic"), F.col("clean"))
    stemmed = word_counts.frame.withColumn("stem", F.left("word", F.lit(_STEM_LETTERS)))
    stem_counts = (
        stemmed.groupBy("stem").sum("toxic", "clean").toDF("stem", "toxic", "clean")
    )
    toxic_stems = stem_counts.where(llr > 0).toDF("stem", "all_toxic", "all_clean")
    with_stem_counts = lookup_join(stemmed, toxic_stems, ["stem"], "left")
    same_stem_llr = compute_llr(
        F.col("all_toxic") - F.col("toxic"), F.col("all_clean") - F.col("clean")
    )
    adjusted_prior = F.least(prior + F.greatest(same_stem_llr, F.lit(0)), F.lit(0))
    is_seed = F.col("word").isin(list(seed_terms))
    log_odds = F.when(is_seed, _CONFIDENT_LOG_ODDS).otherwise(adjusted_prior) + llr
    is_candidate = (log_odds >= _MIN_LOG_ODDS) & (
        F.octet_length("word") <= _MAX_TERM_BYTES
    )
    toxic_share = (F.col("toxic") + 1) / (F.col("toxic") + F.col("clean") + 1)
    candidate_rows = (
        with_stem_counts.where(is_seed | is_candidate)
        .select("word", log_odds, toxic_share)
        .collect()
    )
    scores = dict.fromkeys(seed_terms, (_CONFIDENT_LOG_ODDS, 1.0)) | {
        row[0]: row[1:] for row in candidate_rows
    }
    candidate_log_odds = {
        word: odds for word, (odds, _) in scores.items() if odds >= _MIN_LOG_ODDS
    }
    return candidate_log_odds, {
        word: float(sigmoid(scores[word][0])) * scores[word][1]
        for word in candidate_log_odds
    }


def _log_likelihood_ratio(usual_share: float, toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood ratio of an abusive word versus one with the base toxic rate."""
    toxic_log_ratio = math.log(_ABUSIVE_SHARE / usual_share)
    clean_log_ratio = math.log((1 - _ABUSIVE_SHARE) / (1 - usual_share))
    return toxic * toxic_log_ratio + clean * clean_log_ratio


def _select_strongest_terms(
    toxic: DataFrame, candidate_log_odds: Mapping[str, float]
) -> set[str]:
    ranked_words = sorted(
        candidate_log_odds, key=lambda word: (-candidate_log_odds[word], word)
    )
    candidates = pa.array(ranked_words, pa.large_binary())
    num_confident = sum(
        odds >= _CONFIDENT_LOG_ODDS for odds in candidate_log_odds.values()
    )

    def select_top_ranks(batches: Batches) -> Batches:
        selected_ranks: set[int] = set()
        for batch in batches:
            words = split_words(batch["text"])
            ranks = pc.index_in(words.to_arrow(), candidates).fill_null(-1).to_numpy()
            for doc_ranks in (ranks[start:end] for start, end in pairwise(words.first)):
                top_ranks = np.unique(doc_ranks[doc_ranks >= 0])[:_TERMS_PER_DOCUMENT]
                confident_ranks = top_ranks[top_ranks < num_confident]
                selected_ranks.update(
                    (
                        confident_ranks if len(confident_ranks) >= 2 else top_ranks
                    ).tolist()
                )
        yield pa.record_batch({"rank": pa.array(list(selected_ranks), pa.int32())})

    distinct_ranks = map_texts(toxic, select_top_ranks, "rank int").distinct()
    return {ranked_words[rank] for (rank,) in distinct_ranks.collect()}


def _build_model_with_allowlist(
    weights: dict[str, float], word_counts: DataFrame
) -> ToxicityModel:
    """Build a model from term weights, allowlisting clean-document words that fuzzy-match a term.

    The number of neighbours seen only once estimates how often unseen ones will occur, and so how
    much to discount the term's fuzzy matches.
    """

    def find_fuzzy_matches(batches: Batches) -> Batches:
        lexicon = Lexicon(weights)
        for batch in batches:
            matches = map(lexicon.closest, batch["word"].to_numpy(zero_copy_only=False))
            terms = pa.array([match and match[1] for match in matches], pa.string())
            yield batch.append_column("term", terms).drop_null()

    clean_words = word_counts.where(F.col("clean") > F.col("toxic")).select(
        "word", "clean"
    )
    matched_words = map_batches(
        clean_words, find_fuzzy_matches, "word string, clean bigint, term string"
    )
    neighbours = matched_words.where(F.col("word") != F.col("term")).collect()
    singleton_counts = Counter(row.term for row in neighbours if row.clean == 1)
    confidence_by_term = {
        term: 1 / (1 + count) for term, count in singleton_counts.items()
    }
    return ToxicityModel(
        weights, frozenset(row.word for row in neighbours), confidence_by_term
    )


def _fit_logistic_regression(
    training_docs: DataFrame, model: ToxicityModel
) -> tuple[float, float, float]:
    """Fit coefficients on binned evidence and length, L2-regularised towards the defaults."""
    scored = score_toxicity(
        training_docs.select(F.col("toxic").alias("doc_id"), "text"), model
    )
    evidence_bin = F.expm1(F.round(F.log1p("evidence") * 20) / 20)
    length_bin = F.expm1(F.round(F.log1p("n_words") * 2) / 2)
    histogram = scored.groupBy("doc_id", evidence_bin, length_bin).count().collect()
    is_toxic, evidence, lengths, doc_counts = (
        np.array(sorted(histogram), float).reshape(-1, 4).T
    )

    features = build_features(evidence, lengths)
    prior = np.array(model.curve)
    coefficients = prior.copy()
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (doc_counts * (probs - is_toxic)) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = features.T * (
            doc_counts * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())
