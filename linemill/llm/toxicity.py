"""Score text toxicity by fuzzy-matching lexicon terms and weighting each hit by its context.

A hit contributes its term's weight, discounted slightly for each edit. The weight is doubled if a
second-person word is nearby. It is reduced to a tenth if the term is only cited: inside quotation
marks, on a line that starts with `>`, or just after a reported-speech word. The sum over the whole
text is the *evidence*, which a logistic regression maps to a score. `toxicity_training` learns the
terms, their weights and the regression coefficients from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import (
    ALPHANUMERIC_TABLE,
    Words,
    to_bytes_array,
    limit_batch_bytes,
    to_list_array,
)
from linemill.llm.corpus import text_or_empty
from linemill.llm.lexicon import Lexicon

THRESHOLD = 0.5
CONTEXT_WORDS = 4
EDIT_FACTOR = 0.9
ADDRESSED_FACTOR = 2.0
CITED_FACTOR = 0.1

# Common English insults, used as the seed lexicon for an untrained model.
INSULTS = (
    "asshole bastard bitch cretin dickhead dimwit dumbass halfwit idiot imbecile jackass loser "
    "moron scum scumbag shithead stupid"
).split()

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_WORDS = "you your yours yourself bist dich dir toi vous tú usted".split()
REPORTED_SPEECH_WORDS = (
    "said says wrote called quoted quote word term insult slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra"
).split()

# Evidence is capped at this value, since higher values add no information.
_FULL_EVIDENCE = 8.0

_CITATION_PATTERN = re.compile(rb'"[^"\n]{1,400}"|^[ \t]*>[^\n]*', re.MULTILINE)
_ASSESSMENT_SCHEMA = (
    "score double, evidence double, n_words bigint, "
    "hits array<struct<word: bigint, term: string, edits: int, cited: boolean, weight: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters for toxicity scoring. The defaults work without training.

    `weights` maps each term to a weight from 0 to 1. `ordinary` is an allowlist of benign words
    that resemble misspelled terms, and `trust` discounts the remaining fuzzy matches of terms with
    many such neighbours. `curve` holds the logistic regression coefficients for `build_features`.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    ordinary: frozenset[str] = frozenset()
    trust: Mapping[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-3.0, 2.5, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score, evidence, n_words, hits)` for every row, with scores from 0 to 1.

    Each hit holds the zero-based word index, the matched term, the edit distance, whether it is
    only cited, and its contribution to the evidence. Only the text is scored, so ids may be null or
    duplicated. Null or empty text is scored with zero evidence. Long texts are not truncated, other
    columns are ignored, and empty input gives empty output.
    """
    scored = docs.select("doc_id", _assessment_column(docs, model).alias("assessment"))
    return scored.select("doc_id", "assessment.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns. Does not shuffle."""
    return docs.where(_assessment_column(docs, model)["score"] < threshold)


def split_words(texts: pa.Array) -> Words:
    """Tokenise into lowercase words. A masking symbol, as in `id*ot`, becomes a one-edit typo."""
    for pattern, replacement in [
        ("[“”„«»]", '"'),
        (r"[^\x00-\x7F\pL\pM\pN]", " "),
        (r"([A-Za-z])[*@$!#]([A-Za-z])", r"\10\2"),
    ]:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return Words.split(to_bytes_array(pc.utf8_lower(texts)), ALPHANUMERIC_TABLE)


def build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build one feature row per text: intercept, capped evidence and log word count."""
    columns = [np.minimum(evidence, _FULL_EVIDENCE), np.log10(n_words + 1.0)]
    return np.column_stack([np.ones(len(evidence)), *columns])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def score_texts(
    texts: pa.Array, model: ToxicityModel, lexicon: Lexicon
) -> pa.StructArray:
    """Return each text's score, evidence, word count and hits. `lexicon` holds the model terms."""
    words = split_words(texts)
    codes, vocabulary = words.encode()
    vocabulary = vocabulary.cast(pa.large_string())
    terms, edits, weights = _match_terms(
        vocabulary.to_numpy(zero_copy_only=False), model, lexicon
    )
    hits = np.flatnonzero((weights > 0)[codes])
    text_indices = words.text_of(hits)

    def has_cue(cues: list[str], lookahead: int) -> np.ndarray:
        is_cue = pc.is_in(vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)
        cue_positions = np.flatnonzero(is_cue[codes])
        window_starts = np.maximum(hits - CONTEXT_WORDS, words.first[text_indices])
        window_ends = np.minimum(hits + lookahead + 1, words.first[text_indices + 1])
        return np.searchsorted(cue_positions, window_ends) > np.searchsorted(
            cue_positions, window_starts
        )

    is_cited = _is_quoted(words, hits, text_indices) | has_cue(REPORTED_SPEECH_WORDS, 0)
    is_addressed = has_cue(SECOND_PERSON_WORDS, CONTEXT_WORDS)
    context_factors = np.select(
        [is_cited, is_addressed], [CITED_FACTOR, ADDRESSED_FACTOR], 1
    )
    hit_weights = weights[codes[hits]] * context_factors
    evidence = np.bincount(text_indices, hit_weights, len(texts)).astype(np.float64)
    hit_columns = {
        "word": hits - words.first[text_indices],
        "term": pa.array(terms[codes[hits]], pa.string()),
        "edits": edits[codes[hits]],
        "cited": is_cited,
        "weight": hit_weights,
    }
    assessment = {
        "score": sigmoid(build_features(evidence, words.counts) @ model.curve),
        "evidence": evidence,
        "n_words": words.counts,
        "hits": to_list_array(
            pa.record_batch(hit_columns).to_struct_array(),
            hits.searchsorted(words.first),
        ),
    }
    return pa.record_batch(assessment).to_struct_array()


def _assessment_column(docs: DataFrame, model: ToxicityModel) -> Column:
    @F.arrow_udf(_ASSESSMENT_SCHEMA)
    def assess_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(model.weights)
        for texts in batches:
            yield score_texts(texts, model, lexicon)

    limit_batch_bytes(docs.sparkSession)
    return assess_texts(F.make_valid_utf8(text_or_empty()))


def _match_terms(
    vocabulary: np.ndarray, model: ToxicityModel, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's closest term, edit distance and weight. Unmatched words get weight 0."""
    terms = np.empty(len(vocabulary), object)
    edits = np.zeros(len(vocabulary), np.int32)
    weights = np.zeros(len(vocabulary))
    for i, match in enumerate(map(lexicon.closest, vocabulary)):
        if match and vocabulary[i] not in model.ordinary:
            edits[i], terms[i] = match
            confidence = model.trust.get(terms[i], 1.0) if edits[i] else 1.0
            weights[i] = model.weights[terms[i]] * confidence * EDIT_FACTOR ** edits[i]
    return terms, edits, weights


def _is_quoted(words: Words, hits: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    boundaries = [
        boundary
        for text_index in np.unique(text_indices)
        for citation in _CITATION_PATTERN.finditer(
            words.data, *words.text_starts[text_index : text_index + 2]
        )
        for boundary in citation.span()
    ]
    return np.searchsorted(boundaries, words.starts[hits], side="right") % 2 == 1
