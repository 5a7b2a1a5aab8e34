"""Detect license notices with an exact set-similarity join between text blocks and templates.

Based on Xiao et al., "Efficient similarity joins for near duplicate detection", 2008. A block
matches a template if it contains at least a `threshold` fraction of the template's distinct words.
Words are sorted by ascending corpus frequency, and three filters prune candidate pairs before the
overlap is computed:

- prefix filter: the block must contain a word from the template's prefix, since missing all of
  them rules out a match;
- length filter: the block must contain at least as many template words as the minimum overlap;
- positional filter: both sides must have enough words remaining after the shared word.

Blocks overlap by 50%, so a notice up to half a block long is fully contained in some block,
regardless of line wrapping. Words are runs of ASCII alphanumeric and non-ASCII characters, with
A-Z lowercased.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import (
    ALPHANUMERIC_TABLE,
    Batches,
    Words,
    to_bytes_array,
    to_list_array,
    map_texts,
    to_struct_array,
)
from linemill.llm.corpus import (
    join_on_row_id,
    materialize,
    materialize_with_metrics,
    select_texts,
)
from linemill.llm.license_texts import PHRASES, TEMPLATES, Template

THRESHOLD = 0.9
BLOCK_WORDS = 64

# Template prefixes are broadcast, so the template count is capped. Each template must fit in a block.
MAX_TEMPLATES = 10_000

_PREFIXES_SCHEMA = (
    "token int, rank int, words_left int, template int, label string, family string, "
    "ranks array<int>, needed int"
)


def match_blocks(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return `(doc_id, start, template, label, containment)` for each matching block and template.

    Blocks start at zero-based word offsets that are multiples of `block_words // 2`. `template` is
    an index into `templates`. Null or empty text has no blocks.
    """
    token_sets, vocabulary = _build_token_sets(templates)
    doc_hits = _extract_hits_and_mentions(docs, vocabulary, [])
    matches = _join_blocks_to_templates(
        doc_hits, templates, token_sets, threshold, block_words
    )
    return matches.select("doc_id", "start", "template", "label", "containment")


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return `(doc_id, n_words, mentions, notices, labels, score)` for every row.

    `mentions` lists `(start, label)` for each exact phrase match. `notices` lists
    `(start, label, containment)` for each matching block, using the best template per family.
    `labels` holds the sorted, distinct labels from both. `score` is the highest containment, or 0
    if there are no notices. Null text has no words. Duplicate rows each get the same result. Text
    is never truncated, extra columns are ignored, and empty input produces no rows.
    """
    token_sets, vocabulary = _build_token_sets(templates)
    doc_hits = _extract_hits_and_mentions(docs, vocabulary, list(phrases))
    matches = _join_blocks_to_templates(
        doc_hits, templates, token_sets, threshold, block_words
    )
    best_matches = matches.groupBy("number", "start", "family").agg(
        F.max(F.struct("containment", "needed", "label")).alias("best")
    )
    notice = F.struct("start", "best.label", "best.containment")
    notices = best_matches.groupBy("number").agg(
        F.sort_array(F.collect_list(notice)).alias("notices")
    )

    phrase_labels = _json_literal(list(phrases.values()), "array<string>")
    mentions = F.transform(
        "mentions",
        lambda m: F.struct(
            m.start.alias("start"), phrase_labels[m.phrase].alias("label")
        ),
    )
    report = join_on_row_id(
        doc_hits.drop("hits"), materialize_with_metrics(notices), "left"
    ).select(
        "doc_id",
        "n_words",
        mentions.alias("mentions"),
        F.coalesce("notices", F.array()).alias("notices"),
    )
    return report.withColumns(
        {
            "labels": F.sort_array(F.array_union("mentions.label", "notices.label")),
            "score": F.coalesce(F.array_max("notices.containment"), F.lit(0.0)),
        }
    )


def _tokenize(text: str) -> list[bytes]:
    return (
        Words.split([text.encode()], ALPHANUMERIC_TABLE, lower=True)
        .to_arrow()
        .to_pylist()
    )


def _build_token_sets(
    templates: Sequence[Template],
) -> tuple[list[set[int]], dict[bytes, int]]:
    """Return each template's set of token ids and the vocabulary mapping words to token ids."""
    if len(templates) > MAX_TEMPLATES:
        raise ValueError(f"scan for at most {MAX_TEMPLATES} templates at a time")
    vocabulary: dict[bytes, int] = {}
    tokenized = (_tokenize(template.text) for template in templates)
    return [
        {vocabulary.setdefault(word, len(vocabulary)) for word in words}
        for words in tokenized
    ], vocabulary


def _extract_hits_and_mentions(
    docs: DataFrame, vocabulary: Mapping[bytes, int], phrases: Sequence[str]
) -> DataFrame:
    """Materialize each row's vocabulary matches as `hits` and its phrase matches as `mentions`.

    Other words cannot contribute to an overlap, so this is the only pass over the text.
    """
    token_ids = dict(vocabulary)
    encoded_phrases = [
        [token_ids.setdefault(word, len(token_ids)) for word in _tokenize(p)]
        for p in phrases
    ]
    if not all(encoded_phrases):
        raise ValueError("every phrase needs a word")
    known_words = pa.array(list(token_ids), pa.large_binary())

    def extract_hits(batches: Batches) -> Batches:
        for batch in batches:
            words = Words.split(
                to_bytes_array(batch["text"]), ALPHANUMERIC_TABLE, lower=True
            )
            tokens = pc.index_in(words.to_arrow(), known_words).fill_null(-1).to_numpy()
            hits = np.flatnonzero(tokens >= 0)
            starts, phrase_ids = _find_phrases(words, tokens, encoded_phrases)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "hits": _group_by_text(words, hits, token=tokens[hits]),
                    "mentions": _group_by_text(words, starts, phrase=phrase_ids),
                }
            )

    schema = (
        "doc_id bigint, n_words bigint, hits array<struct<start: int, token: int>>, "
        "mentions array<struct<start: int, phrase: int>>"
    )
    doc_hits = map_texts(select_texts(docs), extract_hits, schema)
    return materialize(doc_hits.withColumn("number", F.monotonically_increasing_id()))


def _find_phrases(
    words: Words, tokens: np.ndarray, phrases: Sequence[Sequence[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start positions and phrase ids of matches contained in a single text."""
    packed_matches = [np.empty(0, np.int64)]
    for phrase_id, phrase in enumerate(phrases):
        starts = np.flatnonzero(tokens == phrase[0])
        starts = starts[starts + len(phrase) <= words.first[words.text_of(starts) + 1]]
        for offset, token in enumerate(phrase):
            starts = starts[tokens[starts + offset] == token]
        packed_matches.append(starts << 32 | phrase_id)
    return np.divmod(np.sort(np.concatenate(packed_matches)), 2**32)


def _group_by_text(
    words: Words, positions: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    entries = to_struct_array(
        start=positions - words.first[words.text_of(positions)], **fields
    )
    return to_list_array(entries, np.searchsorted(positions, words.first))


def _join_blocks_to_templates(
    doc_hits: DataFrame,
    templates: Sequence[Template],
    token_sets: Sequence[set[int]],
    threshold: float,
    block_words: int,
) -> DataFrame:
    if not 0 < threshold <= 1 or block_words < 2 or block_words % 2:
        raise ValueError(
            "threshold must be above 0 and at most 1, and block_words even"
        )
    if not all(0 < len(tokens) <= block_words for tokens in token_sets):
        raise ValueError("a template needs a word and must fit in a block")
    ranks = _rank_by_frequency(doc_hits, len(set().union(*token_sets)))
    rank_lookup = _json_literal(ranks, "array<int>")
    prefix_rows = []
    for template_id, (template, tokens) in enumerate(zip(templates, token_sets)):
        sorted_tokens = sorted(tokens, key=ranks.__getitem__)
        min_overlap = max(1, math.ceil(round(threshold * len(sorted_tokens), 9)))
        metadata = (
            template_id,
            template.label,
            template.family,
            [ranks[t] for t in sorted_tokens],
            min_overlap,
        )
        prefix = enumerate(sorted_tokens[: len(sorted_tokens) - min_overlap + 1])
        prefix_rows += [
            (token, ranks[token], len(sorted_tokens) - i, *metadata)
            for i, token in prefix
        ]
    index = doc_hits.sparkSession.createDataFrame(
        prefix_rows, _PREFIXES_SCHEMA
    ).coalesce(1)

    nearby_hits = F.slice(
        "hits", F.greatest(F.col("pos") + 2 - block_words, F.lit(1)), 2 * block_words
    )
    probes = (
        doc_hits.select("number", "doc_id", "hits", F.posexplode("hits"))
        .join(F.broadcast(index), F.col("col.token") == F.col("token"))
        .select(
            "number", "doc_id", "col.start", nearby_hits.alias("nearby"), *index.columns
        )
    )

    def build_block(start: Column) -> Column:
        block_hits = F.filter(
            "nearby", lambda hit: hit.start.between(start, start + block_words - 1)
        )
        hit_ranks = F.array_compact(
            F.transform(block_hits, lambda hit: F.get(rank_lookup, hit.token))
        )
        return F.struct(
            start.alias("start"),
            F.sort_array(F.array_distinct(hit_ranks)).alias("block"),
        )

    stride = block_words // 2
    last_start = F.col("start") - F.col("start") % stride
    starts = F.sequence(
        F.greatest(last_start - stride, F.lit(0)), last_start, F.lit(stride)
    )
    blocks = probes.select(
        "number", "doc_id", *index.columns, F.inline(F.transform(starts, build_block))
    )

    min_overlap = F.col("needed")
    block_size = F.size("block")
    remaining_in_block = block_size - F.array_position("block", F.col("rank")) + 1
    overlap = F.size(F.array_intersect("block", "ranks"))
    containment = (overlap / F.size("ranks")).alias("containment")
    return (
        blocks.where(block_size >= min_overlap)
        .where(F.least(remaining_in_block, F.col("words_left")) >= min_overlap)
        .where(overlap >= min_overlap)
        .select(
            "number",
            "doc_id",
            "start",
            "template",
            "label",
            "family",
            min_overlap,
            containment,
        )
        .distinct()
    )


def _rank_by_frequency(doc_hits: DataFrame, num_tokens: int) -> list[int]:
    """Return each token's rank by ascending corpus frequency. Collects one row per token."""
    counts = dict(
        doc_hits.select(F.explode("hits.token")).groupBy("col").count().collect()
    )
    sorted_tokens = sorted(range(num_tokens), key=lambda token: counts.get(token, 0))
    return np.argsort(sorted_tokens).tolist()


def _json_literal(values: Sequence[object], schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), schema)
