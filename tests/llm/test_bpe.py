import random
import sys
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm import bpe, queries
from linemill.llm.prefix_table import PrefixTable, Vocabulary
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDITS_SCHEMA = (
    "doc_id bigint, ids array<int>, start bigint, end bigint, replacement string"
)
SNIPPETS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'ll", "the", "ing", "aaa", "12", "漢", "!"]
)


def make_tiktoken_encoding(ranks):
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def build_token_table(vocabulary, data):
    table = PrefixTable(vocabulary)
    table.append(data)
    return table


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return make_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.lists(SNIPPETS | st.text(max_size=6)).map("".join)))
def test_encoding_matches_tiktoken(encoder, library, texts):
    assert encoder.encode(texts).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_code_points():
    ranks = SINGLE_BYTE_RANKS | {
        bytes([first_byte, byte]): 256 * (1 + n) + byte
        for n, first_byte in enumerate(b"a1!\n")
        for byte in range(256)
    }
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    texts = [f"a{chr(code)} 1{chr(code)} !{chr(code)}" for code in code_points]
    encoded = bpe.Encoder(ranks).encode(texts).to_pylist()
    reference = make_tiktoken_encoding(ranks)
    assert [
        text
        for text, ids in zip(texts, encoded)
        if ids != reference.encode_ordinary(text)
    ] == []


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", max_size=40),
)
def test_encoding_matches_tiktoken_with_arbitrary_ranks(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + n for n, token in enumerate(tokens)
    }
    expected = make_tiktoken_encoding(ranks).encode_ordinary(text)
    assert bpe.Encoder(ranks).encode([text]).to_pylist() == [expected]


@settings(deadline=None)
@given(
    parts=st.tuples(
        *[st.text("aeinrt -", max_size=n).map(str.encode) for n in (50, 9, 9, 300)]
    )
)
def test_incremental_edit_matches_full_rebuild(vocabulary, parts):
    prefix, old, new, suffix = parts
    table = build_token_table(vocabulary, prefix + old + suffix * 5)
    table.replace(len(prefix), len(prefix + old), new)
    rebuilt = build_token_table(vocabulary, prefix + new + suffix * 5)
    assert (table.data, table.last) == (rebuilt.data, rebuilt.last)


def test_edit_reencodes_only_nearby_bytes(vocabulary):
    table = build_token_table(vocabulary, b"thequickbrownfoxjumps" * 2000)
    calls_before = sum(vocabulary.may_follow.cache_info()[:2])
    table.replace(100, 105, b"lazydog")
    assert sum(vocabulary.may_follow.cache_info()[:2]) - calls_before < 1000


def test_encode_decode_round_trip_in_spark(spark, ranks, library, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_IDS", 50)
    rows = [row for row in EDGE_CASE_DOCUMENTS if len(row[1] or "") != 300_000]
    rows += [(None, "It's <|endoftext|>  2024\r\n"), (1, "q" * 9000), (1, "q" * 9000)]
    result = bpe.decode_ids(
        bpe.encode_texts(documents(spark, rows), ranks), ranks
    ).collect()
    assert to_multiset(
        (n, tuple(ids), bytes(decoded)) for n, ids, decoded in result
    ) == to_multiset(
        (n, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for n, text in rows
    )


def test_workers_do_not_reuse_stale_vocabulary_or_pattern(spark):
    docs = documents(spark, [(n, "abc") for n in range(8)], partitions=8)
    for token, pattern, expected in [
        (b"ab", r"\w+", (256, 99)),
        (b"bc", r"\w+", (97, 256)),
        (b"bc", r"\w", (97, 98, 99)),
    ]:
        encoded = bpe.encode_texts(
            docs, SINGLE_BYTE_RANKS | {token: 256}, pattern
        ).collect()
        assert {tuple(row.ids) for row in encoded} == {expected}


def test_token_round_trip_query_on_sample_data(spark, data_dir, library):
    expected = []
    for doc in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist():
        ids = library.encode_ordinary(doc["text"])
        texts = [",".join(map(str, ids)), doc["text"]]
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert to_multiset(
        queries.token_round_trip(spark, str(data_dir / "sf0.01"))
    ) == to_multiset(expected)


def test_unknown_token_ids_decode_to_null(spark):
    rows = [
        (1, [104, 105]),
        (2, None),
        (3, [104, 999]),
        (4, [None]),
        (5, []),
        (6, [0xC3]),
    ]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids array<int>").coalesce(1)
    decoded = sorted(bpe.decode_ids(encoded, SINGLE_BYTE_RANKS).collect())
    assert [row.decoded for row in decoded] == [b"hi", None, None, None, b"", b"\xc3"]


def test_apply_edits_matches_full_reencoding(spark, ranks, library):
    rng = random.Random(7)
    snippets = [
        " ",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\x1c",
        "'",
        "s",
        "ll",
        "the",
        "é",
        "12",
        "漢",
        "😀",
    ]

    def random_text(snippet_limit):
        return "".join(rng.choices(snippets, k=rng.randrange(snippet_limit)))

    parts = [
        (random_text(12), random_text(4), random_text(4), random_text(12))
        for _ in range(3000)
    ]
    parts.append((generate_text(1, 30_000), " old", "new ", generate_text(2, 30_000)))
    rows = [
        (
            n,
            library.encode_ordinary(prefix + old + suffix),
            len(prefix),
            len(prefix + old),
            new,
        )
        for n, (prefix, old, new, suffix) in enumerate(parts)
    ]
    edited = dict(
        bpe.apply_edits_to_encoded(
            spark.createDataFrame(rows, EDITS_SCHEMA), ranks
        ).collect()
    )
    texts = (prefix + new + suffix for prefix, _, new, suffix in parts)
    assert edited == dict(enumerate(map(library.encode_ordinary, texts)))


def test_apply_edits_handles_edge_cases_and_preserves_distant_tokens(spark):
    cases = [
        (b"xa", None, 0, "b", [120, 256]),
        (b"xb", 1, None, "a", [120, 256]),
        (b"xb", 1, 0, "a", [120, 256]),
        (b"axb", 1, 2, None, [256]),
        (b"xyz", -5, 2**40, "", []),
        (b"", 0, 0, "ab", [256]),
        (b"ab x ab ab", 3, 4, "ab", [97, 98, 32, 256, 32, 256, 32, 97, 98]),
        (b"\xc3", 0, 0, "a", None),
    ]
    rows = [(n, list(ids), *edit) for n, (ids, *edit, _) in enumerate(cases)]
    rows += [(None, None, 0, 0, "a"), (-1, [999], 0, 0, "a"), (-2, [None], 0, 0, "a")]
    edits = with_clashing_columns(spark.createDataFrame(rows, EDITS_SCHEMA).coalesce(1))
    ranks = SINGLE_BYTE_RANKS | {b"ab": 256}
    expected = dict.fromkeys([None, -1, -2]) | {
        n: case[-1] for n, case in enumerate(cases)
    }
    assert dict(bpe.apply_edits_to_encoded(edits, ranks).collect()) == expected
    assert bpe.apply_edits_to_encoded(edits.limit(0), ranks).collect() == []
