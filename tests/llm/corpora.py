"""Small synthetic corpora for tests."""

import random
import re

from tests.helpers import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that collide with the operators' intermediate and output columns, or need quoting.
CLASHING_COLUMNS = [
    *"number row key bucket slot shard size tag digest position count kept score toxic".split(),
    *"fingerprint repeats ids n_words host path rule name _salt".split(),
    "a.b c",
]


def documents(spark, rows, partitions=3):
    return frame(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_clashing_columns(docs_df):
    extra_columns = [name for name in CLASHING_COLUMNS if name not in docs_df.columns]
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def generate_overlapping_documents(seed, num_docs, passages=12):
    """Generate documents that mix slices of shared passages, random words and varied whitespace."""
    rng = random.Random(seed)
    shared_passages = [
        generate_text(f"{seed} {n}", 60).replace("w1", "É").split()
        for n in range(passages)
    ]
    rows = []
    for doc_id in rng.sample(range(-50, 10 * num_docs), num_docs):
        words = []
        for _ in range(rng.randrange(6)):
            start = rng.randrange(30)
            words += rng.choice(shared_passages)[start : start + rng.randrange(45)]
            words += generate_text(rng.random(), rng.randrange(15)).split()
        separators = rng.choices(
            [" ", "\n", "\t ", "\x0b", "\r\n"], [60, 1, 1, 1, 1], k=len(words)
        )
        rows.append(
            (
                doc_id,
                "".join(word + separator for word, separator in zip(words, separators)),
            )
        )
    return rows


# Documents with unique IDs whose text is null, blank, repetitive, unusual or very long.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "\x00" * 130),
    (9005, "x" + "\x00" * 70),
    (9006, "la " * 400),
    (9007, "LA la " * 90),
    (9008, "漢字 😀 İẞ \x1c\x85 " * 40),
    (9009, "q" * 300_000),
    (9010, generate_text("long", 60_000)),
    (9011, generate_text("long", 300) + " q" + "q" * 60),
    (2**63 - 1, "la " * 25),
    (-(2**63), "one"),
]
