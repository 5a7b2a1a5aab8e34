import pytest

from linemill.llm.license_texts import Template
from linemill.llm.licenses import match_blocks, scan_licenses
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    tokenize_words,
    generate_text,
)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filtering_has_no_false_negatives(spark, threshold):
    rows = [
        (n, generate_text(n, 2 * n, vocabulary=24)) for n in range(50)
    ] + EDGE_CASE_DOCUMENTS[:8]
    templates = [
        Template(f"t{n}", "any", generate_text(f"t{n}", n, vocabulary=18))
        for n in range(1, 13)
    ]
    expected = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        for start in range(0, len(words), 6):
            for template_index, template in enumerate(templates):
                template_words = set(tokenize_words(template.text))
                containment = len(
                    template_words & set(words[start : start + 12])
                ) / len(template_words)
                if containment >= threshold:
                    expected.append(
                        (doc_id, start, template_index, template.label, containment)
                    )
    assert expected
    assert to_multiset(
        match_blocks(documents(spark, rows), templates, threshold, 12)
    ) == to_multiset(expected)


def test_classifies_license_notices_at_any_offset(spark):
    labels_by_text = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under CC BY 4.0.": ["cc-by"],
        "Released under the BSD License.": [],
        "Copyright 2020. ALL RIGHTS\nRESERVED.": ["all-rights-reserved"],
        " * Redistribution and use in source and binary forms, with or without\n"
        " * changes, are permitted provided that the following conditions\n * are met:": [
            "bsd"
        ],
        "See the MIT-License and the Apache license.": ["apache", "mit"],
    }
    rows = [
        (n, f"{generate_text(n, 7019 * n)} {text} {generate_text(n, 99)}")
        for n, text in enumerate(labels_by_text)
    ]
    scanned = sorted(scan_licenses(documents(spark, rows)).collect())
    assert [row.labels for row in scanned] == list(labels_by_text.values())
    assert [round(row.score, 2) for row in scanned] == [1, 1, 0, 1, 0.95, 0]


def test_mentions_report_word_offsets_and_do_not_span_documents(spark):
    rows = [
        (1, "mit license, MIT_LICENSE general  public\nlicense é mit"),
        (2, "license émit license general public"),
        (None, "apache license"),
        (None, "apache license"),
        (3, None),
    ]
    scanned = scan_licenses(documents(spark, rows, partitions=1)).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, tuple(row.mentions)) for row in scanned
    ) == to_multiset(
        [
            (1, 9, ((0, "mit"), (2, "mit"), (4, "gpl"))),
            (2, 5, ()),
            (None, 2, ((0, "apache"),)),
            (None, 2, ((0, "apache"),)),
            (3, 0, ()),
        ]
    )
