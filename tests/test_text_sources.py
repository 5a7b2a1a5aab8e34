import gzip
import random
import re

import pytest

from linemill.jobs.text_files import ingest_text
from linemill.sources.inputs import read_line_source
from linemill.sources.text import read_documents, read_lines, read_lines_with_offsets
from tests.helpers import to_multiset, settings, write_files

UTF8_BOM = "\ufeff".encode()

# Synthetic test data, including deliberately invalid UTF-8.
FILES = {
    "mixed ends+5%.txt": "é one\r\n\r\n😀\rlone\n\n \nlast".encode(),
    "nested/ends_in_cr": b"a\r",
    "only_newline": b"\n",
    "empty": b"",
    "marked": UTF8_BOM + b"first\nsecond\n",
    "marked_unended": UTF8_BOM + b"first\r\nsecond",
    "broken": b"caf\xe9\rnext\nmore\n",
}


def split_lines_with_offsets(name, content):
    start = len(UTF8_BOM) if content.startswith(UTF8_BOM) else 0
    matches = re.compile(rb"([^\r\n]*)(?:\r\n|\r|\n|\Z)").finditer(content, start)
    return [(name, m.start(), m[1].decode(errors="replace")) for m in matches if m[0]]


@pytest.fixture
def folder(tmp_path):
    for name, content in {**FILES, "_SUCCESS": b"skip\n", ".hidden": b"skip\n"}.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "in")


@pytest.fixture
def expected():
    return [
        row
        for name, text in FILES.items()
        for row in split_lines_with_offsets(name.split("/")[-1], text)
    ]


def test_read_documents_preserves_names_and_blank_lines(spark, folder, expected):
    assert to_multiset(read_documents(spark, folder)) == to_multiset(
        (doc, line) for doc, _, line in expected
    )


def test_read_documents_supports_custom_name_pattern(spark, tmp_path):
    input_dir = write_files(tmp_path, {"Docs/a.txt": ["x"]})
    assert read_documents(spark, input_dir, name_pattern="Docs.*").collect() == [
        ("Docs/a.txt", "x")
    ]


def test_ingest_records_byte_offsets(spark, folder, expected, tmp_path):
    ingested_df = ingest_text(spark, folder, tmp_path / "table").rows
    assert to_multiset(ingested_df.select("doc", "byte_offset", "line")) == to_multiset(
        expected
    )
    reloaded_df = read_line_source(spark, str(tmp_path / "table"))
    assert to_multiset(reloaded_df.drop("byte_offset")) == to_multiset(
        read_lines(spark, folder)
    )


def test_offsets_are_continuous_across_file_splits(spark, tmp_path):
    rng = random.Random(6)
    line_endings = rng.choices(["\n", "\r\n", "\r"], k=70)
    lines = ("é" * rng.choice([0, 3, 40, 700]) + ending for ending in line_endings)
    content = UTF8_BOM + "".join(lines).encode()
    (tmp_path / "big").write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        actual = to_multiset(
            read_lines_with_offsets(spark, str(tmp_path)).select("byte_offset", "line")
        )
    assert actual == to_multiset(
        row[1:] for row in split_lines_with_offsets("big", content)
    )


def test_compressed_file_offsets_refer_to_decompressed_bytes(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    lines_df = read_lines_with_offsets(spark, str(tmp_path)).select(
        "byte_offset", "line"
    )
    assert to_multiset(lines_df) == to_multiset([(0, "one"), (4, "two")])
