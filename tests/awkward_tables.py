"""Generate small synthetic input tables that cover edge cases."""

import random
from datetime import datetime, timedelta

from linemill.sources.schemas import TABLE_SCHEMAS
from tests.helpers import INT_MAX, INT_MIN, BASE_TIMESTAMP, write_parquet

EDGE_CASE_WORDS = [
    "a:b",
    "x;y",
    "Z",
    "z",
    "é",
    "e\u0301",
    "\ufffd",
    "😀",
    "v\x0bt",
    "n\xa0b",
    "\ufeffa",
]
EDGE_CASE_LINES = [None, "", " ", "\t\f"]
VALID_INTEGERS = [
    "0",
    "-0",
    "+007",
    "7",
    "9",
    "10",
    "100",
    "-1",
    "-2",
    str(INT_MAX),
    str(INT_MIN),
]
INVALID_INTEGERS = ["8.5", "1e3", "+", "--1", "５", str(INT_MAX + 1), "9" * 30, "5\x0b"]
DOCUMENT_PATHS = [
    *(f"/text/D{number}.txt" for number in range(24)),
    *(
        "/text/old/D1.txt",
        "/text/a b+c%20.txt",
        "/text/k:1",
        "/text/semi;colon",
        "no-folder",
    ),
    *("/text/line\nbreak", "/text/笔.txt", "/text/D1", "/text/D1-"),
]
MARCH_START = datetime(2024, 3, 1)


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    tables = {
        "text_lines": _add_offsets_and_arrival_times(rng, _text(rng)),
        "source_lines": _add_offsets_and_arrival_times(
            rng, _generate_source_lines(rng)
        ),
        "score_lines": _add_offsets_and_arrival_times(rng, _generate_score_lines(rng)),
        "visit_lines": _add_duplicates(
            rng, _add_offsets_and_arrival_times(rng, _generate_visit_lines(rng))
        ),
        "number_lines": _add_offsets_and_arrival_times(rng, _numbers(rng)),
        "pair_lines": _add_offsets_and_arrival_times(rng, _pairs(rng)),
        "student_cells": _cells(rng),
        "student_edits": _add_duplicates(rng, _generate_edits(rng)),
        "text_updates": _add_duplicates(rng, _generate_updates(rng)),
        "topic_labels": [
            (f"D{n}.txt", ["sea", "sky", None][n % 3], n > 15) for n in range(30)
        ],
        "saved_searches": list(
            enumerate(
                [
                    None,
                    " ",
                    "w1",
                    "w1",
                    "w1 w1",
                    "w2\tw1 ",
                    "w1 unknown",
                    "a:b",
                    "w0 w1 w2",
                ]
            )
        ),
    }
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return output_dir


def _add_offsets_and_arrival_times(rng, paths_and_lines):
    def random_arrival_time():
        return rng.choice(
            [MARCH_START, BASE_TIMESTAMP + timedelta(hours=rng.randrange(24 * 70))]
        )

    offsets = rng.sample(range(2**33), len(paths_and_lines))
    return [
        (path, offset, line, random_arrival_time())
        for (path, line), offset in zip(paths_and_lines, offsets)
    ]


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_sentence(rng):
    vocabulary = [f"w{number}" for number in range(6)] * 4 + EDGE_CASE_WORDS
    return rng.choice([" ", "  ", "\t", "\f "]).join(
        rng.choices(vocabulary, k=rng.randrange(8))
    )


def _text(rng):
    rare_words = [f"r{number}" for number in range(260)]
    long_lines = [" ".join(["w0", *rng.sample(rare_words, 180)]) for _ in range(6)]
    overlapping_lines = [" ".join(rng.sample(rare_words[:12], 3)) for _ in range(30)]
    lines = (
        [_random_sentence(rng) for _ in range(200)]
        + ["w1 w1 w1"] * 60
        + EDGE_CASE_LINES * 2
    )
    lines += long_lines + long_lines[:1] + overlapping_lines
    paths_and_lines = [
        (rng.choice([DOCUMENT_PATHS[0], *rng.sample(DOCUMENT_PATHS, 2)]), line)
        for line in lines
    ]
    return [*paths_and_lines, ("/text/blank.txt", " ")]


def _generate_source_lines(rng):
    class_names = [f"C{number}" for number in range(14)]
    noise_tokens = ["myRow", "_Hidden", "9Z", "String", "一Row二", "Vièle", "A$B"]
    lines = [
        (
            f"/code/p{number % 3}/{name}.java",
            f"{rng.choice(class_names[:11])}.{rng.choice(noise_tokens)}(Core);",
        )
        for number, name in enumerate(class_names + class_names[:6])
    ]
    return lines + [
        ("/code/Core.java", "class Core { Core() }"),
        ("/code/Lone.java", None),
        ("/code/lower.java", "C1 C1"),
        ("/code/.java", "C2"),
        ("/code/notes.txt", "Lone C13"),
        ("Top.java", "lower"),
    ]


def _generate_score_lines(rng):
    def random_name_and_score():
        score = rng.choice([rng.choice(VALID_INTEGERS), str(rng.randrange(101))])
        return f"{rng.choice(['ann', 'ann', 'Ann', 'bo', '李', '7', 'n3', 'n4', 'n5'])} {score}"

    lines = [
        "\t".join(random_name_and_score() for _ in range(rng.randint(1, 3)))
        for _ in range(120)
    ]
    lines += [
        f"{random_name_and_score()} bo {invalid}" for invalid in INVALID_INTEGERS
    ] + ["ann", "ann 1 bo", *EDGE_CASE_LINES]
    lines += ["tie1 50 tie2 50", "low -3 low -4"]
    score_paths = [
        "/s/1/art.txt",
        "/s/2/art.txt",
        "/s/1/math.txt.txt",
        "/s/1/law",
        "/s/1/*.txt",
    ]
    return [(rng.choice(score_paths), line) for line in lines]


def _generate_visit_lines(rng):
    def random_visit():
        day = datetime(2024, 2, 20) + timedelta(days=rng.randrange(25))
        date_str = rng.choice([f"{day:%Y-%m-%d}", f"{day.year}-{day.month}-{day.day}"])
        return f"{date_str} 192.0.2.{rng.choice([1, 1, 1, 2, 3, 4, 5])}{rng.choice(['', '', ' '])}"

    edge_case_dates = [
        "2023-2-29",
        "2024-13-1",
        "24-1-5",
        "2024-1",
        "0000-1-1",
        "0001-1-1",
        "9999-12-31",
    ]
    lines = (
        [random_visit() for _ in range(150)]
        + ["2024-2-29 192.0.2.1"] * 60
        + EDGE_CASE_LINES * 3
    )
    lines += [f"{day} 192.0.2.9" for day in edge_case_dates] + [
        "2024-1-5",
        "2024-1-5 a b",
    ]
    log_paths = ["/l/a/1", "/l/a/2", "/l/b/1", "/l/b/c/1", "bare"]
    return [(rng.choice(log_paths), line) for line in lines]


def _numbers(rng):
    lines = [str(rng.randint(-40, 40)) for _ in range(90)] + ["0"] * 60
    lines += (
        VALID_INTEGERS * 2
        + INVALID_INTEGERS
        + EDGE_CASE_LINES
        + [" 5", "5 ", "1 2", "0" * 30 + "1"]
    )
    return [("/n/a", line) for line in lines]


def _pairs(rng):
    def random_tokens(count):
        return " ".join(rng.choices(VALID_INTEGERS * 5 + INVALID_INTEGERS, k=count))

    lines = [
        random_tokens(rng.choice([1, 2, 2, 2, 3, 4])) for _ in range(120)
    ] + EDGE_CASE_LINES
    lines += [f"40 {random_tokens(1)}" for _ in range(50)] + ["40 10"] * 30
    return [("/p/a", line) for line in lines]


def _random_cell(rng):
    family = rng.choice(["info"] * 5 + ["result", "guardian"])
    qualifiers = ["Name", "Name", "NAME", "Age", "Age", "Age", "age", "Age ", "Class"]
    qualifier = "average" if family == "result" else rng.choice(qualifiers)
    typical_values = (
        ["ann", "bo", "n3", "n4", "n5", "n6"]
        if qualifier[0] in "NC"
        else ["19", "20", "-3"]
    )
    value = rng.choice(
        typical_values * 4
        + [None, "", " 7", str(INT_MAX), 'tab\t"quote"', "two\nlines"]
    )
    version = 1_688_169_600_000 + rng.randint(-3, 3)
    return f"s{rng.randrange(14)}", family, qualifier, version, value


def _cells(rng):
    hot_cell_versions = [
        ("s0", "info", "Seen", n, rng.choice(["a", "a", "", None])) for n in range(60)
    ]
    return [
        *{cell[:4]: cell for cell in (_random_cell(rng) for _ in range(170))}.values(),
        *hot_cell_versions,
    ]


def _generate_edits(rng):
    edits = []
    for edit_id in range(90):
        *cell_key, value = _random_cell(rng)
        op = rng.choice(["put"] * 8 + ["delete"] * 3 + ["PUT", None])
        cell_key = [None if rng.random() < 0.03 else part for part in cell_key]
        edits.append(
            (edit_id, op, *cell_key, None if op == "delete" else value, BASE_TIMESTAMP)
        )
    return edits


def _generate_updates(rng):
    bodies = [
        None,
        None,
        "",
        "\n",
        "\r\r\n\n",
        "é\r\n😀 w1\rlast",
        "\ufeffw1\x0b\x85 w2\n",
    ]
    bodies += [
        f"{_random_sentence(rng)}\n{_random_sentence(rng)}\r\n" for _ in range(14)
    ]
    rng.shuffle(bodies)
    paths = [
        "/text/D1.txt",
        "/text/D2.txt",
        "/text/new.txt",
        "/text/new/D3.txt",
        *DOCUMENT_PATHS[-8:],
    ]
    return [
        (
            update_id,
            rng.choice(paths),
            body,
            BASE_TIMESTAMP + timedelta(days=rng.randrange(2)),
            MARCH_START,
        )
        for update_id, body in enumerate(bodies)
    ]
