"""Explicit schemas for the input tables. Schema inference is never used."""

# One row per line of a text file. `line` excludes the line terminator and is null if unreadable.
LINES_SCHEMA = (
    "file_path string, byte_offset bigint, line string, arrived_at timestamp_ntz"
)

# The unique key of a line. Identical text at a different location is a distinct line.
LINE_LOCATION_COLUMNS = ("file_path", "byte_offset")

# One row per stored cell version in a sparse wide-column table.
CELLS_SCHEMA = (
    "row_key string, family string, qualifier string, version bigint, value string"
)

# Pending puts and deletes for a cell table, not yet validated.
CELL_EDITS_SCHEMA = (
    f"edit_id bigint, op string, {CELLS_SCHEMA}, arrived_at timestamp_ntz"
)

# Text file updates, each with the full new content. A null body deletes the file.
TEXT_UPDATES_SCHEMA = (
    "update_id bigint, file_path string, body string, "
    "changed_at timestamp_ntz, arrived_at timestamp_ntz"
)

# Manually assigned document topics. Held-out labels are used only for model evaluation.
TOPIC_LABELS_SCHEMA = "doc string, topic string, held_out boolean"

# Raw search queries, as entered by the user.
SEARCHES_SCHEMA = "search_id bigint, terms string"

# Schemas of the tables in a data directory, each stored as `<name>.parquet`.
TABLE_SCHEMAS = {
    "text_lines": LINES_SCHEMA,
    "source_lines": LINES_SCHEMA,
    "score_lines": LINES_SCHEMA,
    "visit_lines": LINES_SCHEMA,
    "number_lines": LINES_SCHEMA,
    "pair_lines": LINES_SCHEMA,
    "student_cells": CELLS_SCHEMA,
    "student_edits": CELL_EDITS_SCHEMA,
    "text_updates": TEXT_UPDATES_SCHEMA,
    "topic_labels": TOPIC_LABELS_SCHEMA,
    "saved_searches": SEARCHES_SCHEMA,
}
