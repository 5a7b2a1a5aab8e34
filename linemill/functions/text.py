"""Column expressions for tokenizing, matching and formatting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnOrName, to_column

# Word delimiters other than the space. Vertical tabs and Unicode spaces are not delimiters.
NON_SPACE_SEPARATORS = "\t\n\r\f"

# Matches a maximal run of ASCII letters, digits and underscores starting with an uppercase letter.
# Uses a lookbehind because `\b` does not match after an accented or Chinese character.
IDENTIFIER_PATTERN = r"(?<!\w)[A-Z]\w*"


def words(text: ColumnOrName) -> Column:
    """Split text into words, preserving order, case and punctuation. Return null for null text."""
    # Splitting on a single literal character is about twice as fast as matching a regex.
    space = F.lit(" ")
    for separator in NON_SPACE_SEPARATORS:
        text = F.replace(text, F.lit(separator), space)
    return F.array_remove(F.split(text, space), "")


def count_words_in_text(text: ColumnOrName) -> Column:
    """Return the word count, or 0 for null text."""
    return F.coalesce(F.array_size(words(text)), F.lit(0))


def identifiers(text: ColumnOrName) -> Column:
    """Extract capitalised identifiers in order: `Row` matches, but `myRow` and `_Row` do not."""
    return F.regexp_extract_all(text, F.lit(IDENTIFIER_PATTERN), 0)


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches a Java regular expression."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def has_line_break(text: ColumnOrName) -> Column:
    """Check whether the text contains a newline or carriage return."""
    return to_column(text).contains("\n") | to_column(text).contains("\r")


def format_key_value_line(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Format an unquoted `key TAB value` line. An empty value keeps the tab; null omits it."""
    key_text = F.coalesce(to_column(key).cast("string"), F.lit(""))
    return F.concat_ws("\t", key_text, to_column(value).cast("string"))
