"""Column expressions for parsing slash-separated file paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnOrName, to_column


def base_name(path: ColumnOrName) -> Column:
    """Return the last component of the path."""
    return F.substring_index(path, "/", -1)


def stem(path: ColumnOrName, suffix: str) -> Column:
    """Return the base name with the trailing `suffix` removed, if present."""
    return F.regexp_replace(base_name(path), rf"{re.escape(suffix)}\z", "")


def parent_folder(path: ColumnOrName) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def decode_uri(uri: ColumnOrName) -> Column:
    """Decode a percent-encoded file URI. Unlike in form decoding, `+` is preserved."""
    uri = to_column(uri)
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)
