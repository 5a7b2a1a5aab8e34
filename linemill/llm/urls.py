"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only to skip them: their capture group is empty.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = (
    r"""(?is)^\s*+[\d.]++\s*+[;,]\s*+(?:url\s*+=\s*+)?+['"]?+([^'"]*+)"""
)


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if missing."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty for null or without `://`."""
    return _part(url, 2)


def normalise_url(url: Column) -> Column:
    """Return the normalised URL, or null if it has no host.

    Lowercases the scheme and host, replaces an empty path with `/`, and removes dot segments and
    the fragment.
    """
    normalised = F.concat(_origin(url), _remove_dot_segments(path(url)), _part(url, 3))
    return F.when(host(url) != "", normalised)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative `reference` against the `base` URL."""
    base_dir = F.regexp_extract(path(base), r"(?s)^(.*)/", 1)
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"), F.concat(_scheme(base), F.lit(":"), reference)
        )
        .when(reference.startswith("/"), F.concat(_origin(base), reference))
        .when(reference.startswith("?"), F.concat(_origin(base), path(base), reference))
        .when(reference.startswith("#") | (reference == ""), base)
        .otherwise(F.concat(_origin(base), base_dir, F.lit("/"), reference))
    )


def extract_alias_urls(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        raw_url = F.when(
            tag.ilike("link%") & is_canonical, _extract_attribute(tag, "href")
        ).when(
            tag.ilike("meta%") & is_refresh,
            F.regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            ),
        )
        return F.btrim(
            F.replace(raw_url, F.lit("&amp;"), F.lit("&")), F.lit(" \t\r\n\f")
        )

    tags = F.filter(
        F.regexp_extract_all(html, F.lit(_HEAD_TAGS_PATTERN), 1), lambda tag: tag != ""
    )
    return F.filter(F.transform(tags, extract_target), lambda url: url != "")


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*+=\s*+("[^"]*+|'[^']*+|\S++)""", 1
    )
    return F.regexp_replace(value, """^["']""", "")


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _scheme(url: Column) -> Column:
    return F.lower(F.substring_index(url, "://", 1))


def _origin(url: Column) -> Column:
    return F.concat(_scheme(url), F.lit("://"), host(url))


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        popped = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        pushed = F.array_append(stack, segment)
        return (
            F.when(segment == "..", popped)
            .when(segment == ".", stack)
            .otherwise(pushed)
        )

    padded_path = F.regexp_replace(absolute_path, r"(/\.\.?)\z", "$1/")
    segments = F.split(F.substr(padded_path, F.lit(2)), "/")
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    return F.concat(F.lit("/"), F.array_join(resolved_segments, "/"))
