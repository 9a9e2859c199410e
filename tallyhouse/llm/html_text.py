"""Column expressions for extracting hosts from URLs and visible text from HTML."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    transform,
    when,
)

# Inline elements don't break a line. Every other tag is treated as a line break.
INLINE_TAGS = (
    "a abbr b cite code em font i img mark q s small span strong sub sup time u".split()
)

# Patterns for common HTML entities; browsers also accept the named ones without a semicolon.
# The ampersand must come last to avoid double decoding.
ENTITIES = {
    "&nbsp;?": " ",
    "&lt;?": "<",
    "&gt;?": ">",
    "&quot;?": '"',
    "&#(39|x27);": "'",
    "&copy;?": "©",
    "&middot;?": "·",
    "&amp;?": "&",
}

_STRIP_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
    rf"|/?(?:{'|'.join(INLINE_TAGS)})(?:[\s/][^<>]*+)?>)"
)
_TAG_PATTERN = r"<[a-zA-Z/!?][^<>]*+>"
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or null if absent."""
    return nullif(
        rtrim(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(".")), lit("")
    )


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments and tags, returning one trimmed text block per line."""
    text = regexp_replace(
        regexp_replace(html, _STRIP_MARKUP_PATTERN, ""), _TAG_PATTERN, "\n"
    )
    lines = transform(split(text, "\n"), lambda line: trim_line(_unescape(line)))
    return array_join(array_remove(lines, ""), "\n")


def trim_line(line: Column) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return btrim(line, lit(" \t\r"))


def _unescape(line: Column) -> Column:
    def decode_entity(text: Column, entity: str) -> Column:
        return regexp_replace(text, entity, ENTITIES[entity])

    return when(line.contains("&"), reduce(decode_entity, ENTITIES, line)).otherwise(
        line
    )


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``host`` and visible ``text`` for pages with ``url`` and ``html``."""
    host = extract_host(col("url"))
    text = extract_visible_text(col("html"))
    return pages.select("page_id", host.alias("host"), text.alias("text"))
