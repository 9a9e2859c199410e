"""Remove boilerplate lines repeated across a host's pages, using only DataFrame operations.

Lines are counted by hash with map-side aggregation, so a skewed host is distributed across
partitions by line. The texts are shuffled at most once, by page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import store
from tallyhouse.llm.html_text import trim_line


def remove_boilerplate(
    pages: DataFrame,
    *,
    max_share: float = 0.1,
    min_pages: int = 3,
    id_column: str = "page_id",
    host_column: str = "host",
    text_column: str = "text",
) -> DataFrame:
    """Remove each host's boilerplate lines from its pages.

    Returns ``page_id``, ``host``, ``n_lines``, ``n_removed`` and ``kept_text`` per row. A line is
    boilerplate if it appears on more than ``max_share`` of the host's pages and on at least
    ``min_pages`` of them. The minimum prevents sites with one or two pages from being emptied.
    Lines are split on LF and trimmed for comparison; retained lines are left unchanged.

    Blank lines are always kept. A null or empty text has no lines but counts as a page of its host.
    Nothing is removed from pages with a null host. Ids are passed through, so they may be null, and
    duplicate rows each count as a page. Empty input gives empty output.
    """
    page_id = col(id_column)
    host = col(host_column)
    text = coalesce(col(text_column), lit(""))
    projected = pages.select(
        page_id.alias("page_id"), host.alias("host"), text.alias("text")
    )
    page_key = struct(
        xxhash64("page_id", "host").alias("name"), xxhash64("text").alias("text")
    )
    keyed_pages = store(projected.withColumn("page", page_key))
    line_array = when(col("text") != "", split("text", "\n")).otherwise(array())

    lines = store(
        keyed_pages.filter(isnotnull("host"))
        .select("page", "host", inline(_hash_lines(line_array)))
        .filter(isnotnull("line"))
    )
    boilerplate = store(
        _find_boilerplate_lines(keyed_pages, lines, max_share, min_pages)
    )
    removals = (
        lines.join(boilerplate, ["host", "line"], "left_semi")
        .groupBy("page")
        .agg(collect_set("position").alias("removed"))
    )

    marked_pages = keyed_pages.join(store(removals), "page", "left").select(
        "page_id",
        "host",
        line_array.alias("lines"),
        coalesce("removed", array()).alias("removed"),
    )
    kept_positions = array_except(
        transform("lines", lambda _, position: position), "removed"
    )
    kept_lines = transform(kept_positions, lambda position: get("lines", position))
    return marked_pages.select(
        "page_id",
        "host",
        size("lines").cast("bigint").alias("n_lines"),
        size("removed").cast("bigint").alias("n_removed"),
        array_join(kept_lines, "\n").alias("kept_text"),
    )


def _hash_lines(lines: Column) -> Column:
    """Return each line's hash (null if blank), position and per-page first-occurrence flag."""

    def hash_line(line: Column, position: Column) -> Column:
        digest = when(trim_line(line) != "", xxhash64(trim_line(line)))
        return struct(digest.alias("line"), position.alias("position"))

    def flag_first_occurrences(sorted_entries: Column) -> Column:
        def flag_entry(entry: Column, index: Column) -> Column:
            is_first = ~entry["line"].eqNullSafe(get(sorted_entries, index - 1)["line"])
            return entry.withField("first", is_first)

        return transform(sorted_entries, flag_entry)

    # Bind the sorted array to a lambda argument so it is evaluated once rather than per element.
    return transform(
        array(sort_array(transform(lines, hash_line))), flag_first_occurrences
    )[0]


def _find_boilerplate_lines(
    pages: DataFrame, lines: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    host_totals = store(pages.groupBy("host").agg(count("*").alias("host_pages")))
    line_counts = (
        lines.filter("first")
        .groupBy("host", "line")
        .agg(count("*").alias("line_pages"))
    )
    frequent_lines = line_counts.filter(col("line_pages") >= min_pages).join(
        host_totals, "host"
    )
    page_share = col("line_pages") / col("host_pages")
    return frequent_lines.filter(page_share > max_share).select("host", "line")
