"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_replace,
    trim,
)

from tallyhouse.sources.scratch import materialize

Normaliser = Callable[[Column], Column]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unchanged(text: Column) -> Column:
    """Return the text without normalising it, so only identical texts compare equal."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by lowercasing it and collapsing and trimming whitespace."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def to_utf8_bytes(text: Column, normalise: Normaliser = unchanged) -> Column:
    """Normalise text and encode it as UTF-8, treating null as an empty string."""
    return normalise(coalesce(text, lit(""))).cast("binary")


def select_id_and_content(
    docs: DataFrame, id_column: str, text_column: str, normalise: Normaliser = unchanged
) -> DataFrame:
    """Select only ``doc_id`` and the text as binary ``content``, avoiding column name conflicts."""
    return docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        to_utf8_bytes(col(text_column), normalise).alias("content"),
    )


def total_bytes(df: DataFrame) -> int:
    """Return the total size of the ``content`` column in bytes."""
    return df.agg(F.sum(octet_length("content"))).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files.

    This limits a multi-step job's peak local disk usage to that of its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def exclude_ids(docs: DataFrame, id_column: str, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc_id`` values in ``excluded``, preserving all columns."""
    ids = store(excluded.select("doc_id"))
    return docs.join(ids, docs[id_column] == ids["doc_id"], "left_anti")
