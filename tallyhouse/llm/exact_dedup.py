"""Sort-based exact deduplication using only DataFrame operations.

Normalised texts are range-partitioned on sampled bounds. Spark's external sort makes equal texts
adjacent within a range, and a full comparison with the previous row marks the start of each group.
Equality never relies on a hash, and the texts are shuffled once.

A bound can fall inside a large duplicate group, splitting it into runs across several ranges. A
second full comparison, using only the first row of each run, merges them back into one group.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    lag,
    lit,
    row_number,
    rpad,
    sha2,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import (
    Normaliser,
    select_id_and_content,
    get_shuffle_partitions,
    store,
    unchanged,
    to_utf8_bytes,
)
from tallyhouse.operators.ranking import first_per_group

KeepStrategy = Literal["smallest", "largest"]

RANGES_PER_PARTITION = 4
# Sampling only affects how balanced the ranges are, never the result.
SAMPLE_PER_RANGE = 20
MAX_SAMPLE_SIZE = 1_000_000

_PREFIX_BYTES = 32
_TEXT_KEY_DIGITS = 2 * _PREFIX_BYTES + 64


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group rows by normalised text and flag the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row. Exactly
    one row per group is kept: the one with the smallest or largest id, according to ``keep``.

    Null and empty texts form one group. A null id is kept only if all ids in the group are null.
    Duplicate rows each count towards the group size. Empty input gives empty output.
    """
    texts = select_id_and_content(docs, id_column, text_column, normalise)
    marked = _mark_duplicate_runs(texts, col("content"), col("doc_id"), keep)
    cumulative_window = Window.partitionBy("range_no").orderBy("position")
    run_window = Window.partitionBy("range_no", "run_start")
    boundary_content = when(col("leads") & col("straddles"), col("content"))
    runs = store(
        marked.withColumn("content", boundary_content)
        .withColumn(
            "run_start",
            F.max(when(col("leads"), col("position"))).over(cumulative_window),
        )
        .withColumn("run_id", F.max(when(col("leads"), col("doc_id"))).over(run_window))
        .withColumn("run_size", count("*").over(run_window))
    )
    merged_runs = store(_merge_boundary_runs(runs.filter(isnotnull("content")), keep))
    return runs.join(merged_runs, ["range_no", "run_start"], "left").select(
        "doc_id",
        coalesce("group_id", "run_id").alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("leads") & coalesce("wins", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` would keep, with all columns unchanged."""
    packed_rows = docs.select(struct("*").alias("row"))
    doc_id = col("row")[id_column]
    content = to_utf8_bytes(col("row")[text_column], normalise)
    run_heads = _mark_duplicate_runs(packed_rows, content, doc_id, keep).filter("leads")
    deduped_boundary_rows = first_per_group(
        run_heads.filter("straddles"), ["content"], [_keep_order(doc_id, keep)]
    )
    return (
        run_heads.filter(~col("straddles"))
        .unionByName(deduped_boundary_rows)
        .select("row.*")
    )


def _mark_duplicate_runs(
    df: DataFrame, content: Column, doc_id: Column, keep: KeepStrategy
) -> DataFrame:
    """Sort each range and set ``leads`` on the first row of each run of equal ``content``.

    ``straddles`` flags runs that may continue across a range boundary.
    """
    hashed = df.withColumn("text_sha256", sha2(content, 256))
    keyed = hashed.withColumn("key", _range_key(content, col("text_sha256"), doc_id))
    sampled_bounds = _sample_range_bounds(
        df, _range_key(content, sha2(content, 256), doc_id)
    )
    bounds = split(lit(",".join(sampled_bounds)), ",")
    with_range = keyed.withColumn(
        "range_no", _bisect_right(bounds, len(sampled_bounds), col("key"))
    )
    text_key = substring("key", 1, _TEXT_KEY_DIGITS)
    lower, upper = (get(bounds, col("range_no") + offset) for offset in (-1, 0))
    on_boundary = coalesce(
        lower.startswith(text_key) | upper.startswith(text_key), lit(False)
    )
    partitioned = (
        with_range.withColumn("straddles", on_boundary)
        .drop("key")
        .repartition("range_no")
    )
    range_window = Window.partitionBy("range_no").orderBy(
        "content", _keep_order(doc_id, keep)
    )
    return partitioned.withColumn("content", content).withColumns(
        {
            "leads": ~col("content").eqNullSafe(lag("content").over(range_window)),
            "position": row_number().over(range_window),
        }
    )


def _range_key(content: Column, digest: Column, doc_id: Column) -> Column:
    """Build the range partitioning key: a text prefix, then digest and id hash as tiebreakers."""
    prefix = rpad(F.hex(substring(content, 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, " ")
    return concat(prefix, digest, F.hex(xxhash64(doc_id)))


def _sample_range_bounds(df: DataFrame, key: Column) -> list[str]:
    num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df)
    fraction = min(num_ranges * SAMPLE_PER_RANGE, MAX_SAMPLE_SIZE) / max(df.count(), 1)
    sample = sorted(
        row[0] for row in df.sample(min(fraction, 1.0), 0).select(key).collect()
    )
    stride = max(len(sample) // num_ranges, 1)
    return sample[stride::stride]


def _bisect_right(bounds: Column, num_bounds: int, key: Column) -> Column:
    """Count the sorted bounds less than or equal to ``key`` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= key, index + step).otherwise(index)

    steps = lit([1 << bit for bit in reversed(range(num_bounds.bit_length()))]).cast(
        "array<int>"
    )
    return aggregate(steps, lit(0), advance)


def _merge_boundary_runs(run_heads: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Return each boundary run's group id and size; ``wins`` flags the run with the kept row."""
    order_by = [_keep_order(col("run_id"), keep), "range_no"]
    kept_runs = first_per_group(run_heads, ["content"], order_by).select(
        "content",
        col("run_id").alias("group_id"),
        col("range_no").alias("winning_range"),
    )
    group_sizes = run_heads.groupBy("content").agg(
        F.sum("run_size").alias("group_size")
    )
    is_kept_run = col("range_no") == col("winning_range")
    return run_heads.join(
        store(kept_runs.join(group_sizes, "content")), "content"
    ).select(
        "range_no", "run_start", "group_id", "group_size", is_kept_run.alias("wins")
    )


def _keep_order(doc_id: Column, keep: KeepStrategy) -> Column:
    return {"smallest": doc_id.asc_nulls_last(), "largest": doc_id.desc_nulls_last()}[
        keep
    ]
