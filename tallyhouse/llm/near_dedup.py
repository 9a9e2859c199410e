"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Self-join the representatives to link those whose signatures are within the index's radius.
3. Verify candidates on their full shingle sets, only within each resulting cluster. Large, sparse
   clusters, such as long revision chains, are verified per bucket.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.frames import select_id_and_content, store, exclude_ids
from tallyhouse.llm.linking import spanning_links
from tallyhouse.llm.minhash import (
    NUM_PERMUTATIONS,
    HammingIndex,
    hash_shingles,
    compute_signature,
    similar_enough,
)
from tallyhouse.llm.tasks import Rows, map_rows
from tallyhouse.operators.components import connected_components

# A block holds block_size documents up to this shingle count; longer ones get a higher weight.
_TYPICAL_SHINGLE_COUNT = 250


def find_near_duplicates(
    docs: DataFrame,
    *,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_size: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Each connected component is identified by its smallest id, and that document is kept. Every link
    is verified on the full sets. The false negative rate is below ``miss_rate`` for pairs exactly
    at the threshold, and far lower for more similar pairs. Each task compares about ``block_size``
    documents at a time, regardless of group size.

    Rows with no words or a null id are never linked and always kept. Other rows with the same id,
    such as duplicate rows, share their links and component. Empty input returns an empty result.
    """
    index = HammingIndex.for_similarity(threshold, miss_rate)
    texts = select_id_and_content(docs, id_column, text_column)
    sketches = store(
        map_rows(
            texts,
            partial(_compute_sketches, words_per_shingle),
            "doc_id bigint, n_shingles bigint, set_digest binary, signature binary",
        )
    )
    representatives = store(
        sketches.where(isnotnull("set_digest"))
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    buckets = store(_find_shared_keys(representatives, index)).withColumn(
        "weight", lit(1 / block_size)
    )
    signatures = representatives.select("doc_id", col("signature").alias("payload"))
    candidate_links = spanning_links(buckets, signatures, index.within_radius)
    candidate_clusters = connected_components(candidate_links).toDF("doc_id", "group")

    weight = greatest(col("n_shingles") / _TYPICAL_SHINGLE_COUNT, lit(1)) / block_size
    members = candidate_clusters.join(representatives, "doc_id").select(
        "group", "doc_id", least(weight, lit(0.5)).alias("weight")
    )
    matcher = partial(
        similar_enough, Fraction(threshold).limit_denominator(), words_per_shingle
    )
    groups = _split_oversized_groups(store(members), buckets)
    verified_links = spanning_links(groups, texts.toDF("doc_id", "payload"), matcher)
    components = connected_components(verified_links).toDF("doc_id", "component")

    components_by_digest = representatives.join(components, "doc_id", "left").select(
        "set_digest", coalesce("component", "doc_id").alias("component")
    )
    component_id = coalesce("component", "doc_id")
    return sketches.join(store(components_by_digest), "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps with these options, with all columns."""
    dedup_results = find_near_duplicates(docs, id_column=id_column, **options)
    return exclude_ids(docs, id_column, dedup_results.where(~col("kept")))


def _compute_sketches(words_per_shingle: int, rows: Rows) -> Rows:
    for doc_id, content in rows:
        shingles = hash_shingles(content, words_per_shingle)
        if doc_id is None or not len(shingles):
            yield doc_id, len(shingles), None, None
        else:
            yield doc_id, len(shingles), xxh3_128_digest(shingles), compute_signature(
                shingles
            )


def _split_oversized_groups(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Split large candidate clusters into their index buckets when that reduces text replication.

    A group may replicate each text to all of its blocks, while a text belongs to at most one bucket
    per signature position. Either way, every pair within the radius shares a group.
    """
    group_sizes = members.groupBy("group").agg(F.sum("weight").alias("blocks"))
    large_groups = store(group_sizes.where(col("blocks") > NUM_PERMUTATIONS))
    if large_groups.isEmpty():
        return members
    bucket_keys = buckets.select("doc_id", col("group").alias("key"))
    keyed_members = store(
        members.join(large_groups, "group").join(bucket_keys, "doc_id")
    )
    bucket_sizes = keyed_members.groupBy("group", "blocks", "key").agg(
        F.sum("weight").alias("share")
    )
    split_costs = bucket_sizes.groupBy("group", "blocks").agg(
        expr("sum(share * ceil(share)) AS copies")
    )
    groups_to_split = store(
        split_costs.where(col("copies") < col("blocks") ** 2).select("group")
    )
    split_members = keyed_members.join(groups_to_split, "group").select(
        xxhash64("group", "key").alias("group"), "doc_id", "weight"
    )
    return store(
        members.join(groups_to_split, "group", "left_anti").unionByName(split_members)
    )


def _find_shared_keys(sketches: DataFrame, index: HammingIndex) -> DataFrame:
    """Return (``group``, ``doc_id``) rows, where ``group`` is an index key in multiple documents."""
    entries = sketches.select("doc_id", "signature").mapInArrow(
        partial(_generate_index_entries, index),
        "group bigint, salt bigint, doc_id bigint, shared boolean",
    )
    doc_count = count("*").over(Window.partitionBy("group", "salt"))
    flagged_entries = entries.withColumn("shared", col("shared") | (doc_count > 1))
    return flagged_entries.where("shared").select("group", "doc_id")


def _generate_index_entries(
    index: HammingIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per document and index key.

    A key that repeats within a batch is already known to be shared, so only its first row needs to
    be checked against other batches. The rest are salted to avoid skew: a hot key sends only one
    row per batch to its task.
    """
    for batch in batches:
        keys = index.keys(batch["signature"].to_pylist()).ravel()
        doc_ids = batch["doc_id"].to_numpy().repeat(NUM_PERMUTATIONS)
        key_codes = pd.factorize(keys)[0]
        is_first = np.diff(np.maximum.accumulate(key_codes), prepend=-1) > 0
        yield pa.record_batch(
            {
                "group": keys,
                "salt": pa.array(doc_ids, mask=is_first),
                "doc_id": doc_ids,
                "shared": np.bincount(key_codes)[key_codes] > 1,
            }
        )
