"""Find connected components of matches within groups, without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded size, with a random pivot replicated to every
block. Members connected to the pivot within their block share a component and need no further
comparison with each other. Only the remaining (``loose``) members are compared against every block
in the group. Every pair is therefore either compared or known to be connected. Expected cost scales
with the number of members plus the number of non-matching pairs, so a huge group of near-duplicates
takes one comparison per member.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import store
from tallyhouse.llm.tasks import Rows, map_rows

# A Matcher takes a block's payloads and returns a MatchFn that tests one row against candidates.
MatchFn = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[Sequence[bytes]], MatchFn]


def spanning_links(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges spanning the components of all within-group matches.

    ``members`` is a materialized DataFrame of ``group``, ``doc_id`` and ``weight`` (the fraction of
    a block the member occupies). ``payloads`` has the binary ``payload`` to compare per ``doc_id``.
    """
    blocks = _assign_blocks(members).join(payloads, "doc_id")
    block_results = store(
        map_rows(
            _repartition_and_sort(
                blocks,
                ["group", "block"],
                ["pivot", "blocks", "doc_id", "weight", "payload"],
            ),
            partial(_link_blocks, matcher),
            "group bigint, doc_id bigint, root bigint, pivot bigint, loose boolean,"
            " weight double, payload binary",
        )
    )
    intra_block_links = block_results.select("doc_id", "root")
    if block_results.filter("loose").isEmpty():
        return intra_block_links
    tiles = _assign_tiles(block_results.filter(isnotnull("loose")))
    cross_block_links = map_rows(
        _repartition_and_sort(
            tiles, ["group", "low", "high"], ["block", "root", "payload"]
        ),
        partial(_link_tiles, matcher),
        "doc_id bigint, root bigint",
    )
    return intra_block_links.union(store(cross_block_links))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to a ``block`` and replicate the pivot to every block of its group.

    Groups with identical members are deduplicated.
    """
    id_hash = xxhash64("doc_id")
    groups = members.groupBy("group").agg(
        ceil(F.sum("weight")).alias("blocks"),
        min_by("doc_id", id_hash).alias("pivot"),
        bit_xor(id_hash).alias("membership"),
    )
    distinct_groups = groups.groupBy("pivot", "membership").agg(
        F.min("group").alias("group"), F.max("blocks").alias("blocks")
    )
    assigned_block = array(pmod(id_hash, "blocks"))
    block_ids = when(
        col("doc_id") == col("pivot"), _index_sequence(col("blocks"))
    ).otherwise(assigned_block)
    return members.join(store(distinct_groups), "group").withColumn(
        "block", explode(block_ids)
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles, the pairs of blocks to compare.

    Loose and pivot-connected members go in separate blocks. Each loose block is paired with every
    block in its group.
    """
    is_loose = col("loose")
    id_hash = xxhash64("doc_id")
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(when(is_loose, col("weight")).otherwise(0))).alias("loose_blocks"),
        ceil(F.sum(when(is_loose, 0).otherwise(col("weight")))).alias("tied_blocks"),
    )
    num_loose_blocks = col("loose_blocks")
    num_connected_blocks = col("tied_blocks")
    block_id = when(is_loose, pmod(id_hash, num_loose_blocks)).otherwise(
        num_loose_blocks + pmod(id_hash, num_connected_blocks)
    )
    partner_blocks = _index_sequence(
        num_loose_blocks + when(is_loose, num_connected_blocks).otherwise(0)
    )
    paired = members.join(
        store(block_counts.filter(num_loose_blocks > 0)), "group"
    ).select(
        "group",
        when(is_loose, col("root")).otherwise(col("pivot")).alias("root"),
        "payload",
        block_id.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    return paired.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("bigint"), count - 1)


def _repartition_and_sort(
    rows: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Repartition by ``keys``, then sort each partition by ``keys`` and ``columns[0]``."""
    return (
        rows.select(*keys, *columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys, columns[0])
    )


def _link_blocks(matcher: Matcher, rows: Rows) -> Rows:
    """Link each member to the smallest id in its component within the block.

    Non-pivot members of multi-block groups retain their payloads for cross-block comparison.
    """
    for (group, _, pivot, num_blocks), block_rows in groupby(
        rows, itemgetter(0, 1, 2, 3)
    ):
        *_, ids, weights, payloads = zip(*block_rows, strict=True)
        roots = _merge_components(ids, matcher(payloads), 0)
        pivot_root = roots[ids.index(pivot)]
        for doc_id, root, weight, payload in zip(
            ids, roots, weights, payloads, strict=True
        ):
            if num_blocks > 1 and doc_id != pivot:
                yield group, doc_id, root, pivot, root != pivot_root, weight, payload
            elif doc_id != root:
                yield group, doc_id, root, pivot, None, None, None


def _link_tiles(matcher: Matcher, rows: Rows) -> Rows:
    for (_, _, high_block), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
        *_, block_ids, roots, payloads = zip(*tile_rows, strict=True)
        if high_block in block_ids:
            merged = _merge_components(
                roots, matcher(payloads), block_ids.index(high_block)
            )
            yield from {
                (old, new) for old, new in zip(roots, merged, strict=True) if old != new
            }


def _merge_components(
    roots: Sequence[int], match_fn: MatchFn, split_index: int
) -> list[int]:
    """Merge the components of matching rows and return the smallest root in each row's component.

    Rows before ``split_index`` are compared with the remaining rows; if it is 0, all pairs are
    candidates. Pairs already in the same component are skipped.
    """
    unique_roots, labels = np.unique(roots, return_inverse=True)
    for row in range(split_index or len(labels) - 1):
        start = split_index or row + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        matched = (
            candidates[match_fn(row, candidates)] if len(candidates) else candidates
        )
        if len(matched):
            merge_mask = np.zeros(len(unique_roots), bool)
            merge_mask[labels[matched]] = merge_mask[labels[row]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
    return unique_roots[labels].tolist()
