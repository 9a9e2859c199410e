"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of words gets two Rabin-Karp hashes. The leading bits of the routing hash assign
it to a bucket; the other hash identifies windows shared by multiple documents within that bucket.
Bucket size doesn't grow with the corpus, so neither does the per-window collision probability.

A corpus has about as many windows as words, so they are shuffled as packed binary blocks, at about
nine bytes per window, instead of as rows. Each task deduplicates map-side first, so even a very
common passage sends only one entry per input chunk to its bucket. Duplicates are shuffled back to
their documents in the same block format.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from tallyhouse.llm.frames import (
    select_id_and_content,
    get_shuffle_partitions,
    store,
    total_bytes,
)
from tallyhouse.llm.hashing import (
    odd_multipliers,
    rolling_hashes,
    window_hashes,
    word_hashes,
)
from tallyhouse.llm.tasks import Rows, chunk_rows, map_rows

_BLOCK_SCHEMA = (
    "bucket bigint, repeated boolean, hashes binary, id_steps binary, routes binary"
)
_ROUTE_BASE = odd_multipliers(1, "route").item()
_DOC_ID_MULTIPLIER = odd_multipliers(1, "document")


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 50,
    chunk_bytes: int = 8 << 20,
    bits_per_pass: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` for each row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it falls in a run
    of ``window`` words that also appears in the original text of a document with a smaller id.
    ``removed`` lists the maximal spans as half-open [``start``, ``end``) word offsets, and
    ``kept_text`` joins the remaining words with single spaces.

    Nothing is removed from null, empty or short texts. Rows with a null id are excluded from
    matching. Rows with the same id, such as duplicate rows, are not matched against each other.
    Empty input returns an empty result. Windows match if they have equal 64-bit hashes in the same
    chunk or bucket; at the default ``chunk_bytes``, the false positive rate is below one in 10^12,
    regardless of corpus size.

    Each task holds the windows for about ``chunk_bytes`` of text at a time. Blocks stay large at
    any corpus size, because each shuffle splits a bucket by at most ``bits_per_pass`` bits.
    """
    texts = select_id_and_content(docs, id_column, text_column)
    min_buckets = max(
        total_bytes(texts) / chunk_bytes, get_shuffle_partitions(texts), 2
    )
    bucket_bits = math.ceil(math.log2(min_buckets))
    num_passes = math.ceil(bucket_bits / bits_per_pass)
    depths = [math.ceil(bucket_bits * i / num_passes) for i in range(1, num_passes + 1)]

    # Sort the input so that window partitioning is deterministic across task retries.
    sorted_texts = texts.where(isnotnull("doc_id")).sortWithinPartitions(
        "doc_id", "content"
    )
    pack = partial(_pack_blocks, depths[0], bucket_bits)
    blocks = map_rows(
        sorted_texts, partial(_hash_windows, window, chunk_bytes, pack), _BLOCK_SCHEMA
    )
    find_repeats = partial(_find_repeats, chunk_bytes, pack)
    repeats = map_rows(
        _shuffle_buckets(blocks, depths, chunk_bytes), find_repeats, _BLOCK_SCHEMA
    )
    repeats_by_doc = map_rows(
        _shuffle_buckets(repeats, depths, chunk_bytes),
        _group_repeats_by_document,
        "doc_id bigint, hashes binary",
    )
    deduplicated = map_rows(
        texts.join(store(repeats_by_doc), "doc_id", "left"),
        partial(_remove_spans, window),
        "doc_id bigint, n_words bigint, n_removed bigint,"
        " removed array<struct<start: bigint, end: bigint>>, kept_text binary",
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


class _Windows(NamedTuple):
    """Parallel arrays of window hashes, document ids and 32-bit routing hashes."""

    hashes: np.ndarray
    ids: np.ndarray
    routes: np.ndarray

    @classmethod
    def of(cls, doc_id: int, content: bytes, window: int) -> Self:
        hashed_words = word_hashes(content.split())
        routes = (rolling_hashes(hashed_words, window, _ROUTE_BASE) >> 32).astype(
            np.uint32
        )
        return cls(
            rolling_hashes(hashed_words, window), np.full(len(routes), doc_id), routes
        )

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        empty = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint32)
        return cls(*map(np.concatenate, zip(empty, *parts, strict=True)))

    def at(self, indexer: np.ndarray) -> Self:
        return self._make(field[indexer] for field in self)

    def settle(self) -> tuple[Self, Self]:
        """Return unique windows with their lowest document id, and repeats in later documents."""
        codes, unique_hashes = pd.factorize(self.hashes)
        first_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
        np.minimum.at(first_ids, codes, self.ids)
        routes = np.empty(len(unique_hashes), np.uint32)
        routes[codes] = self.routes
        return self._make([unique_hashes, first_ids, routes]), self.at(
            self.ids > first_ids[codes]
        )

    def grouped(self, keys: np.ndarray) -> Rows:
        """Yield each key with its hashes, ids and routes, preserving order within each group."""
        order = np.argsort(keys, kind="stable")
        keys, (hashes, ids, routes) = keys[order], self.at(order)
        starts = np.flatnonzero(
            np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]])
        )
        bounds = pairwise([*starts.tolist(), len(keys)])
        for key, (start, end) in zip(keys[starts].tolist(), bounds, strict=True):
            yield key, hashes[start:end], ids[start:end], routes[start:end]


_PackFn = Callable[[_Windows, _Windows], Rows]


def _shuffle_buckets(
    blocks: DataFrame, depths: Sequence[int], chunk_bytes: int
) -> DataFrame:
    """Split buckets down to the final depth, then repartition the blocks by bucket.

    Blocks are sorted so that packing is deterministic across task retries.
    """
    for depth, next_depth in pairwise(depths):
        tasks_per_bucket = max(get_shuffle_partitions(blocks) >> depth, 1)
        salt = pmod(xxhash64("hashes", "id_steps"), lit(tasks_per_bucket))
        shuffled = blocks.repartition("bucket", salt).sortWithinPartitions(
            *blocks.columns
        )
        pack = partial(_pack_blocks, next_depth, depths[-1])
        blocks = map_rows(
            shuffled, partial(_split_buckets, chunk_bytes, pack), _BLOCK_SCHEMA
        )
    return blocks.repartition("bucket").sortWithinPartitions(*blocks.columns)


def _hash_windows(window: int, chunk_bytes: int, pack: _PackFn, rows: Rows) -> Rows:
    for chunk in chunk_rows(rows, chunk_bytes):
        yield from pack(
            *_Windows.joined([_Windows.of(*row, window) for row in chunk]).settle()
        )


def _split_buckets(chunk_bytes: int, pack: _PackFn, blocks: Rows) -> Rows:
    for chunk in chunk_rows(blocks, 2 * chunk_bytes):
        yield from pack(*_deduplicate_blocks(chunk))


def _find_repeats(chunk_bytes: int, pack: _PackFn, blocks: Rows) -> Rows:
    repeats = (
        _deduplicate_blocks(bucket)[1] for _, bucket in groupby(blocks, itemgetter(0))
    )
    for chunk in chunk_rows(repeats, chunk_bytes // 4):
        yield from pack(_Windows.joined([]), _Windows.joined(chunk))


def _group_repeats_by_document(blocks: Rows) -> Rows:
    for _, bucket in groupby(blocks, itemgetter(0)):
        _, repeats = _deduplicate_blocks(bucket)
        for doc_id, hashes, *_ in repeats.grouped(repeats.ids):
            yield doc_id, hashes.tobytes()


def _pack_blocks(
    depth: int, last_depth: int, firsts: _Windows, repeats: _Windows
) -> Rows:
    """Serialize blocks, bucketing first occurrences by routing hash and repeats by document id.

    Routing hashes are included only if a later pass needs them.
    """
    doc_hashes = repeats.ids.view(np.uint64) * _DOC_ID_MULTIPLIER >> 32
    for is_repeat, windows, keys in (False, firsts, firsts.routes), (
        True,
        repeats,
        doc_hashes,
    ):
        buckets = (keys >> 32 - depth).astype(np.min_scalar_type(1 << depth))
        for bucket, hashes, ids, routes in windows.grouped(buckets):
            packed_routes = (
                None if is_repeat or depth == last_depth else routes.tobytes()
            )
            yield bucket, is_repeat, hashes.tobytes(), np.diff(
                ids, prepend=0
            ).tobytes(), packed_routes


def _deduplicate_blocks(blocks: Rows) -> tuple[_Windows, _Windows]:
    candidates, known_repeats = [], []
    for _, is_repeat, hashes, id_deltas, packed_routes in blocks:
        ids = np.frombuffer(id_deltas, np.int64).cumsum()
        routes = (
            np.frombuffer(packed_routes, np.uint32)
            if packed_routes
            else np.zeros(len(ids), np.uint32)
        )
        windows = _Windows(np.frombuffer(hashes, np.uint64), ids, routes)
        (known_repeats if is_repeat else candidates).append(windows)
    firsts, repeats = _Windows.joined(candidates).settle()
    return firsts, _Windows.joined([repeats, *known_repeats])


def _remove_spans(window: int, rows: Rows) -> Rows:
    for doc_id, content, repeat_hashes in rows:
        words = content.split()
        removed_spans = (
            _find_repeated_spans(words, window, np.frombuffer(repeat_hashes, np.uint64))
            if repeat_hashes
            else []
        )
        bounds = [0, *chain.from_iterable(removed_spans), len(words)]
        kept_spans = zip(bounds[::2], bounds[1::2], strict=True)
        kept_words = list(
            chain.from_iterable(words[start:end] for start, end in kept_spans)
        )
        yield doc_id, len(words), len(words) - len(
            kept_words
        ), removed_spans, b" ".join(kept_words)


def _find_repeated_spans(
    words: list[bytes], window: int, repeat_hashes: np.ndarray
) -> list[tuple[int, int]]:
    """Return the spans covered by repeated windows, merging overlapping and adjacent spans."""
    hashes = window_hashes(words, window)
    sorted_repeats = np.sort(repeat_hashes)
    starts = np.flatnonzero(
        sorted_repeats.take(sorted_repeats.searchsorted(hashes), mode="clip") == hashes
    )
    has_gap = np.diff(starts) > window
    span_starts = np.concatenate([starts[:1], starts[1:][has_gap]])
    last_window_starts = np.concatenate([starts[:-1][has_gap], starts[-1:]])
    return list(
        zip(span_starts.tolist(), (last_window_starts + window).tolist(), strict=True)
    )
