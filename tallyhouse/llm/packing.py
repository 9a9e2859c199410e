"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Documents are hash-partitioned into pools of a few megabytes. Within a pool, each sequence starts
with the longest remaining piece, and a subset-sum search selects the best fill. See Gupta and Ho,
"A new heuristic algorithm for the one-dimensional bin-packing problem" (1999).
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import select_id_and_content, total_bytes
from tallyhouse.llm.tasks import Rows, chunk_rows, map_rows, cache_per_worker
from tallyhouse.llm.tokenizing import TOKEN_DTYPE, Encoder, Vocabulary


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
    pool_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. Each
    piece has its ``doc_id``, its ``start`` and ``length`` within the document, its token ``ids`` as
    little-endian uint32 values, and its ``sequence_id`` and ``offset``. Sequence ids are unique but
    not consecutive, and are independent of the input partitioning.

    Documents are split only at multiples of the capacity, or to fill a sequence whose best packing
    leaves more than ``max_slack`` tokens unused. Null or empty text encodes to just ``end_id``.
    Document ids are passed through, so null ids and duplicate rows are packed normally. Empty input
    returns an empty result.
    """
    texts = select_id_and_content(docs, id_column, text_column)
    num_pools = max(math.ceil(total_bytes(texts) / pool_bytes), 1)
    pooled = texts.select(
        pmod(xxhash64("doc_id", "content"), lit(num_pools)).alias("pool"), "*"
    )
    get_encoder = cache_per_worker(docs.sparkSession, vocabulary.encoder)
    return map_rows(
        pooled.repartition("pool").sortWithinPartitions(*pooled.columns),
        partial(_pack_pools, get_encoder, end_id, capacity, max_slack, 2 * pool_bytes),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
        " offset bigint, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with ordered ``doc_ids``, ``n_tokens`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded = rpad(
        "ids",
        capacity * TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> list[int]:
    """Select lengths from (length, count) pairs to maximize their sum without exceeding ``target``.

    Uses bitset dynamic programming, where bit n is set if the sum n is reachable. Backtracking
    through the saved states recovers how many of each length to use, preferring earlier pairs.
    """
    reachable, mask, states = 1, (2 << target) - 1, []
    for length, available in length_counts:
        states.append((length, reachable))
        for _ in range(min(available, target // length)):
            reachable |= reachable << length & mask
        if reachable >> target:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(states):
        while not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


class _PiecePool:
    """Pieces waiting to be packed, indexed by length."""

    def __init__(self):
        self._lengths: list[int] = []
        self._pieces: dict[int, list[_Piece]] = {}

    def add(self, piece: _Piece) -> None:
        if len(piece.ids) not in self._pieces:
            insort(self._lengths, len(piece.ids))
        self._pieces.setdefault(len(piece.ids), []).append(piece)

    def sequences(self, capacity: int, max_slack: int) -> Iterator[list[_Piece]]:
        while self._lengths:
            longest = self._take(self._lengths[-1])
            remaining = capacity - len(longest.ids)
            candidates = reversed(
                self._lengths[: bisect_right(self._lengths, remaining)]
            )
            fill_lengths = solve_subset_sum(
                ((length, len(self._pieces[length])) for length in candidates),
                remaining,
            )
            sequence = [longest, *map(self._take, fill_lengths)]
            if self._lengths and (slack := remaining - sum(fill_lengths)) > max_slack:
                head, tail = self._take(self._lengths[-1]).cut(slack)
                sequence.append(head)
                self.add(tail)
            yield sequence

    def _take(self, length: int) -> _Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        return piece


def _pack_pools(
    get_encoder: Callable[[], Encoder],
    end_id: int,
    capacity: int,
    max_slack: int,
    max_bytes: int,
    rows: Rows,
) -> Rows:
    end_token = np.array([end_id], TOKEN_DTYPE)
    for pool_id, pool_rows in groupby(rows, itemgetter(0)):
        sequence_ids = count(pool_id << 32)
        for chunk in chunk_rows(pool_rows, max_bytes):
            _, doc_ids, texts = zip(*chunk, strict=True)
            piece_pool = _PiecePool()
            for doc_id, encoded in zip(doc_ids, get_encoder()(texts), strict=True):
                token_ids = np.concatenate([encoded, end_token])
                for start in range(0, len(token_ids), capacity):
                    piece_pool.add(
                        _Piece(
                            doc_id,
                            len(token_ids),
                            start,
                            token_ids[start : start + capacity],
                        )
                    )
            for sequence in piece_pool.sequences(capacity, max_slack):
                yield from _emit_sequence_rows(sequence, next(sequence_ids))


def _emit_sequence_rows(sequence: list[_Piece], sequence_id: int) -> Rows:
    offset = 0
    for doc_id, doc_tokens, start, token_ids in sequence:
        yield doc_id, start, len(
            token_ids
        ), doc_tokens, sequence_id, offset, token_ids.tobytes()
        offset += len(token_ids)
