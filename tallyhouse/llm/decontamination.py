"""Detect benchmark contamination in training documents, allowing for word substitutions.

Matching uses spaced seeds. Window positions are assigned round-robin to ``substitutions + 2``
classes, and each mask selects two classes, so at least one mask excludes every substituted word.
Windows are joined on their masked hashes (seeds), and the candidates are verified word by word.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    first,
    isnotnull,
    lit,
    lpad,
    size,
    sort_array,
    split,
    struct,
    unhex,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.frames import select_id_and_content, store, to_utf8_bytes
from tallyhouse.llm.hashing import odd_multipliers, word_hashes
from tallyhouse.llm.tasks import Rows, map_rows, cache_per_worker

# A Bloom filter of benchmark seeds prunes windows before the join. It has no false negatives, so
# the 64 MB cap only raises the false positive rate for very large benchmarks.
MAX_FILTER_BITS = 29
_FILTER_BITS_PER_SEED = 64
_BLOOM_MULTIPLIERS = odd_multipliers(4, "probe")

_WORD_PATTERN = re.compile(r"\w+")


class SeedFamily(NamedTuple):
    """Spaced-seed masks for windows of ``width`` words with up to ``substitutions`` mismatches."""

    width: int
    substitutions: int

    def narrowed(self, width: int) -> Self:
        """Return the family for a shorter window, without increasing the substitution rate."""
        return self._replace(
            width=width, substitutions=self.substitutions * width // self.width
        )

    def masks(self) -> np.ndarray:
        """Return a boolean matrix with one row per mask, true at the selected positions."""
        num_classes = self.substitutions + 2
        position_classes = np.arange(self.width) % num_classes
        return np.array(
            [
                np.isin(position_classes, pair)
                for pair in combinations(range(num_classes), 2)
            ]
        )

    def hasher(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps word hashes to one seed per window and mask."""
        weights = (
            self.masks() * odd_multipliers(self.width, f"seed of {self.width}")
        ).T.copy()
        return lambda hashes: sliding_window_view(hashes, self.width) @ weights


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    Returns ``doc_id``, ``contaminated``, ``n_matched_words``, ``item_ids`` and ``spans`` per row.
    A document is contaminated if ``find_matching_windows``, which receives ``options``, finds a
    match in it. ``spans`` holds the merged windows as word offsets, with ``end`` exclusive. A
    window shared by several benchmark items is attributed to the smallest item id.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Each row is
    checked on its own text, even if its id is null or duplicated. Empty input gives empty output.
    """
    row_key = _row_key(col(id_column), col(text_column))
    texts = docs.select(row_key.alias("key"), to_utf8_bytes(col(text_column)))
    matches_by_key = (
        find_matching_windows(texts, benchmark, **options)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set(struct("start", "end"))).alias("windows"),
        )
    )
    spans = map_rows(
        matches_by_key,
        _merge_windows,
        "key binary, item_ids array<bigint>, spans array<struct<start: bigint, end: bigint>>,"
        " n_matched_words bigint",
    )
    doc_keys = docs.select(
        col(id_column).cast("bigint").alias("doc_id"), row_key.alias("key")
    )
    return doc_keys.join(store(spans), "key", "left").select(
        "doc_id",
        isnotnull("spans").alias("contaminated"),
        coalesce("n_matched_words", lit(0)).alias("n_matched_words"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows that ``find_benchmark_overlaps`` would flag, preserving all columns."""
    row_key = _row_key(docs[id_column], docs[text_column])
    matches = find_matching_windows(
        docs.select(row_key, to_utf8_bytes(docs[text_column])), benchmark, **options
    )
    contaminated_keys = store(matches.select("key").distinct())
    return docs.join(
        contaminated_keys, row_key == contaminated_keys["key"], "left_anti"
    )


def find_matching_windows(
    texts: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    substitutions: int = 2,
    min_item_words: int = 8,
) -> DataFrame:
    """Return ``key``, ``start``, ``end`` and ``item_id`` for every benchmark match.

    ``texts`` has two binary columns, a key and the text; ``benchmark`` has ``item_id`` and
    ``text``. Words are case-insensitive runs of letters and digits. A match is a sequence of
    ``window`` words that differs from an item's window in at most ``substitutions`` positions.
    Shorter items must match in full, with proportionally fewer substitutions. Items with fewer
    than ``min_item_words`` words are too short to indicate contamination and are ignored.
    """
    if not 0 <= substitutions <= window - 2:
        raise ValueError("A window must keep at least two of its words.")
    family = SeedFamily(window, substitutions)
    seeds = store(
        _build_benchmark_seeds(benchmark, family, max(min(min_item_words, window), 1))
    )
    counts_by_width = dict(seeds.groupBy("width").count().collect())
    bloom = _build_bloom_filter(seeds, sum(counts_by_width.values()))
    probe = partial(
        _probe_bloom_filter,
        [family.narrowed(width) for width in counts_by_width],
        cache_per_worker(texts.sparkSession, lambda: bloom),
    )
    candidates = map_rows(
        texts,
        probe,
        "key binary, start bigint, width int, words string, seeds array<bigint>",
    )
    seed_hits = candidates.withColumn("seed", explode("seeds")).join(
        seeds, ["seed", "width"]
    )
    word_matches = zip_with(
        split("words", " "), split("item_words", " "), lambda a, b: a == b
    )
    within_tolerance = (
        size(array_remove(word_matches, True)) * window <= col("width") * substitutions
    )
    return seed_hits.filter(
        (col("words") == col("item_words")) | within_tolerance
    ).select("key", "start", (col("start") + col("width")).alias("end"), "item_id")


def _row_key(doc_id: Column, text: Column) -> Column:
    """Build a join key from both id and text, since either alone may be null or duplicated."""
    hex_hashes = (lpad(F.hex(xxhash64(column)), 16, "0") for column in (doc_id, text))
    return unhex(concat(*hex_hashes))


def _build_benchmark_seeds(
    benchmark: DataFrame, family: SeedFamily, min_words: int
) -> DataFrame:
    windows = map_rows(
        select_id_and_content(benchmark, "item_id", "text"),
        partial(_generate_item_windows, family, min_words),
        "item_id bigint, width int, item_words string, seeds array<bigint>",
    )
    distinct_windows = windows.groupBy("width", "item_words").agg(
        F.min("item_id").alias("item_id"), first("seeds").alias("seeds")
    )
    return distinct_windows.select(
        explode("seeds").alias("seed"), "width", "item_words", "item_id"
    )


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    bits = min(((count + 1) * _FILTER_BITS_PER_SEED).bit_length(), MAX_FILTER_BITS)
    cells = seeds.select("seed").mapInArrow(
        partial(_compute_bloom_cells, bits), "cell int, bit bigint"
    )
    merged = cells.groupBy("cell").agg(bit_or("bit").alias("bit")).toArrow()
    bloom = np.zeros(1 << bits - 6, np.int64)
    bloom[merged["cell"].to_numpy()] = merged["bit"].to_numpy()
    return bloom


def _compute_bloom_cells(
    bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for multiplier in _BLOOM_MULTIPLIERS:
            cells, bitmasks = _place(
                batch["seed"].to_numpy().view(np.uint64), multiplier, bits
            )
            yield pa.record_batch({"cell": cells.astype(np.int32), "bit": bitmasks})


def _place(
    seeds: np.ndarray, multiplier: np.uint64, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_indices = (seeds * multiplier >> 64 - bits).view(np.int64)
    return bit_indices >> 6, 1 << (bit_indices & 63)


def _words(content: bytes) -> list[bytes]:
    return (
        " ".join(_WORD_PATTERN.findall(content.decode(errors="replace").casefold()))
        .encode()
        .split()
    )


def _generate_item_windows(family: SeedFamily, min_words: int, items: Rows) -> Rows:
    hashers = {
        width: family.narrowed(width).hasher()
        for width in range(min_words, family.width + 1)
    }
    for item_id, content in items:
        words = _words(content)
        if (width := min(len(words), family.width)) in hashers:
            for start, seeds in enumerate(
                hashers[width](word_hashes(words)).view(np.int64)
            ):
                yield item_id, width, b" ".join(
                    words[start : start + width]
                ).decode(), seeds


def _probe_bloom_filter(
    families: Sequence[SeedFamily], get_bloom: Callable[[], np.ndarray], rows: Rows
) -> Rows:
    """Yield the candidate windows with at least one seed that passes the Bloom filter."""
    bloom = get_bloom()
    bits = len(bloom).bit_length() + 5
    hashers = {family.width: family.hasher() for family in families}
    for key, content in rows:
        words = _words(content)
        hashes = word_hashes(words)
        for width in (width for width in hashers if width <= len(words)):
            seeds = hashers[width](hashes)
            candidate_seeds = seeds.ravel()
            seed_indices = np.arange(seeds.size)
            for multiplier in _BLOOM_MULTIPLIERS:
                cells, bitmasks = _place(candidate_seeds, multiplier, bits)
                hits = np.flatnonzero(bloom[cells] & bitmasks)
                candidate_seeds = candidate_seeds[hits]
                seed_indices = seed_indices[hits]
            for start in dict.fromkeys((seed_indices // seeds.shape[1]).tolist()):
                text = b" ".join(words[start : start + width]).decode()
                yield key, start, width, text, seeds[start].view(np.int64).tolist()


def _merge_windows(rows: Rows) -> Rows:
    for key, item_ids, windows in rows:
        spans = windows[:1]
        for window in windows[1:]:
            if window["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], window["end"])
            else:
                spans.append(window)
        yield key, item_ids, spans, sum(span["end"] - span["start"] for span in spans)
