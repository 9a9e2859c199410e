"""b-bit MinHash signatures of shingle sets, with multi-index hashing for similarity search.

See Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

from tallyhouse.llm.hashing import odd_multipliers, window_hashes
from tallyhouse.llm.linking import MatchFn

NUM_PERMUTATIONS = 120
# Each signature position stores the lowest 16 bits of one minimum hash.
SIGNATURE_DTYPE = np.dtype("<u2")

_PERMUTATIONS = odd_multipliers(NUM_PERMUTATIONS, "permutation").astype(np.uint32)[
    :, None
]
_POSITION_WEIGHTS = odd_multipliers(NUM_PERMUTATIONS, "position")
_SHINGLES_PER_BATCH = 2048
_PARITY_BITS_PER_SHINGLE = 4


def hash_shingles(content: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text.

    A text shorter than ``words_per_shingle`` is treated as a single shingle. Words are split on
    ASCII whitespace, and only A to Z are lowercased.
    """
    words = content.lower().split()
    hashes = np.sort(window_hashes(words, max(min(words_per_shingle, len(words)), 1)))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def compute_signature(shingles: np.ndarray) -> bytes:
    """Compute the signature from the low bits of the minimum hash under each permutation."""
    values = (shingles >> 32).astype(np.uint32)
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        permuted = _PERMUTATIONS * values[start : start + _SHINGLES_PER_BATCH]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(SIGNATURE_DTYPE).tobytes()


class HammingIndex(NamedTuple):
    """An index that splits signatures into chunks and allows one mismatch per chunk lookup.

    If the Hamming distance between two signatures is less than twice the number of chunks, then by
    the pigeonhole principle some chunk has at most one mismatch, so they share one of its keys.
    """

    chunk_length: int

    @classmethod
    def for_similarity(cls, threshold: float, max_miss_rate: float) -> Self:
        """Return the most selective index that stays within ``max_miss_rate`` at ``threshold``."""
        for length in range(NUM_PERMUTATIONS, 1, -1):
            if (
                NUM_PERMUTATIONS % length == 0
                and cls(length).miss_rate(threshold) <= max_miss_rate
            ):
                return cls(length)
        raise ValueError(
            f"Signatures can't tell a similarity of {threshold} from none."
        )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return 2 * (NUM_PERMUTATIONS // self.chunk_length) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        return sum(
            math.comb(NUM_PERMUTATIONS, num_equal)
            * similarity**num_equal
            * (1 - similarity) ** (NUM_PERMUTATIONS - num_equal)
            for num_equal in range(NUM_PERMUTATIONS - self.radius)
        )

    def keys(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Return one key per signature and position: the chunk's hash excluding that position."""
        terms = (
            _decode_signatures(signatures).astype(np.uint64) + 1
        ) * _POSITION_WEIGHTS
        chunks = terms.reshape(-1, self.chunk_length)
        return (
            (chunks.sum(axis=1, keepdims=True) - chunks)
            .reshape(-1, NUM_PERMUTATIONS)
            .view(np.int64)
        )

    def within_radius(self, signatures: Sequence[bytes]) -> MatchFn:
        """Return a function that matches signatures within the Hamming radius."""
        decoded = _decode_signatures(signatures)
        radius = self.radius

        def matches(row: int, candidates: np.ndarray) -> np.ndarray:
            return (
                np.count_nonzero(decoded[candidates] != decoded[row], axis=1) <= radius
            )

        return matches


def similar_enough(
    threshold: Fraction, words_per_shingle: int, texts: Sequence[bytes]
) -> MatchFn:
    """Return a function that matches texts by the Jaccard similarity of their full shingle sets.

    The Hamming distance between two parity bitmaps is a lower bound on the size of the sets'
    symmetric difference. This prunes most dissimilar pairs before intersecting their sets, with no
    false negatives.
    """
    shingle_hashes = [hash_shingles(text, words_per_shingle) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_hashes])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_hashes), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, sizes.cumsum()[:-1])
    width = int(sizes.mean()) * _PARITY_BITS_PER_SHINGLE // 64 + 1
    bitmaps = np.stack([_parity_bitmap(shingles, width) for shingles in shingle_hashes])

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        union = total_size - overlap
        return (overlap > 0) & (
            overlap * threshold.denominator >= union * threshold.numerator
        )

    def matches(row: int, candidates: np.ndarray) -> np.ndarray:
        total_size = sizes[row] + sizes[candidates]
        min_difference = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        may_match = meets_threshold((total_size - min_difference) // 2, total_size)
        in_row = np.zeros(len(vocabulary), bool)
        overlap = np.zeros(len(candidates), np.int64)
        in_row[shingle_sets[row]] = True
        overlap[may_match] = [
            np.count_nonzero(in_row[shingle_sets[candidate]])
            for candidate in candidates[may_match]
        ]
        return meets_threshold(overlap, total_size)

    return matches


def _parity_bitmap(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return ``width`` 64-bit words, with each bit set if an odd number of shingles hash to it."""
    counts = np.bincount(
        (shingles >> 32).view(np.int64) % (64 * width), minlength=64 * width
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)


def _decode_signatures(signatures: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), SIGNATURE_DTYPE).reshape(
        -1, NUM_PERMUTATIONS
    )
