"""64-bit hashing of words and sliding word windows. All arithmetic is modulo 2^64."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Any odd number has an inverse modulo 2^64; this one is 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return the Rabin-Karp hash of each window of ``width`` words, indexed by start position."""
    return rolling_hashes(word_hashes(words), width)


def rolling_hashes(
    hashes: np.ndarray, width: int, base: int = _HASH_BASE
) -> np.ndarray:
    """Compute the polynomial hash of each window of ``width`` hashes. ``base`` must be odd.

    Each hash is the difference of two prefix sums, rescaled to remove the window's offset, so the
    cost is independent of the width.
    """
    num_windows = len(hashes) - width + 1
    if num_windows < 1:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(base, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * _powers(
        pow(base, -1, 1 << 64), num_windows
    )


def odd_multipliers(count: int, salt: str) -> np.ndarray:
    """Generate deterministic pseudorandom odd multipliers, each permuting the hash space."""
    return word_hashes(
        [f"{salt} {index}".encode() for index in range(count)]
    ) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
