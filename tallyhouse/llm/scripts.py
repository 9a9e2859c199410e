"""Split text into single-script words and extract character n-gram features."""

import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.tasks import to_binary_array

# Inclusive Unicode ranges of the major scripts. All other letters share one fallback script id.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
# Script id 0 is reserved for non-word characters, and the last id for unlisted letters.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
MAX_NGRAM_LENGTH = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_END = bytes(4)


class Words(NamedTuple):
    """The words in a batch of texts, in order, with dictionary-encoded spellings."""

    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    spellings: np.ndarray
    letters: np.ndarray

    @property
    def spelling_starts(self) -> np.ndarray:
        """The start offset of each zero-terminated spelling in ``letters``."""
        return np.flatnonzero(np.roll(self.letters, 1) == 0)

    def grams(self, bits: int) -> list[np.ndarray]:
        """Return, for each n, the hashes of the n-grams ending at each position in ``letters``."""
        continues_word = np.roll(self.letters, 1) != 0
        hashes = np.zeros_like(self.letters)
        hashes_by_length = []
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = (
                np.roll(hashes, 1) * continues_word + self.letters + (length << 21)
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            hashes_by_length.append(hashes * _HASH_MULTIPLIER >> 32 - bits)
        return hashes_by_length


class Alphabet:
    """Script and lowercase lookup tables by code point. Unicode marks count as word characters."""

    def __init__(self):
        characters = "".join(map(chr, range(sys.maxunicode + 1)))
        categories = map(unicodedata.category, characters)
        is_word_char = np.fromiter(
            (category[0] in "LM" for category in categories), bool, len(characters)
        )
        scripts = np.full(len(characters), SCRIPT_COUNT - 1, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in ranges:
                scripts[first : last + 1] = script_id
        self._scripts = scripts * is_word_char
        self._lower = np.zeros(len(characters), np.uint32)
        self._lower[is_word_char] = [
            ord(chr(code_point).lower()[0])
            for code_point in np.flatnonzero(is_word_char)
        ]

    def words(self, texts: Sequence[str]) -> Words:
        """Split texts into words. ``starts`` and ``ends`` are character offsets in each text."""
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        scripts = self._scripts.take(code_points)
        run_starts = np.flatnonzero(scripts != np.roll(scripts, 1))
        word_runs = np.flatnonzero(scripts[run_starts])
        starts = run_starts[word_runs]
        ends = run_starts[word_runs + 1]

        word_bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        encoded_words = to_binary_array(
            self._lower.take(code_points[scripts != 0]), word_bounds
        ).dictionary_encode()
        unique_words = encoded_words.dictionary.to_numpy(zero_copy_only=False)
        letters = np.frombuffer(_WORD_END.join([*unique_words, b""]), np.uint32)

        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        text_bounds = starts.searchsorted(text_starts)
        text_offsets = text_starts[:-1].repeat(np.diff(text_bounds))
        spellings = encoded_words.indices.to_numpy()
        return Words(
            text_bounds,
            starts - text_offsets,
            ends - text_offsets,
            scripts[starts],
            spellings,
            letters,
        )
