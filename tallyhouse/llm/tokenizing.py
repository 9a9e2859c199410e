"""Tokenize text with a pretrained vocabulary: ``tokenizers`` for .json, SentencePiece for .model.

No BOS, EOS or other special tokens are added, and there is no truncation or padding. Special token
strings within a text get the library's default handling.
"""

import hashlib
import json
import os
import string
import struct
from collections.abc import Callable, Sequence
from itertools import islice
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tallyhouse.llm.tasks import to_binary_array

TOKEN_DTYPE = np.dtype("<u4")

Encoder = Callable[[Sequence[bytes]], list[np.ndarray]]

_LIBRARIES = {".json": tokenizers, ".model": sentencepiece}

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64
_BLANKS, _STOPS = b" \n", b".,;:!?"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BEFORE_PAIR, _INSIDE_PAIR = 1, 2
# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"


class Vocabulary(NamedTuple):
    """Tokenizer file contents, serialized with the job so executors don't need a local copy."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a file, resolving relative names against ``directory`` (default: $TOKENIZER_DIR)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of the file contents and the tokenizer library's name and version."""
        library = _LIBRARIES[self.suffix]
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def encoder(self) -> Encoder:
        """Return a function that encodes UTF-8 texts as token ids."""
        if self.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return _make_per_text_encoder(model.encode)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        config = json.loads(self.content)
        if not _supports_per_word_encoding(config):
            return _make_per_text_encoder(encode)
        tokenize = tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            """Encode a word, skipping pre-tokenization if it consists of ASCII letters."""
            if word.isascii() and word.removeprefix(" ").isalpha():
                return [
                    token.id for token in tokenize(word.replace(" ", _BYTE_LEVEL_SPACE))
                ]
            return encode(word)

        return _CachedWordEncoder(
            encode_word, [token["content"] for token in config["added_tokens"]]
        )


def _make_per_text_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    return lambda texts: [
        np.array(encode(text.decode(errors="replace")), TOKEN_DTYPE) for text in texts
    ]


def _supports_per_word_encoding(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, whose tokens never span our word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].isalpha()
            or set(token["content"].encode()) & set(_BLANKS + _STOPS)
            for token in config["added_tokens"]
        )
    )


class _CachedWordEncoder:
    """Encoder that caches token ids per word, several times faster than encoding whole texts.

    Texts are split only where the byte-level regex splits them regardless of context: before the
    last space or newline preceding a word, and between a letter and punctuation in ``_STOPS``.
    """

    def __init__(
        self, encode: Callable[[str], list[int]], special_tokens: Sequence[str]
    ):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        ambiguous = {
            *_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in special_tokens),
        }
        # Lookup tables of the split types each byte allows as the first or second byte of a pair.
        first_flags, second_flags = np.zeros((2, 256), np.uint8)
        first_flags[list(_BLANKS)] = _BEFORE_PAIR
        second_flags[
            [byte for byte in range(ord("!"), 256) if byte not in ambiguous]
        ] = _BEFORE_PAIR
        first_flags[list(string.ascii_letters.encode())] = _INSIDE_PAIR
        second_flags[list(_STOPS)] |= _INSIDE_PAIR
        self._allowed = first_flags.tobytes(), second_flags.tobytes()

    def __call__(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        content = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        word_bounds = self._word_bounds(content, text_bounds)
        words = to_binary_array(
            np.frombuffer(content, np.uint8), word_bounds
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        distinct_encodings = [
            self._known.get(word) or self._learn(word) for word in distinct_words
        ]
        encoded_words = pa.array(distinct_encodings, pa.large_binary()).take(
            words.indices
        )
        _, offsets, token_ids = encoded_words.buffers()
        text_ends = np.frombuffer(offsets, np.int64)[
            word_bounds.searchsorted(text_bounds[1:])
        ]
        if len(self._known) > _MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        return np.split(
            np.frombuffer(token_ids, TOKEN_DTYPE), text_ends // TOKEN_DTYPE.itemsize
        )[:-1]

    def _word_bounds(self, content: bytes, text_bounds: np.ndarray) -> np.ndarray:
        first, second = (
            np.frombuffer(content.translate(table), np.uint8) for table in self._allowed
        )
        split_types = first[:-1] & second[1:]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = split_types == _BEFORE_PAIR
        # Ignore byte pairs that span two texts.
        is_boundary[text_bounds - 1] = False
        is_boundary[1:-1] |= split_types == _INSIDE_PAIR
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, word: bytes) -> bytes:
        token_ids = self._encode(word.decode(errors="replace"))
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = packed_ids
        return packed_ids
