"""A small byte-level convolutional network for binary document classification.

Text is split into overlapping chunks so that every ``WIDTH``-byte window falls within a chunk.
Each filter is max-pooled over the chunk, and a hidden layer maps the pooled values to a chunk
embedding. The output layer scores the mean- and max-pooled embeddings of all chunks.

Filters can't compare bytes with each other, so bytes that continue a repeat of recent text are
replaced with a special repeat token. This lets the model detect repetition regardless of content.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WIDTH = 6
STRIDE = 256
FILTERS = 32
HIDDEN = 16

# Special tokens beyond the 256 byte values: padding (``_OUTSIDE``) and repeat (``_ECHO``). The
# latter replaces the last byte of a 4-gram also seen at most ``_REPEAT_LOOKBACK`` bytes earlier.
_OUTSIDE, _ECHO = 256, 257
_REPEAT_LOOKBACK = 32
_CHUNKS_PER_BATCH = 8

_DOCS_PER_LABEL = 16
_CHUNKS_PER_DOC = 4
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.001


def chunk_text_bytes(content: bytes) -> np.ndarray:
    """Split text into overlapping chunks, one per row. The last is shifted back to be full size."""
    tokens = np.full(max(len(content) + 2, STRIDE + WIDTH - 1), _OUTSIDE, np.uint16)
    tokens[1 : len(content) + 1] = np.frombuffer(content, np.uint8)
    tokens[4 + _find_local_repeats(content)] = _ECHO
    windows = sliding_window_view(tokens, STRIDE + WIDTH - 1)
    return windows[[*range(0, len(windows) - 1, STRIDE), -1]]


class ByteConvNet(NamedTuple):
    """The network's weights, about 200 KB."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialize random weights and a zero output layer, so every prediction is 0.5."""
        weights = (
            rng.normal(0, 0.02, (WIDTH, _ECHO + 1, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros((2, HIDDEN)),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: Sequence[int], num_steps: int, seed: int
    ) -> Self:
        """Train the network by minimizing log loss with Adam.

        Each step samples a class-balanced mini-batch of texts and a few random chunks from each.
        """
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        doc_chunks = [chunk_text_bytes(text) for text in texts]
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        class_indices = [
            np.flatnonzero(np.equal(labels, label)) for label in sorted(set(labels))
        ]
        for step in range(1, num_steps + 1 if texts else 0):
            batch_idx = np.concatenate(
                [rng.choice(idx, _DOCS_PER_LABEL) for idx in class_indices]
            )
            batch = [
                rng.permutation(doc_chunks[i])[:_CHUNKS_PER_DOC] for i in batch_idx
            ]
            grads = model.gradients(batch, [labels[i] for i in batch_idx])
            lr = _LEARNING_RATE * min(1, 2 * (1 - step / num_steps))
            for param, grad, m, v in zip(
                model, grads, exp_avgs, exp_avg_sqs, strict=True
            ):
                grad += _WEIGHT_DECAY * param
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                denom = np.sqrt(v / (1 - 0.99**step)) + 1e-6
                param -= lr * m / (1 - 0.9**step) / denom
        return model

    def probability(self, content: bytes) -> float:
        """Predict the probability of label 1 from the full text."""
        pooled = [
            self._convolve(batch).max(axis=0)
            for batch in _batch_chunks(chunk_text_bytes(content))
        ]
        return self._decide(self._describe(np.concatenate(pooled)))

    def gradients(self, documents: Sequence[np.ndarray], labels: Sequence[int]) -> Self:
        """Compute per-layer gradients of the mean log loss for a batch of chunked documents."""
        grads = self._make(np.zeros_like(param) for param in self)
        for chunks, label in zip(documents, labels, strict=True):
            conv_out = self._convolve(chunks)
            pooled = conv_out.max(axis=0)
            embeddings = self._describe(pooled)
            d_logit = (self._decide(embeddings) - label) / len(labels)
            grads.output[:] += d_logit * _mean_max_pool(embeddings)
            grads.output_bias[:] += d_logit

            d_embeddings = np.tile(
                d_logit * self.output[0] / len(chunks), (len(chunks), 1)
            )
            d_embeddings[embeddings.argmax(axis=0), np.arange(HIDDEN)] += (
                d_logit * self.output[1]
            )
            d_hidden = d_embeddings * (1 - embeddings**2)
            grads.hidden[:] += pooled.T @ d_hidden
            grads.hidden_bias[:] += d_hidden.sum(axis=0)

            offsets = np.arange(WIDTH)[:, None, None]
            argmax_ids = chunks[
                np.arange(len(chunks))[:, None], conv_out.argmax(axis=0) + offsets
            ]
            indices = offsets, argmax_ids, np.arange(FILTERS)
            np.add.at(
                grads.filters, indices, np.tile(d_hidden @ self.hidden.T, (WIDTH, 1, 1))
            )
        return grads

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return convolution outputs indexed by (position, chunk, filter).

        Each filter has one weight per token value and offset.
        """
        tokens = chunks.T.astype(np.intp, order="C")
        conv_out = self.filters[0].take(tokens[:STRIDE], axis=0)
        for offset in range(1, WIDTH):
            conv_out += self.filters[offset].take(
                tokens[offset : offset + STRIDE], axis=0
            )
        return conv_out

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def _decide(self, embeddings: np.ndarray) -> float:
        logit = float(
            (self.output * _mean_max_pool(embeddings)).sum() + self.output_bias[0]
        )
        return float(0.5 + 0.5 * np.tanh(logit / 2))


def _find_local_repeats(content: bytes) -> np.ndarray:
    """Return the start offsets of byte 4-grams that also occur within the lookback window."""
    num_ngrams = len(content) - 3
    if num_ngrams < 1:
        return np.empty(0, np.intp)
    padded = b"\xff" * _REPEAT_LOOKBACK + content
    ngrams = np.ndarray(
        _REPEAT_LOOKBACK + num_ngrams, np.uint32, padded, strides=(1,)
    ).copy()
    shifted = sliding_window_view(ngrams, num_ngrams)
    return np.flatnonzero((shifted[:-1] == shifted[-1]).any(axis=0))


def _mean_max_pool(embeddings: np.ndarray) -> np.ndarray:
    return np.stack([embeddings.mean(axis=0), embeddings.max(axis=0)])


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[i : i + _CHUNKS_PER_BATCH]
        for i in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]
