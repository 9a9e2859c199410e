"""Language identification and segmentation of mixed-language text.

Each word's script determines its candidate languages, which are scored by character n-gram
frequency. The Viterbi algorithm then finds the best label sequence for the text, applying a penalty
for each language switch.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, isnotnull

from tallyhouse.llm.frames import select_id_and_content, to_utf8_bytes
from tallyhouse.llm.scripts import MAX_NGRAM_LENGTH, SCRIPT_COUNT, Alphabet, Words
from tallyhouse.llm.tasks import Rows, chunk_rows, map_rows, cache_per_worker

UNDETERMINED = "und"

# The model is capped at 2^24 weights (64 MB), so more languages mean fewer hash buckets for each.
MODEL_BITS = 24
NGRAM_BITS = 18
# Minimum fraction of a language's words in a script for it to be a candidate for that script.
MIN_SCRIPT_SHARE = 0.01
# Cap on one word's evidence against a language, so a name or URL doesn't create its own span.
MAX_WORD_EVIDENCE = 10.0

_SMOOTHING = 1e-7
_BYTES_PER_CHUNK = 3 << 20
_SCORES_PER_CHUNK = 24 << 20


class LanguageModel(NamedTuple):
    """Per-language log priors and log-probabilities of scripts and hashed n-grams."""

    languages: list[str]
    priors: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Return a word-by-language score matrix, with -inf where the script excludes a language."""
        bits = len(self.grams).bit_length() - 1
        letter_scores = sum(
            self.grams.take(hashes, axis=0) for hashes in words.grams(bits)
        )
        scores = (
            np.add.reduceat(letter_scores, words.spelling_starts) / MAX_NGRAM_LENGTH
        )
        scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), -MAX_WORD_EVIDENCE
        )
        return scores.take(words.spellings, axis=0) + self.scripts.take(
            words.scripts, axis=0
        )


def train_language_model(
    docs: DataFrame, *, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train a model from script and n-gram counts over all labelled rows, including duplicates."""
    label = col(label_column).cast("string").alias("label")
    examples = docs.select(label, to_utf8_bytes(col(text_column))).filter(
        isnotnull("label")
    )
    doc_counts = dict(sorted(examples.groupBy("label").count().collect()))
    languages = list(doc_counts)
    bits = min(NGRAM_BITS, MODEL_BITS - len(languages).bit_length())
    get_alphabet = cache_per_worker(docs.sparkSession, Alphabet)
    partial_counts = map_rows(
        examples,
        partial(_count_features, get_alphabet, languages, bits),
        "cells array<int>, counts array<bigint>",
    )
    cells = partial_counts.select(inline(arrays_zip("cells", "counts")))
    totals = cells.groupBy("cells").agg(F.sum("counts").alias("counts")).toArrow()
    counts = np.zeros((len(languages), SCRIPT_COUNT + (1 << bits)), np.float32)
    counts.flat[totals["cells"].to_numpy()] = totals["counts"].to_numpy()

    uses_script = _normalize_counts(counts[:, :SCRIPT_COUNT]) >= MIN_SCRIPT_SHARE
    candidates = uses_script | ~uses_script.any(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        np.log(
            [count / sum(doc_counts.values()) for count in doc_counts.values()],
            dtype=np.float32,
        ),
        np.where(candidates, 0, -np.inf).astype(np.float32),
        np.log(_normalize_counts(counts[:, SCRIPT_COUNT:]) + _SMOOTHING),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = 12.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Predict each document's language and language spans, without a shuffle.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row. Each span gives the ``lang``
    of the characters from ``start`` to ``end`` (exclusive). The prediction is the language whose
    spans contain the most letters, with ties broken alphabetically. The score is that language's
    fraction of all letters, with each span weighted by its confidence.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. A script that no language uses leaves all languages as candidates. Ids
    are passed through, so they may be null or duplicated. Empty input gives empty output.
    """
    get_tools = cache_per_worker(docs.sparkSession, lambda: (Alphabet(), model))
    return map_rows(
        select_id_and_content(docs, id_column, text_column),
        partial(_identify_partition, get_tools, switch_penalty),
        "doc_id bigint, lang_pred string, score double,"
        " spans array<struct<start: bigint, end: bigint, lang: string>>",
    )


def viterbi(
    scores: np.ndarray, text_bounds: np.ndarray, priors: np.ndarray, penalty: float
) -> list[list[tuple[int, int, int]]]:
    """Decode each text's best label sequence as runs of (start word, exclusive end word, label).

    Decoding is vectorised across texts, one word per step. With a uniform switch penalty, a path
    either keeps its label or switches from the best path so far, so backtracking only needs each
    word's best label and the start of its run.
    """
    lengths = np.diff(text_bounds)
    longest_first = np.argsort(-lengths)
    text_starts = text_bounds[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    path_scores = np.tile(priors - priors.max(), (len(text_starts), 1))
    run_starts = np.tile(text_starts[:, None], (1, len(priors)))
    best_label, best_run_start = np.zeros((2, len(scores)), np.intp)
    row_indices = np.arange(len(text_starts))
    for step, count in enumerate(active_counts.tolist()):
        word_indices = text_starts[:count] + step
        path_scores = path_scores[:count]
        run_starts = run_starts[:count]
        np.copyto(run_starts, word_indices[:, None], where=path_scores < -penalty)
        np.maximum(path_scores, -penalty, out=path_scores)
        path_scores += scores.take(word_indices, axis=0)
        best = row_indices[:count], path_scores.argmax(axis=1)
        best_label[word_indices], best_run_start[word_indices] = (
            best[1],
            run_starts[best],
        )
        path_scores -= path_scores[best][:, None]

    runs_by_text = []
    for start, end in pairwise(text_bounds.tolist()):
        runs = []
        while end > start:
            runs.append((int(best_run_start[end - 1]), end, int(best_label[end - 1])))
            end = runs[-1][0]
        runs_by_text.append(runs[::-1])
    return runs_by_text


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to per-language relative frequencies, transposed to (feature, language)."""
    return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).T.copy()


def _extract_words(alphabet: Alphabet, contents: Sequence[bytes]) -> Words:
    texts = (content.decode(errors="replace") for content in contents)
    return alphabet.words(
        [text if any(map(str.isalpha, text)) else "" for text in texts]
    )


def _count_features(
    get_alphabet: Callable[[], Alphabet], languages: list[str], bits: int, rows: Rows
) -> Rows:
    """Pre-aggregate feature counts per partition, so each task shuffles only one table."""
    counts = np.zeros((len(languages), SCRIPT_COUNT + (1 << bits)), np.int64)
    for chunk in chunk_rows(rows, _BYTES_PER_CHUNK):
        for language in {label for label, _ in chunk}:
            words = _extract_words(
                get_alphabet(), [text for label, text in chunk if label == language]
            )
            lengths = np.diff(words.spelling_starts, append=len(words.letters))
            occurrences = np.bincount(words.spellings).repeat(lengths)
            language_counts = counts[languages.index(language)]
            language_counts[:SCRIPT_COUNT] += np.bincount(
                words.scripts, minlength=SCRIPT_COUNT
            )
            for hashes in words.grams(bits):
                np.add.at(language_counts[SCRIPT_COUNT:], hashes, occurrences)
    cells = np.flatnonzero(counts)
    yield cells.astype(np.int32), counts.flat[cells]


def _identify_partition(
    get_tools: Callable[[], tuple[Alphabet, LanguageModel]], penalty: float, rows: Rows
) -> Rows:
    alphabet, model = get_tools()
    for chunk in chunk_rows(
        rows, min(_BYTES_PER_CHUNK, _SCORES_PER_CHUNK // (len(model.priors) + 1))
    ):
        doc_ids, contents = zip(*chunk, strict=True)
        words = _extract_words(alphabet, contents)
        if not model.languages or not len(words.starts):
            yield from ((doc_id, UNDETERMINED, 0.0, []) for doc_id in doc_ids)
            continue
        scores = model.word_scores(words)
        runs_by_text = viterbi(scores, words.text_bounds, model.priors, penalty)
        for doc_id, runs in zip(doc_ids, runs_by_text, strict=True):
            yield doc_id, *_build_prediction(model, words, scores, runs)


def _build_prediction(
    model: LanguageModel,
    words: Words,
    scores: np.ndarray,
    runs: list[tuple[int, int, int]],
) -> tuple[str, float, list[tuple[int, int, str]]]:
    if not runs:
        return UNDETERMINED, 0.0, []
    letter_counts, weighted_counts = np.zeros((2, len(model.languages)))
    spans = []
    for start, end, label in runs:
        log_scores = scores[start:end].sum(axis=0) + model.priors
        length = (words.ends[start:end] - words.starts[start:end]).sum()
        odds = np.exp(log_scores - log_scores.max())
        letter_counts[label] += length
        weighted_counts[label] += length * float(odds[label] / odds.sum())
        spans.append(
            (int(words.starts[start]), int(words.ends[end - 1]), model.languages[label])
        )
    best_label = letter_counts.argmax()
    return (
        model.languages[best_label],
        float(weighted_counts[best_label] / letter_counts.sum()),
        spans,
    )
