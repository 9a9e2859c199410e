import random

import numpy as np
import pytest

from tallyhouse.llm import hashing, substring_dedup
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_rows
from tests.llm.corpus import create_documents_df, prose


def brute_force_substring_dedup(rows, window_size):
    seen, expected = set(), []
    for doc_id, text in sorted(rows):
        words = text.split()
        windows = [
            tuple(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            n + k
            for n, window in enumerate(windows)
            if window in seen
            for k in range(window_size)
        }
        retained_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        expected.append(
            (doc_id, len(words), len(removed_positions), " ".join(retained_words))
        )
        seen.update(windows)
    return expected


@pytest.mark.parametrize("options", [{}, {"chunk_bytes": 1000, "bits_per_pass": 2}])
def test_single_and_multi_pass_match_brute_force(spark, options):
    doc_ids = random.Random(1).sample(range(-(2**61), 2**61), 200)
    rows = [
        (n, prose(n, n % 90, vocabulary=7) + " a common way to end" * (n % 3))
        for n in doc_ids
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=5, **options
    )
    assert_rows(result_df.drop("removed"), brute_force_substring_dedup(rows, 5))


@pytest.mark.parametrize("bits_per_pass", [12, 5])
def test_routing_separates_windows_with_colliding_hashes(
    spark, monkeypatch, bits_per_pass
):
    def fake_word_hashes(words):
        return np.array(list(map(int, words)), np.uint64)

    for module in hashing, substring_dedup:
        monkeypatch.setattr(module, "word_hashes", fake_word_hashes)
    # Force a hash collision across all texts: the two words' contributions cancel out.
    base = hashing.window_hashes([b"0", b"1"], 2).item()
    texts = [f"{base * n % 2**64} {-n % 2**64}" for n in (1, 2, 3, 4, 5, 3)]
    assert len({hashing.window_hashes(text.split(), 2).item() for text in texts}) == 1
    result_df = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts)),
        window=2,
        chunk_bytes=1,
        bits_per_pass=bits_per_pass,
    )
    assert_rows(result_df.filter("n_removed > 0").select("doc_id"), [(5,)])


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = [(1, "a b c d"), (2, "p q r"), (3, "x a b c d p q r y a b c")]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=3
    ).filter("doc_id = 3")
    assert tuple(result_df.first()) == (3, 12, 10, [(1, 8), (9, 12)], "x y")


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "a b c"),
        (3, "a\tb\nc a b c"),
        (3, "a\tb\nc a b c"),
    ]
    rows += [
        (4, "A b c"),
        (5, "é\N{NO-BREAK SPACE}x a b c"),
        (6, long_text),
        (7, long_text + " end"),
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=3
    ).drop("removed")
    assert_rows(
        result_df,
        [
            (1, 0, 0, ""),
            (2, 0, 0, ""),
            (None, 3, 0, "a b c"),
            *[(3, 6, 0, "a b c a b c")] * 2,
        ]
        + [(4, 3, 0, "A b c"), (5, 4, 3, "é\N{NO-BREAK SPACE}x")]
        + [(6, 200_000, 0, long_text), (7, 200_001, 200_000, "end")],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
