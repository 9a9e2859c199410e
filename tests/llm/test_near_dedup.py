import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import near_dedup
from tallyhouse.llm.linking import spanning_links
from tallyhouse.llm.minhash import (
    NUM_PERMUTATIONS,
    SIGNATURE_DTYPE,
    HammingIndex,
    hash_shingles,
    compute_signature,
    similar_enough,
)
from tallyhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    create_documents_df,
    replace_words,
    prose,
)


def brute_force_near_dedup(rows, shingle_size, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, 1))
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
            >= threshold
        ):
            min_root, max_root = sorted([component[a], component[b]])
            component = {
                n: min_root if root == max_root else root
                for n, root in component.items()
            }
    return [(n, len(shingles[n]), component[n], n == component[n]) for n in shingles]


@given(st.sampled_from([2, 5, 6, 10]), st.permutations(range(NUM_PERMUTATIONS)))
def test_signatures_within_hamming_radius_share_a_key(chunk_length, positions):
    index = HammingIndex(chunk_length)
    signature = np.arange(NUM_PERMUTATIONS, dtype=SIGNATURE_DTYPE)
    # The worst case has two mismatches in every chunk but one.
    worst_case = [position for position in positions if position % chunk_length < 2][1:]
    for mismatches in (positions[: index.radius], worst_case):
        perturbed = signature.copy()
        perturbed[mismatches] += 1000
        keys = index.keys([signature.tobytes(), perturbed.tobytes()])
        assert len(mismatches) == index.radius and set(keys[0]) & set(keys[1])


def test_signature_distances_follow_binomial_distribution():
    distances = []
    for seed in range(400):
        words = [f"s{seed}w{n}".encode() for n in range(200)]
        signatures = [
            compute_signature(hash_shingles(b" ".join(part), 1))
            for part in (words[:185], words[15:])
        ]
        distances.append(
            np.count_nonzero(
                np.subtract(*(np.frombuffer(s, SIGNATURE_DTYPE) for s in signatures))
            )
        )
    assert np.mean(distances) == pytest.approx(NUM_PERMUTATIONS * 0.15, abs=0.7)
    assert np.std(distances) == pytest.approx(
        (NUM_PERMUTATIONS * 0.15 * 0.85) ** 0.5, abs=0.5
    )
    assert max(distances) <= HammingIndex.for_similarity(0.85, 1e-5).radius


@given(
    st.lists(st.sets(st.integers(0, 24)), min_size=2, max_size=8),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
)
def test_bitmap_filter_has_no_false_negatives(shingle_sets, threshold):
    is_similar = similar_enough(
        threshold,
        1,
        [" ".join(map(str, shingles)).encode() for shingles in shingle_sets],
    )
    for row_index, shingles in enumerate(shingle_sets):
        expected = [
            len(shingles & other) >= max(threshold * len(shingles | other), 1)
            for other in shingle_sets
        ]
        assert is_similar(row_index, np.arange(len(shingle_sets))).tolist() == expected


def test_long_revision_chain_produces_small_candidate_groups(spark, monkeypatch):
    max_group_sizes = []

    def spy_spanning_links(members_df, *args):
        max_group_sizes.append(
            members_df.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return spanning_links(members_df, *args)

    monkeypatch.setattr(near_dedup, "spanning_links", spy_spanning_links)
    # An 8-word shift gives 85% Jaccard similarity; the 11-word shift after every 100 texts gives 79%.
    words = prose(1, 9000).split()
    offsets = [8 * n + 3 * (n // 100) for n in range(1000)]
    rows = [
        (n, " ".join(words[offset : offset + 100])) for n, offset in enumerate(offsets)
    ]
    rows += [(1000 + n, replace_words(prose(2, 100), [n])) for n in range(3)]
    result_df = find_near_duplicates(create_documents_df(spark, rows), block_size=8)
    assert_rows(result_df, [(n, 96, n - n % 100, n % 100 == 0) for n, _ in rows])
    assert max(max_group_sizes) < 20


def test_groups_exceeding_block_size_match_brute_force(spark):
    rng = random.Random(1)
    base_text = prose(1, 150)
    chain_text = prose(2, 150)
    # Many pairs of these texts fall just above or just below the similarity threshold.
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(1, 6)), f"m{n}_")
        for n in range(70)
    ]
    texts += [replace_words(chain_text, range(0, 12 * n, 4)) for n in range(12)]
    texts += [prose(3, 60) + " " + prose(10 + n, 25) for n in range(30)]
    texts += [
        prose(4, 22),
        " ".join(prose(4, 22).split()[:19]),
        "Two words",
        "two\nWORDS",
        "two",
    ]
    texts += ["É a b", "é a b", base_text, base_text]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    docs_df = create_documents_df(spark, rows)
    result_df = find_near_duplicates(
        docs_df, words_per_shingle=3, threshold=0.85, block_size=6
    )
    assert_rows(result_df, brute_force_near_dedup(rows, 3, Fraction(85, 100)))


def test_handles_edge_case_rows(spark):
    long_text = prose(5, 200_000)
    retained_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (6, long_text),
    ]
    docs_df = create_documents_df(
        spark, [*retained_rows, (5, "A B"), (7, replace_words(long_text, [9, 199_999]))]
    )
    assert_rows(
        drop_near_duplicates(docs_df),
        [(*row, *COLLIDING_COLUMN_NAMES) for row in retained_rows],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
