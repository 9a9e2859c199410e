import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import assemble_sequences, solve_subset_sum, pack_documents
from tallyhouse.llm.tokenizing import TOKEN_DTYPE, Vocabulary
from tests.comparing import assert_rows
from tests.llm.corpus import create_documents_df, make_reference_encoder, prose

BYTE_LEVEL_VOCABULARY = Vocabulary.load("byte_bpe_50k.json")


def ids_of(row):
    return np.frombuffer(row.ids, TOKEN_DTYPE).tolist()


def packed_sequence_lengths(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(ids_of(piece)) > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    candidates = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    selected_lengths = solve_subset_sum(length_counts.items(), capacity)
    assert sum(selected_lengths) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert Counter(selected_lengths) <= Counter(length_counts)


def test_pieces_reconstruct_documents_regardless_of_partitioning(spark):
    rng = random.Random(1)
    encode = make_reference_encoder(BYTE_LEVEL_VOCABULARY)
    rows = [(n, prose(n, rng.randrange(60))) for n in range(400)]
    rows += [(400, None), (401, ""), (None, "no id"), (402, prose(0, 50_000))]
    options = {"end_id": 1, "capacity": 128, "pool_bytes": 100_000}
    pieces = pack_documents(
        create_documents_df(spark, rows), BYTE_LEVEL_VOCABULARY, **options
    ).collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += ids_of(piece)
    assert tokens_by_doc == {n: [*encode(text or ""), 1] for n, text in rows}
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert np.mean(packed_sequence_lengths(pieces, 128)) > 127
    assert_rows(
        pack_documents(
            create_documents_df(spark, rows[::-1], 1), BYTE_LEVEL_VOCABULARY, **options
        ),
        pieces,
    )


def test_documents_that_pack_exactly_are_not_split(spark):
    # Greedy longest-first packing would put 5 and 4 together and need a third sequence.
    rows = [(n, " a" * (length - 1)) for n, length in enumerate([5, 4, 4, 3, 2, 2])]
    pieces = pack_documents(
        create_documents_df(spark, rows), BYTE_LEVEL_VOCABULARY, end_id=1, capacity=10
    ).collect()
    assert len(pieces) == 6 and packed_sequence_lengths(pieces, 10) == [10, 10]


def test_duplicate_rows_too_long_to_share_a_sequence_are_split(spark):
    docs_df = create_documents_df(spark, [(7, " a" * 69)] * 50)
    pieces = pack_documents(
        docs_df, BYTE_LEVEL_VOCABULARY, end_id=1, capacity=100, max_slack=0
    ).collect()
    assert packed_sequence_lengths(pieces, 100) == [100] * 35


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    docs_df = create_documents_df(
        spark, [(1, " a a a"), (2, " a a"), (3, " a a"), (4, " a")]
    )
    pieces_df = pack_documents(docs_df, BYTE_LEVEL_VOCABULARY, end_id=1, capacity=5)
    sequences = (
        assemble_sequences(pieces_df, pad_id=9, capacity=5)
        .orderBy("n_tokens")
        .collect()
    )
    (a_id,) = make_reference_encoder(BYTE_LEVEL_VOCABULARY)(" a")
    assert list(map(ids_of, sequences)) == [
        [a_id, a_id, 1, 9, 9],
        [a_id, a_id, a_id, 1],
        [a_id, a_id, 1, a_id, 1],
    ]
    assert [row.doc_ids for row in sequences] == [[2], [1], [3, 4]]


def test_handles_empty_input(spark):
    assert pack_documents(
        create_documents_df(spark, []), BYTE_LEVEL_VOCABULARY, end_id=1
    ).isEmpty()
