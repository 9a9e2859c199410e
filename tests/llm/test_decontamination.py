import random
from itertools import combinations

import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    create_documents_df,
    replace_words,
    prose,
    table,
)

ITEM_LAYOUT = {"item_id": "bigint", "text": "string"}


@pytest.mark.parametrize("width, substitutions", [(13, 0), (13, 2), (8, 1), (20, 4)])
def test_seed_masks_tolerate_substitutions_at_any_position(width, substitutions):
    masks = SeedFamily(width, substitutions).masks()
    for positions in combinations(range(width), substitutions):
        assert not masks[:, list(positions)].any(axis=1).all()


@pytest.mark.parametrize("filter_bits", [7, decontamination.MAX_FILTER_BITS])
def test_matches_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(1)
    items = [(n, prose(n, 20)) for n in range(5)]
    rows, expected = [], []
    for n in range(60):
        passage = replace_words(items[n % 5][1], rng.sample(range(20), n % 9))
        words = f"{prose(100 + n, n % 7)} {passage} {prose(200 + n, n % 4)}".split()
        matches = [
            (item_id, start)
            for item_id, item_text in items
            for start in range(len(words) - 12)
            for item_start in range(8)
            if sum(
                map(
                    str.__ne__,
                    words[start : start + 13],
                    item_text.split()[item_start : item_start + 13],
                )
            )
            <= 2
        ]
        matched_positions = {start + k for _, start in matches for k in range(13)}
        rows.append((n, " ".join(words)))
        expected.append(
            (
                n,
                bool(matches),
                len(matched_positions),
                sorted({item_id for item_id, _ in matches}),
            )
        )
    assert 10 < sum(row[1] for row in expected) < 50
    result_df = find_benchmark_overlaps(
        create_documents_df(spark, rows), table(spark, items, ITEM_LAYOUT)
    )
    assert_rows(result_df.drop("spans"), expected)


def test_handles_edge_case_rows(spark):
    question, short_item = prose(1, 15), prose(2, 9)
    items = [
        (2, question),
        (1, question),
        (None, short_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "too short"),
        (6, replace_words(short_item, [2, 5])),
    ]
    contaminated_rows = [
        (None, question.upper().replace(" ", ",\n")),
        (4, f"{prose(3, 200_000)} {question}"),
    ]
    contaminated_rows += [(5, replace_words(short_item, [2]))] * 2
    docs_df = create_documents_df(spark, clean_rows + contaminated_rows)
    benchmark_df = table(spark, items, ITEM_LAYOUT)
    result_rows = (
        find_benchmark_overlaps(docs_df, benchmark_df)
        .filter("contaminated")
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, result_rows)) == [
        (None, True, 15, [1], [(0, 15)]),
        (4, True, 15, [1], [(200_000, 200_015)]),
        *[(5, True, 9, [], [(0, 9)])] * 2,
    ]
    assert_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, *COLLIDING_COLUMN_NAMES) for row in clean_rows],
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, prose(1, 20))]
    assert find_benchmark_overlaps(
        create_documents_df(spark, []), table(spark, rows, ITEM_LAYOUT)
    ).isEmpty()
    result_df = find_benchmark_overlaps(
        create_documents_df(spark, rows), table(spark, [], ITEM_LAYOUT)
    )
    assert_rows(result_df, [(1, False, 0, [], [])])
