import hashlib

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import exact_dedup
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyhouse.llm.frames import fold_case_and_space, select_id_and_content
from tests.comparing import assert_rows
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, create_documents_df, prose

LONG_TEXT = prose(0, 200_000)
SHARED_PREFIX = "a shared beginning " * 5
SKEWED_ROWS = [
    (n, "the same" if n % 3 == 0 else f"{SHARED_PREFIX}{n % 170}") for n in range(600)
]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_spanning_range_partitions_match_brute_force(spark, keep, pick):
    ids_by_text = {
        text: [n for n, other_text in SKEWED_ROWS if other_text == text]
        for _, text in SKEWED_ROWS
    }
    expected = [
        (
            n,
            pick(ids_by_text[text]),
            len(ids_by_text[text]),
            n == pick(ids_by_text[text]),
            sha256_hex(text),
        )
        for n, text in SKEWED_ROWS
    ]
    docs_df = create_documents_df(spark, SKEWED_ROWS)
    assert_rows(find_exact_duplicates(docs_df, keep=keep), expected)
    expected_deduped = [
        (pick(doc_ids), text, *COLLIDING_COLUMN_NAMES)
        for text, doc_ids in ids_by_text.items()
    ]
    assert_rows(drop_exact_duplicates(docs_df, keep=keep), expected_deduped)


def test_skewed_group_is_spread_across_range_partitions(spark):
    content_df = select_id_and_content(
        create_documents_df(spark, SKEWED_ROWS), "doc_id", "text"
    )
    partitioned_df = exact_dedup._mark_duplicate_runs(
        content_df, col("content"), col("doc_id"), "smallest"
    )
    assert (
        max(
            row["count"] for row in partitioned_df.groupBy("range_no").count().collect()
        )
        < 50
    )


def test_handles_edge_case_rows(spark):
    rows = [(4, None), (5, ""), (None, "a"), (7, "a"), (7, "a"), (None, "b")]
    rows += [(1, LONG_TEXT), (2, LONG_TEXT + "."), (3, LONG_TEXT)]
    docs_df = create_documents_df(spark, rows)
    assert_rows(
        find_exact_duplicates(docs_df).drop("text_sha256"),
        [(4, 4, 2, True), (5, 4, 2, False), (None, None, 1, True)]
        + [(None, 7, 3, False), (7, 7, 3, True), (7, 7, 3, False)]
        + [(1, 1, 2, True), (2, 2, 1, True), (3, 1, 2, False)],
    )
    assert_rows(
        drop_exact_duplicates(docs_df).select("doc_id"),
        [(1,), (2,), (4,), (7,), (None,)],
    )


def test_texts_are_compared_after_normalising(spark):
    docs_df = create_documents_df(
        spark, [(1, " One\ttwo "), (2, "one two")]
    ).withColumnRenamed("text", "body")
    options = {"normalise": fold_case_and_space, "text_column": "body"}
    expected = [
        (1, 1, 2, True, sha256_hex("one two")),
        (2, 1, 2, False, sha256_hex("one two")),
    ]
    assert_rows(find_exact_duplicates(docs_df, **options), expected)
    assert_rows(
        drop_exact_duplicates(docs_df, **options).select("body"), [(" One\ttwo ",)]
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
