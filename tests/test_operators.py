"""Test the generic operators against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from tallyhouse.operators.checks import symmetric_difference
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.profiling import find_frequent_values
from tallyhouse.operators.quantiles import count_rows, exact_percentiles
from tallyhouse.operators.ranking import add_row_number, add_running_total
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.operators.similarity import edit_distance_join
from tallyhouse.operators.splitting import iter_distinct_values, split_by_range
from tallyhouse.session import create_literal_df
from tests.comparing import assert_rows

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


@pytest.fixture(params=["true", "false"], ids=["one slice", "many slices"])
def slicing(request, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", request.param)


@pytest.fixture
def keyed_rows():
    """Return key-value rows with distinct values and skewed keys, including a null key."""
    rng = random.Random(0)
    keys = rng.choices(["hot", "warm", None], [8, 1, 1], k=600) + ["single"]
    return list(zip(keys, rng.sample(range(-500, 500), len(keys)), strict=True))


def get_sorted_values(rows, key):
    return sorted(
        value for row_key, value in rows if row_key == key and value is not None
    )


@pytest.mark.usefixtures("slicing")
def test_running_total_continues_across_partitions(spark, keyed_rows):
    df = create_literal_df(spark, keyed_rows, KEY_VALUE_SCHEMA)
    result_df = add_running_total(df, ["key"], ["value"], F.abs("value"))
    expected = []
    for key in {key for key, _ in keyed_rows}:
        values = get_sorted_values(keyed_rows, key)
        running_totals = list(itertools.accumulate(map(abs, values)))
        expected += [
            (key, *pair, running_totals[-1])
            for pair in zip(values, running_totals, strict=True)
        ]
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("slicing")
def test_row_numbers_are_global_without_group_keys(spark, keyed_rows):
    result_df = add_row_number(
        create_literal_df(spark, keyed_rows, KEY_VALUE_SCHEMA),
        [],
        [desc("value")],
        "place",
    )
    sorted_rows = sorted(keyed_rows, key=lambda row: -row[1])
    assert_rows(
        result_df, [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    )


def test_row_numbers_continue_across_explicit_partitions(spark, keyed_rows):
    df = create_literal_df(spark, keyed_rows, KEY_VALUE_SCHEMA)
    range_id = floor(col("value") / 100)
    row_numbers = [
        get_sorted_values(keyed_rows, key).index(value) + 1 for key, value in keyed_rows
    ]
    assert_rows(
        add_row_number(df, ["key"], ["value"], "place", slice_no=range_id),
        [
            (*row, row_number)
            for row, row_number in zip(keyed_rows, row_numbers, strict=True)
        ],
    )


@pytest.mark.usefixtures("slicing")
def test_exact_percentiles_use_nearest_rank(spark, keyed_rows):
    rows = [(key, value // 9) for key, value in keyed_rows] + [
        ("hot", None),
        ("void", None),
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "max": 100}
    counts_df = count_rows(
        create_literal_df(spark, rows, KEY_VALUE_SCHEMA), "key", "value"
    )
    expected = []
    for key in {key for key, _ in rows}:
        values = get_sorted_values(rows, key) or [None]
        ranks = [
            math.ceil(percentile * len(values) / 100)
            for percentile in percentiles.values()
        ]
        expected.append((key, *(values[rank - 1] for rank in ranks)))
    assert_rows(exact_percentiles(counts_df, ["key"], "value", percentiles), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(rng.sample(range(100), 100)),
        *itertools.pairwise(range(-40, -1)),
        *((299, leaf) for leaf in range(200, 299)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)),
        *[(900, 900), (901, 902), (902, 901)],
    ]
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_literal_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert_rows(
        result_df,
        [
            (node, min(component))
            for node, component in components.items()
            if len(component) > 1
        ],
    )


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_returns_all_pairs_within_limit(spark, limit):
    rng = random.Random(limit)
    names = {"".join(rng.choices("aé𝔸", k=rng.randrange(10))) for _ in range(150)}
    left_df = create_literal_df(spark, [[name] for name in names], {"a": "string"})
    result_df = edit_distance_join(left_df, "a", left_df.toDF("b"), "b", limit)
    pairs = [(a, b, edits(a, b)) for a in names for b in names]
    assert_rows(result_df, [pair for pair in pairs if pair[2] <= limit])


def test_stratified_sample_meets_exact_quotas_regardless_of_row_order(
    spark, keyed_rows
):
    rows = [*keyed_rows, ("unnamed", None)]

    def draw_sample(input_rows):
        return stratified_sample(
            create_literal_df(spark, input_rows, KEY_VALUE_SCHEMA),
            "key",
            "value",
            one_in=7,
        )

    sample = draw_sample(rows).collect()
    stratum_sizes = Counter(key for key, _ in rows)
    quotas = {key: math.ceil(size / 7) for key, size in stratum_sizes.items()}
    assert Counter(row.key for row in sample) == quotas
    assert all(row.weight == stratum_sizes[row.key] / quotas[row.key] for row in sample)
    assert_rows(draw_sample(rows[::-1]), sample)


def test_finds_frequent_values_in_high_cardinality_data(spark):
    rows = (
        [("early", 0)] * 100
        + [(None, value) for value in range(1, 4802)]
        + [("late", -1)] * 99
    )
    result_df = find_frequent_values(
        create_literal_df(spark, rows, KEY_VALUE_SCHEMA), ["key", "value"], share=0.02
    )
    assert_rows(result_df, [("key", "early", 100, 5000), ("value", "0", 100, 5000)])


@pytest.mark.parametrize(
    "values",
    [[], [5] * 9, [1] * 50 + [2, 3], list(range(50)), [-(2**63), 2**63 - 1, 2**62 + 1]],
)
def test_split_by_range_returns_each_row_once_in_order(spark, values):
    df = create_literal_df(spark, [[value] for value in values], {"value": "bigint"})
    splits = [sorted(split_df.collect()) for split_df in split_by_range(df, "value", 3)]
    assert len(splits) == min(3, len(set(values)))
    assert [value for split in splits for (value,) in split] == sorted(values)


@pytest.mark.parametrize("count", [0, 6, 7])
def test_pagination_returns_all_distinct_non_null_values(spark, count):
    df = create_literal_df(
        spark, [[n] for n in [*range(count), None] * 2], {"value": "bigint"}
    )
    assert list(iter_distinct_values(df, "value", page_size=3)) == list(range(count))


def test_symmetric_difference_is_null_safe_and_ignores_duplicates(spark):
    old_df = create_literal_df(
        spark, [(None, 1), (None, 1), ("gone", 2), ("gone", 2)], KEY_VALUE_SCHEMA
    )
    new_df = create_literal_df(spark, [(None, 1), ("new", None)], KEY_VALUE_SCHEMA)
    result_df = symmetric_difference({"old": old_df, "new": new_df})
    assert_rows(result_df, [("old", "gone", 2), ("new", "new", None)])
