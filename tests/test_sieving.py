"""Tests for the Bloom filter and the jobs that use it as a prefilter. All rows are synthetic."""

import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.operators import sieving
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.model import cleaning
from tallyhouse.plans.model.layers import CLEAN_SALES, Layers
from tallyhouse.plans.quality.losses import find_rekeyed_order_groups
from tests.comparing import assert_rows
from tests.samples import jan, sale, sales

DUPLICATE_ROWS = [
    sale(1, 9),
    sale(1, 3),
    sale(None, 9),
    sale(None, 4),
    sale(2, 5),
    sale(2, 5),
]
UNIQUE_ROWS = [sale(3, 6), sale(-4, 7)]
EXPECTED_DEDUPLICATED_ROWS = [
    (1, jan(3)),
    (None, jan(4)),
    (2, jan(5)),
    (3, jan(6)),
    (-4, jan(7)),
]


@pytest.fixture
def ranked(monkeypatch):
    """Capture the DataFrames that cleaning sorts and shuffles through first_per_group."""
    captured_dfs = []
    original_first_per_group = cleaning.first_per_group
    monkeypatch.setattr(
        cleaning,
        "first_per_group",
        lambda df, *args: captured_dfs.append(df)
        or original_first_per_group(df, *args),
    )
    return captured_dfs


@pytest.mark.parametrize(("pages", "most_passed"), [(1, 3000), (sieving.PAGES, 1010)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, pages, most_passed
):
    monkeypatch.setattr(sieving, "PAGES", pages)
    hashes_df = spark.range(1000).select(xxhash64("id"))
    split_dfs = sieving.sieve(spark.range(3000), xxhash64("id"), hashes_df)
    candidate_ids, excluded_ids = ([row.id for row in df.collect()] for df in split_dfs)
    assert sorted(candidate_ids + excluded_ids) == list(range(3000))
    assert set(range(1000)) <= set(candidate_ids) and len(candidate_ids) <= most_passed


def test_ledger_initialization_ranks_only_duplicate_ids(spark, warehouse, ranked):
    ledger = OrderLedger(warehouse)
    ledger.start(sales(spark, *DUPLICATE_ROWS, *UNIQUE_ROWS))
    assert [df.count() for df in ranked] == [len(DUPLICATE_ROWS)]
    assert_rows(
        ledger.orders().select("order_id", "order_date"), EXPECTED_DEDUPLICATED_ROWS
    )


def test_build_shuffles_only_rows_with_duplicate_ids(spark, warehouse, ranked):
    layers = Layers(warehouse, sales(spark, *DUPLICATE_ROWS, *UNIQUE_ROWS)).build(
        [CLEAN_SALES]
    )
    assert [df.count() for df in ranked] == [len(DUPLICATE_ROWS)]
    assert_rows(
        layers[CLEAN_SALES.name].select("order_id", "order_date"),
        EXPECTED_DEDUPLICATED_ROWS,
    )


def test_only_rekeyed_order_candidates_are_grouped_by_content(spark, monkeypatch):
    rekeyed_rows = [sale(1, unit_cost=0.0), sale(2, unit_cost=-0.0)]
    # Hashing skips nulls, so these two distinct rows produce a hash collision.
    colliding_rows = [
        sale(3, region="A", country=None),
        sale(4, region=None, country="A"),
    ]
    raw_df = sales(
        spark, *rekeyed_rows, *colliding_rows, sale(5, 5), sale(5, 5), sale(6, 6)
    )
    grouped_row_counts = []
    original_group_by = type(raw_df).groupBy

    def spy_group_by(df, *keys):
        if "country" in map(str, keys):
            grouped_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(raw_df), "groupBy", spy_group_by)
    assert_rows(find_rekeyed_order_groups(raw_df), [(1, 1, 2), (2, 1, 2)])
    assert grouped_row_counts == [len(rekeyed_rows + colliding_rows)]
