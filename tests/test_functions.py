import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tallyhouse.functions.money import (
    PROFIT,
    REVENUE,
    grand_total,
    sum_money,
    totals_match,
)
from tallyhouse.functions.orders import surrogate_key, utc_date
from tallyhouse.session import create_literal_df
from tests.samples import deliveries, sale, sales


def compute_total(spark, amount, *rows):
    return (
        sales(spark, *(sale(1, **row) for row in rows))
        .agg(sum_money(amount))
        .first()[0]
    )


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_total_is_exact_under_any_partitioning(spark, partitions):
    rng = random.Random(0)
    line_items = [
        (rng.randrange(-50, 9000), Decimal(rng.randrange(99_999)) / 100)
        for _ in range(999)
    ]
    df = sales(
        spark,
        *(sale(1, units_sold=n, unit_price=float(price)) for n, price in line_items),
    )
    actual = df.repartition(partitions).agg(sum_money(REVENUE)).first()[0]
    assert actual == float(sum(units * price for units, price in line_items))


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    rows = [
        {"units_sold": units, "unit_price": 0.3, "unit_cost": 0.2}
        for units in (1, 2, -3)
    ]
    assert compute_total(spark, PROFIT, *rows) == 0


@pytest.mark.parametrize("price", [1e-9, 0.123456789, 1e17, 1e300])
def test_total_preserves_precision_for_extreme_prices(spark, price):
    actual = compute_total(
        spark, REVENUE, *[{"units_sold": 3, "unit_price": price}] * 2
    )
    assert actual == pytest.approx(6 * price, rel=1e-12, abs=0)


def test_total_skips_nulls_and_is_null_without_values(spark):
    assert compute_total(spark, PROFIT, {"unit_cost": None}, {}) == 80
    assert compute_total(spark, PROFIT, {"unit_cost": None}) is None
    assert compute_total(spark, PROFIT) is None


@pytest.mark.parametrize(
    ("left", "right", "agree"),
    [
        (100.0, 100.01, True),
        *((total, total + 0.02, False) for total in (1e10, 1e11, 1e13)),
        (1e18, 1e18 + 128, False),
        (1e300, 1e300 * (1 + 2**-52), True),
        (1e300, 1.000001e300, False),
        (1.0, None, True),
    ],
)
def test_totals_match_within_one_cent_tolerance(spark, left, right, agree):
    df = create_literal_df(spark, [(left, right)], {"one": "double", "other": "double"})
    is_match = totals_match(grand_total(df, "one"), grand_total(df, "other"))
    assert df.agg(is_match).first()[0] is agree


def test_surrogate_key_is_deterministic_and_distinguishes_nulls(spark):
    df = sales(spark, sale(100), sale(None), sale(100, None), sale(None, None))
    keys = [
        key for (key,) in df.select(surrogate_key("order_id", "order_date")).collect()
    ]
    assert keys[0] == "629d7c649cc8f300a758a3050d32f8c9"
    assert len(set(keys) - {None}) == 4


def test_utc_date_ignores_the_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    df = deliveries(
        spark, sale(1, loaded_at=datetime(1969, 12, 31, 23, 59, tzinfo=UTC))
    )
    assert df.select(utc_date("loaded_at")).first()[0] == date(1969, 12, 31)
