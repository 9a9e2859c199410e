"""Test the model layers against hand-calculated results."""

import pytest
from pyspark.errors import PySparkException

from tallyhouse.plans.model.cleaning import clean_orders
from tallyhouse.plans.model.export import export_by_year
from tallyhouse.plans.model.layers import MODELS, Layers
from tallyhouse.plans.quality.report import check_layers
from tallyhouse.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.samples import make_golden_df, jan, sale, sales

GOLDEN_MARTS = {
    "revenue_by_date": [(jan(2), 210, 82), (jan(3), 100, 40), (jan(4), 20, 4)],
    "performance_by_order_priority": [
        ("C", 0, 1, 100, 40),
        ("H", 3.5, 2, 200, 80),
        ("M", 6, 1, 20, 4),
        ("L", 10, 1, 10, 2),
    ],
    "performance_by_region": [
        ("Europe", "France", 200, 80, 2),
        ("Asia", "Japan", 100, 40, 1),
        ("Asia", "India", 20, 4, 1),
        ("Europe", "Spain", 10, 2, 1),
    ],
    "product_performance": [
        ("Cereal", 15, 300, 120, 40),
        ("Fruits", 12, 30, 6, 20),
        ("Samples", 3, 0, 0, None),
    ],
}


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(Warehouse.scratch(spark), make_golden_df(spark)).build()


@pytest.mark.parametrize("mart", GOLDEN_MARTS)
def test_marts_match_golden_rows_in_order(layers, mart):
    assert layers[mart].collect() == GOLDEN_MARTS[mart]


def test_every_relation_is_queryable_by_layer_and_name(layers):
    for model in MODELS:
        catalog_df = layers.warehouse.spark.table(layers.warehouse.catalog_name(model))
        assert_rows(
            layers.sql(f"FROM {model.layer}_{model.name}"), catalog_df.collect()
        )
    assert layers.sql("FROM raw_raw_sales_data").count() == 7


def test_query_parameters_prevent_sql_injection(layers):
    statement = "SELECT region FROM normalized_country WHERE country = :country"
    assert_rows(layers.sql(statement, {"country": "Japan"}), [("Asia",)])
    assert layers.sql(statement, {"country": "' OR '' = '"}).isEmpty()


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        (sale(1, 2, region="Z"), sale(1, 3, region="A")),
        (sale(1, 9), sale(1, None)),
        (sale(None, 2), sale(None, 3)),
        (sale(1, region="Z"), sale(1, region="a")),
        (sale(1, region="\uffff"), sale(1, region="𝔸")),
        (sale(1, unit_cost=99.0), sale(1, unit_cost=None)),
    ],
    ids=["earlier", "dated", "null ids", "case", "by bytes", "null last"],
)
def test_deduplication_keeps_first_row_in_sort_order(spark, winner, loser):
    cleaned_df = clean_orders(sales(spark, loser, winner, loser, winner))
    assert_rows(clean_orders(cleaned_df), sales(spark, winner).collect())


def test_second_price_counts_units_twice_but_orders_once(spark, warehouse):
    extra_line = "Europe,France,Cereal,Online,H,2015-01-05,105,2015-01-06,1,30.00,12.00"
    layers = Layers(warehouse, make_golden_df(spark, extra_line)).build()
    assert layers["product_performance"].first()[:4] == ("Cereal", 32, 800, 416)
    assert layers["performance_by_region"].first() == ("Europe", "France", 550, 286, 3)


def test_country_in_two_regions_counts_in_both(spark, warehouse):
    extra_line = "Asia,France,Fruits,Online,M,2015-01-05,106,2015-01-06,2,2.50,2.00"
    mart_df = Layers(warehouse, make_golden_df(spark, extra_line)).build()[
        "performance_by_region"
    ]
    assert mart_df.take(2) == [
        ("Asia", "France", 205, 81, 3),
        ("Europe", "France", 205, 81, 3),
    ]


def test_unknown_channel_produces_separate_offline_row(spark, warehouse):
    extra_line = "Asia,India,Fruits,Phone,M,2015-01-05,107,2015-01-06,2,2.50,2.00"
    mart_df = Layers(warehouse, make_golden_df(spark, extra_line)).build()[
        "performance_by_channel"
    ]
    assert sorted(mart_df.collect()) == [
        ("Offline", 1, 2, 5, 1),
        ("Offline", 3, 12, 110, 42),
        ("Online", 2, 18, 220, 84),
    ]


def test_rebuild_overwrites_all_tables(spark, warehouse):
    Layers(warehouse, make_golden_df(spark)).build()
    rebuilt_layers = Layers(warehouse, sales(spark, sale(1))).build()
    assert_rows(rebuilt_layers.row_counts().select("row_count"), [(1,)] * 12)


def test_failed_build_preserves_previous_data_and_blocks_quality_checks(
    spark, warehouse, reopen
):
    initial_layers = Layers(warehouse, make_golden_df(spark)).build()
    snapshot = {model.name: initial_layers[model.name].collect() for model in MODELS}
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        Layers(warehouse, sales(spark, sale(1, country="x" * 256))).build()
    with pytest.raises(RuntimeError, match="no finished build"):
        check_layers(initial_layers)
    reopened_layers = Layers(reopen(), make_golden_df(spark))
    for name, rows in snapshot.items():
        assert_rows(reopened_layers[name], rows)


def test_sql_raises_after_partially_committed_build(
    spark, warehouse, stop_before_commit
):
    layers = Layers(warehouse, make_golden_df(spark))
    stop_before_commit("orders", 1)
    with pytest.raises(InterruptedError):
        layers.build()
    with pytest.raises(RuntimeError, match="only some tables"):
        layers.sql("SELECT * FROM normalized_orders")
    assert layers.build().sql("SELECT * FROM normalized_orders").count() == 5


def test_export_partitions_by_year_and_overwrites_previous_output(
    spark, tmp_path, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    export_by_year(
        sales(spark, sale(1, order_date=jan(1).replace(year=2009))), str(tmp_path)
    )
    df = sales(spark, sale(2), sale(3, None))
    assert_rows(export_by_year(df, str(tmp_path)), df.collect())
    assert (tmp_path / "order_year=2015").is_dir()
