"""Tests for sizing sort and aggregation partitions by row count. All rows are synthetic."""

import re
from itertools import takewhile

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tallyhouse.catalog import QUERIES
from tallyhouse.operators import spreading
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.sources.datasets import input_path
from tests.comparing import assert_rows
from tests.samples import deliveries, jan, sale, sales

RAW_ROWS = [
    sale(1, 9),
    sale(1, 8),
    sale(None, 9),
    sale(None, 7),
    sale(2, 5),
    sale(0, 6),
]
LOAD_ROWS = [sale(1, 4), sale(1, 5), sale(2, 9)]
LOAD_ROWS += [sale(1, 3, load_no=7), sale(None, 3, load_no=7), sale(3, 3, load_no=7)]
NUM_TASKS = 3


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("tables"))
    sales(spark, *RAW_ROWS).write.parquet(input_path(data_dir, "raw_sales_data"))
    deliveries(spark, *LOAD_ROWS).write.parquet(
        input_path(data_dir, "raw_sales_deliveries")
    )
    return data_dir


@pytest.fixture
def run_in_small_tasks(spark, tables, monkeypatch, capsys, setting):
    """Return a query runner that checks order sorts and aggregations size tasks by row count."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", len(RAW_ROWS) // NUM_TASKS)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def wrap_with_explain(write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain()
            write(writer, *args, **kwargs)

        return explain_and_write

    for method in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, method, wrap_with_explain(getattr(DataFrameWriter, method))
        )

    def run_query(name, tasks=(NUM_TASKS,)):
        result_df = QUERIES[name](spark, tables)
        result_df.explain()
        input_nodes = list(find_buffered_inputs(capsys.readouterr().out))
        task_count_pattern = "|".join(map(str, tasks))
        partitioning_pattern = rf", ({task_count_pattern})\), REPARTITION_BY_NUM|Bucketed: true.* out of {NUM_TASKS}\b"
        assert (
            input_nodes
            and [
                node
                for node in input_nodes
                if not re.search(partitioning_pattern, node)
            ]
            == []
        )
        return result_df

    return run_query


def find_buffered_inputs(plan_text):
    """Yield scans and shuffles feeding sorts or aggregations on order ID or on date and price."""
    nodes = [
        re.match(r"([ :+-]*)(.*)", line).groups() for line in plan_text.splitlines()
    ]
    for position, (indent, node) in enumerate(nodes, 1):
        if re.match(
            r"(Sort |HashAggregate\(keys=)\[[^\]]*order_(id|date[^\]]*unit_price)", node
        ):
            yield from find_stage_inputs(nodes[position:], len(indent))


def find_stage_inputs(nodes, depth):
    boundary_depth = None
    for indent, node in takewhile(lambda entry: len(entry[0]) > depth, nodes):
        if boundary_depth is None or len(indent) <= boundary_depth:
            boundary_depth = (
                len(indent) if re.match(r"\w*(Exchange|Scan)", node) else None
            )
            if boundary_depth and not node.startswith("Broadcast"):
                yield node


def test_salting_distributes_skewed_key_and_preserves_counts_and_ranks(spark):
    key = when(col("id") < 3, col("id")).alias("key")
    df = spark.range(0, 20_000, numPartitions=1).select(key, "id")
    partition_sizes_df = (
        spreading.repartition_with_salt(df, ["key"], 20)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 5000
    singleton_keys = [0, 1, 2]
    counts_df = spreading.count_per_group(df, ["key"], 20)
    assert_rows(counts_df, [(None, 19_997), *((n, 1) for n in singleton_keys)])
    first_rows_df = first_per_group(df, ["key"], [desc("id")], 20)
    assert_rows(first_rows_df, [(None, 19_999), *((n, n) for n in singleton_keys)])


def test_merge_sizes_partitions_by_row_count(run_in_small_tasks):
    orders_df = run_in_small_tasks("merge_deliveries").select(
        "order_id", "order_date", "load_no"
    )
    unchanged = [(2, jan(5), None), (0, jan(6), None)]
    assert_rows(
        orders_df, [(1, jan(3), 7), (None, jan(3), 7), (3, jan(3), 7), *unchanged]
    )


def test_change_feed_sizes_partitions_by_row_count(run_in_small_tasks):
    feed_df = run_in_small_tasks("order_change_feed")
    changes_df = feed_df.select(
        "load_no", "order_id", "change_kind", "old_order_date", "new_order_date"
    )
    expected = [
        (1, 1, "update", jan(8), jan(4)),
        (7, 1, "update", jan(4), jan(3)),
        (7, None, "update", jan(7), jan(3)),
        (7, 3, "insert", None, jan(3)),
    ]
    assert_rows(changes_df, expected)


def test_daily_mart_refresh_sizes_partitions_by_row_count(run_in_small_tasks):
    # The 11 ledger entries need 6 tasks at 2 rows per task.
    mart_df = run_in_small_tasks("refresh_daily_mart", tasks=(NUM_TASKS, 6))
    assert_rows(
        mart_df, [(jan(3), 600.0, 240.0), (jan(5), 200.0, 80.0), (jan(6), 200.0, 80.0)]
    )


def test_load_rollback_sizes_partitions_by_row_count(run_in_small_tasks):
    # The 9 rows left after excluding the load need 5 tasks at 2 rows per task.
    orders_df = run_in_small_tasks("withdraw_load", tasks=(NUM_TASKS, 5))
    restored = [(1, jan(4), 1, True), (None, jan(7), None, True)]
    unchanged = [(2, jan(5), None, False), (0, jan(6), None, False)]
    assert_rows(
        orders_df.select("order_id", "order_date", "load_no", "restored"),
        restored + unchanged,
    )


def test_load_rollback_writes_only_affected_orders_despite_bloom_false_positives(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        f"{OrderLedger.__module__}.sieve", lambda df, *_: (df, df.limit(0))
    )
    raw_df = sales(spark, *RAW_ROWS)
    deliveries_df = deliveries(spark, *LOAD_ROWS)
    ledger = OrderLedger(warehouse, buckets=2)
    ledger.start(raw_df)
    ledger.merge(deliveries_df)
    ledger.withdraw(7, raw_df, deliveries_df)
    written_df = ledger.entries().filter(col("step") == ledger.steps()[-1])
    expected = [(1, -1), (1, 1), (None, -1), (None, 1), (3, -1)]
    assert_rows(written_df.select("order_id", "sign"), expected)
