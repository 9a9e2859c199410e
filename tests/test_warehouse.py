from types import SimpleNamespace

import pytest

from tallyhouse.operators.contracts import ContractError
from tallyhouse.session import create_literal_df
from tallyhouse.sources.journal import CommitLog
from tallyhouse.sources.scratch import CHECKPOINT_SETTING, create_scratch_folder
from tallyhouse.sources.warehouse import Table, View, Warehouse
from tests.comparing import assert_rows, list_stored_files

SCHEMA = {"name": "string", "step": "bigint"}
UNPARTITIONED_TABLE = Table("layer", "plain", SCHEMA)
PARTITIONED_TABLE = Table("layer", "stepped", SCHEMA, partition_by="step")
BUCKETED_TABLE = Table(
    "layer", "bucketed", SCHEMA, partition_by="step", bucket_by="name", buckets=8
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_hex_keys_compress_to_under_20_bytes_per_row(spark, warehouse, table):
    keys_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "md5(string(id)) AS name", "1L AS step"
    )
    assert warehouse.overwrite(table, keys_df).count() == 20_000
    files = list_stored_files(warehouse, table.layer, table.name)
    assert sum(path.stat().st_size for path in files) < 20_000 * 20


def test_view_reflects_table_overwrite(spark, warehouse, rows):
    names_view = View(
        "other", "names", "SELECT name FROM {plain}", (UNPARTITIONED_TABLE,)
    )
    warehouse.overwrite(UNPARTITIONED_TABLE, rows(("old", 1)))
    warehouse.publish(names_view)
    assert_rows(spark.table(warehouse.catalog_name(names_view)), [("old",)])
    warehouse.overwrite(UNPARTITIONED_TABLE, rows(("new", 1)).select("step", "name"))
    assert_rows(spark.table(warehouse.catalog_name(names_view)), [("new",)])


def test_overwrite_rejects_schema_mismatch(warehouse, rows):
    warehouse.overwrite(UNPARTITIONED_TABLE, rows(("kept", 1)))
    with pytest.raises(
        ContractError, match="step is declared as bigint and found as int"
    ):
        warehouse.overwrite(
            UNPARTITIONED_TABLE,
            rows(("new", 2)).selectExpr("name", "int(step) AS step"),
        )
    assert_rows(warehouse.read(UNPARTITIONED_TABLE), [("kept", 1)])


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, BUCKETED_TABLE], ids=lambda table: table.name
)
def test_specified_partitions_are_replaced_even_without_new_rows(
    warehouse, rows, table
):
    warehouse.overwrite(table, rows(("a", 1), ("b", 2), ("c", 3)))
    untouched_files = list_stored_files(warehouse, "layer", table.name, "step=3")
    warehouse.replace_partitions(table, [1, 2], rows(("new", 1)))
    assert_rows(warehouse.read(table), [("new", 1), ("c", 3)])
    assert (
        untouched_files
        and list_stored_files(warehouse, "layer", table.name, "step=3")
        == untouched_files
    )


def test_overwrite_removes_all_existing_partitions(warehouse, rows):
    warehouse.overwrite(PARTITIONED_TABLE, rows(("a", 1), ("b", None)))
    assert_rows(warehouse.overwrite(PARTITIONED_TABLE, rows(("c", 2))), [("c", 2)])


def test_new_session_discovers_partitions_and_buckets(warehouse, reopen, rows, setting):
    records = [(str(i), i % 2) for i in range(40)]
    warehouse.overwrite(BUCKETED_TABLE, rows(*records))
    setting("spark.sql.shuffle.partitions", "3")
    reloaded_df = reopen().read(BUCKETED_TABLE)
    assert_rows(reloaded_df.filter(reloaded_df.name.isin("0", "1", "2")), records[:3])


def test_root_path_supports_spaces_and_quotes(spark, warehouse, rows, tmp_path):
    special_path_warehouse = Warehouse(
        spark, str(tmp_path / "team's folder"), warehouse.prefix
    )
    assert_rows(
        special_path_warehouse.overwrite(PARTITIONED_TABLE, rows(("a", 1))), [("a", 1)]
    )


def test_two_roots_cannot_share_database_names(spark, warehouse, tmp_path):
    warehouse.read(UNPARTITIONED_TABLE)
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).read(UNPARTITIONED_TABLE)


def test_uncommitted_rows_are_invisible_and_overwritten_on_retry(warehouse, rows):
    commit_log = CommitLog(warehouse, "job")
    commit_log.write(PARTITIONED_TABLE, 1, rows(("first", None)))
    commit_log.stage_many(PARTITIONED_TABLE, [2, 3], rows(("lost", 2), ("lost", 3)))
    assert_rows(commit_log.read(PARTITIONED_TABLE), [("first", 1)])
    commit_log.stage_many(PARTITIONED_TABLE, [2, 3], rows(("second", 3)))
    commit_log.commit(2, 3)
    assert_rows(commit_log.read(PARTITIONED_TABLE), [("first", 1), ("second", 3)])
    assert_rows(commit_log.read_latest(PARTITIONED_TABLE), [("second",)])


def test_committed_step_cannot_be_staged_again(warehouse, rows):
    commit_log = CommitLog(warehouse, "job")
    commit_log.commit(-4, label="with_underscore")
    assert commit_log.labels() == {-4: "with_underscore"}
    with pytest.raises(ValueError, match="committed"):
        commit_log.stage(PARTITIONED_TABLE, -4, rows())


def test_scratch_folder_is_created_under_shared_checkpoint_dir(spark, tmp_path):
    conf = {CHECKPOINT_SETTING: str(tmp_path)}
    stub_session = SimpleNamespace(conf=conf, sparkContext=spark.sparkContext)
    assert create_scratch_folder(stub_session, "rows").startswith(f"file:{tmp_path}/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=yarn_context), "rows"
        )
