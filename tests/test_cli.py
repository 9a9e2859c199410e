import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.cli import main
from tallyhouse.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.samples import GOLDEN_CSV_FILE, deliveries, make_csv_line, sale, make_zip


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that reuses one warehouse with a new, unused catalog prefix per call.

    Any ``@`` in the arguments is replaced with that prefix.
    """

    def run(name, *args, source=()):
        prefix = Warehouse.scratch(spark).prefix
        argv = [name, *source, tmp_path / "warehouse", "--prefix", "@", *args]
        return main([str(arg).replace("@", prefix) for arg in argv])

    return run


@pytest.fixture
def answer(spark, command, tmp_path_factory):
    def run_sql(*args):
        output_path = str(tmp_path_factory.mktemp("answer") / "rows")
        assert command("sql", *args, "--output", output_path) == 0
        return spark.read.parquet(output_path)

    return run_sql


@pytest.fixture
def downloads(tmp_path):
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    (downloads_dir / "sales.ZIP").write_bytes(make_zip(("sales.csv", GOLDEN_CSV_FILE)))
    return downloads_dir


def test_run_succeeds_until_a_check_fails(command, answer, downloads, capsys):
    assert command("run", source=[downloads]) == 0
    zero_units_line = make_csv_line(order_id="7", units_sold="0")
    (downloads / "more.zip").write_bytes(
        make_zip(("more.csv", f"header\n{zero_units_line}"))
    )
    assert command("run", source=[downloads]) == 1
    assert "orders.range_units_sold (1)" in capsys.readouterr().err
    assert_rows(answer("SELECT count(*) FROM normalized_orders"), [(6,)])


def test_pipeline_steps_run_individually(
    spark, command, answer, downloads, tmp_path, capsys
):
    for _ in range(2):
        assert command("stage", source=[downloads / "sales.ZIP"]) == 0
        assert command("load", "--resume") == 0
    for step in (["replay"], ["build"], ["snapshot"]):
        assert command(*step) == 0
    statement = "SELECT count(*) FROM raw_raw_sales_data WHERE order_date >= :day"
    assert_rows(answer(statement, "--param", "day", "2015-01-03"), [(4,)])

    snapshot_path = tmp_path / "snapshot"
    answer("FROM analytics_performance_by_channel LIMIT 1").write.parquet(
        str(snapshot_path)
    )
    assert command("check", "--snapshot", snapshot_path, "--store-violations") == 1
    assert "equals_snapshot (1)" in capsys.readouterr().err
    assert_rows(
        answer("SELECT check_name FROM @audit.check_violations"), [("equals_snapshot",)]
    )

    deliveries(spark, sale(1, load_no=3)).write.parquet(str(tmp_path / "deliveries"))
    assert command("deliver", source=[tmp_path / "deliveries"]) == 0
    assert "Merged loads: [3]" in capsys.readouterr().out
    assert command("compact", "--buckets", 3) == 0
    tables = [
        "analytics.revenue_by_date",
        "analytics.daily_revenue",
        "audit.channel_snapshot",
    ]
    totals_sql = ", ".join(
        f"(SELECT sum(total_revenue) FROM @{t}) AS {t.split('.')[1]}" for t in tables
    )
    assert_rows(answer(f"SELECT {totals_sql}"), [(530.0, 530.0, 330.0)])
    assert command("withdraw", 3) == 0
    assert_rows(answer(f"SELECT {totals_sql}"), [(330.0, 330.0, 330.0)])


def test_csv_directory_builds_same_marts_as_zip(command, answer, tmp_path):
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "sales.csv").write_text(GOLDEN_CSV_FILE)
    assert command("run", source=[tmp_path / "plain"]) == 0
    expected = [("Offline", 3, 12, 110.0, 42.0), ("Online", 2, 18, 220.0, 84.0)]
    assert_rows(answer("FROM analytics_performance_by_channel"), expected)


def test_follow_loads_each_landing_file_once(command, answer, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for order_id in "12":
        (landing_dir / f"{order_id}.csv").write_text(
            make_csv_line(order_id=order_id, note="a,b,c") + "\r\n"
        )
        assert command("follow", "--landing", landing_dir, "--fields", 14) == 0
    assert_rows(answer("SELECT order_id FROM raw_raw_sales_data"), [(1,), (2,)])


@pytest.mark.usefixtures("spark")
def test_queries_are_listed_and_run_by_name(small_dir, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert main(["query", "sales_kpis", small_dir]) == 0
    assert "avg_order_value" in capsys.readouterr().out


def test_readme_describes_every_query(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []
