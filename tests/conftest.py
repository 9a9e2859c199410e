import os
from pathlib import Path

import pytest

from tallyhouse.session import session_builder
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request):
    """Return the input data directory selected by indirect parametrization."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def reopen(warehouse):
    """Return a function that reopens the warehouse like a new session, with no tables registered."""
    return warehouse.reopened


@pytest.fixture
def setting(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject a one-time failure just before a journal commits the given step."""
    original_mark = Folder.mark

    def inject_failure(journal, step_number):
        def failing_mark(folder, name):
            if folder.uri.endswith(f"/{journal}") and name.partition("_")[0] == str(
                step_number
            ):
                monkeypatch.setattr(Folder, "mark", original_mark)
                raise InterruptedError("stopped for the test")
            original_mark(folder, name)

        monkeypatch.setattr(Folder, "mark", failing_mark)

    return inject_failure
