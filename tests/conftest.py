"""Shared Spark session and test data fixtures.

On small tables a single Spark job leaves most cores idle. Tests that take only parametrized arguments, ``tmp_path``
and the fixtures in ``SHARED_FIXTURES`` are therefore submitted to a thread pool up front, and each reports its result
when pytest reaches it. The remaining tests may modify the session, so they run serially afterwards.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import comparing
from tests.made_up import EdgeCaseTables, write_tables
from tunemill.session import build_session

SHARED_FIXTURES = {
    "spark",
    "tables",
    "sample_dir",
    "odd_dir",
    "empty_dir",
    "checked_writes",
}
SAMPLE_SCALE_FACTORS = {"sample": "sf0.01", "large": "sf0.1"}
NUM_THREADS = 6
_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual encoding and time zone to verify that results don't depend on either.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tunemill-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class InputTableDirs(dict):
    """Map dataset names to input table directories. TEST_DATA_DIR is only read when a sample is requested."""

    def __missing__(self, name):
        return str(Path(os.environ["TEST_DATA_DIR"], SAMPLE_SCALE_FACTORS[name]))


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    edge_case_path, empty_path = (
        tmp_path_factory.mktemp(name) for name in ("odd", "empty")
    )
    return InputTableDirs(
        odd=EdgeCaseTables(seed=1).write(edge_case_path), empty=write_tables(empty_path)
    )


@pytest.fixture(scope="session")
def checked_writes():
    """Check the plan of every DataFrame written inside :func:`tests.comparing.checking_writes`."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            if check_name := writer._df.sparkSession.sparkContext.getLocalProperty(
                comparing.CHECK_WRITES_KEY
            ):
                getattr(comparing, check_name)(writer._df)
            return write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet", "csv", "json", "text"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.fixture(scope="session")
def sample_dir(tables):
    return tables["sample"]


@pytest.fixture(scope="session")
def odd_dir(tables):
    return tables["odd"]


@pytest.fixture(scope="session")
def empty_dir(tables):
    return tables["empty"]


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so that small data is planned like large data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def _get_test_params(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def _can_run_in_background(item):
    safe_names = {
        *SHARED_FIXTURES,
        *_get_test_params(item),
        "tmp_path",
        "tmp_path_factory",
        "request",
        "start_ahead",
    }
    if "TEST_DATA_DIR" not in os.environ:
        safe_names.remove("sample_dir")
    return "start_ahead" in item.fixturenames and set(item.fixturenames) <= safe_names


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: not _can_run_in_background(item))


@pytest.fixture(scope="session", autouse=True)
def start_ahead(request, spark, tmp_path_factory):
    def resolve_argument(item, name):
        if name in _get_test_params(item):
            return _get_test_params(item)[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(NUM_THREADS)
    for item in filter(_can_run_in_background, request.session.items):
        kwargs = {
            name: resolve_argument(item, name)
            for name in inspect.signature(item.function).parameters
        }
        item.stash[_FUTURE_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
