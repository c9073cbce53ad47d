import pytest

from catalogspark import build_session
from catalogspark.settings import Settings
from catalogspark.sources.store import Store
from tests.support import (
    TEST_DATASETS,
    NO_BROADCAST,
    configured,
    get_dataset_dir,
    given_tables,
)

# The tests run thousands of short tasks that finish before the optimising JIT compiler pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    with configured(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return get_dataset_dir("sf0.001")


@pytest.fixture(params=TEST_DATASETS)
def data_dir(request, spark):
    with given_tables(spark, request.param) as dataset_dir:
        yield dataset_dir


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def settings(store):
    """Return default settings that write to `store`."""
    return Settings(out_dir=store.root)
