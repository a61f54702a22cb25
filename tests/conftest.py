import uuid

import pytest

from shopwarden.session import build_session
from shopwarden.sources.databases import Database
from shopwarden.sources.warehouse import Warehouse
from tests.awkward_shop import write_edge_case_datasets, write_datasets
from tests.support import LARGE_DATA_SETTINGS, sample_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Cost tests read stage metrics. Above this limit, Spark evicts even recent stages.
            "spark.ui.retainedStages": "100000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark):
    """Return an empty in-memory Derby database embedded in Spark's JVM; no server is started."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    # Disable predicate pushdown: Spark writes strings as CLOB, which Derby can't compare.
    return Database(spark, url, {"pushDownPredicate": "false"}, connections=3)


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    """Return a warehouse, parametrized over file-backed and database-backed relational tables."""
    database = (
        request.getfixturevalue("database") if request.param == "database" else None
    )
    return Warehouse(spark, str(tmp_path / "warehouse"), database)


@pytest.fixture(scope="session")
def sample_shop():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory):
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def shop(request):
    return request.getfixturevalue(f"{request.param}_shop")
