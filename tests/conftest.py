import os
import uuid
from pathlib import Path

import pytest

from tests.sweeps import large_plans
from tidewatch.session import LOCAL_SPARK_CONF, build_session
from tidewatch.sources.warehouse import CatalogWarehouse, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in an unusual time zone, since results must not depend on it."""
    spark_conf = {
        **LOCAL_SPARK_CONF,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def named_warehouse(spark, tmp_path) -> CatalogWarehouse:
    return CatalogWarehouse(
        spark, str(tmp_path / "named"), f"shop_{uuid.uuid4().hex}", buckets=4
    )


@pytest.fixture(params=["warehouse", "named_warehouse"])
def any_warehouse(request) -> Warehouse:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with large_plans(spark):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
