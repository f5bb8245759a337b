import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pitwall-test-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Tests keep their tables in a scratch folder of their own rather than a cluster's.
    session.conf.set("pitwall.warehouse.dir", scratch)
    yield session


@pytest.fixture()
def warehouse(spark):
    from pitwall.operators.store import Warehouse
    return Warehouse.fresh(spark, "test")
