import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "trade_flows", "tariff_lines", "freight_rates", "heading_labels", "product_labels",
    "country_codes", "country_aliases", "country_groups",
]


def data_dir(name: str) -> str:
    """A folder of input tables under the test data root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corridor-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("corridor-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="corridor-case-")
