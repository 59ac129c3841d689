import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["shop_sales", "landing_files", "customer_snapshots", "employee_changes", "ledger_entries",
          "ledger_customers", "product_master", "profit_centres", "ledger_types", "geographies",
          "fiscal_calendar", "budget_rates", "orders"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests only: a private scratch folder when the session names none.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
