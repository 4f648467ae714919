"""Shared fixtures: one local session per test run with scratch folders of its own."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    from tillroll.session import DEFAULT_CONF

    builder = (SparkSession.builder.master("local[*]").appName("tillroll-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "4g"))
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture
def make_tables(spark, scratch):
    """Write small order and product tables to a fresh folder and return it."""
    import uuid

    from builders import ORDER_DDL, PRODUCT_DDL

    def build(orders, products=()):
        folder = os.path.join(scratch, f"tables-{uuid.uuid4().hex}")
        spark.createDataFrame(list(orders), ORDER_DDL).coalesce(1) \
            .write.parquet(os.path.join(folder, "order_detail.parquet"))
        spark.createDataFrame(list(products), PRODUCT_DDL).coalesce(1) \
            .write.parquet(os.path.join(folder, "sku_detail.parquet"))
        return folder

    return build
