import os
from pathlib import Path

import pytest

from channelhouse.session import build_session
from channelhouse.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import LARGE_DATA_CONF, collect_rows, write_tables

TERMS = [
    {"term": "cream", "product_name": "Cream"},
    {"term": "ክሬም", "product_name": "Cream"},
    {"term": "serum", "product_name": "Serum"},
    {"term": "soap", "product_name": "Soap"},
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A half-hour offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={spark_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small generated tables with nulls, ties, duplicates and bad values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a query on raw rows and extra tables, and sorts the result."""

    def run_query(query, raw=(), **tables):
        data_dir = write_tables(
            tmp_path, raw_messages=raw, product_terms=TERMS, **tables
        )
        return sorted(collect_rows(query(spark, data_dir)), key=str)

    return run_query


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def commit(warehouse):
    """Return a helper that runs a job in its own transaction."""

    def run_in_transaction(job, *args, **kwargs):
        with warehouse.transaction() as transaction:
            return job(transaction, *args, **kwargs)

    return run_in_transaction


@pytest.fixture
def settings(spark):
    """Yield a helper that overrides session configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_DATA_CONF)
