"""Shared pytest fixtures for the Spark session and source data directories."""

import os
from pathlib import Path

import pytest

from ledgerstar.session import build_session
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.tables import Warehouse
from tests.banks import make_edge_case_bank, make_tiny_bank, write_bank_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once to mimic cluster behaviour.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # This zone has a midnight DST gap in most years, which exposes time zone dependence.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_bank_sources(
        tmp_path_factory.mktemp("awkward"), make_edge_case_bank(seed=7)
    )


@pytest.fixture(scope="session")
def bank(spark, tmp_path_factory):
    """Return a factory that opens the tiny bank's sources, with optional extra rows per table."""

    def make_sources(**extra_rows):
        tables = make_tiny_bank()
        tables |= {
            name: tables.get(name, []) + rows for name, rows in extra_rows.items()
        }
        return open_sources(
            spark, write_bank_sources(tmp_path_factory.mktemp("bank"), tables)
        )

    return make_sources


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def setting(spark):
    """Yield a setter for Spark config options, which are unset after the test."""
    changed_keys = []

    def set_option(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)
