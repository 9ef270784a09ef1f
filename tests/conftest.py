"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from gablemark.models.design import filter_trainable_rows
from gablemark.models.price_model import PriceModel
from gablemark.operators.lookups import BROADCAST_SETTING
from gablemark.session import build_session, create_small_dataframe
from gablemark.sources.tables import load_table
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    return awkward_tables.write_tables(data_dir, **awkward_tables.build_tables())


@pytest.fixture(scope="session")
def plain_dir(tmp_path_factory):
    """Create a data directory with valid sales and edge-case listings to score."""
    sales = awkward_tables.homes(600, awkward_tables.plain_home)
    data_dir = tmp_path_factory.mktemp("plain")
    return awkward_tables.write_tables(
        data_dir, homes=sales, listings=awkward_tables.listings()
    )


@pytest.fixture(scope="session")
def plain_sales(spark, plain_dir):
    return filter_trainable_rows(load_table(spark, plain_dir, "homes"))


@pytest.fixture(scope="session")
def ridge_model(plain_sales):
    return PriceModel.fit("Ridge", plain_sales)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and tuples."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory in which every table except ``saved_models`` is empty."""
    tables = {name: [] for name in awkward_tables.build_tables()}
    tables["saved_models"] = awkward_tables.saved_models()
    return awkward_tables.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure, monkeypatch):
    """Force large-table code paths on small data: no broadcast, many partitions, extra passes."""
    configure(
        {
            BROADCAST_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("gablemark.operators.quantiles.FIRST_RESOLUTION", 2)
    monkeypatch.setattr("gablemark.operators.quantiles.PIECES_PER_SLICE", 16)
    monkeypatch.setattr("gablemark.operators.quantiles.SORTABLE_ROWS", 20)
    monkeypatch.setattr("gablemark.operators.column_quantiles.FIRST_RESOLUTION", 2)
    monkeypatch.setattr("gablemark.operators.column_quantiles.PIECES_PER_SLICE", 32)
