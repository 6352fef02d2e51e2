"""Shared test fixtures: a small Spark session and the test data folders."""

import pytest

from orderloom.session import SHARED_FOLDER_SETTING, build_session
from orderloom.sources.landing import ParquetLanding
from orderloom.tables import Namespace
from tests.made_up_tables import (
    EXTREME_DELIVERIES,
    write_edge_case_tables,
    write_tables,
)
from tests.support import data_folder, make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone far from UTC to expose time zone bugs."""
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[8]", settings)
    yield session
    session.stop()


@pytest.fixture
def namespace(spark):
    return Namespace.scratch(spark)


@pytest.fixture
def deliver(spark, namespace, tmp_path):
    """Return a helper that lands each batch and then refreshes, simulating a new job run."""

    def ingest_batches(refresh, *batches):
        for orders in batches:
            make_df(spark, orders).coalesce(1).write.mode("append").parquet(
                str(tmp_path)
            )
            refresh(ParquetLanding(str(tmp_path)).stream(spark), namespace.reopened())

    return ingest_batches


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return data folders by name: shared tables, plus synthetic edge-case, extreme and empty."""
    return {
        "shared": data_folder("sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "extreme": write_edge_case_tables(
            tmp_path_factory.mktemp("extreme"), EXTREME_DELIVERIES
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
