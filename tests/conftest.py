"""Shared test fixtures."""

import os
from collections.abc import Collection
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fleetgauge.session import build_session
from fleetgauge.sources.store import Snapshot, Store, StoredTable
from tests.comparison import get_physical_plan
from tests.fleets import Fleet
from tests.unruly_fleet import generate_edge_case_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A Spark session that retries failed tasks and uses a daylight saving time zone to expose time zone bugs."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """A function that overrides Spark session settings for the duration of the test."""
    original = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample fleets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_folder(spark, samples, tmp_path_factory) -> str:
    """An export directory combining the smallest sample fleet with servers that cover schema-valid edge cases."""
    fleet = generate_edge_case_fleet(spark, tmp_path_factory.mktemp("mixed"), seed=1)
    fleet.add_folder(samples / "sf0.001")
    return fleet.export().folder


@pytest.fixture
def fleet(spark, tmp_path) -> Fleet:
    """An empty fleet for a test to populate."""
    return Fleet(spark, tmp_path / "exports")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def written_plans(monkeypatch, configure) -> list[str]:
    """The physical plans of all Parquet writes during the test, whether to a store or to scratch space."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def opened_folders(monkeypatch) -> set[str]:
    """The stored table directories opened for reading during the test, such as ``seen/00000001-ab12/cell=..._0``."""
    opened = set()
    original_read_folders = Snapshot.read_folders

    def read_folders_spy(
        snapshot: Snapshot, table: StoredTable, folders: Collection[str]
    ) -> DataFrame:
        opened.update(folders)
        return original_read_folders(snapshot, table, folders)

    monkeypatch.setattr(Snapshot, "read_folders", read_folders_spy)
    return opened
