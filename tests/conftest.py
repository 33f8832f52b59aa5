import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from farehouse.session import local_settings, start_session
from farehouse.sources.tables import create_small_df
from farehouse.storage.tables import Namespace
from tests.odd_rows import write_edge_case_data
from tests.support import write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            **local_settings(),
            # Checksum files would double the time spent on the many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # A time zone with DST exposes any step that does not preserve wall-clock time.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, with 16,000 stored trips and 15,000 delivered trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample tables with nulls, duplicates and edge cases added."""
    return write_edge_case_data(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def make_data(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new data directory."""
    return lambda **tables: write_data(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def integers(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a bigint DataFrame from space-separated column names and rows."""
    return lambda columns, rows: create_small_df(
        spark, rows, dict.fromkeys(columns.split(), "bigint")
    )


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace(spark, "dev", tmp_path / "warehouse")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original.items():
        spark.conf.set(name, value)
