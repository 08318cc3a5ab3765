import os
import shutil

import pytest

from starmart.plans.replay import replay
from starmart.plans.warehouse import Warehouse
from starmart.session import build_session
from starmart.sources.source import parquet_source
from starmart.storage.scratch import Scratch
from tests.extracts import generate_dirty_tables, write_extracts


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC, with daylight saving, to expose time-zone-dependent results.
    settings = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


def _get_sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_folder():
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_folder():
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that builds a source from lists of rows. Omitted tables are empty."""
    return lambda **tables: parquet_source(
        spark, write_extracts(tmp_path_factory.mktemp("extracts"), **tables)
    )


@pytest.fixture(scope="session")
def loaded_once(spark, awkward_folder):
    return replay(parquet_source(spark, awkward_folder))


@pytest.fixture
def awkward_warehouse(spark, loaded_once, tmp_path):
    """Return a per-test copy of the warehouse loaded from the dirty extracts by the scheduled runs."""
    return Warehouse(
        spark,
        str(
            shutil.copytree(
                loaded_once.location.removeprefix("file:"), tmp_path / "warehouse"
            )
        ),
    )
