"""Shared fixtures for the Spark session and test data directories."""

import os
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from orbitsift.session import build_session, run_concurrently
from orbitsift.sources.tables import small_bodies
from tests import awkward
from tests.support import TABLE_SCHEMAS, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "3g",
        # The optimising JIT compiler costs more time than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
        ),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        # Use a large, fractional UTC offset to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[6]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def split_dir(spark, sample_dir, tmp_path_factory):
    """Split the sample catalog into several files so that training runs on multiple partitions."""
    folder = write_data_dir(tmp_path_factory.mktemp("split"))
    catalog = small_bodies(spark, sample_dir).repartition(4, "id")
    catalog.write.parquet(f"{folder}/small_bodies.parquet", mode="append")
    assert (
        small_bodies(spark, folder).select(spark_partition_id()).distinct().count() == 4
    )
    return folder


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables = {name: getattr(awkward, name)() for name in TABLE_SCHEMAS}
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def on_every_folder(spark, sample_dir, awkward_dir, empty_dir):
    """Return a function that runs a check on all three data directories concurrently."""
    folders = (sample_dir, awkward_dir, empty_dir)
    return lambda check: run_concurrently(
        spark, *[partial(check, folder) for folder in folders]
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
