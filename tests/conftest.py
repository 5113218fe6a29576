from __future__ import annotations

import os

import pytest

from formcast.model.bundle import ModelStore
from formcast.session import build_session
from formcast.sources.landing import Landing
from formcast.sources.warehouse import Warehouse
from tests.builders import VERSION, make_random_bundle

pytest.register_assert_rewrite("tests.brute_force", "tests.comparison")

SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC",
    # Share the class loader so that a restarted stream can reuse the code generated for the previous run.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("formcast-tests", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_dir("sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_conf = {}

    def override_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    temp_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    temp_warehouse.create_tables()
    return temp_warehouse


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def models(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    store.save(make_random_bundle(VERSION))
    return store
