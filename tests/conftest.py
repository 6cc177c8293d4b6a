from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lanemark import FreightModel
from lanemark.session import get_session
from lanemark.sources.scratch import materialize
from tests.builders import Freight
from tests.odd_tables import generate_edge_case_freight


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Hundreds of small plans each run once, so favor fast JIT compilation over peak performance.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to expose unintended time zone dependencies.
            "spark.sql.session.timeZone": "Europe/Warsaw",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def model_of(spark, tmp_path_factory):
    """Return a factory that writes a builder's tables to a temporary directory and opens a model on them."""
    return lambda builder: FreightModel.open(
        spark, builder.write(tmp_path_factory.mktemp("sources"))
    )


def _materialize_shared_steps(model: FreightModel) -> FreightModel:
    """Materialize the steps shared by many queries so they are computed once per test run."""
    for step in ("tendering_types", "changes", "timeline", "fact"):
        model = model.using(**{step: materialize(getattr(model, step))})
    return model


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_dir) -> FreightModel:
    return _materialize_shared_steps(FreightModel.open(spark, data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def odd(model_of) -> FreightModel:
    return _materialize_shared_steps(model_of(generate_edge_case_freight(seed=1)))


@pytest.fixture(scope="session")
def empty(model_of) -> FreightModel:
    return _materialize_shared_steps(model_of(Freight()))


@pytest.fixture(scope="session", params=["sample", "odd"])
def model(request) -> FreightModel:
    return request.getfixturevalue(request.param)
