import os
from pathlib import Path
from uuid import uuid4

import pytest

from masterlake import Lake, Settings
from masterlake.operators.skew import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from masterlake.rules import DIMENSIONS
from masterlake.session import build_session
from masterlake.settings import LAYERS
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with a low hot-key threshold and broadcasts disabled, to exercise the plans for large data.

    It also uses a time zone with daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "6")
    session.conf.set(BROADCAST_ROWS_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def usual_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def new_run(spark, tmp_path):
    """Return a factory that creates a ``Lake`` per run of one deployment with landing zone ``tmp_path / "landing"``."""
    (tmp_path / "landing").mkdir()
    base_settings = {
        "catalog": "spark_catalog",
        "landing_path": str(tmp_path / "landing"),
        "checkpoint_path": str(tmp_path / "checkpoints"),
        "warehouse_path": str(tmp_path / "tables"),
        **{f"{layer}_schema": f"{layer}_{uuid4().hex[:8]}" for layer in LAYERS},
    }

    def create_lake(session=spark, rules=DIMENSIONS, **overrides):
        return Lake(session, Settings(**base_settings | overrides), rules)

    return create_lake


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a file to the landing zone used by ``new_run``."""

    def write_file(path, text):
        file = tmp_path / "landing" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
        return file

    return write_file
