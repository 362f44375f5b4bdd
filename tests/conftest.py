import os
from pathlib import Path

import pytest

from riskloom.session import create_local_session
from riskloom.sources.tables import create_small_dataframe
from tests.roughen import write_dirty_dataset
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving exposes timestamps that are wrongly read as local time. Disabling
    # codegen fallback makes plans that are too large to compile fail instead of silently running slower.
    settings = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.codegen.fallback": "false",
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema string and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_dataset(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection
