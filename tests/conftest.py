from __future__ import annotations

import os
from pathlib import Path

import pytest

from plateflow import build_session
from plateflow.operators import running
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset with a year of orders and two weeks of requests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def tiny_slices():
    """Force small inputs to be split into slices, which normally happens only for large groups."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(running, "MIN_ROWS_PER_SAMPLE", 1)
        yield


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")
