"""Shared fixtures. Set TEST_DATA_DIR to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from deedworks.operators import skew
from deedworks.session import build_session, using_settings
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    """Copy the tiny dataset, injecting hot keys, nulls and edge-case values."""
    return awkward_tables.write(
        tiny_dir, tmp_path_factory.mktemp("awkward"), awkward_tables.EDGE_CASES_SQL
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    """Copy the lookup tables, leaving the sale, change, line and certificate tables empty."""
    return awkward_tables.write(
        tiny_dir, tmp_path_factory.mktemp("empty"), awkward_tables.EMPTY_TABLES_SQL
    )


@pytest.fixture
def as_large(spark, monkeypatch):
    """Force the large-table code paths on small inputs: disable broadcasts and salt hot keys."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_large")
