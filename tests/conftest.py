"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from reelwise.operators import (
    cosine_search,
    dot_search,
    inverted_index,
    least_squares,
    ranking,
    voting,
)
from reelwise.session import build_session
from tests.odd_tables import build_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a local Spark session that rejects implicit cross joins."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest realistic dataset."""
    return _realistic_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the directory of a dataset ten times the sample's size, for accuracy tests."""
    return _realistic_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(build_edge_case_tables(), [])
    )


@pytest.fixture
def out(tmp_path) -> str:
    """Return a fresh output directory path."""
    return str(tmp_path / "out")


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower size thresholds so small tables exercise the large-table and hot-key code paths."""
    monkeypatch.setattr(ranking, "HOT_GROUP_ROWS", 20)
    monkeypatch.setattr(ranking, "REPEAT_CHUNK", 3)
    monkeypatch.setattr(dot_search, "TILE_ITEMS", 10)
    monkeypatch.setattr(dot_search, "LANE_QUERIES", 32)
    monkeypatch.setattr(cosine_search, "HUB_HOLDERS", 10)
    monkeypatch.setattr(cosine_search, "MAX_HUBS", 3)
    monkeypatch.setattr(inverted_index, "TILE_ENTRIES", 200)
    monkeypatch.setattr(inverted_index, "SMALL_INDEX_TILES", 0)
    monkeypatch.setattr(voting, "LONG_HISTORY", 4)
    monkeypatch.setattr(least_squares, "HOT_ID_ROWS", 25)
    monkeypatch.setattr(least_squares, "BLOCK_ROWS", 200)


def _realistic_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
