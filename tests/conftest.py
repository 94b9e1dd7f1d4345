"""Shared fixtures: one local SparkSession and the test data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from crashlens.session import build_session

    session = build_session(
        "local[4]",
        extra={
            "spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="crashlens-ckpt-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests keep their tables in a fresh folder of their own.
    session.conf.set("spark.crashlens.warehouse", tempfile.mkdtemp(prefix="crashlens-test-"))
    yield session
    session.stop()
