from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tagwarden import build_session
from tagwarden.session import BROADCAST_LIMIT_KEY, HOT_KEY_ROWS_KEY, settings
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("metastore")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-scale code paths on small data by disabling broadcasts and lowering the hot-key threshold."""
    overrides = {
        BROADCAST_LIMIT_KEY: 0,
        HOT_KEY_ROWS_KEY: 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(test_data: Path) -> Path:
    return test_data / "sf0.001"


@pytest.fixture(scope="session")
def medium_tables(test_data: Path) -> Path:
    return test_data / "sf0.01"


@pytest.fixture(scope="session")
def rough_tables(small_tables: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(small_tables, output_dir)
    return output_dir
