"""Shared fixtures: the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.building import append_parquet_file
from tests.messy import build_clean_cells, messy_tables, planner_books, report_books
from traywise.runtime import build_session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "traywise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the path to a sample dataset with only a few stores."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the path to a sample dataset with enough stores to evaluate model accuracy."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic dirty tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("messy")
    for table_name, rows in messy_tables().items():
        append_parquet_file(data_dir, table_name, rows[::2])
        append_parquet_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def built_cells(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write cell tables that exactly match the contents of the synthetic workbooks."""
    data_dir = tmp_path_factory.mktemp("built")
    append_parquet_file(data_dir, "report_cells", build_clean_cells(report_books()))
    append_parquet_file(data_dir, "plan_cells", build_clean_cells(planner_books()))
    append_parquet_file(data_dir, "tracked_items", messy_tables()["tracked_items"])
    return str(data_dir)


@pytest.fixture(scope="session")
def store_folders(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic workbooks under both ``store_id=<id>`` and ``<id>`` directory names."""
    root = tmp_path_factory.mktemp("store uploads")
    for file in messy_tables()["workbook_files"]:
        store_id = file["store_id"]
        path = (
            root
            / (f"store_id={store_id}" if store_id % 2 else str(store_id))
            / file["folder"]
        )
        path.mkdir(parents=True, exist_ok=True)
        (path / file["file_name"]).write_bytes(file["file_bytes"])
    (root / "README.xlsx").write_bytes(b"belongs to no store")
    return str(root)
