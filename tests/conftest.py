"""Shared fixtures: one local Spark session and helpers to write small input tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from ledgerloom.session import build_session
from ledgerloom.sources.tables import SCHEMAS

ALL_TABLES = list(SCHEMAS)


def data_dir(name: str) -> str:
    """A folder of the test data named by TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("ledgerloom-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-test-ckpt-"))
    yield session


def write_table(spark: SparkSession, folder: str, name: str, rows: list, suffix: str = "") -> None:
    """Write ``rows`` as one Parquet file ``<name><suffix>.parquet`` with the table's declared schema."""
    table = spark.createDataFrame(rows, SCHEMAS[name]).toArrow()
    pq.write_table(table, os.path.join(folder, f"{name}{suffix}.parquet"))


def write_tables(spark: SparkSession, tables: dict[str, list]) -> str:
    """A fresh folder holding every input table (empty unless given)."""
    folder = tempfile.mkdtemp(prefix="ledgerloom-input-")
    for name in ALL_TABLES:
        write_table(spark, folder, name, tables.get(name, []))
    return folder
