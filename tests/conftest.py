"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from leadforge.sources.tables import TABLE_NAMES


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("leadforge-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        conf = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(conf or tempfile.mkdtemp(prefix="leadforge-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


def duck(root: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    return v


def rows_of(values, digits: int = 6):
    return sorted((tuple(norm(v, digits) for v in r) for r in values), key=repr)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="leadforge-test-")
