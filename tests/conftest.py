import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cratedig-test-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cratedig-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cratedig-case-", dir="/tmp")


SHEET_DDL = (
    "row_id bigint, score string, album string, artist string, year string, "
    "listened_on string, reason string, album_artwork string, discogs_url string, "
    "main_artist_id string, genres string, styles string"
)


def sheet_df(spark, rows):
    """A sheet from dicts of cells (missing cells are null)."""
    cols = [c.split(" ")[0] for c in SHEET_DDL.split(", ")]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, SHEET_DDL)
