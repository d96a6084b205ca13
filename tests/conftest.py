import os
import tempfile

import pytest

from graph_overlap.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, app="graph_overlap_tests", work_folder=tempfile.mkdtemp())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def lines_df(spark, lines, file_name="f.txt"):
    """A line table from a list of raw lines, numbered from 1."""
    rows = [(file_name, i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def arcs_df(spark, pairs):
    rows = [(u, f, None) for u, f in pairs]
    return spark.createDataFrame(rows, "user_id bigint, friend_id bigint, created_at timestamp")
