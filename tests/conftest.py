"""Shared fixtures: one local Spark session, the data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pytest

from paireval.session import build_session

PROJECT_TABLES = ["datasets", "expected_sizes", "pairs", "annotation_files", "runs", "eval_log", "predictions"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "paireval-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paireval-tests-"))
    yield session


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="paireval-out-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _plain(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_plain(v) for v in value)
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating,)):
        return float(value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    if value is __import__("pandas").NA:
        return None
    return value


def _close(a, b, tol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def rows_of(pdf, columns):
    return sorted((tuple(_plain(v) for v in r) for r in pdf[columns].itertuples(index=False)), key=_sort_key)


def assert_same_rows(spark_df, expected_pdf, tol: float = 1e-9):
    """The Spark result equals the expected rows (any order, floats within `tol`)."""
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected_pdf.columns)
    got = rows_of(got_pdf, list(got_pdf.columns))
    want = rows_of(expected_pdf, list(expected_pdf.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"{g} != {w}"
