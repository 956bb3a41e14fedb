"""Every query with reference SQL matches DuckDB on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from paireval import jobs
from paireval.operators import reference_sql

SQL = reference_sql.load()
JOB_NAMES = {"normalise_text": "normalise_text_job"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, folder, name, out_dir):
    root = data_dir(folder)
    job = getattr(jobs, JOB_NAMES.get(name, name))
    kwargs = {"out_dir": out_dir} if "out_dir" in job.__code__.co_varnames else {}
    expected = duck(root).execute(SQL[name]).df()
    assert_same_rows(job(spark, root, **kwargs), expected)
