"""Every job that has a reference SQL statement agrees with it, on clean and on odd data."""

from __future__ import annotations

import pytest

from compare import diff, duck_connection
from shoplens.plans import jobs
from shoplens.plans.reference_sql import reference_sql

STATEMENTS = reference_sql()
# Replays 60 monthly loads; its law is checked on fewer loads in test_refresh.py.
SLOW = {"incremental_stage_order_items"}


def _job(name: str):
    return getattr(jobs, f"{name}_job")


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - SLOW))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    location = request.getfixturevalue(folder)
    expected = duck_connection(location).execute(STATEMENTS[name]).fetchall()
    got = _job(name)(spark, location).collect()
    problem = diff(got, expected)
    assert problem is None, problem
