"""Compare every job that can be expressed in SQL with its reference query."""

import inspect

import pytest

from tests.compare import assert_matches_sql
from tonewire.plans.catalogue import discover_jobs

JOBS_WITH_SQL = [
    pytest.param(job, statement, id=name)
    for name, job in discover_jobs().items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("job", "statement"), JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), statement, odd_dir)
