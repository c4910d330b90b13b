"""Every report with a fixed answer equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from punchcard.jobs import archive, files, reports, store
from punchcard.jobs.reference_sql import ARCHIVE_JOBS, FILE_JOBS, REPORTS, STORE_JOBS
from tests.compare import assert_same

JOBS = {
    **{name: getattr(reports, name) for name in REPORTS},
    **{name: getattr(store, name) for name in STORE_JOBS},
    **{name: getattr(files, name) for name in FILE_JOBS},
    **{name: getattr(archive, name) for name in ARCHIVE_JOBS},
}
SQL = {**REPORTS, **STORE_JOBS, **FILE_JOBS, **ARCHIVE_JOBS}


@pytest.mark.parametrize("name", sorted({**REPORTS, **ARCHIVE_JOBS}))
def test_report_on_odd_tables(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, SQL[name])


@pytest.mark.parametrize("name", sorted(set(STORE_JOBS) | set(FILE_JOBS)))
def test_job_on_small_tables(spark, sf0001, name):
    assert_same(JOBS[name](spark, sf0001), sf0001, SQL[name])
