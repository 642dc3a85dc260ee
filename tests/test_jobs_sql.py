"""Every job that has a SQL statement returns exactly its rows, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerwatch.jobs import exports, ledger, nightly, tracing
from tests.oracle import assert_same_rows, duck

ORDERED = {"monthly_overview", "preview_alerts"}


def _jobs():
    for module in (ledger, exports, nightly, tracing):
        for name in dir(module):
            if name.endswith("_SQL") and name.lower()[:-4] in dir(module):
                job = name.lower()[:-4]
                fn = getattr(module, job)
                if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
                    yield module, job


JOBS = sorted(_jobs(), key=lambda mj: mj[1])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return path, duck(path)


@pytest.mark.parametrize("module, job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_sql(spark, tables, module, job):
    path, con = tables
    df = getattr(module, job)(spark, path)
    assert_same_rows(df, con, getattr(module, f"{job.upper()}_SQL"), ordered=job in ORDERED)


def test_overview_is_sorted(spark, small_dir):
    months = [r.year_month for r in ledger.monthly_overview(spark, small_dir).collect()]
    assert months == sorted(months)
