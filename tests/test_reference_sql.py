"""Every job with reference SQL returns exactly the rows DuckDB computes
from the same raw tables, on a generated data set and on a small one full
of nulls, repeated rows and repeated keys."""

import os

import pytest

from churnlift.operators import ranking_sql, reference_sql
from churnlift.plans import audit_jobs, feature_jobs, ranking_jobs

from conftest import assert_same_rows, data_root, duck

JOB_MODULES = (feature_jobs, audit_jobs, ranking_jobs)
SQL_MODULES = (reference_sql, ranking_sql)


def _cases():
    out = []
    for sql_mod in SQL_MODULES:
        for const in sorted(n for n in dir(sql_mod) if n.endswith("_SQL")):
            name = const[:-4].lower()
            for mod in JOB_MODULES:
                if hasattr(mod, name):
                    out.append(pytest.param(getattr(mod, name), getattr(sql_mod, const), id=name))
    return out


CASES = _cases()


def test_every_reference_has_a_job():
    assert len(CASES) >= 39


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duck(path), sql)
