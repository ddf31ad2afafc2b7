"""Physical plans: no Python UDF in any job, scans read only the columns a
job needs, and no window over member- or event-sized data runs in a single
partition."""

import os
import re

import pytest
from pyspark.sql import functions as F

from churnlift.plans import audit_jobs, feature_jobs, ranking_jobs

from conftest import data_root

JOBS = [
    feature_jobs.member_feature_matrix, feature_jobs.feature_matrix_unfilled, audit_jobs.dropped_row_audit,
    audit_jobs.orphan_event_audit, ranking_jobs.prioritization_list, ranking_jobs.qini_auc,
    ranking_jobs.uplift_at_k, ranking_jobs.sort_events, ranking_jobs.outreach_targets,
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf(spark, capsys, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_scans_are_pruned(spark, capsys):
    plan = _plan(feature_jobs.feature_matrix_unfilled(spark, os.path.join(data_root(), "sf0.001")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas
    assert all("description" not in s and "url" not in s and "event_type" not in s for s in schemas)


def test_numbering_window_is_partitioned(spark, capsys):
    plan = _plan(ranking_jobs.prioritization_list(spark, os.path.join(data_root(), "sf0.001")), capsys)
    numbering = [line for line in plan.splitlines() if "row_number()" in line and "windowspecdefinition" in line]
    assert numbering
    # Every numbering window is partitioned by a range of the order key.
    assert all("_rng" in line.split("AS _we")[1] for line in numbering)
    singles = [i for i, line in enumerate(plan.splitlines()) if "Arguments: SinglePartition" in line]
    assert len(singles) <= 1


def test_no_task_holds_all_sessions(spark):
    # Small ranges would otherwise be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sessions = ranking_jobs.sort_events(spark, os.path.join(data_root(), "sf0.01"))
        sizes = [r["n"] for r in sessions.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and max(sizes) < 0.7 * sum(sizes)
