"""Physical plans stay in the JVM and pair nothing; a wide registry still plans and runs."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epitrace.plans import jobs
from epitrace.plans.study import Study
from epitrace.sources.schemas import SCHEMAS
from tests.conftest import data_dir

PLAN_JOBS = ["cohort", "qualitative_facts", "quantitative_facts", "day_facts", "patient_summary",
             "merge_overlapping_stays", "reinfection_by_month", "approx_persons_by_concept"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_or_pairing(spark, name):
    study = Study(spark, data_dir("sf0.001"), reuse=False)
    df = getattr(study, name) if hasattr(study, name) else getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name} plans {found}"


def test_measurement_scan_reads_only_needed_columns(spark):
    # Qualitative facts need no raw units: the scan must not read them.
    df = Study(spark, data_dir("sf0.001")).qualitative_facts
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "measurement.parquet" in line]
    assert scans
    assert not [line for line in scans if "unit_concept_name" in line]


def test_labs_are_filtered_before_they_are_shuffled(spark):
    # Without broadcasts, as for a large cohort, concepts must still be filtered first.
    spark.catalog.clearCache()
    study = Study(spark, data_dir("sf0.001"))
    plan = study.tagged._jdf.queryExecution().optimizedPlan().toString()
    inner = [line for line in plan.splitlines() if "Join" in line]
    assert "person_id" in inner[0] and "concept" in inner[-1], inner


def test_new_rows_change_the_next_answer(spark):
    source, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SCHEMAS:
        if name != "measurement":
            os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    labs = pq.read_table(os.path.join(source, "measurement.parquet"))
    os.makedirs(os.path.join(root, "measurement.parquet"))
    half = labs.num_rows // 2
    pq.write_table(labs.slice(0, half), os.path.join(root, "measurement.parquet", "a.parquet"))
    before = jobs.cohort(spark, root).count()
    pq.write_table(labs.slice(half), os.path.join(root, "measurement.parquet", "b.parquet"))
    after = jobs.cohort(spark, root).count()
    assert before < after == jobs.cohort(spark, source).count()


def test_wide_registry_runs(spark):
    # A registry with 60 extra numeric lab prefixes, all made up for the test: each
    # reuses the body-weight set, so each must equal the WEIGHT column day by day.
    spark.catalog.clearCache()
    source = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SCHEMAS:
        if name != "concept_sheets":
            os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    sheets = pq.read_table(os.path.join(source, "concept_sheets.parquet")).to_pylist()
    extra = [{"sheet": "optional", "concept_set_name": "body_weight", "indicator_prefix": f"W{i:03d}",
              "domain": "measurement", "pre_during_post": "pre, post", "codeset_id": None} for i in range(60)]
    table = pa.Table.from_pylist(sheets + extra, schema=pq.read_schema(os.path.join(source, "concept_sheets.parquet")))
    pq.write_table(table, os.path.join(root, "concept_sheets.parquet"))

    facts = jobs.day_facts(spark, root)
    assert len(facts.columns) > 150
    mismatched = facts.where(~F.col("W000").eqNullSafe(F.col("WEIGHT")) | ~F.col("W059").eqNullSafe(F.col("WEIGHT")))
    assert mismatched.count() == 0
    summary = jobs.patient_summary(spark, root)
    assert summary.count() == jobs.cohort(spark, root).count()
    assert "W059_before_or_day_of_covid_indicator" in summary.columns
