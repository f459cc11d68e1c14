"""Results under stable names: replaced as a whole, kept when a run fails, reused while nothing changed.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from epitrace.operators.summary import summary_changes
from epitrace.plans import jobs
from epitrace.plans.build import build_fact_tables
from tests.conftest import data_dir


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_changes_between_two_summaries(spark):
    schema = "person_id long, Severity_Type string, age int, CRP_unit array<string>"
    before = spark.createDataFrame([(1, "Mild", None, ["mg"]), (2, "Mild", 5, None), (3, "Mild", 7, None)], schema)
    after = spark.createDataFrame([(1, "Mild", None, ["mg", "g"]), (2, "Severe", 5, None), (3, "Mild", None, None), (4, "Mild", 1, None)], schema)
    got = sorted(map(tuple, summary_changes(before, after, ["CRP"]).collect()))
    assert got == [(1, "unchanged", "Mild", "Mild"), (2, "changed", "Mild", "Severe"), (3, "changed", "Mild", "Mild"), (4, "new", None, "Mild")]


def test_refresh_keeps_everybody_and_agrees_with_severity(spark):
    root = data_dir("sf0.001")
    rows = {r.person_id: r for r in jobs.study_refresh(spark, root).collect()}
    assert {i: r.Severity_Type for i, r in rows.items()} == {r.person_id: r.Severity_Type for r in jobs.severity(spark, root).collect()}
    assert all((r.status == "new") == (r.previous_severity is None) for r in rows.values())
    late = jobs.study_refresh(spark, root, release_date=dt.date(2200, 1, 1))
    assert {r.status for r in late.collect()} == {"unchanged"}
