"""The end-to-end build stores the same tables the single jobs compute."""

from __future__ import annotations

import tempfile
from collections import Counter

from epitrace.plans import jobs
from epitrace.plans.build import NODES, build_fact_tables
from tests.conftest import data_dir


def _rows(df):
    cols = sorted(df.columns)
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())


def test_build_stores_every_node_equal_to_its_job(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = build_fact_tables(spark, root, out)
    assert tuple(stored) == NODES
    for name, job in [("cohort", jobs.cohort), ("qualitative_facts", jobs.qualitative_facts),
                      ("quantitative_facts", jobs.quantitative_facts), ("day_facts", jobs.day_facts),
                      ("patient_summary", jobs.patient_summary), ("input_report", jobs.validate_inputs),
                      ("unharmonized_sets_audit", jobs.unharmonized_sets_audit)]:
        expected = job(spark, root)
        assert stored[name].columns == expected.columns, name
        assert _rows(stored[name]) == _rows(expected), name


def test_summary_has_one_row_per_cohort_patient(spark):
    root = data_dir("sf0.01")
    summary = jobs.patient_summary(spark, root)
    cohort = jobs.cohort(spark, root)
    assert summary.count() == cohort.count() == summary.select("person_id").distinct().count()
    pre = {r.person_id: r for r in jobs.rollup_pre(spark, root).collect()}
    for r in summary.select("person_id", "number_of_COVID_vaccine_doses_before_or_day_of_covid",
                            "PCR_AG_Pos_before_or_day_of_covid_indicator").collect():
        if r.person_id in pre:
            p = pre[r.person_id]
            assert r.number_of_COVID_vaccine_doses_before_or_day_of_covid == \
                p.number_of_COVID_vaccine_doses_before_or_day_of_covid
            assert r.PCR_AG_Pos_before_or_day_of_covid_indicator == \
                (p.PCR_AG_Pos_before_or_day_of_covid_indicator or 0)
