"""Hand-computed cases for severity, death indicators, study settings and outcome studies.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from epitrace.__main__ import study_config
from epitrace.config import StudyConfig
from epitrace.functions.rows import number_within
from epitrace.operators import cohort as C
from epitrace.operators import outcomes as O
from epitrace.operators import summary as S
from epitrace.plans import jobs
from epitrace.plans.study import Study
from epitrace.sources.schemas import EPISODE_DATES
from tests.conftest import data_dir

INDEX = dt.date(2021, 3, 1)


def day(n: int) -> dt.date:
    return INDEX + dt.timedelta(days=n)


def test_every_severity_rule(spark):
    strong_stay, weak_stay = "first_strong_COVID_hospitalization_start_date", "first_weak_COVID_hospitalization_start_date"
    strong_ed, weak_ed = "first_strong_COVID_ED_only_start_date", "first_weak_COVID_ED_only_start_date"
    dead = "death_within_specified_window_post_covid"
    strong_ecmo, weak_imv = "LL_ECMO_during_strong_covid_hospitalization_indicator", "LL_IMV_during_weak_covid_hospitalization_indicator"
    cases = [  # what holds for a patient, in the order of the rules
        {"no index": 1, dead: 1}, {dead: 1, strong_ecmo: 1}, {strong_ecmo: 1, strong_stay: 1}, {strong_stay: 1, strong_ed: 1, weak_imv: 1},
        {strong_ed: 1, weak_imv: 1}, {weak_imv: 1, weak_stay: 1}, {weak_stay: 1, weak_ed: 1}, {weak_ed: 1}, {},
    ]
    names = [*EPISODE_DATES, dead, strong_ecmo, weak_imv]
    rows = [(i, None if "no index" in c else INDEX, None, *[(INDEX if n in EPISODE_DATES else 1) if n in c else None for n in names])
            for i, c in enumerate(cases)]
    schema = f"i int, {C.INDEX_COLUMNS[0]} date, {C.INDEX_COLUMNS[1]} date, " + ", ".join(
        f"{n} {'date' if n in EPISODE_DATES else 'int'}" for n in names)
    frame = spark.createDataFrame(rows, schema)
    assert [r[0] for r in frame.orderBy("i").select(S.severity_type(frame, StudyConfig())).collect()] == S.SEVERITY_RULES


def test_death_indicators(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "person_id long")
    deaths = spark.createDataFrame([(1, 1), (1, None), (2, None), (9, 1)], "person_id long, COVID_patient_death int")
    facts = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "person_id long, death_within_specified_window_post_covid int")
    assert sorted(map(tuple, S.death_indicators(ids, deaths, facts).collect())) == [(1, 1, 1), (2, 0, 0), (3, 0, 0)]


def test_index_event_setting(spark):
    events = spark.createDataFrame([(1, day(5), "lab"), (1, day(2), "diagnosis"), (2, day(1), "diagnosis"), (3, day(4), "lab")],
                                   "person_id long, event_date date, event_kind string")
    persons = spark.createDataFrame([(1,), (2,), (3,)], "person_id long")
    got = {e: {r.person_id: r[C.INDEX_DATE] for r in C.index_date(events, persons, e).collect()} for e in ("earliest", "lab", "diagnosis")}
    assert got == {"earliest": {1: day(2), 2: day(1), 3: day(4)}, "lab": {1: day(5), 3: day(4)}, "diagnosis": {1: day(2), 2: day(1)}}


def test_sampled_study_equals_cohort_sample(spark):
    folder = data_dir("sf0.01")
    sampled = Study(spark, folder, StudyConfig(sample_fraction=0.1)).cohort.collect()
    assert sorted(sampled, key=str) == sorted(jobs.cohort_sample(spark, folder).collect(), key=str)
    assert 0 < len(sampled) < jobs.cohort(spark, folder).count() / 4


def test_settings_from_the_command_line():
    got = study_config(["index_event=lab", "window_days=90", "sample_fraction=0.5", "legacy_rules=true", "as_of=2023-02-01", "prefix_order=A,B"])
    assert got == StudyConfig(index_event="lab", window_days=90, sample_fraction=0.5, legacy_rules=True, as_of=dt.date(2023, 2, 1), prefix_order=("A", "B"))


def test_numbers_run_on_over_the_parts_of_a_group(spark):
    frame = spark.range(20_000).select(F.when(F.col("id") < 15_000, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 7)).alias("g"), "id")
    rows = number_within(frame.repartition(5), ["g"], ["id"]).collect()
    for group in {r.g for r in rows}:
        assert [r.number for r in sorted((r for r in rows if r.g == group), key=lambda r: r.id)] == list(range(1, sum(r.g == group for r in rows) + 1))


def test_controls_share_site_sex_and_decade(spark):
    people = "person_id long, data_partner_id long, sex string, year_of_birth int"
    rows = [(1, 7, "Male", 1981), (2, 7, "male ", 1989), (3, 7, None, None), (4, 7, "FEMALE", 1981),
            (10, 7, " MALE", 1980), (11, 7, None, None), (12, 8, "FEMALE", 1981), (13, 7, "female", 1981)]
    persons = spark.createDataFrame(rows, people)
    patients = persons.where("person_id < 5").withColumn(C.INDEX_DATE, F.lit(INDEX))
    visits = spark.createDataFrame([(i,) for i in (1, 10, 10, 11, 12)], "person_id long")  # 13 has none
    got = {r.person_id: r.control_person_id for r in O.matched_controls(patients, persons, patients, visits).collect()}
    assert got == {1: 10, 2: None, 3: 11, 4: None}


def test_new_conditions_of_patients_and_controls(spark):
    pairs = spark.createDataFrame([(1, 11, INDEX), (2, 12, INDEX), (3, None, INDEX)], f"person_id long, control_person_id long, {C.INDEX_DATE} date")
    seen = [(1, 5, day(3)), (1, 5, day(9)), (2, 5, day(0)), (2, 5, day(4)), (11, 5, day(2)), (12, 6, day(-1)), (3, 6, day(1)), (1, 6, None), (2, 8, day(1))]
    conditions = spark.createDataFrame(seen, "person_id long, condition_concept_id long, condition_start_date date")
    got = sorted(map(tuple, O.new_conditions(pairs, conditions).collect()))
    assert got == [(5, 1, 1, 2, 1, 2.0), (8, 2, 1, 2, 0, None)]


def test_weekly_lab_quartiles_match_numpy(spark):
    values = np.random.default_rng(1).normal(50, 9, 37).round(1).tolist()
    daily = [(i, day(-1), "X", None, v) for i, v in enumerate(values)] + [(0, day(0), "X", "mg", 2.0), (0, day(6), "X", "mg", 4.0), (0, day(7), "X", "mg", None)]
    ids = range(len(values))
    got = {(r.unit, r.week): r for r in O.lab_trajectories(
        spark.createDataFrame(daily, "person_id long, date date, indicator_prefix string, unit string, value double"),
        spark.createDataFrame([(i, INDEX) for i in ids], f"person_id long, {C.INDEX_DATE} date"),
        spark.createDataFrame([(i, "Mild") for i in ids], "person_id long, Severity_Type string")).collect()}
    assert set(got) == {(None, -1), ("mg", 0)} and got["mg", 0].median == 3.0
    one = got[None, -1]
    assert one.patients == 37 and [one.lower_quartile, one.median, one.upper_quartile] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist())


def test_reinfection_free_share(spark):
    cohort = spark.createDataFrame([(i, INDEX) for i in range(1, 6)], f"person_id long, {C.INDEX_DATE} date")
    again = spark.createDataFrame([(1, day(70)), (2, day(90))], "person_id long, date date")
    offsets = spark.createDataFrame([(1, -99), (3, -70), (3, 400), (4, -10), (5, -80)], f"person_id long, {O.OFFSET} int")
    doses = spark.createDataFrame([(5, 2), (4, None)], "person_id long, number_of_COVID_vaccine_doses_before_or_day_of_covid long")
    got = sorted(map(tuple, O.reinfection_free_survival(cohort, again, offsets, doses).collect()))
    assert got == [(0, 70, 3, 1, pytest.approx(2 / 3)), (0, 90, 1, 1, 0.0)]


def test_risk_factors_minimise_the_penalised_loss(spark):
    rng = np.random.default_rng(5)
    rows = [(int(rng.integers(20, 90)), "Male" if rng.random() < 0.5 else "F", int(rng.random() < 0.3), None) for _ in range(400)]
    rows = [(*r, "Severe_x" if rng.random() < r[0] / 150 + r[2] * 0.3 else "Mild_x") for r in rows]
    schema = ("age_at_covid int, sex string, DIABETES_before_or_day_of_covid_indicator int, "
              "number_of_COVID_vaccine_doses_before_or_day_of_covid long, Severity_Type string")
    summary = spark.createDataFrame(rows, schema)
    got = {r.term: np.log(r.odds_ratio) for r in O.severity_risk_factors(summary).collect()}
    x = np.array([[1, r[0] / 10, r[1] == "Male", r[2]] for r in rows], float)
    y, b = np.array([r[-1] == "Severe_x" for r in rows], float), np.array([got[t] for t in ("intercept", "age_decades", "male", "diabetes")])
    slope = x.T @ (1 / (1 + np.exp(-x @ b)) - y) / len(y) + 0.01 * b * [0, 1, 1, 1]
    assert np.abs(slope).max() < 1e-6 and got["smoker"] == pytest.approx(0)
    assert O.severity_risk_factors(summary.where("Severity_Type = 'Mild_x'")).count() == 0


def test_infections_restart_the_wait(spark):
    cohort = spark.createDataFrame([(1, INDEX), (2, INDEX)], f"person_id long, {C.INDEX_DATE} date")
    positive, doses = (-5, 50, 70, 120, 131), (-9, 0, 100)
    rows = [(1, day(n), int(n in positive), int(n in doses)) for n in sorted({*positive, *doses, 400})]
    facts = spark.createDataFrame(rows, "person_id long, date date, PCR_AG_Pos int, had_vaccine_administered int")
    got = sorted(map(tuple, O.infections(cohort, facts, StudyConfig()).collect()))
    assert got == [(1, 1, day(0), None, 2), (1, 2, day(70), 70, 2), (1, 3, day(131), 61, 3), (2, 1, day(0), None, 0)]


def test_outcomes_follow_each_setting(spark):
    lab, diagnosis, first = C.INDEX_COLUMNS[:2] + [C.INDEX_DATE]
    dates = {1: (day(40), day(0), day(0)), 2: (None, day(0), day(0))}
    cohort = spark.createDataFrame([(i, dt.date(1981, 3, 20), *d) for i, d in dates.items()],
                                   f"person_id long, date_of_birth date, {lab} date, {diagnosis} date, {first} date")
    facts = spark.createDataFrame(
        [(1, day(20), 1, 0, 0), (1, day(95), 0, 1, 0), (1, day(99), 0, 0, 1), (2, day(-1), 1, 0, 0)],
        "person_id long, date date, had_vaccine_administered int, PCR_AG_Pos int, COVID_patient_death int",
    ).join(cohort.drop("date_of_birth"), "person_id")
    encounters = spark.createDataFrame([(1, day(-3)), (1, day(0)), (1, day(30))], "person_id long, visit_start_date date")
    episodes = spark.createDataFrame([], "person_id long, " + ", ".join(f"{d} date" for d in EPISODE_DATES))
    rows = O.outcomes_by_setting(cohort, facts, encounters, episodes, [], ("earliest", "lab"), (30, 90), StudyConfig()).collect()
    mild, dead = "Mild_No_ED_or_Hosp_around_COVID_index", "Death_within_n_days_after_COVID_index"
    got = {(r.index_event, r.window_days, r.Severity_Type): tuple(r)[3:] for r in rows}
    assert got == {  # patients, mean age, visits before, vaccinated before, reinfected
        ("earliest", 30, mild): (2, 39.0, 1, 1, 1), ("earliest", 90, mild): (2, 39.0, 1, 1, 1),
        ("lab", 30, mild): (1, 40.0, 3, 1, 1), ("lab", 90, dead): (1, 40.0, 3, 1, 0),
    }
