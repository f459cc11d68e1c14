"""Hand-computed cases for the column rules and operators, on small rows built here.

Dates are relative to an index date where that reads better. All rows are made
up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from epitrace.config import StudyConfig
from epitrace.functions import dates as D
from epitrace.functions.demographics import race_ethnicity_group, race_group
from epitrace.functions.sampling import keep_in_sample
from epitrace.operators import cohort as C
from epitrace.operators import labs as L
from epitrace.operators import summary as S
from epitrace.operators import timeline as T

INDEX = dt.date(2021, 3, 1)


def day(n: int) -> dt.date:
    return INDEX + dt.timedelta(days=n)


def test_clean_shift_days(spark):
    df = spark.createDataFrame([("",), ("NA",), ("NaN",), ("30",), (None,), ("N/A",), (" 7",)], "t string")
    got = [r[0] for r in df.select(D.clean_shift_days("t")).collect()]
    assert got == ["0", "0", "0n", "30", None, "n/a", " 7"]
    ints = [r[0] for r in df.select(D.shift_days_as_int(D.clean_shift_days("t"))).collect()]
    assert ints == [0, 0, None, 30, None, None, 7]


def test_birth_dates(spark):
    rows = [(1980, 0, 0), (None, 5, 5), (2001, 2, 30), (1901, 12, 31), (1902, 1, 1), (1990, None, None),
            (2000, 13, 1), (2001, 4, 31)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    dob = D.impute_birth_date("y", "m", "d")
    got = [r[0] for r in df.select(
        D.plausible_birth_date(dob, F.lit(0), dt.date(1902, 1, 1), dt.date(2024, 1, 1))).collect()]
    assert got == [dt.date(1980, 7, 1), None, None, None, dt.date(1902, 1, 1), dt.date(1990, 7, 1), None, None]


def test_birth_range_widened_by_shift(spark):
    df = spark.createDataFrame([(2024, 1, 20)], "y int, m int, d int")
    dob = D.impute_birth_date("y", "m", "d")
    as_of = dt.date(2024, 1, 1)
    assert df.select(D.plausible_birth_date(dob, F.lit(30), dt.date(1902, 1, 1), as_of)).first()[0] == dt.date(2024, 1, 20)
    assert df.select(D.plausible_birth_date(dob, F.lit(7), dt.date(1902, 1, 1), as_of)).first()[0] is None


def test_age_in_years(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2021, 2, 28)), (dt.date(2000, 2, 29), dt.date(2020, 2, 28)),
            (dt.date(2021, 6, 1), dt.date(2021, 1, 1)), (None, dt.date(2021, 1, 1)),
            (dt.date(2000, 3, 31), dt.date(2021, 3, 30)), (dt.date(2000, 3, 30), dt.date(2021, 3, 30))]
    df = spark.createDataFrame(rows, "dob date, idx date")
    got = [r[0] for r in df.select(D.age_in_years("idx", "dob")).collect()]
    assert got == [21, 19, -1, None, 20, 21]


def test_race_groups(spark):
    rows = [("White", "Hispanic or Latino"), ("Korean", None), (None, None), ("white", "Not Hispanic"),
            ("Hispanic", "Not Hispanic"), ("WHITE ", None), ("Haitian", "hispanic or latino")]
    df = spark.createDataFrame(rows, "r string, e string")
    got = [tuple(r) for r in df.select(race_group("r"), race_ethnicity_group("r", "e")).collect()]
    assert got == [
        ("White", "Hispanic or Latino Any Race"),
        ("Asian", "Asian Non-Hispanic"),
        ("Unknown", "Unknown"),
        ("Unknown", "Unknown"),
        ("Hispanic or Latino", "Hispanic or Latino Any Race"),
        ("Unknown", "Unknown"),
        ("Black or African American", "Black or African American Non-Hispanic"),
    ]


def test_sample_matches_md5_rule(spark):
    ids = list(range(1, 400)) + [2**62 + 5]
    df = spark.createDataFrame([(i,) for i in ids], "person_id bigint")
    kept = {r[0] for r in df.where(keep_in_sample("person_id", 0.3, 111)).collect()}
    expected = {i for i in ids
                if int(hashlib.md5(f"111:{i}".encode()).hexdigest()[:8], 16) / 2**32 < 0.3}
    assert kept == expected
    assert df.where(keep_in_sample("person_id", 1.0, 111)).count() == len(ids)


def test_encounters_and_visit_metrics(spark):
    # Outpatient visits on days -10, -10, 0, 5; a stay with visits on days -1 and 2.
    visits = spark.createDataFrame(
        [(1, day(-10), None), (1, day(-10), None), (1, day(0), None), (1, day(5), None),
         (2, day(-1), day(-1)), (2, day(2), day(-1))],
        "person_id bigint, visit_start_date date, macrovisit_start_date date")
    enc = C.distinct_encounters(visits)
    assert sorted((r.person_id, r.visit_start_date) for r in enc.collect()) == [
        (1, day(-10)), (1, day(0)), (1, day(5)), (2, day(-1))]
    people = spark.createDataFrame([(1, INDEX), (2, INDEX), (3, INDEX)],
                                   f"person_id bigint, {C.INDEX_DATE} date")
    metrics = {r.person_id: r for r in C.visit_metrics(C.visit_offsets(enc, people)).collect()}
    p1 = metrics[1]
    assert (p1.number_of_visits_before_covid, p1.number_of_visits_post_covid) == (1, 1)
    assert (p1.observation_period_before_covid, p1.observation_period_post_covid) == (10, 5)
    p2 = metrics[2]
    assert (p2.number_of_visits_before_covid, p2.number_of_visits_post_covid) == (1, None)
    assert (p2.observation_period_before_covid, p2.observation_period_post_covid) == (0, None)
    assert 3 not in metrics


def test_visit_metrics_single_index_day_visit(spark):
    offsets = spark.createDataFrame([(1, INDEX, 0)],
                                    "person_id bigint, visit_start_date date, earliest_index_minus_visit_start_date int")
    r = C.visit_metrics(offsets).first()
    assert (r.number_of_visits_before_covid, r.number_of_visits_post_covid) == (None, None)
    assert (r.observation_period_before_covid, r.observation_period_post_covid) == (0, 0)


def test_value_choice_and_daily_top(spark):
    rows = [(10 + i, 1, day(0), "WEIGHT", 0, 1, 30.0, 160.0, None, None, "lb", v, "kilogram")
            for i, v in enumerate((30.0, 160.0, 161.0))]
    rows += [(2, 2, day(0), "X", 0, 1, -5.0, 5.0, None, None, None, -2.0, "u"),
             (3, 2, day(0), "X", 0, 1, -5.0, 5.0, None, None, None, 9.0, "u"),
             (4, 3, day(0), "RAW", 0, 0, None, None, None, 7.5, "mg", None, None)]
    tagged = spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(L.TAG_COLUMNS, ["bigint", "bigint", "date", "string", "int", "int", "double",
                                                   "double", "bigint", "double", "string", "double", "string"])))
    values = {r.measurement_id: (r.value, r.unit) for r in L.select_value_and_unit(tagged).collect()}
    assert [values[10], values[11], values[12]] == [(30.0, "kilogram"), (160.0, "kilogram"), (None, "kilogram")]
    assert values[4] == (7.5, "mg")
    top = {(r.person_id, r.indicator_prefix): r.value for r in L.daily_top_value(L.select_value_and_unit(tagged)).collect()}
    assert top[(2, "X")] == -2.0
    assert top[(1, "WEIGHT")] == 160.0


def test_best_bmi_and_obesity(spark):
    wide = spark.createDataFrame(
        [(80.0, 2.0, None), (None, None, 29.5), (80.0, None, None), (80.0, 0.0, None), (90.0, 1.5, -1.0)],
        "WEIGHT double, HEIGHT double, BMI double")
    bmi = L.best_bmi(wide, StudyConfig())
    rounded = L.rounded_bmi(bmi, 10.0, 50.0)
    got = [(r[0], r[1]) for r in wide.select(rounded.alias("b"), L.obesity(rounded, 30.0)).collect()]
    assert got == [(20.0, 0), (30.0, 1), (None, None), (None, None), (40.0, 1)]


def test_stay_lookup_and_reinfection_and_death_window(spark):
    cfg = StudyConfig()
    days_in = [1, 4, 8, 9, 20, 60, 61, 200, 0, 59]
    anchored = spark.createDataFrame(
        [(1, day(d), INDEX, 1 if d in (60, 61, 200) else 0, 1 if d in (0, 1, 59, 60) else None)
         for d in days_in] + [(1, None, INDEX, None, None)],
        f"person_id bigint, date date, {C.INDEX_DATE} date, PCR_AG_Pos int, COVID_patient_death int")
    for col in ["first_strong_COVID_hospitalization_start_date", "first_strong_COVID_hospitalization_end_date",
                "first_weak_COVID_hospitalization_start_date", "first_weak_COVID_hospitalization_end_date",
                "first_strong_COVID_ED_only_start_date", "first_weak_COVID_ED_only_start_date"]:
        anchored = anchored.withColumn(col, F.lit(None).cast("date"))
    stays = spark.createDataFrame([(1, day(1), day(5)), (1, day(3), day(8))],
                                  "person_id bigint, stay_start date, stay_end date")
    out = {r.date: r for r in T.add_timeline_flags(anchored, stays, cfg).collect()}
    assert [out[day(d)].during_macrovisit_hospitalization for d in (1, 4, 8, 9, 20)] == [1, 1, 1, 0, 0]
    assert out[None].during_macrovisit_hospitalization == 0
    assert [out[day(d)].is_first_reinfection for d in (60, 61, 200)] == [0, 1, 0]
    assert [out[day(d)].death_within_specified_window_post_covid for d in (0, 1, 59, 60)] == [0, 1, 1, 0]
    assert (out[None].pre_COVID, out[None].post_COVID) == (0, 0)
    assert (out[day(0)].pre_COVID, out[day(0)].post_COVID) == (1, 0)
    assert len(out) == len(days_in) + 1


def test_merge_overlapping_stays(spark):
    stays = spark.createDataFrame(
        [(1, day(1), day(5)), (1, day(3), day(8)), (1, day(9), day(10)), (1, day(20), day(20)), (2, day(0), day(1))],
        "person_id bigint, stay_start date, stay_end date")
    got = sorted((r.person_id, r.period_start, r.period_end, r.stays)
                 for r in T.merge_overlapping_stays(stays).collect())
    assert got == [(1, day(1), day(8), 2), (1, day(9), day(10), 1), (1, day(20), day(20), 1),
                   (2, day(0), day(1), 1)]


def test_conflicting_episode_rows_fail(spark):
    cols = ", ".join(["person_id bigint"] + [f"{c} date" for c in T.EPISODE_DATES])
    same = spark.createDataFrame([(1, day(0), None, None, None, None, None)] * 2, cols)
    assert T.unique_episodes(same).count() == 1
    clash = spark.createDataFrame([(1, day(0), None, None, None, None, None),
                                   (1, day(1), None, None, None, None, None)], cols)
    with pytest.raises(Exception, match="episodes repeat person_id"):
        T.unique_episodes(clash).collect()


def test_reinfection_month_lower_median(spark):
    cohort = spark.createDataFrame([(i, INDEX) for i in range(1, 6)], f"person_id bigint, {C.INDEX_DATE} date")
    reinf = spark.createDataFrame(
        [(1, dt.date(2021, 6, 1)), (2, dt.date(2021, 6, 11)), (3, dt.date(2021, 6, 21)), (4, dt.date(2021, 6, 30)),
         (5, dt.date(2021, 7, 5))], "person_id bigint, date date")
    got = {r.month: (r.reinfections, r.median_days_after_index)
           for r in S.reinfection_by_month(reinf, cohort).collect()}
    june = sorted((d - INDEX).days for d in [dt.date(2021, 6, 1), dt.date(2021, 6, 11), dt.date(2021, 6, 21),
                                              dt.date(2021, 6, 30)])
    assert got[dt.date(2021, 6, 1)] == (4, june[1])
    assert got[dt.date(2021, 7, 1)] == (1, (dt.date(2021, 7, 5) - INDEX).days)


def test_approx_persons_exact_for_small_concepts(spark):
    rows = [(i, 7, i % 37) for i in range(500)] + [(1000 + i, 8, i) for i in range(3000)]
    m = spark.createDataFrame(rows, "measurement_id bigint, measurement_concept_id bigint, person_id bigint")
    got = {r.measurement_concept_id: (r.rows, r.approx_persons) for r in L.approx_persons_by_concept(m).collect()}
    assert got[7] == (500, 37)
    assert got[8][0] == 3000 and abs(got[8][1] - 3000) <= 150


LEGACY = StudyConfig(legacy_rules=True)


def _tagged(spark, rows):
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(L.TAG_COLUMNS, ["bigint", "bigint", "date", "string", "int", "int", "double",
                                                   "double", "bigint", "double", "string", "double", "string"])))


def test_out_of_range_values_in_both_modes(spark):
    rows = [(10 + i, 1, day(0), "WEIGHT", 0, 1, 30.0, 160.0, None, None, "lb", v, "kilogram")
            for i, v in enumerate((30.0, 160.0, 161.0))]
    rows += [(2, 2, day(0), "X", 0, 1, -5.0, 5.0, None, None, None, -2.0, "u"),
             (3, 2, day(0), "X", 0, 1, -5.0, 5.0, None, None, None, 9.0, "u")]
    tagged = _tagged(spark, rows)
    literal = {r.measurement_id: r.value for r in L.select_value_and_unit(tagged, LEGACY).collect()}
    assert [literal[10], literal[11], literal[12]] == [30.0, 160.0, 0.0]
    top = {r.person_id: r.value for r in L.daily_top_value(L.select_value_and_unit(tagged, LEGACY)).collect()}
    assert top[2] == 0.0
    fixed = {r.person_id: r.value for r in L.daily_top_value(L.select_value_and_unit(tagged)).collect()}
    assert fixed[2] == -2.0


def test_result_flags_in_both_modes(spark):
    # A positive antibody test and a negative PCR test on one day.
    from epitrace.operators.concepts import RegistryLayout
    rows = [{"concept_set_name": n, "indicator_prefix": p, "domain": "measurement", "pre_during_post": "pre, post",
             "codeset_id": i, "harmonized_flag": 1, "lower_bound": None, "upper_bound": None, "is_qual": 1,
             "_position": i} for i, (n, p) in enumerate([("pcr", "PCR_AG"), ("ab", "Antibody")])]
    classified = spark.createDataFrame(
        [(1, 1, day(0), "Antibody", 1, 0), (2, 1, day(0), "PCR_AG", 0, 1)],
        "measurement_id bigint, person_id bigint, date date, indicator_prefix string, is_positive int, is_negative int")
    fixed = L.qualitative_facts(classified, RegistryLayout(tuple(rows), StudyConfig())).first()
    assert (fixed.PCR_AG_Pos, fixed.PCR_AG_Neg, fixed.Antibody_Pos, fixed.Antibody_Neg) == (0, 1, 1, 0)
    literal = L.qualitative_facts(classified, RegistryLayout(tuple(rows), LEGACY)).first()
    assert (literal.PCR_AG_Pos, literal.PCR_AG_Neg, literal.Antibody_Pos, literal.Antibody_Neg) == (1, 1, 1, 1)


def test_repeated_canonical_codeset_in_both_modes(spark):
    from tests.conftest import data_dir
    from epitrace.plans.study import Study
    flags = {}
    for cfg in (StudyConfig(), LEGACY):
        s = Study(spark, data_dir("sf0.01"), cfg)
        flags[cfg.legacy_rules] = {r.indicator_prefix: r.harmonized_flag for r in s.registry.collect()}
    assert flags[False]["CREATININE"] == 1
    assert flags[True]["CREATININE"] == 0
    assert flags[False]["FERRITIN"] == flags[True]["FERRITIN"] == 0


def test_summary_test_columns_in_both_modes(spark):
    from tests.conftest import data_dir
    from epitrace.plans.study import Study
    fixed = [p.output_column for p in Study(spark, data_dir("sf0.001")).phase_columns]
    literal = [p.output_column for p in Study(spark, data_dir("sf0.001"), LEGACY).phase_columns]
    assert "PCR_AG_Pos_before_or_day_of_covid_indicator" in fixed
    assert not [c for c in literal if c.startswith(("PCR_AG_", "Antibody_"))]


def _registry_row(prefix: str, domain: str, codeset_id: int | None = 1, name: str | None = None) -> dict:
    return {"concept_set_name": name or prefix.lower(), "indicator_prefix": prefix, "domain": domain, "codeset_id": codeset_id,
            "is_qual": 0, "harmonized_flag": 0, "lower_bound": None, "upper_bound": None, "pre_during_post": "pre"}


def test_flag_columns_of_any_domain_but_labs():
    from epitrace.operators.concepts import RegistryLayout

    rows = [_registry_row("A", "Condition"), _registry_row("B", "social history"), _registry_row("C", "procedure, Measurement"),
            _registry_row("D", "drug", codeset_id=None), _registry_row("COVID_DX", "condition"), _registry_row("E", "measurement")]
    assert RegistryLayout(tuple(rows), StudyConfig()).domain_prefixes == ["A", "B"]


def test_result_sets_count_in_any_domain(spark):
    from epitrace.operators import concepts as K

    registry = spark.createDataFrame(
        [("tests", "PCR_AG", "measurement", 1, 1), ("found", "Pos_Value", "observation", 2, 1), ("other", "X", "observation", 3, 0)],
        "concept_set_name string, indicator_prefix string, domain string, codeset_id long, is_qual int",
    ).selectExpr("*", "0 AS harmonized_flag", "CAST(NULL AS DOUBLE) AS lower_bound", "CAST(NULL AS DOUBLE) AS upper_bound")
    members = spark.createDataFrame([(1, "tests", True, 10), (2, "found", True, 20), (3, "other", True, 30)],
                                    "codeset_id long, concept_set_name string, is_most_recent_version boolean, concept_id long")
    concepts = K.study_concepts(registry, members, StudyConfig())
    assert sorted((r.use, r.concept_id) for r in concepts.collect()) == [("lab", 10), ("result", 20)]
    codes = L.result_codes(concepts.where("use = 'result'"), StudyConfig()).collect()
    assert [tuple(r) for r in codes] == [(20, 1, 0)]
