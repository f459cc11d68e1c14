"""Named jobs: each takes a Spark session and a folder of input tables and returns a DataFrame.

These are the library's entry points for one result at a time. Each builds a
:class:`~epitrace.plans.study.Study` over the folder and returns one of its
nodes or a projection of it; ``config`` changes the study's settings.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrace.config import StudyConfig
from epitrace.functions.demographics import race_ethnicity_group, race_group
from epitrace.operators import cohort as C
from epitrace.operators import concepts as K
from epitrace.operators import labs as L
from epitrace.operators import outcomes as O
from epitrace.operators import summary as S
from epitrace.operators import timeline as T
from epitrace.plans.study import Study
from epitrace.sources.schemas import EPISODE_DATES
from epitrace.sources.sinks import materialize, new_run_folder, store
from epitrace.sources.validate import validate_inputs as _validate_inputs

# ---------------------------------------------------------------- cohort


def index_date(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """First positive virus test, first diagnosis and the earlier of the two per person."""
    return Study(spark, root, config).index


def first_positive_lab(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Earliest positive virus-test date per person."""
    s = Study(spark, root, config)
    return C.first_positive_lab(s.events, s.persons)


def first_diagnosis(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Earliest COVID-19 diagnosis date per person."""
    s = Study(spark, root, config)
    return C.first_diagnosis(s.events, s.persons)


def events_in_concept_set(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Distinct qualifying event days (positive tests, diagnoses) per person."""
    s = Study(spark, root, config)
    return C.events_in_concept_set(s.events, s.persons)


def concept_set_lookup(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Concept ids of the current version of every concept set."""
    return K.concept_set_lookup(Study(spark, root, config).t("concept_set_members"))


def sample_persons(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Distinct person rows kept by the seeded hash sample (default: all)."""
    return Study(spark, root, config).persons


def latest_manifest(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """One manifest row per site: its latest data extraction."""
    return Study(spark, root, config).manifest_latest


def clean_shift_days(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Each manifest row with its largest date-shift text normalized."""
    return C.clean_shift_days(Study(spark, root, config).t("manifest"))


def dedupe_locations(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """One address row per location id."""
    return C.dedupe_locations(Study(spark, root, config).t("locations"))


def plausible_visits(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Visits within the plausible range of their own site's extraction."""
    return Study(spark, root, config).plausible_visits


def distinct_encounters(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Hospital stays once and other visits once per day, over plausible visits."""
    return Study(spark, root, config).encounters


def visit_offsets(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Days from each encounter of a cohort patient to their index date."""
    s = Study(spark, root, config)
    return C.visit_offsets(s.encounters, s.cohort_people)


def visit_counts(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Encounters strictly before and after the index date per cohort patient."""
    return Study(spark, root, config).cohort.select(
        "person_id", "number_of_visits_before_covid", "number_of_visits_post_covid")


def observation_periods(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Span of encounters on each side of the index date per cohort patient."""
    return Study(spark, root, config).cohort.select(
        "person_id", "observation_period_before_covid", "observation_period_post_covid")


def max_shift_days(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Largest date shift over all cohort sites."""
    return C.max_shift_days(Study(spark, root, config).cohort_base)


def birth_dates(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Imputed, plausibility-checked birth date per cohort patient."""
    return Study(spark, root, config).cohort_people.select("person_id", "date_of_birth")


def age_at_index(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Age in whole years at the index date per cohort patient."""
    return Study(spark, root, config).cohort_people.select("person_id", "age_at_covid")


def race_group_job(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Reporting race group per person."""
    return Study(spark, root, config).persons.select("person_id", race_group("race_concept_name").alias("race"))


def race_ethnicity_group_job(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Race group and combined race/ethnicity label per person."""
    return Study(spark, root, config).persons.select(
        "person_id",
        race_group("race_concept_name").alias("race"),
        race_ethnicity_group("race_concept_name", "ethnicity_concept_name").alias("race_ethnicity"),
    )


def cohort(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """The cohort: one row per confirmed patient, 23 columns."""
    return Study(spark, root, config).cohort


def cohort_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 111) -> DataFrame:
    """The cohort built from a reproducible share of persons."""
    return Study(spark, root, StudyConfig(sample_fraction=fraction, sample_seed=seed)).cohort


def cohort_demographics(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Cohort patients by age band, sex and race/ethnicity."""
    return S.cohort_demographics(Study(spark, root, config).cohort)


def cohort_counts_by_site(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Confirmed patients per site, split by how they qualified."""
    return S.cohort_counts_by_site(Study(spark, root, config).cohort)


# ---------------------------------------------------------------- registry


def concept_registry(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """The study registry merged from both concept-set sheets."""
    s = Study(spark, root, config)
    materialize(s.unharmonized_audit, "unharmonized_sets_audit")
    return s.registry


def resolve_set_versions(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Both sheets' rows with the current codeset id of their set."""
    s = Study(spark, root, config)
    return K.resolve_set_versions(s.t("concept_sheets"), s.t("concept_set_members"))


def merge_sheets(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Resolved sheet rows with identical rows merged."""
    s = Study(spark, root, config)
    return K.merge_sheets(K.resolve_set_versions(s.t("concept_sheets"), s.t("concept_set_members")))


def canonical_sets(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Canonical-unit codesets named after their concept sets."""
    s = Study(spark, root, config)
    return K.canonical_sets(s.t("canonical_units"), s.t("concept_set_members"))


def repeated_codesets(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Canonical codesets that repeat when matched to member rows."""
    s = Study(spark, root, config)
    return K.repeated_codesets(s.t("canonical_units"), s.t("concept_set_members"))


def attach_bounds(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Plausible value bounds per concept set name."""
    s = Study(spark, root, config)
    return K.attach_bounds(s.t("canonical_units"), s.t("concept_set_members"))


def unharmonized_sets_audit(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Optional measurement sets without a canonical unit."""
    return materialize(Study(spark, root, config).unharmonized_audit, "unharmonized_sets_audit")


def flag_harmonized(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Which registered concept sets have harmonized units."""
    s = Study(spark, root, config)
    return K.flag_harmonized(s.t("concept_sheets"), s.unharmonized_audit)


def flag_qualitative_sets(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Which concept sets are read as positive/negative results."""
    s = Study(spark, root, config)
    return K.flag_qualitative_sets(s.t("concept_sheets"), s.config)


def registry_filter(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """The registry's measurement rows split into qualitative and quantitative labs."""
    return K.registry_filter(Study(spark, root, config).registry)


def expand_sets_by_name(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Concept id -> prefix through each set's current version."""
    s = Study(spark, root, config)
    return K.expand_sets_by_name(s.registry, s.t("concept_set_members"))


def expand_sets_by_id(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Concept id -> prefix through each registry row's recorded version."""
    s = Study(spark, root, config)
    return K.expand_sets_by_id(s.registry, s.t("concept_set_members"))


# ---------------------------------------------------------------- labs


def tag_measurements(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Cohort lab rows of registered measurement sets, tagged with prefix and bounds."""
    return Study(spark, root, config).tagged


def classify_results(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Each qualitative test row read as positive, negative or neither."""
    return Study(spark, root, config).classified


def qualitative_day_collapse(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Classified tests collapsed to one row per person, day and prefix."""
    return L.qualitative_day_collapse(Study(spark, root, config).classified)


def qualitative_facts(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Per person and day, positive and negative flags of each qualitative test."""
    return materialize(Study(spark, root, config).qualitative_facts, "qualitative_facts")


def select_value_and_unit(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """The usable value and unit of each quantitative lab row."""
    return Study(spark, root, config).lab_values


def daily_top_value(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Highest usable value per person, day and lab, with its unit."""
    return Study(spark, root, config).daily_top_values


def pivot_measurements(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Wide day-level labs, one value and unit column per registered prefix."""
    s = Study(spark, root, config)
    prefixes = s.layout.quantitative_prefixes
    return L.pivot_measurements(s.lab_values.where(F.col("indicator_prefix").isin(prefixes)), prefixes)


def best_bmi(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Reported BMI, else same-day weight / height squared, per person and day."""
    s = Study(spark, root, config)
    wide = pivot_measurements(spark, root, config)
    return wide.select("person_id", "date", L.best_bmi(wide, s.config).alias("bmi_overall"))


def obesity_flag(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Rounded plausible BMI and obesity flag per person and day."""
    s = Study(spark, root, config)
    lower, upper = s.layout.bmi_bounds()
    bmi = best_bmi(spark, root, config)
    rounded = L.rounded_bmi(F.col("bmi_overall"), lower, upper).cast("double")
    return bmi.select("person_id", "date", rounded.alias("BMI_rounded")).withColumn(
        "OBESITY", L.obesity(F.col("BMI_rounded"), s.config.obesity_bmi))


def quantitative_facts(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Per person and day, value and unit of each numeric lab plus BMI and obesity."""
    return materialize(Study(spark, root, config).quantitative_facts, "quantitative_facts")


def lab_value_audit(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Usable, out-of-bounds, missing and raw-only counts per lab and raw unit."""
    return L.lab_value_audit(Study(spark, root, config).tagged)


def unit_catalog(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Sorted distinct units seen per numeric lab."""
    return Study(spark, root, config).unit_catalog


def approx_lab_quantiles(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each lab's usable values."""
    return L.approx_lab_quantiles(Study(spark, root, config).lab_values)


def approx_persons_by_concept(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Rows and approximate distinct patients per lab concept over the whole table."""
    return L.approx_persons_by_concept(Study(spark, root, config).t("measurement"))


# ---------------------------------------------------------------- timeline


def plausible_deaths(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Dated deaths within the plausible range of their extraction."""
    return Study(spark, root, config).plausible_deaths


def merge_domains(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Visit days, domain flags, both lab tables and deaths merged per person and day."""
    return Study(spark, root, config).merged_days


def anchor_timeline(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Cohort patients' day rows tied to their index and first-episode dates."""
    from epitrace.operators.cohort import INDEX_COLUMNS
    return Study(spark, root, config).anchored.select("person_id", "date", *INDEX_COLUMNS, *EPISODE_DATES)


def first_reinfection(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """First positive virus test more than the wait after each patient's index date."""
    s = Study(spark, root, config)
    return T.first_reinfection(s.anchored, s.config)


def pre_post_flags(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Whether each timeline day is on/before or after the index date."""
    return Study(spark, root, config).flagged_days.select("person_id", "date", "pre_COVID", "post_COVID")


def episode_day_flags(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Whether each timeline day falls in the first strong/weak stay or is its ED visit day."""
    return Study(spark, root, config).flagged_days.select(
        "person_id", "date", "during_first_strong_COVID_hospitalization", "during_first_strong_COVID_ED_visit",
        "during_first_weak_COVID_hospitalization", "during_first_weak_COVID_ED_visit")


def death_in_window(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Timeline days with a death in the early post-index window."""
    return Study(spark, root, config).flagged_days.select("person_id", "date", "death_within_specified_window_post_covid")


def during_any_stay(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Timeline days inside any of the patient's hospital stays."""
    return Study(spark, root, config).flagged_days.select("person_id", "date", "during_macrovisit_hospitalization")


def merge_overlapping_stays(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Each patient's overlapping hospital stays merged into disjoint periods."""
    return T.merge_overlapping_stays(Study(spark, root, config).stays)


def day_facts(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """The day-level fact table of cohort patients."""
    return materialize(Study(spark, root, config).day_facts, "day_facts")


# ---------------------------------------------------------------- summary


def phase_columns(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Which day-level columns each summary phase rolls up, and their output names."""
    return Study(spark, root, config).phase_table


def rollup_pre(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Per patient, pre-phase indicators, best BMI and vaccine doses on or before the index."""
    s = Study(spark, root, config)
    return S.rollup(s.day_facts, s.phase_columns, "pre")


def rollup_during(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Per patient, indicators during the first strong and weak COVID stays."""
    s = Study(spark, root, config)
    return S.rollup(s.day_facts, s.phase_columns, "during_strong", "during_weak")


def rollup_post(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Per patient, post-phase indicators, best BMI, doses and reinfection after the index."""
    s = Study(spark, root, config)
    return S.rollup(s.day_facts, s.phase_columns, "post")


def length_of_stay(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Length of each patient's first strong-signal COVID stay."""
    return S.length_of_stay(Study(spark, root, config).episodes)


def death_indicators(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Any reported death and a death in the early post-index window per cohort patient."""
    return Study(spark, root, config).death_indicators


def summary_fill_rules(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """The summary's non-registry columns with their NULL-versus-zero rules."""
    s = Study(spark, root, config)
    return S.summary_fill_rules(s.cohort, s.episodes, s.death_indicators)


def patient_summary(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """The patient-level summary table."""
    return Study(spark, root, config).patient_summary


def severity(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Severity class of each cohort patient's index infection."""
    return Study(spark, root, config).severity


def severity_by_site(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Patients per site and severity class, with shares."""
    s = Study(spark, root, config)
    return S.severity_by_site(s.severity, s.cohort)


def reinfection_by_month(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Monthly first reinfections and the median days after the index."""
    s = Study(spark, root, config)
    return S.reinfection_by_month(T.first_reinfection(s.anchored, s.config), s.cohort)


# ---------------------------------------------------------------- outcomes


def visit_counts_by_kind(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Hospital stays and other visits before and after the index date per cohort patient."""
    s = Study(spark, root, config)
    return O.visit_counts_by_kind(s.cohort_ids, C.visit_offsets(s.encounters, s.cohort_base))


def matched_controls(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """A never-infected person of the same site, sex and birth decade for each patient."""
    return Study(spark, root, config).matched_controls


def new_conditions_after_covid(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """How often each diagnosis first appears after the index date, in patients and controls."""
    s = Study(spark, root, config)
    return O.new_conditions(s.matched_controls, s.t("condition_occurrence"))


def lab_trajectories(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Weekly quartiles of each numeric lab around the index date, by severity class."""
    s = Study(spark, root, config)
    return O.lab_trajectories(s.daily_top_values, s.cohort, s.severity)


def reinfection_free_survival(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Share of patients without reinfection by days since the index, by vaccination before it."""
    s = Study(spark, root, config)
    doses = S.rollup(s.summary_facts, s.phase_columns, "pre")
    reinfections = s.summary_facts.where("is_first_reinfection = 1").select("person_id", "date")
    return O.reinfection_free_survival(s.cohort, reinfections, C.visit_offsets(s.encounters, s.cohort), doses)


def severity_risk_factors(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Odds ratios of a severe course for traits known at the index date, each adjusted for the others."""
    return O.severity_risk_factors(Study(spark, root, config).patient_summary)


def outcomes_by_study_setting(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """How outcomes depend on the choice of index event and time window."""
    return Study(spark, root, config).outcomes_by_setting


def infections(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Every infection of each patient with its number and the vaccine doses before it."""
    s = Study(spark, root, config)
    return O.infections(s.cohort, s.day_facts, s.config)


# ---------------------------------------------------------------- inputs and pipeline


def validate_inputs(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Row, repeat and missing-key counts of every input table, after schema checks.

    The report is written to a fresh shared folder and read back from there.
    """
    report = _validate_inputs(spark, root)
    return store(spark, report, os.path.join(new_run_folder(spark, "input-report"), "input_report"))


def build_fact_tables(spark: SparkSession, root: str, config: StudyConfig | None = None) -> DataFrame:
    """Run the whole chain, storing every result; list the stored tables and row counts."""
    from epitrace.plans.build import build_report
    return build_report(spark, root, config=config)


def study_refresh(spark: SparkSession, root: str, config: StudyConfig | None = None,
                  release_date: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Whose results change when the events from ``release_date`` on are added to the study."""
    from epitrace.plans.build import refresh_summary
    return refresh_summary(spark, root, release_date, new_run_folder(spark, "study-refresh"), config)
