"""The cohort: confirmed patients, their index date, demographics, site and visits.

A patient is confirmed by a positive virus test or a COVID-19 diagnosis; the
earlier of the two first dates is the index date every later rule is relative
to. Events are aggregated to one row per person before any join with the
person table, so the large event tables are combined map-side and shuffled
once; the registry-sized tables (concept sets, manifest) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrace.config import StudyConfig
from epitrace.functions import dates as D
from epitrace.functions.demographics import race_ethnicity_group, race_group
from epitrace.functions.rows import asc_nulls_last, desc_date_nulls_last, pick_row
from epitrace.functions.sampling import keep_in_sample
from epitrace.operators.concepts import current_set_ids

INDEX_COLUMNS = [
    "COVID_first_PCR_or_AG_lab_positive",
    "COVID_first_diagnosis_date",
    "COVID_first_poslab_or_diagnosis_date",
]
INDEX_DATE = "COVID_first_poslab_or_diagnosis_date"

PERSON_COLUMNS = [
    "person_id", "year_of_birth", "month_of_birth", "day_of_birth", "ethnicity_concept_name",
    "race_concept_name", "sex", "location_id", "data_partner_id",
]

MANIFEST_COLUMNS = ["data_extraction_date", "cdm_name", "cdm_version", "shift_date_yn", "max_num_shift_days"]

COHORT_COLUMNS = [
    "person_id", *INDEX_COLUMNS,
    "number_of_visits_before_covid", "observation_period_before_covid",
    "number_of_visits_post_covid", "observation_period_post_covid",
    "sex", "city", "state", "postal_code", "county", "age_at_covid", "date_of_birth",
    "race", "race_ethnicity", "data_partner_id", *MANIFEST_COLUMNS,
]


# ---------------------------------------------------------------- dimensions

def unique_persons(person: DataFrame) -> DataFrame:
    """One row per person_id (repeated person rows are copies), ``sex`` named."""
    p = person.withColumnRenamed("gender_concept_name", "sex")
    values = PERSON_COLUMNS[1:]
    return pick_row(p, ["person_id"], [c for v in values for c in asc_nulls_last(v)], values)


def sample_persons(person: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Distinct person rows kept by the seeded hash sample of ``fraction``."""
    return unique_persons(person).where(keep_in_sample("person_id", fraction, seed))


def latest_manifest(manifest: DataFrame) -> DataFrame:
    """One row per site: its latest extraction (ties: least text, NULL last)."""
    texts = ["cdm_name", "cdm_version", "shift_date_yn", "max_num_shift_days"]
    order = desc_date_nulls_last("run_date") + [c for t in texts for c in asc_nulls_last(t)]
    picked = pick_row(manifest, ["data_partner_id"], order, ["run_date", *texts])
    return picked.withColumnRenamed("run_date", "data_extraction_date")


def clean_shift_days(manifest: DataFrame) -> DataFrame:
    """Each manifest row with its largest date-shift text normalized."""
    return manifest.select(
        "data_partner_id", "run_date", "max_num_shift_days",
        D.clean_shift_days("max_num_shift_days").alias("cleaned_shift_days"),
    )


def dedupe_locations(locations: DataFrame) -> DataFrame:
    """One address per location id: the least by (city, state, zip, county), NULL last."""
    texts = ["city", "state", "zip", "county"]
    picked = pick_row(locations, ["location_id"], [c for t in texts for c in asc_nulls_last(t)], texts)
    return picked.withColumnRenamed("zip", "postal_code")


def plausible_visits(visits: DataFrame, manifest_latest: DataFrame, config: StudyConfig) -> DataFrame:
    """Visits dated within the plausible range of their own site's latest extraction."""
    sites = manifest_latest.select("data_partner_id", "data_extraction_date")
    cols = ["visit_occurrence_id", "person_id", "data_partner_id", "visit_start_date",
            "macrovisit_start_date", "macrovisit_end_date"]
    return (
        visits.select(*cols)
        .join(sites, "data_partner_id", "inner")
        .where(D.plausible_event_date("visit_start_date", "data_extraction_date",
                                      config.earliest_event_date, config.days_after_extraction))
        .select(*cols)
    )


# ---------------------------------------------------------------- index date

def qualifying_events(measurement: DataFrame, conditions: DataFrame, members: DataFrame,
                      config: StudyConfig) -> DataFrame:
    """Positive virus tests and COVID-19 diagnoses as (person_id, event_date, event_kind).

    Set membership is a semi join against the current version of each set. Undated rows never qualify; the result is a bag.
    """
    tests = current_set_ids(members, config.test_set)
    positive = current_set_ids(members, config.positive_set).withColumnRenamed("concept_id", "value_as_concept_id")
    diagnoses = current_set_ids(members, config.diagnosis_set)
    labs = (
        measurement.select("person_id", "measurement_date", "measurement_concept_id", "value_as_concept_id")
        .where(F.col("measurement_date").isNotNull())
        .join(tests.withColumnRenamed("concept_id", "measurement_concept_id"), "measurement_concept_id", "left_semi")
        .join(positive, "value_as_concept_id", "left_semi")
        .select("person_id", F.col("measurement_date").alias("event_date"), F.lit("lab").alias("event_kind"))
    )
    dx = (
        conditions.select("person_id", "condition_start_date", "condition_concept_id")
        .where(F.col("condition_start_date").isNotNull())
        .join(diagnoses.withColumnRenamed("concept_id", "condition_concept_id"), "condition_concept_id", "left_semi")
        .select("person_id", F.col("condition_start_date").alias("event_date"),
                F.lit("diagnosis").alias("event_kind"))
    )
    return labs.unionByName(dx)


def events_in_concept_set(events: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct qualifying event days per person, for persons in the person table."""
    return events.distinct().join(persons.select("person_id"), "person_id", "left_semi")


def index_date(events: DataFrame, persons: DataFrame, index_event: str = "earliest") -> DataFrame:
    """First positive lab, first diagnosis and the index date, per person that has one.

    The index date is the earlier of the two, or only the ``lab`` or ``diagnosis`` date.

    One aggregate over both event kinds; the per-person result is then
    restricted to known persons, so the join sees one row per person.
    """
    index = {"earliest": F.least(*INDEX_COLUMNS[:2]), "lab": F.col(INDEX_COLUMNS[0]),
             "diagnosis": F.col(INDEX_COLUMNS[1])}[index_event]
    firsts = events.groupBy("person_id").agg(
        F.min(F.when(F.col("event_kind") == "lab", F.col("event_date"))).alias(INDEX_COLUMNS[0]),
        F.min(F.when(F.col("event_kind") == "diagnosis", F.col("event_date"))).alias(INDEX_COLUMNS[1]),
    )
    return firsts.join(persons.select("person_id"), "person_id", "left_semi").select(
        "person_id", *INDEX_COLUMNS[:2], index.alias(INDEX_DATE)
    ).where(F.col(INDEX_DATE).isNotNull())


def first_positive_lab(events: DataFrame, persons: DataFrame) -> DataFrame:
    """Earliest positive virus-test date per person."""
    return (
        events.where(F.col("event_kind") == "lab")
        .groupBy("person_id").agg(F.min("event_date").alias(INDEX_COLUMNS[0]))
        .join(persons.select("person_id"), "person_id", "left_semi")
    )


def first_diagnosis(events: DataFrame, persons: DataFrame) -> DataFrame:
    """Earliest COVID-19 diagnosis date per person."""
    return (
        events.where(F.col("event_kind") == "diagnosis")
        .groupBy("person_id").agg(F.min("event_date").alias(INDEX_COLUMNS[1]))
        .join(persons.select("person_id"), "person_id", "left_semi")
    )


# ---------------------------------------------------------------- visits

def distinct_encounters(visits: DataFrame) -> DataFrame:
    """Hospital stays once (at their earliest visit) and other visits once per day.

    One aggregate: a stay row's group is (person, stay start); another row's
    group is (person, visit day). A stay and an outpatient visit on the same
    day stay two encounters.
    """
    outpatient_day = F.when(F.col("macrovisit_start_date").isNull(), F.col("visit_start_date"))
    return (
        visits.groupBy("person_id", "macrovisit_start_date", outpatient_day.alias("_day"))
        .agg(F.min("visit_start_date").alias("visit_start_date"))
        .select("person_id", "visit_start_date", "macrovisit_start_date")
    )


def visit_offsets(encounters: DataFrame, index: DataFrame) -> DataFrame:
    """Days from each encounter of a cohort person to their index date (positive before)."""
    return encounters.join(index.select("person_id", INDEX_DATE), "person_id", "inner").select(
        "person_id", "visit_start_date", "macrovisit_start_date",
        F.datediff(INDEX_DATE, "visit_start_date").alias("earliest_index_minus_visit_start_date"),
    )


def visit_metrics(offsets: DataFrame) -> DataFrame:
    """Encounter counts strictly before/after the index and observed spans on each side.

    The index day counts in neither count but in both spans. A count is NULL
    when nothing qualifies. One aggregate computes all four.
    """
    off = F.col("earliest_index_minus_visit_start_date")
    day = F.col("visit_start_date")

    def span(cond):
        return F.datediff(F.max(F.when(cond, day)), F.min(F.when(cond, day)))

    return offsets.groupBy("person_id").agg(
        F.sum(F.when(off > 0, F.lit(1))).cast("bigint").alias("number_of_visits_before_covid"),
        span(off >= 0).alias("observation_period_before_covid"),
        F.sum(F.when(off < 0, F.lit(1))).cast("bigint").alias("number_of_visits_post_covid"),
        span(off <= 0).alias("observation_period_post_covid"),
    )


# ---------------------------------------------------------------- assembly

def cohort_base(index: DataFrame, persons: DataFrame, locations: DataFrame,
                manifest_latest: DataFrame) -> DataFrame:
    """Confirmed persons whose site has a manifest row, with person, address and site facts.

    The site's shift text is cleaned; persons of unlisted sites are dropped.
    """
    sites = manifest_latest.select("data_partner_id", *MANIFEST_COLUMNS)
    return (
        index.join(persons, "person_id", "inner")
        .join(dedupe_locations(locations), "location_id", "left")
        .join(sites, "data_partner_id", "inner")
        .withColumn("max_num_shift_days", D.clean_shift_days("max_num_shift_days"))
    )


def max_shift_days(base: DataFrame) -> DataFrame:
    """The largest date shift over the whole cohort, 0 when no site gives a number."""
    return base.select(
        F.coalesce(F.max(D.shift_days_as_int("max_num_shift_days")), F.lit(0)).alias("max_num_shift_days")
    ).withColumnRenamed("max_num_shift_days", "max_shift_days")


def with_demographics(base: DataFrame, config: StudyConfig) -> DataFrame:
    """Add birth date, age at index, race and race/ethnicity to cohort rows.

    The cohort-wide largest shift widens the plausible birth range; it is a
    scalar subquery, computed once and inlined, not a join.
    """
    shift = max_shift_days(base).scalar()
    dob = D.impute_birth_date("year_of_birth", "month_of_birth", "day_of_birth",
                              config.default_birth_month, config.default_birth_day)
    return (
        base.withColumn("date_of_birth", D.plausible_birth_date(dob, shift, config.earliest_birth_date, config.as_of))
        .withColumn("age_at_covid", D.age_in_years(INDEX_DATE, "date_of_birth"))
        .withColumn("race", race_group("race_concept_name"))
        .withColumn("race_ethnicity", race_ethnicity_group("race_concept_name", "ethnicity_concept_name"))
    )


def assemble_cohort(people: DataFrame, encounters: DataFrame) -> DataFrame:
    """Cohort rows with demographics plus their visit metrics, as the 23 cohort columns."""
    metrics = visit_metrics(visit_offsets(encounters, people))
    return people.join(metrics, "person_id", "left").select(*COHORT_COLUMNS)


def cohort(index: DataFrame, persons: DataFrame, locations: DataFrame, manifest_latest: DataFrame,
           encounters: DataFrame, config: StudyConfig) -> DataFrame:
    """The 23-column cohort table: one row per confirmed patient.

    ``persons`` is :func:`unique_persons` (or a sample of it); ``encounters``
    is :func:`distinct_encounters` of the plausible visits.
    """
    people = with_demographics(cohort_base(index, persons, locations, manifest_latest), config)
    return assemble_cohort(people, encounters)
