"""Declared schemas of the raw input tables.

Each table is one Parquet file (or folder) named after the table. Dates are
``date`` (days) and identifiers ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_S = T.StringType()
_F = T.DoubleType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "person": _schema(
        ("person_id", _L),
        ("year_of_birth", _I),
        ("month_of_birth", _I),
        ("day_of_birth", _I),
        ("gender_concept_name", _S),
        ("race_concept_name", _S),
        ("ethnicity_concept_name", _S),
        ("location_id", _L),
        ("data_partner_id", _L),
    ),
    "locations": _schema(
        ("location_id", _L),
        ("city", _S),
        ("state", _S),
        ("zip", _S),
        ("county", _S),
    ),
    "manifest": _schema(
        ("data_partner_id", _L),
        ("run_date", _D),
        ("cdm_name", _S),
        ("cdm_version", _S),
        ("shift_date_yn", _S),
        ("max_num_shift_days", _S),
    ),
    "concept_set_members": _schema(
        ("codeset_id", _L),
        ("concept_set_name", _S),
        ("is_most_recent_version", _B),
        ("concept_id", _L),
    ),
    "concept_sheets": _schema(
        ("sheet", _S),
        ("concept_set_name", _S),
        ("indicator_prefix", _S),
        ("domain", _S),
        ("pre_during_post", _S),
        ("codeset_id", _L),
    ),
    "canonical_units": _schema(
        ("codeset_id", _L),
        ("omop_unit_concept_id", _L),
        ("omop_unit_concept_name", _S),
        ("min_acceptable_value", _F),
        ("max_acceptable_value", _F),
    ),
    "measurement": _schema(
        ("measurement_id", _L),
        ("person_id", _L),
        ("measurement_date", _D),
        ("measurement_concept_id", _L),
        ("value_as_concept_id", _L),
        ("value_as_number", _F),
        ("unit_concept_name", _S),
        ("harmonized_value_as_number", _F),
        ("harmonized_unit_concept_id", _L),
    ),
    "condition_occurrence": _schema(
        ("condition_occurrence_id", _L),
        ("person_id", _L),
        ("condition_start_date", _D),
        ("condition_concept_id", _L),
        ("condition_source_value", _S),
    ),
    "visits": _schema(
        ("visit_occurrence_id", _L),
        ("person_id", _L),
        ("data_partner_id", _L),
        ("visit_start_date", _D),
        ("visit_end_date", _D),
        ("visit_concept_name", _S),
        ("macrovisit_id", _L),
        ("macrovisit_start_date", _D),
        ("macrovisit_end_date", _D),
    ),
    "domain_facts": _schema(
        ("person_id", _L),
        ("date", _D),
        ("domain", _S),
        ("indicator_prefix", _S),
        ("flag", _I),
    ),
    "episodes": _schema(
        ("person_id", _L),
        ("first_strong_COVID_hospitalization_start_date", _D),
        ("first_strong_COVID_hospitalization_end_date", _D),
        ("first_weak_COVID_hospitalization_start_date", _D),
        ("first_weak_COVID_hospitalization_end_date", _D),
        ("first_strong_COVID_ED_only_start_date", _D),
        ("first_weak_COVID_ED_only_start_date", _D),
    ),
    "deaths": _schema(
        ("person_id", _L),
        ("date", _D),
        ("COVID_patient_death", _I),
        ("data_extraction_date", _D),
    ),
}

# The main event date of each table, used to count undated rows.
EVENT_DATES: dict[str, str] = {
    "measurement": "measurement_date",
    "condition_occurrence": "condition_start_date",
    "visits": "visit_start_date",
    "domain_facts": "date",
    "deaths": "date",
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

EPISODE_DATES: tuple[str, ...] = tuple(f.name for f in SCHEMAS["episodes"].fields[1:])
