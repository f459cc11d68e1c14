"""Study parameters.

The defaults describe a COVID-19 study: the concept-set names and output prefixes
below are those of the registry tables the library is built for. Every operator
takes a :class:`StudyConfig`, so another index event needs only another config.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class StudyConfig:
    # Concept sets that define the index event.
    test_set: str = "sars2_pcr_antigen_tests"
    positive_set: str = "lab_result_positive"
    diagnosis_set: str = "covid19_diagnosis_codes"
    # The index date: "earliest" of first positive lab and first diagnosis, or "lab" or "diagnosis" only.
    index_event: str = "earliest"
    # Sets whose labs are read as positive or negative results.
    qualitative_sets: tuple[str, ...] = (
        "sars2_pcr_antigen_tests",
        "sars2_antibody_tests",
        "lab_result_positive",
        "lab_result_negative",
    )

    # Output prefixes with a fixed meaning.
    positive_prefix: str = "Pos_Value"
    negative_prefix: str = "Neg_Value"
    test_prefix: str = "PCR_AG"
    diagnosis_prefix: str = "COVID_DX"
    weight_prefix: str = "WEIGHT"
    height_prefix: str = "HEIGHT"
    bmi_prefix: str = "BMI"
    ecmo_prefix: str = "LL_ECMO"
    imv_prefix: str = "LL_IMV"
    vaccine_prefix: str = "had_vaccine_administered"

    # Plausible event dates: on or after this day and before extraction + N days.
    earliest_event_date: dt.date = dt.date(2018, 1, 1)
    days_after_extraction: int = 730

    # Birth dates.
    earliest_birth_date: dt.date = dt.date(1902, 1, 1)
    default_birth_month: int = 7
    default_birth_day: int = 1
    as_of: dt.date = dt.date(2024, 1, 1)

    # Reinfection wait and early-death window, in days after the index date.
    window_days: int = 60
    # Index events and windows that the comparison of study settings runs through.
    compared_events: tuple[str, ...] = ("earliest", "lab", "diagnosis")
    compared_windows: tuple[int, ...] = (30, 60, 90)
    # Rounded BMI at or above this value counts as obesity.
    obesity_bmi: float = 30.0

    # Reproducible person sample.
    sample_fraction: float = 1.0
    sample_seed: int = 111

    # Follow each registry row's recorded codeset version instead of the current one.
    concept_map_by_id: bool = False

    # Older definitions, kept for comparison with tables built by them: test
    # results not tied to the row's own prefix, out-of-range or missing harmonized
    # values read as 0, canonical codesets with several member rows treated as
    # unharmonized, and no _Pos/_Neg columns in the summary roll-ups.
    legacy_rules: bool = False

    # Order of generated output columns; prefixes not listed follow by name.
    prefix_order: tuple[str, ...] = (
        "PCR_AG", "Antibody", "Pos_Value", "Neg_Value", "COVID_DX", "WEIGHT", "HEIGHT", "BMI", "CREATININE",
        "FERRITIN", "CRP", "DIABETES", "OBESITY", "SMOKER", "STEROID", "LL_ECMO", "LL_IMV",
        "had_vaccine_administered",
    )

    @property
    def reinfection_column(self) -> str:
        return f"{self.test_prefix}_Pos"


DEFAULT = StudyConfig()
