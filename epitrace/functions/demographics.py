"""Race and ethnicity reporting groups.

Matching is exact and case-sensitive; any source value not listed, variants such
as ``'white'``, and NULL map to ``Unknown``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
HISPANIC_ANY_RACE = "Hispanic or Latino Any Race"
HISPANIC_ETHNICITY = "Hispanic or Latino"
HISPANIC_RACE = "Hispanic"

# Reporting group -> source race names that map to it.
RACE_GROUPS: dict[str, list[str]] = {
    "Hispanic or Latino": ["Hispanic"],
    "Asian": [
        "Asian", "Asian Indian", "Bangladeshi", "Bhutanese", "Burmese", "Cambodian", "Chinese",
        "Filipino", "Hmong", "Indonesian", "Japanese", "Korean", "Laotian", "Malaysian",
        "Maldivian", "Nepalese", "Okinawan", "Pakistani", "Singaporean", "Sri Lankan",
        "Taiwanese", "Thai", "Vietnamese",
    ],
    "Black or African American": [
        "African", "African American", "Barbadian", "Black", "Black or African American",
        "Dominica Islander", "Haitian", "Jamaican", "Madagascar", "Trinidadian", "West Indian",
    ],
    "White": ["White"],
    "Native Hawaiian or Other Pacific Islander": [
        "Melanesian", "Micronesian", "Native Hawaiian or Other Pacific Islander",
        "Other Pacific Islander", "Polynesian",
    ],
    "American Indian or Alaska Native": ["American Indian or Alaska Native"],
    "Other": ["More than one race", "Multiple race", "Multiple races", "Other", "Other Race"],
    "Unknown": [
        "Asian or Pacific islander", "No Information", "No matching concept",
        "Refuse to Answer", "Unknown", "Unknown racial group",
    ],
}



def _race_map() -> Column:
    """Source race name -> reporting group, as a literal map."""
    return F.create_map(
        *chain.from_iterable(
            (F.lit(source), F.lit(group)) for group, sources in RACE_GROUPS.items() for source in sources
        )
    )


def race_group(race_name: str | Column) -> Column:
    """Reporting race group of a source race name."""
    r = F.col(race_name) if isinstance(race_name, str) else race_name
    return F.coalesce(F.try_element_at(_race_map(), r), F.lit(UNKNOWN))


def race_ethnicity_group(race_name: str | Column, ethnicity_name: str | Column) -> Column:
    """Combined label: Hispanic ethnicity or race overrides; Unknown stays Unknown;
    every other group gains ``' Non-Hispanic'``, even when ethnicity is NULL."""
    r = F.col(race_name) if isinstance(race_name, str) else race_name
    e = F.col(ethnicity_name) if isinstance(ethnicity_name, str) else ethnicity_name
    group = race_group(r)
    return (
        F.when((e == HISPANIC_ETHNICITY) | (r == HISPANIC_RACE), F.lit(HISPANIC_ANY_RACE))
        .when(group == UNKNOWN, F.lit(UNKNOWN))
        .otherwise(F.concat(group, F.lit(" Non-Hispanic")))
    )
