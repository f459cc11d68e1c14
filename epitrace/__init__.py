"""Cohort fact tables for longitudinal health records, built on Spark.

From coded event tables and a small registry of concept sets, the library selects
a cohort of confirmed patients, gives each an index date, cleans and pivots lab
results, merges every clinical domain into a day-level timeline and rolls that
timeline up into one row per patient.

Every step is a DataFrame function; :class:`epitrace.plans.study.Study` wires them
over one folder of input tables and :func:`epitrace.plans.build.build_fact_tables`
runs the whole chain, storing each result.
"""

from epitrace.config import StudyConfig

__all__ = ["StudyConfig"]
