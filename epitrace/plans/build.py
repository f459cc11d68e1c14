"""Run the whole chain from the raw tables, storing every result.

Order: input report (every table's schema is checked first; a mismatch stops
the run), registry (with the unharmonized-set audit as a side table), cohort,
qualitative labs, quantitative labs, day facts, patient summary. Each result is
published under its name, replacing the earlier version in one switch, and read
back, so every later node starts from the stored table: the cohort is computed
once and reused by all four later nodes, plans stay short, and a failure costs
one node. While the input files and the settings are unchanged, a later run
finds the stored results and computes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrace.config import StudyConfig
from epitrace.operators import summary as S
from epitrace.plans.study import Study
from epitrace.sources.schemas import SCHEMAS
from epitrace.sources.sinks import new_run_folder
from epitrace.sources.tables import Tables
from epitrace.sources.validate import validate_inputs
from epitrace.sources.versions import ResultStore, inputs_digest

NODES = (
    "input_report", "registry", "unharmonized_sets_audit", "cohort", "qualitative_facts", "quantitative_facts",
    "day_facts", "patient_summary",
)

#: The date of each event table's rows, by which a data release is told from an earlier one.
EVENT_DATES = {
    "measurement": "measurement_date", "condition_occurrence": "condition_start_date", "visits": "visit_start_date",
    "domain_facts": "date", "deaths": "date",
}


def build_fact_tables(spark: SparkSession, root: str, out_dir: str,
                      config: StudyConfig | None = None) -> dict[str, DataFrame]:
    """Bring every node below ``out_dir`` up to date; return the stored tables by name."""
    config = config or StudyConfig()
    results = ResultStore(spark, out_dir)
    made_from = inputs_digest(spark, root, list(SCHEMAS), config)
    stored: dict[str, DataFrame] = {}
    tables = Tables(spark, root)
    nodes: dict[str, Callable[[Study], DataFrame]] = {
        "input_report": lambda s: validate_inputs(spark, root),
        "registry": lambda s: s.registry_with_position,
        "unharmonized_sets_audit": lambda s: s.unharmonized_audit,
    } | {name: attrgetter(name) for name in NODES[3:]}
    for name in NODES:
        known = results.current(name, made_from)
        if known is None:
            study = Study(spark, root, config, tables=tables, stored=stored)
            known = results.publish(name, nodes[name](study), made_from)
        stored[name] = known
    results.remove_replaced()
    return stored


def build_report(spark: SparkSession, root: str, out_dir: str | None = None,
                 config: StudyConfig | None = None) -> DataFrame:
    """Run :func:`build_fact_tables` and list each stored table with its row count.

    Without ``out_dir`` the run writes to a fresh folder under the cluster's
    checkpoint folder.
    """
    out_dir = out_dir or new_run_folder(spark, "fact-tables")
    stored = build_fact_tables(spark, root, out_dir, config)
    results = ResultStore(spark, out_dir)
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(results.path(name)).alias("path"), "rows")
        for name, df in stored.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_summary(spark: SparkSession, root: str, release_date: dt.date, out_dir: str,
                    config: StudyConfig | None = None) -> DataFrame:
    """Publish the patient summary of an earlier and of the present release, and compare them.

    The earlier release lacks event rows dated on or after ``release_date``. Both summaries are
    published under one name, so readers see the first until the second is complete. Returns
    each person's status (new, changed or unchanged), previous and present severity class. Lists
    of units seen in the whole study don't count as a change of a person.
    """
    results = ResultStore(spark, out_dir)
    everything = Tables(spark, root)
    earlier = everything
    for name, date in EVENT_DATES.items():
        rows = everything[name]
        earlier = earlier.with_table(name, rows.where(F.col(date).isNull() | (F.col(date) < release_date)))
    before = results.publish("patient_summary", Study(spark, root, config, tables=earlier).patient_summary)
    study = Study(spark, root, config, tables=everything)
    after = results.publish("patient_summary", study.patient_summary)
    results.publish("changes", S.summary_changes(before, after, study.layout.quantitative_prefixes))
    results.remove_replaced()
    return results.read("changes")
