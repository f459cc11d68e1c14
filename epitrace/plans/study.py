"""One study over one folder of input tables.

``Study`` builds each node's DataFrame once and hands the same object to every
later node, so a plan that uses the cohort in several places repeats one
subplan, which Spark's exchange reuse then computes once. Nothing is executed
here except collecting the registry rows that lay out the generated columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrace.config import StudyConfig
from epitrace.operators import cohort as C
from epitrace.operators import concepts as K
from epitrace.operators import labs as L
from epitrace.operators import outcomes as O
from epitrace.operators import summary as S
from epitrace.operators import timeline as T
from epitrace.sources.sinks import materialize
from epitrace.sources.tables import Tables


class Study:
    def __init__(self, spark: SparkSession, root: str, config: StudyConfig | None = None,
                 tables: Tables | None = None, stored: dict[str, DataFrame] | None = None,
                 reuse: bool = True):
        self.spark = spark
        self.root = root
        self.config = config or StudyConfig()
        self.tables = tables or Tables(spark, root)
        # Node results read back from storage replace the lazily built ones.
        self.stored = dict(stored or {})
        # Compute results used by several later nodes once (see ``_reused``).
        self.reuse = reuse

    def _reused(self, df: DataFrame) -> DataFrame:
        """``df`` computed once for all its later uses, when reuse is on.

        Later nodes use the registry, the cohort and the day facts several
        times, each with different columns pruned; as one lazy plan Spark would
        recompute each use. Materializing them keeps every later plan short.
        """
        return materialize(df) if self.reuse else df

    def t(self, name: str) -> DataFrame:
        return self.tables[name]

    # ------------------------------------------------------------ registry

    @cached_property
    def sheets(self) -> DataFrame:
        return K.with_sheet_position(self.t("concept_sheets"))

    @cached_property
    def registry_with_position(self) -> DataFrame:
        """The registry with sheet positions; only its rows are collected, to lay out columns."""
        if "registry" in self.stored:
            return self.stored["registry"]
        return K.concept_registry(self.sheets, self.t("concept_set_members"), self.t("canonical_units"),
                                  self.config, keep_position=True)

    @cached_property
    def registry(self) -> DataFrame:
        """The registry joined by later nodes."""
        if "registry" in self.stored:
            return self.stored["registry"].select(*K.REGISTRY_COLUMNS)
        return self._reused(K.concept_registry(self.t("concept_sheets"), self.t("concept_set_members"),
                                               self.t("canonical_units"), self.config))

    @cached_property
    def layout(self) -> K.RegistryLayout:
        return K.RegistryLayout.collect(self.registry_with_position, self.config)

    @cached_property
    def unharmonized_audit(self) -> DataFrame:
        return K.unharmonized_sets_audit(self.t("concept_sheets"), self.t("canonical_units"),
                                         self.t("concept_set_members"), drop_repeated=self.config.legacy_rules)

    @cached_property
    def concepts(self) -> DataFrame:
        # Stored, so that Spark knows how small it is.
        return self._reused(K.study_concepts(self.registry, self.t("concept_set_members"), self.config))

    @cached_property
    def lab_concept_map(self) -> DataFrame:
        return self.concepts.where("use = 'lab'").drop("use")

    @cached_property
    def result_concept_map(self) -> DataFrame:
        return self.concepts.where("use = 'result'").drop("use")

    # ------------------------------------------------------------ cohort

    @cached_property
    def persons(self) -> DataFrame:
        return C.sample_persons(self.t("person"), self.config.sample_fraction, self.config.sample_seed)

    @cached_property
    def manifest_latest(self) -> DataFrame:
        return C.latest_manifest(self.t("manifest"))

    @cached_property
    def events(self) -> DataFrame:
        return C.qualifying_events(self.t("measurement"), self.t("condition_occurrence"),
                                   self.t("concept_set_members"), self.config)

    @cached_property
    def index(self) -> DataFrame:
        return C.index_date(self.events, self.persons, self.config.index_event)

    @cached_property
    def plausible_visits(self) -> DataFrame:
        return C.plausible_visits(self.t("visits"), self.manifest_latest, self.config)

    @cached_property
    def encounters(self) -> DataFrame:
        return C.distinct_encounters(self.plausible_visits)

    @cached_property
    def cohort_base(self) -> DataFrame:
        return self._reused(C.cohort_base(self.index, self.persons, self.t("locations"), self.manifest_latest))

    @cached_property
    def cohort_people(self) -> DataFrame:
        """Cohort rows before visit metrics, with demographics."""
        return C.with_demographics(self.cohort_base, self.config)

    @cached_property
    def cohort(self) -> DataFrame:
        if "cohort" in self.stored:
            return self.stored["cohort"]
        return self._reused(C.assemble_cohort(self.cohort_people, self.encounters))

    @cached_property
    def cohort_ids(self) -> DataFrame:
        if "cohort" in self.stored:
            return self.stored["cohort"].select("person_id")
        return self.cohort_base.select("person_id")

    # ------------------------------------------------------------ labs

    @cached_property
    def unit_names(self) -> DataFrame:
        return K.unit_names(self.t("canonical_units"))

    @cached_property
    def tagged(self) -> DataFrame:
        return L.tag_measurements(self.t("measurement"), self.lab_concept_map, self.unit_names, self.cohort_ids)

    @cached_property
    def classified(self) -> DataFrame:
        return L.classify_results(self.tagged, self.result_concept_map, self.config)

    @cached_property
    def qualitative_facts(self) -> DataFrame:
        if "qualitative_facts" in self.stored:
            return self.stored["qualitative_facts"]
        return L.qualitative_facts(self.classified, self.layout)

    @cached_property
    def lab_values(self) -> DataFrame:
        return L.select_value_and_unit(self.tagged, self.config)

    @cached_property
    def daily_top_values(self) -> DataFrame:
        return L.daily_top_value(self.lab_values)

    @cached_property
    def quantitative_facts(self) -> DataFrame:
        if "quantitative_facts" in self.stored:
            return self.stored["quantitative_facts"]
        return L.quantitative_facts(self.lab_values, self.layout)

    @cached_property
    def quantitative_prefix_table(self) -> DataFrame:
        """One row per quantitative registry prefix (from the registry table)."""
        return (
            self.registry.where(F.col("domain").contains(K.MEASUREMENT_DOMAIN) & (F.col("is_qual") == 0))
            .select("indicator_prefix").distinct()
        )

    @cached_property
    def unit_catalog(self) -> DataFrame:
        return L.unit_catalog(self.daily_top_values, self.quantitative_prefix_table)

    # ------------------------------------------------------------ timeline

    @cached_property
    def plausible_deaths(self) -> DataFrame:
        return T.plausible_deaths(self.t("deaths"), self.config)

    @cached_property
    def lab_codes(self) -> DataFrame:
        return L.result_codes(self.result_concept_map, self.config)

    def lab_day_rows(self, persons: DataFrame | None) -> DataFrame:
        tagged = L.tag_measurements(self.t("measurement"), self.lab_concept_map, self.unit_names, persons)
        return T.lab_day_rows(tagged, self.lab_codes, self.layout)

    @cached_property
    def merged_days(self) -> DataFrame:
        """Merged day rows with labs of cohort patients only."""
        return T.merge_domains(self.t("visits"), self.t("domain_facts"), self.lab_day_rows(self.cohort_ids),
                               self.plausible_deaths, self.layout)

    @cached_property
    def timeline_days(self) -> DataFrame:
        """Merged day rows over all persons' labs; anchoring keeps cohort patients only,
        so the lab rows need no join with the cohort before the merge."""
        return T.merge_domains(self.t("visits"), self.t("domain_facts"), self.lab_day_rows(None),
                               self.plausible_deaths, self.layout)

    @cached_property
    def episodes(self) -> DataFrame:
        return T.unique_episodes(self.t("episodes"))

    @cached_property
    def cohort_dates(self) -> DataFrame:
        return T.unique_cohort_dates(self.cohort)

    @cached_property
    def anchored(self) -> DataFrame:
        return T.anchor_timeline(self.cohort_dates, self.timeline_days, self.episodes)

    @cached_property
    def stays(self) -> DataFrame:
        return T.hospital_stays(self.t("visits"))

    @cached_property
    def flagged_days(self) -> DataFrame:
        return T.add_timeline_flags(self.anchored, self.stays, self.config)

    @cached_property
    def day_facts(self) -> DataFrame:
        if "day_facts" in self.stored:
            return self.stored["day_facts"]
        return T.day_facts(self.flagged_days, self.layout)

    @cached_property
    def fact_column_names(self) -> list[str]:
        return [name for name, _ in T.fact_columns(self.layout)] + list(T.FLAG_COLUMNS)

    # ------------------------------------------------------------ summary

    @cached_property
    def phase_table(self) -> DataFrame:
        return S.phase_columns(self.registry, self.fact_column_names, self.config)

    @cached_property
    def phase_columns(self) -> list[S.PhaseColumn]:
        """The phase table's rows (a few for each registry row), in the order of output columns."""
        return S.in_output_order(self.phase_table, self.layout)

    @cached_property
    def summary_facts(self) -> DataFrame:
        """Day facts as the summary reads them: several aggregates and a subquery."""
        if "day_facts" in self.stored:
            return self.stored["day_facts"]
        return self._reused(self.day_facts)

    @cached_property
    def unit_map(self):
        """Lab prefix -> sorted distinct units seen on the timeline, as one scalar subquery."""
        catalog = S.units_seen(self.summary_facts, self.layout.quantitative_prefixes)
        return catalog.select(
            F.map_from_entries(F.collect_list(F.struct("indicator_prefix", "units")))
        ).scalar()

    @cached_property
    def patient_summary(self) -> DataFrame:
        return S.patient_summary(self.cohort, self.summary_facts, self.episodes, self.t("deaths"),
                                 self.phase_columns, self.unit_map, self.layout.quantitative_prefixes,
                                 self.config)

    @cached_property
    def death_indicators(self) -> DataFrame:
        return S.death_indicators(self.cohort_ids, self.t("deaths"), self.day_facts)

    @cached_property
    def severity(self) -> DataFrame:
        return S.severity(self.cohort, self.day_facts, self.episodes, self.phase_columns, self.config)

    # ------------------------------------------------------------ outcomes

    @cached_property
    def outcomes_by_setting(self) -> DataFrame:
        events, windows = self.config.compared_events, self.config.compared_windows
        return O.outcomes_by_setting(self.cohort, self.day_facts, self.encounters, self.episodes,
                                     self.phase_columns, events, windows, self.config)

    @cached_property
    def matched_controls(self) -> DataFrame:
        confirmed = C.index_date(self.events, self.persons)
        return self._reused(O.matched_controls(self.cohort_base, self.persons, confirmed, self.plausible_visits))
