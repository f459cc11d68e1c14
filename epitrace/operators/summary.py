"""The patient-level summary: what happened before, during and after the index date.

The four phase roll-ups (on/before the index, during the first strong and weak
COVID stays, after the index) are one conditional aggregate over the day
facts, grouped by person once, instead of four aggregates and four joins. The
registry decides which day-level columns each phase rolls up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrace.config import StudyConfig
from epitrace.operators.cohort import INDEX_COLUMNS, INDEX_DATE
from epitrace.operators.concepts import MEASUREMENT_DOMAIN, RegistryLayout
from epitrace.sources.schemas import EPISODE_DATES

PHASES = {
    # phase: (registry word, day-level flag column, output suffix)
    "pre": ("pre", "pre_COVID", "_before_or_day_of_covid_indicator"),
    "during_strong": ("during", "during_first_strong_COVID_hospitalization",
                      "_during_strong_covid_hospitalization_indicator"),
    "during_weak": ("during", "during_first_weak_COVID_hospitalization",
                    "_during_weak_covid_hospitalization_indicator"),
    "post": ("post", "post_COVID", "_post_covid_indicator"),
}


@dataclass(frozen=True)
class PhaseColumn:
    phase: str
    source_column: str
    output_column: str
    aggregate: str  # 'max' or 'sum'


def phase_columns(registry: DataFrame, fact_columns: list[str], config: StudyConfig) -> DataFrame:
    """Which day-level columns each phase rolls up, and the output column each becomes.

    Candidates are registry prefixes whose phase text contains the phase word; around the
    index (pre and post) a qualitative lab prefix also yields ``_Pos`` and ``_Neg``, and
    vaccine doses are summed instead of flagged. Only day-level columns are kept.
    """
    qualitative = (F.col("is_qual") == 1) & F.col("domain").contains(MEASUREMENT_DOMAIN) & F.lit(not config.legacy_rules)
    prefixes = registry.groupBy(F.col("indicator_prefix").alias("prefix")).agg(
        F.collect_set("pre_during_post").alias("texts"), F.max(F.coalesce(qualitative, F.lit(False))).alias("qualitative"))
    phases = F.explode(F.array(*[
        F.struct(F.lit(phase).alias("phase"), F.lit(word).alias("word"), F.lit(suffix).alias("suffix"))
        for phase, (word, _, suffix) in PHASES.items()
    ]))
    around = F.col("phase").isin("pre", "post")
    results = F.array(F.col("prefix"), F.concat("prefix", F.lit("_Pos")), F.concat("prefix", F.lit("_Neg")))
    flags = (
        prefixes.select("*", phases.alias("p")).select("prefix", "texts", "qualitative", "p.*")
        .where(F.exists("texts", lambda text: text.contains(F.col("word"))))
        .select("phase", "suffix", F.explode(
            F.when(around & F.col("qualitative"), results).otherwise(F.array("prefix"))).alias("source_column"))
        .where(~(around & (F.col("source_column") == config.vaccine_prefix)))
        .select("phase", "source_column", F.concat("source_column", "suffix").alias("output_column"),
                F.lit("max").alias("aggregate"))
    )
    fixed = [(phase, "COVID_patient_death", "COVID_patient_death" + PHASES[phase][2], "max")
             for phase in ("during_strong", "during_weak")]
    for phase, side in (("pre", "before_or_day_of_covid"), ("post", "post_covid")):
        fixed += [(phase, "BMI_rounded", f"BMI_max_observed_or_calculated_{side}", "max"),
                  (phase, config.vaccine_prefix, f"number_of_COVID_vaccine_doses_{side}", "sum")]
    fixed.append(("post", "is_first_reinfection", "had_at_least_one_reinfection_post_covid_indicator", "max"))
    extras = registry.sparkSession.createDataFrame(fixed, flags.schema)
    return flags.unionByName(extras).where(F.col("source_column").isin(fact_columns)).distinct()


def in_output_order(table: DataFrame, layout: RegistryLayout) -> list[PhaseColumn]:
    """The rows of :func:`phase_columns` by phase: BMI, registry prefixes, then doses, deaths and reinfection."""
    names = [f"{r['indicator_prefix']}{end}" for r in layout.rows for end in ("", "_Pos", "_Neg")]
    place = {name: i for i, name in reversed(list(enumerate(names)))}
    phases, last = list(PHASES), {"BMI_rounded": -1, "COVID_patient_death": 1, "is_first_reinfection": 2}
    return sorted((PhaseColumn(*row) for row in table.collect()), key=lambda c: (
        phases.index(c.phase), last.get(c.source_column, int(c.aggregate == "sum")), place.get(c.source_column, 0)))


def phase_aggregates(columns: list[PhaseColumn], phases: list[str]) -> list[Column]:
    """Conditional aggregates for the listed phases over day-level rows."""
    aggs = []
    for pc in columns:
        if pc.phase not in phases:
            continue
        flag = F.col(PHASES[pc.phase][1])
        value = F.when(flag == 1, F.col(pc.source_column))
        agg = F.sum(value).cast("bigint") if pc.aggregate == "sum" else F.max(value)
        aggs.append(agg.alias(pc.output_column))
    return aggs


def rollup(facts: DataFrame, columns: list[PhaseColumn], *phases: str) -> DataFrame:
    """Per person with at least one day in any of ``phases``: the roll-up columns of those phases."""
    in_phase = reduce(Column.__or__, [F.col(PHASES[phase][1]) == 1 for phase in phases])
    return facts.where(in_phase).groupBy("person_id").agg(*phase_aggregates(columns, list(phases)))


def death_indicators(cohort_ids: DataFrame, deaths: DataFrame, facts: DataFrame) -> DataFrame:
    """Any reported death (dated or not) and a death in the early post-index window."""
    any_death = deaths.groupBy("person_id").agg(F.max("COVID_patient_death").alias("_any"))
    in_window = facts.groupBy("person_id").agg(
        F.max("death_within_specified_window_post_covid").alias("_window")
    )
    return (
        cohort_ids.select("person_id")
        .join(any_death, "person_id", "left")
        .join(in_window, "person_id", "left")
        .select(
            "person_id",
            F.coalesce("_any", F.lit(0)).cast("int").alias("COVID_patient_death_indicator"),
            F.coalesce("_window", F.lit(0)).cast("int").alias("death_within_specified_window_post_covid"),
        )
    )


def length_of_stay(episodes: DataFrame) -> DataFrame:
    """Days from start to end of each person's first strong-signal COVID stay."""
    return episodes.select(
        "person_id",
        F.datediff("first_strong_COVID_hospitalization_end_date",
                   "first_strong_COVID_hospitalization_start_date").alias("strong_COVID_hospitalization_length_of_stay"),
    )


SEVERITY_RULES = [
    # Severity classes, most severe care first; the first rule that holds wins.
    "No_COVID_index",
    "Death_within_n_days_after_COVID_index",
    "Severe_ECMO_IMV_in_Hosp_around_strong_signal_COVID_index",
    "Moderate_Hosp_around_strong_signal_COVID_index",
    "Mild_ED_around_strong_signal_COVID_index",
    "Severe_ECMO_IMV_in_Hosp_around_weak_signal_COVID_index",
    "Moderate_Hosp_around_weak_signal_COVID_index",
    "Mild_ED_around_weak_signal_COVID_index",
    "Mild_No_ED_or_Hosp_around_COVID_index",
]


def severity_type(df: DataFrame, config: StudyConfig) -> Column:
    """The severity class of each summary row; missing indicators count as 0."""
    def flag(name):
        return F.coalesce(F.col(name), F.lit(0)) if name in df.columns else F.lit(0)

    def ventilated(kind):
        return (flag(f"{config.ecmo_prefix}_during_{kind}_covid_hospitalization_indicator") == 1) | (
            flag(f"{config.imv_prefix}_during_{kind}_covid_hospitalization_indicator") == 1)

    r = SEVERITY_RULES
    return (
        F.when(F.col(INDEX_COLUMNS[0]).isNull() & F.col(INDEX_COLUMNS[1]).isNull(), r[0])
        .when(flag("death_within_specified_window_post_covid") == 1, r[1])
        .when(ventilated("strong"), r[2])
        .when(F.col("first_strong_COVID_hospitalization_start_date").isNotNull(), r[3])
        .when(F.col("first_strong_COVID_ED_only_start_date").isNotNull(), r[4])
        .when(ventilated("weak"), r[5])
        .when(F.col("first_weak_COVID_hospitalization_start_date").isNotNull(), r[6])
        .when(F.col("first_weak_COVID_ED_only_start_date").isNotNull(), r[7])
        .otherwise(r[8])
    )


def person_rollups(facts: DataFrame, columns: list[PhaseColumn]) -> DataFrame:
    """All phase roll-ups and the death-window flag in one aggregate per person."""
    return facts.groupBy("person_id").agg(
        *phase_aggregates(columns, list(PHASES)),
        F.max("death_within_specified_window_post_covid").alias("death_within_specified_window_post_covid"),
    )


def severity(cohort: DataFrame, facts: DataFrame, episodes: DataFrame, columns: list[PhaseColumn],
             config: StudyConfig) -> DataFrame:
    """Severity class per cohort patient, from the few day-level columns that decide it."""
    support = [c for c in columns if c.phase.startswith("during")
               and c.source_column in (config.ecmo_prefix, config.imv_prefix)]
    df = (
        cohort.select("person_id", *INDEX_COLUMNS)
        .join(person_rollups(facts, support), "person_id", "left")
        .join(episodes, "person_id", "left")
    )
    return df.select("person_id", severity_type(df, config).alias("Severity_Type"))


def units_seen(facts: DataFrame, prefixes: list[str]) -> DataFrame:
    """Sorted distinct non-NULL values of each ``<prefix>_unit`` column of the day facts."""
    if not prefixes:
        return facts.sparkSession.createDataFrame([], "indicator_prefix string, units array<string>")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(p).alias("indicator_prefix"), F.col(f"{p}_unit").alias("unit")) for p in prefixes
    ]))
    return (
        facts.select(pairs.alias("_u")).select("_u.*")
        .where(F.col("unit").isNotNull()).distinct()
        .groupBy("indicator_prefix").agg(F.sort_array(F.collect_list("unit")).alias("units"))
    )


def fill_ints(df: DataFrame, keep: set[str] = frozenset()) -> DataFrame:
    """NULL becomes 0 in every int column not in ``keep``; other types keep NULL."""
    return df.select(*[
        F.coalesce(F.col(f.name), F.lit(0)).cast("int").alias(f.name)
        if f.dataType.simpleString() == "int" and f.name not in keep else F.col(f.name)
        for f in df.schema.fields
    ])


def patient_summary(cohort: DataFrame, facts: DataFrame, episodes: DataFrame, deaths: DataFrame,
                    columns: list[PhaseColumn], units: Column | None, unit_prefixes: list[str],
                    config: StudyConfig) -> DataFrame:
    """One row per cohort patient: cohort facts, phase roll-ups, episodes, deaths, units, severity.

    ``units`` is a map from lab prefix to its sorted distinct units (a scalar
    subquery), repeated on every row as ``<prefix>_unit``.
    """
    rollups = person_rollups(facts, columns)
    any_death = deaths.groupBy("person_id").agg(F.max("COVID_patient_death").alias("COVID_patient_death_indicator"))
    df = (
        cohort.join(rollups, "person_id", "left")
        .join(episodes, "person_id", "left")
        .join(any_death, "person_id", "left")
        .withColumn("strong_COVID_hospitalization_length_of_stay",
                    F.datediff("first_strong_COVID_hospitalization_end_date",
                               "first_strong_COVID_hospitalization_start_date"))
    )
    ordered = (
        list(cohort.columns)
        + [pc.output_column for pc in columns]
        + list(EPISODE_DATES)
        + ["strong_COVID_hospitalization_length_of_stay", "COVID_patient_death_indicator",
           "death_within_specified_window_post_covid"]
    )
    df = fill_ints(df.select(*ordered))
    unit_cols = [
        F.coalesce(F.try_element_at(units, F.lit(p)), F.array().cast("array<string>")).alias(f"{p}_unit")
        for p in unit_prefixes
    ] if units is not None else []
    return df.select("*", *unit_cols).withColumn("Severity_Type", severity_type(df, config))


def summary_fill_rules(cohort: DataFrame, episodes: DataFrame, indicators: DataFrame) -> DataFrame:
    """The summary's non-registry columns with their NULL-versus-zero rules."""
    df = (
        cohort.select("person_id", "number_of_visits_before_covid", "observation_period_before_covid",
                      "number_of_visits_post_covid", "observation_period_post_covid", "age_at_covid")
        .join(episodes, "person_id", "left")
        .join(indicators, "person_id", "left")
        .withColumn("strong_COVID_hospitalization_length_of_stay",
                    F.datediff("first_strong_COVID_hospitalization_end_date",
                               "first_strong_COVID_hospitalization_start_date"))
    )
    df = df.select(
        "person_id", "number_of_visits_before_covid", "observation_period_before_covid",
        "number_of_visits_post_covid", "observation_period_post_covid", "age_at_covid",
        *EPISODE_DATES, "strong_COVID_hospitalization_length_of_stay",
        "COVID_patient_death_indicator", "death_within_specified_window_post_covid",
    )
    return fill_ints(df)


# ---------------------------------------------------------------- network-level reports

def severity_by_site(severity: DataFrame, cohort: DataFrame) -> DataFrame:
    """Patients per site and severity class, with each class's share of the site."""
    counts = severity.join(cohort.select("person_id", "data_partner_id"), "person_id", "inner").groupBy(
        "data_partner_id", "Severity_Type"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("patients"))
    site = Window.partitionBy("data_partner_id")
    return counts.withColumn("share", F.col("patients") / F.sum("patients").over(site))


AGE_BANDS = [
    # Age bands of the demographics table: (label, lowest age, highest age).
    ("0-17", 0, 17), ("18-29", 18, 29), ("30-49", 30, 49), ("50-64", 50, 64), ("65+", 65, None),
]


def age_band(age: Column) -> Column:
    """Reporting age band of an age in years; 'Unknown' for NULL or negative ages."""
    band = F.lit("Unknown")
    for label, low, high in reversed(AGE_BANDS):
        cond = age >= low if high is None else age.between(low, high)
        band = F.when(cond, F.lit(label)).otherwise(band)
    return band


def cohort_demographics(cohort: DataFrame) -> DataFrame:
    """Cohort patients by age band at index, sex and race/ethnicity, with each cell's share."""
    counts = cohort.groupBy(
        age_band(F.col("age_at_covid")).alias("age_band"),
        F.coalesce(F.col("sex"), F.lit("Unknown")).alias("sex"),
        F.col("race_ethnicity"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("patients"))
    return counts.withColumn("share", F.col("patients") / F.sum("patients").over(Window.partitionBy()))


def cohort_counts_by_site(cohort: DataFrame) -> DataFrame:
    """Confirmed patients per site, split by how they qualified."""
    lab = F.col(INDEX_COLUMNS[0]).isNotNull()
    dx = F.col(INDEX_COLUMNS[1]).isNotNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return cohort.groupBy("data_partner_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("patients"),
        count_if(lab & ~dx).alias("lab_only"),
        count_if(dx & ~lab).alias("diagnosis_only"),
        count_if(lab & dx).alias("both"),
        F.min(INDEX_DATE).alias("first_index"),
        F.max(INDEX_DATE).alias("last_index"),
    )


def reinfection_by_month(reinfections: DataFrame, cohort: DataFrame) -> DataFrame:
    """Monthly first reinfections and the lower median of days after the index.

    The median comes from a per-month histogram of day counts: a running sum
    over the distinct day values finds the middle rank, so no month's values
    are ever gathered into one list.
    """
    days = reinfections.join(cohort.select("person_id", INDEX_DATE), "person_id", "inner").select(
        F.trunc("date", "month").cast("date").alias("month"),
        F.datediff("date", INDEX_DATE).alias("days"),
    )
    hist = days.groupBy("month", "days").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("month").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("month")
    ranked = hist.select(
        "month", "days",
        F.sum("_n").over(running).alias("_upto"),
        F.sum("_n").over(whole).alias("_total"),
    )
    middle = F.floor((F.col("_total") + 1) / 2)
    return ranked.where(F.col("_upto") >= middle).groupBy("month").agg(
        F.max("_total").cast("bigint").alias("reinfections"),
        F.min("days").cast("int").alias("median_days_after_index"),
    )


def summary_changes(before: DataFrame, after: DataFrame, unit_prefixes: list[str]) -> DataFrame:
    """What became of each person of the later of two patient summaries.

    NULL equals NULL. The unit lists are the same on every row and aren't compared.
    """
    compared = [c for c in after.columns if c not in {"person_id", *(f"{p}_unit" for p in unit_prefixes)}]
    earlier = before.select(F.col("person_id").alias("known"), F.struct(*compared).alias("earlier"))
    status = F.when(F.col("known").isNull(), "new").when(F.struct(*compared) == F.col("earlier"), "unchanged").otherwise("changed")
    return after.join(earlier, F.col("person_id") == F.col("known"), "left").select(
        "person_id", status.alias("status"), F.col("earlier.Severity_Type").alias("previous_severity"), "Severity_Type")
