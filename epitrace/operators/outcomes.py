"""Outcome studies on the cohort: comparison groups, late effects, lab courses and risk factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitrace.config import StudyConfig
from epitrace.functions.dates import age_in_years
from epitrace.functions.rows import number_within
from epitrace.operators import summary as S
from epitrace.operators.cohort import INDEX_COLUMNS, INDEX_DATE
from epitrace.operators.timeline import DEATH

#: The cohort column that each choice of index event takes its date from.
INDEX_CHOICES = {"earliest": INDEX_DATE, "lab": INDEX_COLUMNS[0], "diagnosis": INDEX_COLUMNS[1]}
OFFSET = "earliest_index_minus_visit_start_date"


def visit_counts_by_kind(cohort_ids: DataFrame, offsets: DataFrame) -> DataFrame:
    """Hospital stays and other visits strictly before and after the index date; NULL when there is none."""
    kinds = {"hospital_stays": F.col("macrovisit_start_date").isNotNull(),
             "other_visits": F.col("macrovisit_start_date").isNull()}
    sides = {"before": F.col(OFFSET) > 0, "post": F.col(OFFSET) < 0}
    counts = offsets.groupBy("person_id").agg(*[
        F.sum(F.when(of_kind & on_side, 1)).alias(f"number_of_{kind}_{side}_covid")
        for side, on_side in sides.items() for kind, of_kind in kinds.items()
    ])
    return cohort_ids.join(counts, "person_id", "left")


def matched_controls(patients: DataFrame, persons: DataFrame, confirmed: DataFrame, visits: DataFrame) -> DataFrame:
    """Give each patient a never-infected person of the same site, sex and birth decade.

    Patients and possible controls (persons with a plausible visit and no index date) are
    numbered by id within their group; equal numbers are paired. Left-over patients have no control.
    """
    group = F.to_json(F.struct(  # leaves out NULL fields, so NULL equals NULL
        "data_partner_id", F.lower(F.trim("sex")).alias("sex"), F.floor(F.col("year_of_birth") / 10).alias("decade")))
    cases = patients.select("person_id", INDEX_DATE, group.alias("group"), F.lit(1).alias("is_patient"))
    controls = (
        persons.join(confirmed, "person_id", "left_anti").join(visits, "person_id", "left_semi")
        .select("person_id", F.lit(None).cast("date").alias(INDEX_DATE), group.alias("group"), F.lit(0).alias("is_patient"))
    )
    numbered = number_within(cases.unionByName(controls), ["group", "is_patient"], ["person_id"])
    partners = numbered.where("is_patient = 0").select("group", "number", F.col("person_id").alias("control_person_id"))
    return numbered.where("is_patient = 1").join(partners, ["group", "number"], "left").select(
        "person_id", "control_person_id", INDEX_DATE)


def new_conditions(pairs: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per diagnosis code, first appearances after the index date in patients and in their controls.

    A person with the code on or before the index date is not at risk of it.
    """
    pairs = pairs.where(F.col("control_person_id").isNotNull())
    people = pairs.select("person_id", INDEX_DATE, F.lit("patients").alias("side")).union(
        pairs.select("control_person_id", INDEX_DATE, F.lit("controls")))
    onsets = conditions.where(F.col("condition_start_date").isNotNull()).groupBy("person_id", "condition_concept_id").agg(
        F.min("condition_start_date").alias("onset"))
    is_new = F.col("onset") > F.col(INDEX_DATE)
    total = pairs.agg(F.count(F.lit(1))).scalar()
    counts = onsets.join(people, "person_id").groupBy("condition_concept_id").agg(*[
        F.count(F.when((F.col("side") == side) & (is_new == after), 1)).alias(f"{side}_{name}")
        for side in ("patients", "controls") for name, after in (("new", True), ("earlier", False))
    ])
    ratio = (F.col("patients_new") / F.col("patients_at_risk")) / (F.col("controls_new") / F.col("controls_at_risk"))
    defined = (F.col("patients_at_risk") > 0) & (F.col("controls_at_risk") > 0) & (F.col("controls_new") > 0)
    return (
        counts.where("patients_new + controls_new > 0")
        .withColumn("patients_at_risk", total - F.col("patients_earlier"))
        .withColumn("controls_at_risk", total - F.col("controls_earlier"))
        .select("condition_concept_id", "patients_at_risk", "patients_new", "controls_at_risk", "controls_new",
                F.when(defined, ratio).alias("risk_ratio"))
    )


def lab_trajectories(daily: DataFrame, cohort: DataFrame, severity: DataFrame) -> DataFrame:
    """Exact quartiles of patients' weekly mean lab values around the index date, by severity class.

    Values are numbered within their group over many tasks; the quartiles are read at
    their positions, so no group is gathered.
    """
    keys = ["indicator_prefix", "unit", "Severity_Type", "week"]
    people = cohort.select("person_id", INDEX_DATE).join(severity, "person_id")
    weekly = (
        daily.where(F.col("value").isNotNull()).join(people, "person_id")
        .withColumn("week", F.floor(F.datediff("date", INDEX_DATE) / 7).cast("int"))
        .groupBy("person_id", *keys).agg(F.avg("value").alias("value"))
        .withColumn("group", F.to_json(F.struct(*keys)))
    )
    ranked = number_within(weekly, ["group"], ["value", "person_id"])
    sizes = ranked.groupBy("group").agg(F.count(F.lit(1)).alias("patients"))

    def quantile(share: float):
        position = F.lit(share) * (F.col("patients") - 1) + 1
        distance = F.abs(F.col("number") - position)
        return F.sum(F.when(distance < 1, F.col("value") * (1 - distance)))  # the one or two values beside the position

    return ranked.join(sizes, "group").groupBy(*keys, "patients").agg(
        quantile(0.25).alias("lower_quartile"), quantile(0.5).alias("median"), quantile(0.75).alias("upper_quartile"))


def reinfection_free_survival(cohort: DataFrame, reinfections: DataFrame, offsets: DataFrame, doses: DataFrame) -> DataFrame:
    """Kaplan-Meier share of patients free of reinfection by days since the index date.

    Patients without reinfection are followed until their last encounter. People are first
    counted by day, so the running sums see one row per day and group.
    """
    last = offsets.where(F.col(OFFSET) <= 0).groupBy("person_id").agg(F.max(-F.col(OFFSET)).alias("last_day"))
    vaccinated = doses.where("number_of_COVID_vaccine_doses_before_or_day_of_covid >= 1").select(
        "person_id", F.lit(1).alias("vaccinated"))
    event_day = F.datediff("date", INDEX_DATE)
    days = (
        cohort.select("person_id", INDEX_DATE)
        .join(reinfections, "person_id", "left").join(last, "person_id", "left").join(vaccinated, "person_id", "left")
        .groupBy(F.coalesce("vaccinated", F.lit(0)).alias("vaccinated"),
                 F.coalesce(event_day, "last_day", F.lit(0)).alias("day"))
        .agg(F.count(F.lit(1)).alias("people"), F.count("date").alias("reinfections"))
    )
    by_day = Window.partitionBy("vaccinated").orderBy("day")
    later = by_day.rowsBetween(0, Window.unboundedFollowing)
    free = F.product(1 - F.col("reinfections") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("at_risk", F.sum("people").over(later)).withColumn("reinfection_free", free).where(
        "reinfections > 0").select("vaccinated", "day", "at_risk", "reinfections", "reinfection_free")


def severity_risk_factors(summary: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Odds ratios of a severe course by ridge logistic regression; no rows if all courses are alike.

    All traits but age are yes or no, so patients are counted by trait pattern first. Patterns are
    bounded by the ages in years; the regression is fitted on their counts.
    """
    def yes(name: str):
        return F.col(name) >= 1 if name in summary.columns else F.lit(False)

    severe = F.col("Severity_Type").rlike("^(Death|Severe|Moderate)")
    traits = {
        "male": F.lower(F.trim("sex")) == "male",
        **{t.lower(): yes(f"{t}_before_or_day_of_covid_indicator") for t in ("DIABETES", "OBESITY", "SMOKER")},
        "vaccinated": yes("number_of_COVID_vaccine_doses_before_or_day_of_covid"),
    }
    patterns = summary.where("age_at_covid >= 0").groupBy(
        severe.cast("int").alias("severe"), (F.col("age_at_covid") / 10).alias("age_decades"),
        *[F.coalesce(is_true, F.lit(False)).cast("int").alias(name) for name, is_true in traits.items()],
    ).count()
    terms = ["intercept", "age_decades", *traits]
    table = np.array([[r["severe"], r["count"], 1, *(r[t] for t in terms[1:])] for r in patterns.collect()], float)
    rows = []
    if len(table) and len(set(table[:, 0])) == 2:
        y, share, x = table[:, 0], table[:, 1] / table[:, 1].sum(), table[:, 2:]
        ridge, b = np.array([0.0] + [2 * penalty] * (len(terms) - 1)), np.zeros(len(terms))

        def loss(b: np.ndarray) -> float:
            return share @ (np.logaddexp(0, x @ b) - y * (x @ b)) + ridge @ b**2 / 2

        for _ in range(100):  # Newton steps, halved until they help
            p = 1 / (1 + np.exp(-(x @ b)))
            step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-12),
                                   x.T @ (share * (p - y)) + ridge * b)
            while loss(b - step) > loss(b) and np.abs(step).max() > 1e-12:
                step = step / 2
            b = b - step
            if np.abs(step).max() < 1e-10:
                break
        rows = list(zip(terms, np.exp(b).tolist(), strict=True))
    return summary.sparkSession.createDataFrame(rows, "term string, odds_ratio double")


def setting_landmarks(facts: DataFrame, columns: list[S.PhaseColumn], events: tuple[str, ...],
                      config: StudyConfig) -> DataFrame:
    """Per person the days from which the outcomes of every study setting follow.

    The first vaccine dose and the last positive test settle "a dose up to the index date" and
    "a positive test after the window" for all settings; a death needs its first day after each
    index date. So one aggregate over the timeline serves all settings. Organ support during
    the first hospital stays doesn't depend on the setting.
    """
    support = [c for c in columns if c.phase.startswith("during") and c.source_column in (config.ecmo_prefix, config.imv_prefix)]
    day_of = lambda name: F.when(F.col(name) == 1, F.col("date")) if name in facts.columns else F.lit(None).cast("date")
    return facts.groupBy("person_id").agg(
        F.min(day_of(config.vaccine_prefix)).alias("first_dose"),
        F.max(day_of(config.reinfection_column)).alias("last_positive"),
        *[F.min(F.when(F.col("date") > F.col(INDEX_CHOICES[e]), day_of(DEATH))).alias(f"death_after_{e}") for e in events],
        *S.phase_aggregates(support, ["during_strong", "during_weak"]),
    )


def outcomes_by_setting(cohort: DataFrame, facts: DataFrame, encounters: DataFrame, episodes: DataFrame,
                        columns: list[S.PhaseColumn], events: tuple[str, ...], windows: tuple[int, ...],
                        config: StudyConfig) -> DataFrame:
    """Patients and their outcomes for each index event, window and severity class.

    A setting holds the cohort persons who have its index date. Settings are rows that are
    added when each person has one row, so the event tables are read once for all of them.
    """
    dates = cohort.select("person_id", "date_of_birth", *INDEX_COLUMNS)
    visits = encounters.join(dates, "person_id").groupBy("person_id").agg(*[
        F.count(F.when(F.col("visit_start_date") < F.col(INDEX_CHOICES[e]), 1)).alias(f"visits_before_{e}") for e in events])
    persons = (
        dates.join(setting_landmarks(facts, columns, events, config), "person_id", "left")
        .join(visits, "person_id", "left").join(episodes, "person_id", "left")
    )
    by_event = F.explode(F.array(*[
        F.struct(F.lit(e).alias("index_event"), F.col(INDEX_CHOICES[e]).alias("index"),
                 F.col(f"death_after_{e}").alias("death"), F.coalesce(f"visits_before_{e}", F.lit(0)).alias("visits"))
        for e in events]))
    rows = persons.select("*", by_event.alias("s")).where(F.col("s.index").isNotNull()).select(
        "*", F.explode(F.lit(list(windows)).cast("array<int>")).alias("window_days"))
    dead = F.when(F.datediff("s.death", "s.index") < F.col("window_days"), 1).otherwise(0)
    rows = rows.withColumn("death_within_specified_window_post_covid", dead)
    return rows.groupBy("s.index_event", "window_days", S.severity_type(rows, config).alias("Severity_Type")).agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg(age_in_years(F.col("s.index"), F.col("date_of_birth"))).alias("mean_age"),
        F.sum("s.visits").alias("visits_before"),
        F.count(F.when(F.col("first_dose") <= F.col("s.index"), 1)).alias("vaccinated_before"),
        F.count(F.when(F.datediff("last_positive", "s.index") > F.col("window_days"), 1)).alias("reinfected"),
    )


def infections(cohort: DataFrame, facts: DataFrame, config: StudyConfig) -> DataFrame:
    """Every infection of each cohort person, numbered by date.

    The first is on the index date. A positive day more than the window after the last counted
    infection is the next one; the days between don't count and don't prolong the wait. A fold
    over the person's sorted positive days keeps the list; a person has at most one day row for
    each calendar day.
    """
    day_of = lambda name: F.when(F.col(name) == 1, F.col("date")) if name in facts.columns else F.lit(None).cast("date")
    days = facts.groupBy("person_id").agg(
        F.sort_array(F.collect_list(day_of(config.reinfection_column))).alias("positive"),
        F.sort_array(F.collect_list(day_of(config.vaccine_prefix))).alias("doses"))
    late = lambda found, day: F.datediff(day, F.element_at(found, -1)) > config.window_days
    counted = F.aggregate(
        F.coalesce("positive", F.array().cast("array<date>")), F.array(INDEX_DATE),
        lambda found, day: F.when(late(found, day), F.array_append(found, day)).otherwise(found))
    found = cohort.select("person_id", INDEX_DATE).join(days, "person_id", "left").select("*", counted.alias("found"))
    before = F.when(F.col("at") > 0, F.get("found", F.col("at") - 1))
    doses = F.size(F.filter(F.coalesce("doses", F.array().cast("array<date>")), lambda day: day <= F.col("date")))
    return found.select("*", F.posexplode("found").alias("at", "date")).select(
        "person_id", (F.col("at") + 1).alias("infection_number"), "date",
        F.datediff("date", before).alias("days_since_previous"), doses.cast("long").alias("vaccine_doses_before"))
