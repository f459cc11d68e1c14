"""The day-level timeline: every clinical domain of a patient on one row per day.

All sources are unioned into one column layout and collapsed with a single
``groupBy(person_id, date)``: a full outer join keeps every value at least
once and ``max`` ignores repeats and NULLs, so one union and one aggregate give
the same rows as a chain of outer joins, with one shuffle instead of nine. The
numeric labs' (value, unit) maximum is aggregated separately over the lab rows
alone and joined back by (person, day), so the large union stays a hash
aggregate.

After the collapse a person holds at most one row per calendar day, so
per-person windows (first reinfection, stay lookup) sort a bounded number of
rows per person however skewed the raw event tables are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrace.config import StudyConfig
from epitrace.functions.dates import plausible_event_date
from epitrace.operators.cohort import INDEX_COLUMNS, INDEX_DATE
from epitrace.operators import labs as L
from epitrace.operators.concepts import RegistryLayout
from epitrace.sources.schemas import EPISODE_DATES

DEATH = "COVID_patient_death"
FLAG_COLUMNS = [
    "is_first_reinfection", "pre_COVID", "post_COVID",
    "during_first_strong_COVID_hospitalization", "during_first_strong_COVID_ED_visit",
    "during_first_weak_COVID_hospitalization", "during_first_weak_COVID_ED_visit",
    "death_within_specified_window_post_covid", "during_macrovisit_hospitalization",
]


def plausible_deaths(deaths: DataFrame, config: StudyConfig) -> DataFrame:
    """Dated deaths within the plausible range of the extraction that reported them (a bag)."""
    return deaths.where(
        F.col("date").isNotNull()
        & plausible_event_date("date", "data_extraction_date", config.earliest_event_date,
                               config.days_after_extraction)
    ).select("person_id", "date", DEATH)


def fact_columns(layout: RegistryLayout) -> list[tuple[str, str]]:
    """Merged day-level columns with types, in output order.

    Domain flags first, then test results, numeric labs and the death flag.
    A name produced by two sources (``OBESITY`` from conditions and from BMI)
    is one column.
    """
    cols: list[tuple[str, str]] = [(p, "int") for p in layout.domain_prefixes]
    cols += [(c, "int") for c in layout.qualitative_columns]
    cols += layout.quantitative_columns()
    cols.append((DEATH, "int"))
    seen, out = set(), []
    for name, dtype in cols:
        if name not in seen:
            seen.add(name)
            out.append((name, dtype))
    return out


def lab_day_rows(tagged: DataFrame, codes: DataFrame, layout: RegistryLayout) -> DataFrame:
    """Tagged lab rows shaped as partial day rows.

    A qualitative test row gives ``<P>_Pos``/``<P>_Neg`` (its own prefix's
    result, 0 for the other prefixes); a quantitative row gives the pair
    (usable value, unit) in ``_q<i>`` for its prefix. The day's maximum of the
    pairs is the daily top value with its unit.
    """
    quali, quant = layout.qualitative_prefixes, layout.quantitative_prefixes
    prefix = F.col("indicator_prefix")
    labs = tagged.join(codes, "value_as_concept_id", "left")
    is_test = ((F.col("is_qual") == 1) & prefix.isin(quali)) if quali else F.lit(False)
    is_value = ((F.col("is_qual") == 0) & prefix.isin(quant)) if quant else F.lit(False)
    cols = []
    for p in quali:
        mine = F.lit(True) if layout.config.legacy_rules else prefix == p
        cols.append(F.when(is_test, F.when(mine, F.coalesce("_pos", F.lit(0))).otherwise(0))
                    .cast("int").alias(f"{p}_Pos"))
        cols.append(F.when(is_test, F.when(mine, F.coalesce("_neg", F.lit(0))).otherwise(0))
                    .cast("int").alias(f"{p}_Neg"))
    pair = F.struct(L.usable_value(layout.config).alias("value"), L.usable_unit().alias("unit"))
    cols += [F.when(is_value & (prefix == p), pair).alias(f"_q{i}") for i, p in enumerate(quant)]
    return labs.where(is_test | is_value).select("person_id", "date", F.lit(1).alias("_is_day"), *cols)


def source_day_rows(visits: DataFrame, domain_facts: DataFrame, lab_rows: DataFrame, deaths: DataFrame,
                    layout: RegistryLayout, stay_markers: bool = False) -> DataFrame:
    """Rows of every source as partial (person, day) rows, in one union.

    Visit days, domain flags (column ``indicator_prefix`` gets ``flag``, whatever
    the domain; a row with another prefix still gives its day), lab rows and plausible deaths. With ``stay_markers`` each
    hospital stay with both ends known also gives a row on its first day
    carrying its end (``_stay_end``) that is not itself a day (``_is_day`` 0).
    """
    domain = layout.domain_prefixes
    if stay_markers:
        both_known = F.col("macrovisit_start_date").isNotNull() & F.col("macrovisit_end_date").isNotNull()
        visit_rows = visits.select(
            "person_id",
            F.explode(F.array(
                F.struct(F.col("visit_start_date").alias("date"), F.lit(None).cast("date").alias("_stay_end"),
                         F.lit(1).alias("_is_day")),
                F.when(both_known, F.struct(F.col("macrovisit_start_date").alias("date"),
                                            F.col("macrovisit_end_date").alias("_stay_end"),
                                            F.lit(0).alias("_is_day"))),
            )).alias("_r"),
        ).where(F.col("_r").isNotNull()).select("person_id", "_r.*")
    else:
        visit_rows = visits.select("person_id", F.col("visit_start_date").alias("date"), F.lit(1).alias("_is_day"))
    prefix = F.col("indicator_prefix")
    domain_rows = (
        domain_facts.select("person_id", "date", F.lit(1).alias("_is_day"),
                *[F.when(prefix == p, F.col("flag")).alias(p) for p in domain])
    )
    death_rows = deaths.select("person_id", "date", F.col(DEATH), F.lit(1).alias("_is_day"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [visit_rows, domain_rows, lab_rows, death_rows])


def collapse_days(rows: DataFrame) -> DataFrame:
    """The per-(person, day) maximum of every column; NULL dates form one group per person."""
    return rows.groupBy("person_id", "date").agg(
        *[F.max(c).alias(c) for c in rows.columns if c not in ("person_id", "date")]
    )


def days_from_state(state: DataFrame, layout: RegistryLayout) -> DataFrame:
    """Merged day rows from collapsed partial rows.

    Unpacks each lab's top (value, unit), computes the day's best BMI, its
    rounded value and obesity, and merges obesity with the condition flag of
    the same name.
    """
    config = layout.config
    quant = layout.quantitative_prefixes
    unpacked = {}
    for i, p in enumerate(quant):
        unpacked[p] = F.col(f"_q{i}.value")
        unpacked[f"{p}_unit"] = F.col(f"_q{i}.unit")
    days = state.where(F.col("_is_day") == 1).select(
        "*", *[c.alias(name) for name, c in unpacked.items()])
    lower, upper = layout.bmi_bounds()
    bmi_rounded = L.rounded_bmi(L.best_bmi(days, config), lower, upper).cast("double")
    days = days.select("*", bmi_rounded.alias("BMI_rounded"))
    lab_obesity = L.obesity(F.col("BMI_rounded"), config.obesity_bmi)
    given = {"OBESITY": F.greatest(F.col("OBESITY"), lab_obesity) if "OBESITY" in days.columns else lab_obesity}
    return days.select("person_id", "date", *[
        (given.get(name, F.col(name) if name in days.columns else F.lit(None))).cast(dtype).alias(name)
        for name, dtype in fact_columns(layout)
    ])


def merge_domains(visits: DataFrame, domain_facts: DataFrame, lab_rows: DataFrame,
                  deaths: DataFrame, layout: RegistryLayout) -> DataFrame:
    """One row per (person_id, date) over visit days, domain flags, labs and deaths.

    Each column is the greatest value any source gives it that day (strings by
    code point), NULL when none; NULL dates form one group per person.

    Flags and dates of all sources go through one aggregate whose buffers are
    fixed-width, so Spark hash-aggregates the raw rows map-side. Only the
    numeric lab rows go through the (value, unit) maximum, which Spark
    aggregates by sorting; it is joined back by (person, day). Every lab day is
    also a day of the first aggregate, so a left join keeps all days.
    """
    pairs = [c for c in lab_rows.columns if c.startswith("_q")]
    flags = collapse_days(source_day_rows(visits, domain_facts, lab_rows.drop(*pairs), deaths, layout))
    if not pairs:
        return days_from_state(flags, layout)
    any_pair = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in pairs])
    values = lab_rows.where(any_pair).groupBy("person_id", "date").agg(*[F.max(c).alias(c) for c in pairs])
    return days_from_state(flags.join(values, ["person_id", "date"], "left"), layout)


def unique_episodes(episodes: DataFrame) -> DataFrame:
    """One episodes row per person; exact repeats merge, conflicting repeats fail the job."""
    grouped = episodes.distinct().groupBy("person_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*EPISODE_DATES)).alias("_e")
    )
    checked = F.when(
        F.col("_rows") > 1,
        F.raise_error(F.concat(F.lit("episodes repeat person_id "), F.col("person_id").cast("string"),
                               F.lit(" with different dates"))),
    )
    return grouped.select(
        "person_id", *[F.coalesce(checked.cast("date"), F.col(f"_e.{d}")).alias(d) for d in EPISODE_DATES]
    )


def unique_cohort_dates(cohort: DataFrame) -> DataFrame:
    """The cohort's index dates, one row per person; a repeated person fails the job."""
    grouped = cohort.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*INDEX_COLUMNS)).alias("_c")
    )
    checked = F.when(
        F.col("_rows") > 1,
        F.raise_error(F.concat(F.lit("cohort repeats person_id "), F.col("person_id").cast("string"))),
    )
    return grouped.select(
        "person_id", *[F.coalesce(checked.cast("date"), F.col(f"_c.{d}")).alias(d) for d in INDEX_COLUMNS]
    )


def anchor_timeline(cohort_dates: DataFrame, merged: DataFrame, episodes: DataFrame) -> DataFrame:
    """Cohort persons' day rows with their index and first-episode dates.

    A cohort person without days gets one NULL-date row; a person found only
    in ``episodes`` gets one NULL-date row with NULL index dates.
    """
    days = cohort_dates.join(merged, "person_id", "left")
    return days.join(episodes, "person_id", "full")


def pre_post_flags(date: Column, index: Column) -> tuple[Column, Column]:
    """``pre_COVID`` (on or before the index) and ``post_COVID`` (after); NULLs give 0, 0."""
    return (F.when(date <= index, 1).otherwise(0).cast("int"),
            F.when(date > index, 1).otherwise(0).cast("int"))


def episode_day_flags(date: Column) -> dict[str, Column]:
    """Whether the day lies in the first strong/weak stay or is its emergency visit day."""
    def during(kind):
        start = F.col(f"first_{kind}_COVID_hospitalization_start_date")
        end = F.col(f"first_{kind}_COVID_hospitalization_end_date")
        return F.when((start <= date) & (date <= end), 1).otherwise(0).cast("int")

    def ed(kind):
        return F.when(date == F.col(f"first_{kind}_COVID_ED_only_start_date"), 1).otherwise(0).cast("int")

    return {
        "during_first_strong_COVID_hospitalization": during("strong"),
        "during_first_strong_COVID_ED_visit": ed("strong"),
        "during_first_weak_COVID_hospitalization": during("weak"),
        "during_first_weak_COVID_ED_visit": ed("weak"),
    }


def death_in_window(death: Column, date: Column, index: Column, window_days: int) -> Column:
    """1 when a death falls 1 to ``window_days - 1`` days after the index date."""
    gap = F.datediff(date, index)
    return F.when((death == 1) & (gap > 0) & (gap < window_days), 1).otherwise(0).cast("int")


def hospital_stays(visits: DataFrame) -> DataFrame:
    """Distinct (person, start, end) stays with both ends known (no plausibility filter)."""
    return (
        visits.where(F.col("macrovisit_start_date").isNotNull() & F.col("macrovisit_end_date").isNotNull())
        .select("person_id", F.col("macrovisit_start_date").alias("stay_start"),
                F.col("macrovisit_end_date").alias("stay_end"))
        .distinct()
    )


def merge_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Chain each person's stays that share a day into disjoint periods.

    Stays sorted by start open a new period when they start after the
    greatest end seen so far; touching stays stay separate.
    """
    by_start = Window.partitionBy("person_id").orderBy("stay_start", "stay_end")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    marked = stays.withColumn("_reach", F.max("stay_end").over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("stay_start") > F.col("_reach")), 1).otherwise(0)
    ).withColumn("_period", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("person_id", "_period").agg(
        F.min("stay_start").alias("period_start"),
        F.max("stay_end").alias("period_end"),
        F.count(F.lit(1)).cast("bigint").alias("stays"),
    ).drop("_period")


def add_timeline_flags(anchored: DataFrame, stays: DataFrame, config: StudyConfig) -> DataFrame:
    """Reinfection, phase, episode, death-window and any-stay flags on anchored day rows.

    Day rows and stay rows are unioned and sorted once per person by date
    (stays first on a tie). Running over that order, the greatest stay end
    seen so far covers the day exactly when some stay contains it, and the
    first positive test past the wait is a minimum over the same partition.
    No day is paired with every stay, so long stay histories stay linear.
    """
    index = F.col(INDEX_DATE)
    date = F.col("date")
    positive = F.col(config.reinfection_column) if config.reinfection_column in anchored.columns \
        else F.lit(None).cast("int")

    day_rows = anchored.withColumn("_kind", F.lit(1)).withColumn("_stay_end", F.lit(None).cast("date"))
    stay_rows = stays.select(
        "person_id", F.col("stay_start").alias("date"), F.lit(0).alias("_kind"), F.col("stay_end").alias("_stay_end")
    )
    both = day_rows.unionByName(stay_rows, allowMissingColumns=True)

    ordered = Window.partitionBy("person_id").orderBy(F.col("date").asc_nulls_last(), "_kind")
    reinfection_day = F.when(
        (positive == 1) & (F.datediff(date, index) > config.window_days), date
    )
    flagged = both.select(
        "*",
        F.max("_stay_end").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_covered_to"),
        F.min(reinfection_day).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_first_reinfection"),
    ).where(F.col("_kind") == 1)

    pre, post = pre_post_flags(date, index)
    flags = {
        "is_first_reinfection": F.when(date == F.col("_first_reinfection"), 1).otherwise(0).cast("int"),
        "pre_COVID": pre,
        "post_COVID": post,
        **episode_day_flags(date),
        "death_within_specified_window_post_covid": death_in_window(F.col(DEATH), date, index, config.window_days),
        "during_macrovisit_hospitalization":
            F.when(date.isNotNull() & (F.col("_covered_to") >= date), 1).otherwise(0).cast("int"),
    }
    return flagged.select(*[c for c in anchored.columns], *[v.alias(k) for k, v in flags.items()])


def day_facts(anchored_flagged: DataFrame, layout: RegistryLayout) -> DataFrame:
    """Final day-level fact table: NULL becomes 0 in every int column; episode dates dropped."""
    columns = [("person_id", "bigint"), ("date", "date")] + [(c, "date") for c in INDEX_COLUMNS]
    columns += fact_columns(layout) + [(f, "int") for f in FLAG_COLUMNS]
    out = []
    for name, dtype in columns:
        col = F.col(name) if name in anchored_flagged.columns else F.lit(None).cast(dtype)
        if dtype == "int":
            col = F.coalesce(col.cast("int"), F.lit(0))
        out.append(col.cast(dtype).alias(name))
    return anchored_flagged.select(*out)


def first_reinfection(merged_anchor: DataFrame, config: StudyConfig) -> DataFrame:
    """Per person, the first positive virus test more than the wait after the index date."""
    date = F.col("date")
    hit = (F.col(config.reinfection_column) == 1) & (F.datediff(date, F.col(INDEX_DATE)) > config.window_days)
    return (
        merged_anchor.where(date.isNotNull() & hit)
        .groupBy("person_id").agg(F.min("date").alias("date"))
        .select("person_id", "date", F.lit(1).cast("int").alias("is_first_reinfection"))
    )
