"""Lab results: tagging, result reading, value choice and day-level pivots.

Measurement is the largest table. It is joined only to registry-sized concept
maps, then to the cohort's person ids, and collapsed to person x
day with ordinary aggregates that combine map-side. Daily top values and the
pivot are one ``groupBy`` with a conditional ``max(struct(value, unit))`` per
prefix: no window, no sort of the raw rows, and the output columns come from
the registry, so a prefix without data still gets its (NULL) columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrace.config import StudyConfig
from epitrace.operators.concepts import RegistryLayout

TAG_COLUMNS = [
    "measurement_id", "person_id", "date", "indicator_prefix", "is_qual", "harmonized_flag",
    "lower_bound", "upper_bound", "value_as_concept_id", "value_as_number", "unit_concept_name",
    "harmonized_value_as_number", "harmonized_unit",
]


def tag_measurements(measurement: DataFrame, concept_map: DataFrame, units: DataFrame,
                     persons: DataFrame | None) -> DataFrame:
    """Dated lab rows of ``persons`` in a registered measurement set, with prefix and bounds.

    A concept in two sets gives two rows. Quantitative rows also need a
    harmonized or raw value. Repeated rows stay repeated.
    """
    labs = (
        measurement.where(F.col("measurement_date").isNotNull())
        .withColumnRenamed("measurement_date", "date")
        .join(concept_map.drop("concept_set_name").withColumnRenamed("concept_id", "measurement_concept_id"),
              "measurement_concept_id", "inner")
        .where((F.col("is_qual") == 1) | F.col("harmonized_value_as_number").isNotNull()
               | F.col("value_as_number").isNotNull())
        .join(units, "harmonized_unit_concept_id", "left")
    )
    if persons is not None:
        # An inner join stays above the concept filter; a semi join would be moved below it
        # and shuffle the whole table.
        labs = labs.join(persons.select("person_id").distinct(), "person_id", "inner")
    return labs.select(*TAG_COLUMNS)


# ---------------------------------------------------------------- qualitative

def result_codes(concept_map: DataFrame, config: StudyConfig) -> DataFrame:
    """Result concept ids with 0/1 flags for the positive and negative result sets."""
    prefix = F.col("indicator_prefix")
    return (
        concept_map.where(prefix.isin(config.positive_prefix, config.negative_prefix))
        .groupBy("concept_id")
        .agg(F.max(F.when(prefix == config.positive_prefix, 1).otherwise(0)).alias("_pos"),
             F.max(F.when(prefix == config.negative_prefix, 1).otherwise(0)).alias("_neg"))
        .withColumnRenamed("concept_id", "value_as_concept_id")
    )


def classify_results(tagged: DataFrame, concept_map: DataFrame, config: StudyConfig) -> DataFrame:
    """Each qualitative test row read as positive, negative or neither, for its own prefix."""
    tests = tagged.where(
        (F.col("is_qual") == 1)
        & ~F.col("indicator_prefix").isin(config.positive_prefix, config.negative_prefix)
    )
    return tests.join(result_codes(concept_map, config), "value_as_concept_id", "left").select(
        "measurement_id", "person_id", "date", "indicator_prefix",
        F.coalesce("_pos", F.lit(0)).cast("int").alias("is_positive"),
        F.coalesce("_neg", F.lit(0)).cast("int").alias("is_negative"),
    )


def qualitative_day_collapse(classified: DataFrame) -> DataFrame:
    """One row per person, day and test prefix; a day may be both positive and negative."""
    return classified.groupBy("person_id", "date", "indicator_prefix").agg(
        F.max("is_positive").alias("is_positive"), F.max("is_negative").alias("is_negative")
    )


def qualitative_facts(classified: DataFrame, layout: RegistryLayout) -> DataFrame:
    """``<prefix>_Pos`` and ``<prefix>_Neg`` per person and day with any tagged test."""
    prefixes = layout.qualitative_prefixes
    rows = classified.where(F.col("indicator_prefix").isin(prefixes)) if prefixes else classified.limit(0)
    aggs = []
    for p in prefixes:
        mine = F.lit(True) if layout.config.legacy_rules else F.col("indicator_prefix") == p
        aggs.append(F.max(F.when(mine, F.col("is_positive")).otherwise(0)).cast("int").alias(f"{p}_Pos"))
        aggs.append(F.max(F.when(mine, F.col("is_negative")).otherwise(0)).cast("int").alias(f"{p}_Neg"))
    if not aggs:
        return rows.select("person_id", "date").distinct()
    return rows.groupBy("person_id", "date").agg(*aggs)


# ---------------------------------------------------------------- quantitative

def select_value_and_unit(tagged: DataFrame, config: StudyConfig | None = None) -> DataFrame:
    """The usable value and unit of each quantitative row.

    Harmonized sets use the harmonized value when within the inclusive bounds
    (else NULL) with the canonical unit; other sets use the raw value and unit.
    """
    return tagged.where(F.col("is_qual") == 0).select(
        "measurement_id", "person_id", "date", "indicator_prefix",
        usable_value(config).alias("value"), usable_unit().alias("unit"),
    )


def usable_value(config: StudyConfig | None = None):
    """Harmonized value within bounds (harmonized sets) or the raw value (other sets).

    Out-of-range or missing harmonized values are NULL, or 0 under the legacy rules.
    """
    h = F.col("harmonized_value_as_number")
    in_bounds = h.between(F.col("lower_bound"), F.col("upper_bound"))
    rejected = F.lit(0.0) if config is not None and config.legacy_rules else F.lit(None).cast("double")
    checked = F.when(in_bounds, h).otherwise(rejected)
    return F.when(F.col("harmonized_flag") == 1, checked).otherwise(F.col("value_as_number"))


def usable_unit():
    """Canonical unit (harmonized sets) or the raw unit (other sets)."""
    return F.when(F.col("harmonized_flag") == 1, F.col("harmonized_unit")).otherwise(F.col("unit_concept_name"))


def _top(cond=None):
    """Greatest value with its unit; ties take the greatest unit, NULLs lowest."""
    pair = F.struct(F.col("value").alias("value"), F.col("unit").alias("unit"))
    return F.max(pair if cond is None else F.when(cond, pair))


def daily_top_value(values: DataFrame) -> DataFrame:
    """Highest usable value per person, day and prefix, with its unit."""
    return values.groupBy("person_id", "date", "indicator_prefix").agg(_top().alias("_t")).select(
        "person_id", "date", "indicator_prefix", F.col("_t.value").alias("value"), F.col("_t.unit").alias("unit")
    )


def pivot_measurements(values: DataFrame, prefixes: list[str]) -> DataFrame:
    """Wide day-level labs: ``<prefix>`` and ``<prefix>_unit`` for each registered prefix.

    The top value per prefix is taken in the same aggregate that pivots, so
    the rows are grouped once.
    """
    if not prefixes:
        return values.select("person_id", "date").distinct()
    tops = [_top(F.col("indicator_prefix") == p).alias(f"_t{i}") for i, p in enumerate(prefixes)]
    wide = values.groupBy("person_id", "date").agg(*tops)
    cols = []
    for i, p in enumerate(prefixes):
        cols += [F.col(f"_t{i}.value").alias(p), F.col(f"_t{i}.unit").alias(f"{p}_unit")]
    return wide.select("person_id", "date", *cols)


def _col_or_null(df: DataFrame, name: str, dtype: str = "double"):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def best_bmi(wide: DataFrame, config: StudyConfig):
    """Reported BMI when positive, else same-day weight / height squared (no unit conversion)."""
    bmi = _col_or_null(wide, config.bmi_prefix)
    weight = _col_or_null(wide, config.weight_prefix)
    height = _col_or_null(wide, config.height_prefix)
    return F.when(bmi > 0, bmi).otherwise(F.try_divide(weight, height * height))


def rounded_bmi(bmi, lower, upper):
    """BMI rounded half away from zero when within the inclusive bounds, else NULL."""
    return F.when(bmi.between(F.lit(lower), F.lit(upper)), F.round(bmi, 0))


def obesity(bmi_rounded, threshold: float):
    return F.when(bmi_rounded >= threshold, F.lit(1)).when(bmi_rounded.isNotNull(), F.lit(0)).cast("int")


def quantitative_facts(values: DataFrame, layout: RegistryLayout) -> DataFrame:
    """Per person and day: value and unit of each numeric lab, the rounded best BMI and obesity.

    The BMI value column is replaced by ``BMI_rounded``; a prefix missing from
    the registry gives NULL inputs to the BMI rule, never an error.
    """
    config = layout.config
    prefixes = layout.quantitative_prefixes
    wide = pivot_measurements(values.where(F.col("indicator_prefix").isin(prefixes)) if prefixes
                              else values.limit(0), prefixes)
    lower, upper = layout.bmi_bounds()
    bmi_r = rounded_bmi(best_bmi(wide, config), lower, upper)
    wide = wide.withColumn("BMI_rounded", bmi_r.cast("double"))
    wide = wide.withColumn("OBESITY", obesity(F.col("BMI_rounded"), config.obesity_bmi))
    return wide.select("person_id", "date", *[name for name, _ in layout.quantitative_columns()])


# ---------------------------------------------------------------- audits and catalogs

def lab_value_audit(tagged: DataFrame) -> DataFrame:
    """Per numeric lab and raw unit: usable, out-of-bounds, missing and raw-only row counts."""
    quant = tagged.where(F.col("is_qual") == 0)
    harmonized = F.col("harmonized_flag") == 1
    h = F.col("harmonized_value_as_number")
    lo, hi = F.col("lower_bound"), F.col("upper_bound")
    inside = h.isNotNull() & lo.isNotNull() & hi.isNotNull() & h.between(lo, hi)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return quant.groupBy("indicator_prefix", "unit_concept_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count_if(harmonized & inside).alias("harmonized_in_bounds"),
        count_if(harmonized & h.isNotNull() & ~inside).alias("harmonized_out_of_bounds"),
        count_if(harmonized & h.isNull()).alias("harmonized_missing"),
        count_if(~harmonized).alias("raw_only"),
        F.min("value_as_number").alias("min_raw"),
        F.max("value_as_number").alias("max_raw"),
    )


def unit_catalog(top_values: DataFrame, prefix_table: DataFrame) -> DataFrame:
    """Sorted distinct units seen per numeric lab prefix (empty when none).

    ``prefix_table`` holds one ``indicator_prefix`` row per quantitative
    registry prefix, so prefixes without data are listed too.
    """
    seen = (
        top_values.where(F.col("unit").isNotNull())
        .select("indicator_prefix", "unit").distinct()
        .groupBy("indicator_prefix").agg(F.sort_array(F.collect_list("unit")).alias("units"))
    )
    return prefix_table.join(seen, "indicator_prefix", "left").select(
        "indicator_prefix",
        F.coalesce(F.col("units"), F.array().cast("array<string>")).alias("units"),
    )


def approx_lab_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each lab's usable values.

    ``percentile_approx`` keeps a bounded sketch per group, so a lab holding
    most rows costs no more memory than a rare one; rank error is 1/accuracy.
    """
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (
        values.where(F.col("value").isNotNull())
        .groupBy("indicator_prefix")
        .agg(F.count(F.lit(1)).cast("bigint").alias("values"), q.alias("_q"))
        .select("indicator_prefix", "values",
                F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def approx_persons_by_concept(measurement: DataFrame) -> DataFrame:
    """Rows and distinct patients per lab concept.

    Rows are counted per (concept, person) first, combined map-side, so a common
    concept is spread over many tasks; the patients per concept are then exact.
    """
    pairs = measurement.groupBy("measurement_concept_id", "person_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("measurement_concept_id").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count("person_id").cast("bigint").alias("approx_persons")
    )
