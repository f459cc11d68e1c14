"""Concept sets and the study registry.

A concept set is a named, versioned list of codes; ``codeset_id`` names one
version and ``is_most_recent_version`` marks the current one. The registry
merges the required and optional concept-set sheets into one table that says,
for each set, its output column prefix, clinical domain, study phases, current
version, whether its lab values are harmonized, their plausible bounds and
whether its labs are read as positive/negative results.

All inputs here are registry-sized (a fixed number of rows that does not grow
with the event tables), so joins among them are cheap; the concept maps they
produce are joined to the event tables by broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrace.config import StudyConfig

SHEET_COLUMNS = ["concept_set_name", "indicator_prefix", "domain", "pre_during_post"]
REGISTRY_COLUMNS = SHEET_COLUMNS + [
    "codeset_id", "harmonized_flag", "lower_bound", "upper_bound", "is_qual",
]
MEASUREMENT_DOMAIN = "measurement"
# Clinical domains whose day-level 0/1 flags arrive in the domain facts table.


def _is_current():
    return F.col("is_most_recent_version") == F.lit(True)


def concept_set_lookup(members: DataFrame) -> DataFrame:
    """Concept ids of the current version of every set, one row per (codeset_id, concept_id)."""
    return (
        members.where(_is_current())
        .groupBy("codeset_id", "concept_id")
        .agg(F.min("concept_set_name").alias("concept_set_name"))
        .select("concept_set_name", "codeset_id", "concept_id")
    )


def current_set_ids(members: DataFrame, set_name: str) -> DataFrame:
    """Distinct concept ids of the current version of one named set."""
    return (
        members.where(_is_current() & (F.col("concept_set_name") == set_name))
        .select("concept_id")
        .distinct()
    )


def with_sheet_position(sheets: DataFrame) -> DataFrame:
    """Number the sheet rows in stored order.

    The registry keeps the sheets' order: it fixes the order of generated
    output columns, so a study's tables list columns as its sheets do.
    """
    return sheets.withColumn("_position", F.monotonically_increasing_id())


def _current_versions(members: DataFrame) -> DataFrame:
    return members.where(_is_current()).select("concept_set_name", "codeset_id").distinct()


def resolve_set_versions(sheets: DataFrame, members: DataFrame) -> DataFrame:
    """Attach the current codeset id of each sheet row's set by exact name.

    The sheet's own codeset id is discarded; a row whose set has no current
    version keeps a NULL id. Repeated sheet rows stay repeated.
    """
    keep = ["sheet"] + SHEET_COLUMNS + (["_position"] if "_position" in sheets.columns else [])
    resolved = sheets.select(*keep).join(_current_versions(members), "concept_set_name", "left")
    return resolved.select(*(["sheet"] + SHEET_COLUMNS + ["codeset_id"] + keep[5:]))


def merge_sheets(resolved: DataFrame) -> DataFrame:
    """Union both resolved sheets so identical rows merge (NULL equals NULL)."""
    keys = SHEET_COLUMNS + ["codeset_id"]
    if "_position" in resolved.columns:
        return resolved.groupBy(*keys).agg(F.min("_position").alias("_position"))
    return resolved.select(*keys).distinct()


def canonical_sets(canonical: DataFrame, members: DataFrame) -> DataFrame:
    """Name each canonical-unit codeset after its concept set (any version)."""
    names = members.groupBy("codeset_id").agg(F.min("concept_set_name").alias("concept_set_name"))
    return canonical.join(names, "codeset_id", "left").select(
        "codeset_id", "concept_set_name", "omop_unit_concept_id", "omop_unit_concept_name",
        "min_acceptable_value", "max_acceptable_value",
    )


def repeated_codesets(canonical: DataFrame, members: DataFrame) -> DataFrame:
    """Canonical codesets that would repeat when matched to their member rows."""
    units = canonical.groupBy("codeset_id").agg(F.count(F.lit(1)).alias("_units"))
    rows = members.groupBy("codeset_id").agg(F.count(F.lit(1)).alias("_members"))
    joined = units.join(rows, "codeset_id", "left").select(
        "codeset_id",
        (F.col("_units") * F.coalesce(F.col("_members"), F.lit(1))).cast("bigint").alias("joined_rows"),
    )
    return joined.where(F.col("joined_rows") > 1)


def attach_bounds(canonical: DataFrame, members: DataFrame) -> DataFrame:
    """Plausible value bounds per set name, from the canonical row with the highest codeset id."""
    named = canonical.join(
        members.select("codeset_id", "concept_set_name").distinct(), "codeset_id", "inner"
    )
    best = named.groupBy("concept_set_name").agg(
        F.max(F.struct("codeset_id", "min_acceptable_value", "max_acceptable_value")).alias("_b")
    )
    return best.select(
        "concept_set_name",
        F.col("_b.codeset_id").alias("chosen_codeset_id"),
        F.col("_b.min_acceptable_value").alias("lower_bound"),
        F.col("_b.max_acceptable_value").alias("upper_bound"),
    )


def unharmonized_sets_audit(sheets: DataFrame, canonical: DataFrame, members: DataFrame,
                            drop_repeated: bool = False) -> DataFrame:
    """Optional measurement sets with no canonical unit; their values are taken raw.

    With ``drop_repeated`` (a legacy rule) a canonical codeset that repeats when
    matched to its member rows does not count as canonical.
    """
    codesets = canonical.select("codeset_id").distinct()
    if drop_repeated:
        codesets = codesets.join(repeated_codesets(canonical, members), "codeset_id", "left_anti")
    canonical_names = (
        members.join(codesets, "codeset_id", "left_semi")
        .select("concept_set_name")
        .distinct()
    )
    optional = sheets.where(
        (F.col("sheet") == "optional") & F.col("domain").contains(MEASUREMENT_DOMAIN)
    ).select("concept_set_name", "indicator_prefix")
    return optional.join(canonical_names, "concept_set_name", "left_anti").distinct()


def flag_harmonized(sheets: DataFrame, audit: DataFrame) -> DataFrame:
    """``harmonized_flag`` 0 for sets listed by the unharmonized audit, else 1."""
    unharmonized = audit.select("concept_set_name").distinct().withColumn("_raw", F.lit(1))
    return (
        sheets.select("concept_set_name").distinct()
        .join(unharmonized, "concept_set_name", "left")
        .select(
            "concept_set_name",
            F.when(F.col("_raw").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("harmonized_flag"),
        )
    )


def qualitative_flag(name_col, config: StudyConfig):
    return F.when(name_col.isin(list(config.qualitative_sets)), F.lit(1)).otherwise(F.lit(0))


def flag_qualitative_sets(sheets: DataFrame, config: StudyConfig) -> DataFrame:
    """``is_qual`` 1 for the sets whose labs are read as positive/negative results."""
    return sheets.select("concept_set_name").distinct().select(
        "concept_set_name", qualitative_flag(F.col("concept_set_name"), config).alias("is_qual")
    )


def concept_registry(sheets: DataFrame, members: DataFrame, canonical: DataFrame,
                     config: StudyConfig, keep_position: bool = False) -> DataFrame:
    """The study registry: one row per distinct sheet entry, with version, flags and bounds.

    With ``keep_position`` each row also carries the stored position of its first
    sheet row (``_position``), which orders generated columns. Numbering rows
    makes the plan nondeterministic for Spark, so the plain registry, which
    later jobs join and cache, is built without it.
    """
    if keep_position and "_position" not in sheets.columns:
        sheets = with_sheet_position(sheets)
    elif not keep_position and "_position" in sheets.columns:
        sheets = sheets.drop("_position")
    merged = merge_sheets(resolve_set_versions(sheets, members))
    audit = unharmonized_sets_audit(sheets, canonical, members, drop_repeated=config.legacy_rules)
    flags = flag_harmonized(sheets, audit)
    bounds = attach_bounds(canonical, members).drop("chosen_codeset_id")
    registry = (
        merged.join(flags, "concept_set_name", "left")
        .join(bounds, "concept_set_name", "left")
        .withColumn("harmonized_flag", F.coalesce("harmonized_flag", F.lit(1)).cast("int"))
        .withColumn("is_qual", qualitative_flag(F.col("concept_set_name"), config).cast("int"))
    )
    cols = REGISTRY_COLUMNS + (["_position"] if keep_position else [])
    return registry.select(*cols)


def registry_filter(registry: DataFrame) -> DataFrame:
    """The registry's measurement rows, split into qualitative and quantitative labs."""
    return registry.where(F.col("domain").contains(MEASUREMENT_DOMAIN)).select(
        "concept_set_name",
        "indicator_prefix",
        F.when(F.col("is_qual") == 1, F.lit("qualitative")).otherwise(F.lit("quantitative")).alias("kind"),
        "codeset_id", "harmonized_flag", "lower_bound", "upper_bound",
    )


_MAP_ATTRS = ["is_qual", "harmonized_flag", "lower_bound", "upper_bound"]


def _one_row_per_mapping(pairs: DataFrame) -> DataFrame:
    """Distinct (concept, prefix, set) rows; attributes from the registry row with the least domain."""
    best = pairs.groupBy("concept_id", "indicator_prefix", "concept_set_name").agg(
        F.min(F.struct("domain", *_MAP_ATTRS)).alias("_r")
    )
    return best.select(
        "concept_id", "indicator_prefix", "concept_set_name",
        *[F.col(f"_r.{a}").alias(a) for a in _MAP_ATTRS],
    )


def expand_sets_by_name(registry: DataFrame, members: DataFrame) -> DataFrame:
    """Concept map through each registered set's current version, by exact set name."""
    current = members.where(_is_current()).select("concept_set_name", "concept_id").distinct()
    pairs = registry.select("concept_set_name", "indicator_prefix", "domain", *_MAP_ATTRS).join(
        current, "concept_set_name", "inner"
    )
    return _one_row_per_mapping(pairs)


def expand_sets_by_id(registry: DataFrame, members: DataFrame) -> DataFrame:
    """Concept map following each registry row's recorded version id.

    Rows without a version id fall back to the current version by name.
    """
    attrs = ["concept_set_name", "indicator_prefix", "domain", *_MAP_ATTRS]
    by_id = registry.where(F.col("codeset_id").isNotNull()).select("codeset_id", *attrs).join(
        members.select("codeset_id", "concept_id").distinct(), "codeset_id", "inner"
    ).select("concept_id", *attrs)
    current = members.where(_is_current()).select("concept_set_name", "concept_id").distinct()
    by_name = registry.where(F.col("codeset_id").isNull()).select(*attrs).join(
        current, "concept_set_name", "inner"
    ).select("concept_id", *attrs)
    return _one_row_per_mapping(by_id.unionByName(by_name))


def study_concepts(registry: DataFrame, members: DataFrame, config: StudyConfig) -> DataFrame:
    """Concept maps of two uses: ``lab`` for the registry's measurement rows (domain contains
    'measurement') and ``result`` for the positive and negative result sets, whatever their domain."""
    expand = expand_sets_by_id if config.concept_map_by_id else expand_sets_by_name
    uses = {"lab": F.col("domain").contains(MEASUREMENT_DOMAIN),
            "result": F.col("indicator_prefix").isin(config.positive_prefix, config.negative_prefix)}
    lab, result = (expand(registry.where(rows), members).withColumn("use", F.lit(use)) for use, rows in uses.items())
    return lab.unionByName(result)


def unit_names(canonical: DataFrame) -> DataFrame:
    """Canonical unit id -> unit name (the least name when an id has several)."""
    return canonical.groupBy("omop_unit_concept_id").agg(
        F.min("omop_unit_concept_name").alias("harmonized_unit")
    ).withColumnRenamed("omop_unit_concept_id", "harmonized_unit_concept_id")


def _ordered_unique(values):
    seen, out = set(), []
    for v in values:
        if v is not None and v not in seen:
            seen.add(v)
            out.append(v)
    return out


@dataclass(frozen=True)
class RegistryLayout:
    """Output columns that the registry defines, in the study's order.

    This is the only data the library brings to the driver: the registry's
    rows, which fix the schema of every generated table.
    """

    rows: tuple[dict, ...]
    config: StudyConfig = field(default_factory=StudyConfig)

    @classmethod
    def collect(cls, registry_with_position: DataFrame, config: StudyConfig) -> "RegistryLayout":
        place = {prefix: i for i, prefix in enumerate(config.prefix_order)}
        ordered = sorted(
            (r.asDict() for r in registry_with_position.collect()),
            key=lambda r: (place.get(r["indicator_prefix"], len(place)), r["indicator_prefix"],
                           r["concept_set_name"], r["domain"] or ""),
        )
        return cls(tuple(ordered), config)

    def _is_measurement(self, row) -> bool:
        return MEASUREMENT_DOMAIN in (row["domain"] or "")

    @property
    def qualitative_prefixes(self) -> list[str]:
        c = self.config
        return _ordered_unique(
            r["indicator_prefix"] for r in self.rows
            if r["is_qual"] == 1 and self._is_measurement(r)
            and r["indicator_prefix"] not in (c.positive_prefix, c.negative_prefix)
        )

    @property
    def quantitative_prefixes(self) -> list[str]:
        return _ordered_unique(
            r["indicator_prefix"] for r in self.rows if r["is_qual"] == 0 and self._is_measurement(r)
        )

    @property
    def domain_prefixes(self) -> list[str]:
        """Day-level flags from the non-lab clinical domains.

        A row counts when its domain text doesn't name the lab domain in any spelling.
        Sets without a current version have no members to flag, and the diagnosis that
        defines the index event is carried by the index dates instead of a daily flag.
        """
        return _ordered_unique(
            r["indicator_prefix"] for r in self.rows
            if MEASUREMENT_DOMAIN not in (r["domain"] or "").lower()
            and r["codeset_id"] is not None
            and r["indicator_prefix"] != self.config.diagnosis_prefix
        )

    @property
    def qualitative_columns(self) -> list[str]:
        return [f"{p}_{s}" for p in self.qualitative_prefixes for s in ("Pos", "Neg")]

    def bmi_bounds(self) -> tuple[float | None, float | None]:
        bounds = {(r["lower_bound"], r["upper_bound"]) for r in self.rows
                  if r["indicator_prefix"] == self.config.bmi_prefix}
        if len(bounds) > 1:
            raise ValueError(f"conflicting bounds for {self.config.bmi_prefix}: {sorted(bounds, key=str)}")
        return next(iter(bounds), (None, None))

    def quantitative_columns(self) -> list[tuple[str, str]]:
        """Wide lab columns with types: value and unit per prefix (BMI keeps only its
        unit), then the rounded BMI and obesity flag."""
        cols: list[tuple[str, str]] = []
        for p in self.quantitative_prefixes:
            if p != self.config.bmi_prefix:
                cols.append((p, "double"))
            cols.append((f"{p}_unit", "string"))
        cols += [("BMI_rounded", "double"), ("OBESITY", "int")]
        return cols

    def phases(self, phase_word: str) -> list[dict]:
        """Registry rows whose phase text contains ``phase_word`` (case-sensitive)."""
        return [r for r in self.rows if phase_word in (r["pre_during_post"] or "")]

    def is_qualitative_lab(self, prefix: str) -> bool:
        return any(
            r["indicator_prefix"] == prefix and r["is_qual"] == 1 and self._is_measurement(r)
            for r in self.rows
        )
