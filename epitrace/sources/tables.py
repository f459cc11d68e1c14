"""Reading input tables with their declared schemas.

Tables are read lazily: a read is a Parquet scan whose columns Catalyst prunes to
what the plan needs, with filters pushed into the scan. Columns are cast to the
declared types on entry, so a timestamp arriving where a date is declared
becomes a date before any date arithmetic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrace.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


# Stored schemas of table files, by path and modification time: reading a
# file's footer to learn its schema costs a driver round trip per table, and
# most sessions read the same tables many times.
_STORED_SCHEMAS: dict[tuple[str, float | None], T.StructType] = {}


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in the table files at ``path`` (cached while the path is unchanged)."""
    key = (path, modified(spark, path))
    if key not in _STORED_SCHEMAS:
        _STORED_SCHEMAS[key] = spark.read.parquet(path).schema
    return _STORED_SCHEMAS[key]


def modified(spark: SparkSession, path: str) -> tuple | None:
    """When the file at ``path``, or any file of the folder, last changed; None if there is none.

    Asks the file system that Spark reads from.
    """
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        return None
    return tuple((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in files.listStatus(where))


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    file_path = os.path.join(root, f"{name}.parquet")
    return file_path if modified(spark, file_path) is not None else os.path.join(root, name)


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences in names and types between two schemas, column by column."""
    problems = []
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, declared {dtype.simpleString()}")
    for name in have:
        if name not in want:
            problems.append(f"unexpected column {name}")
    return problems


def conform(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns, cast to the declared types.

    Missing columns are an error; extra columns are dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    by_name = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        col = F.col(field.name)
        if by_name[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one input table with its declared schema.

    With ``strict`` the stored column names and types must equal the declared
    schema exactly; otherwise the declared columns are selected and cast.
    """
    declared = SCHEMAS[name]
    path = table_path(spark, root, name)
    df = spark.read.schema(stored_schema(spark, path)).parquet(path)
    if strict:
        problems = schema_problems(df.schema, declared)
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
        return df.select(*[f.name for f in declared.fields])
    return conform(df, declared, name)


class Tables:
    """Named input tables under one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = False,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.strict = strict
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.strict)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set of tables with ``name`` replaced by ``df``."""
        overrides = dict(self._cache)
        overrides[name] = df
        return Tables(self.spark, self.root, self.strict, overrides)
