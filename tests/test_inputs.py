"""Input reading: declared schemas, casts on entry and the validation report."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from epitrace.sources.schemas import SCHEMAS
from epitrace.sources.tables import SchemaMismatch, read_table
from epitrace.sources.validate import validate_inputs
from tests.conftest import data_dir


def test_validate_counts_repeats_and_undated(spark):
    report = {r.table_name: r for r in validate_inputs(spark, data_dir("sf0.01")).collect()}
    assert set(report) == set(SCHEMAS)
    m = report["measurement"]
    raw = spark.read.parquet(os.path.join(data_dir("sf0.01"), "measurement.parquet"))
    assert m.row_count == raw.count()
    assert m.distinct_row_count == raw.distinct().count()
    assert m.undated_count == raw.where(F.col("measurement_date").isNull()).count()
    assert m.repeated_key_count == raw.count() - raw.select("measurement_id").distinct().count()
    assert report["person"].undated_count is None


def test_schema_mismatch_fails_and_timestamps_become_dates(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deaths = spark.read.parquet(os.path.join(data_dir("sf0.001"), "deaths.parquet"))
    # A deaths table whose dates arrive as timestamps.
    deaths.withColumn("date", F.col("date").cast("timestamp")).write.parquet(os.path.join(root, "deaths"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "deaths", strict=True)
    loose = read_table(spark, root, "deaths")
    assert dict(loose.dtypes)["date"] == "date"
    assert loose.count() == deaths.count()
