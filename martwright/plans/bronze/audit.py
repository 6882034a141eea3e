"""Audit CSV exports before ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.aggregates import summarise
from martwright.operators.csv_lines import file_shapes
from martwright.plans.dataset import Dataset
from martwright.plans.marketplace import DATASETS
from martwright.sources.lake import Lake
from martwright.sources.landing import FILE, LANDING_LINES, Landing

RECORD_COUNTS = ("records", "short_records", "long_records", "multiline_records")


def _matches_header(dataset: Dataset) -> Column:
    """Check whether a line matches the dataset's expected header; null for other datasets."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in dataset.columns)
    return F.when(
        F.col("dataset") == dataset.name,
        F.col("line_text").rlike(rf"^{header_pattern}\z"),
    )


def audit_exports(lines: DataFrame) -> DataFrame:
    """Count files, changed headers and malformed records per export and dataset.

    A dataset missing from an export gets zero counts and makes ``export_complete`` false.
    """
    file_stats = file_shapes(lines, FILE, F.coalesce(*map(_matches_header, DATASETS)))
    received = summarise(
        file_stats,
        ["export_time", "dataset"],
        files="count(*)",
        changed_headers="count_if(NOT header_as_expected)",
        **{name: f"sum({name})" for name in RECORD_COUNTS},
    )
    dataset_names = F.explode(F.lit([dataset.name for dataset in DATASETS]))
    expected = (
        lines.select("export_time").distinct().withColumn("dataset", dataset_names)
    )
    return (
        expected.join(received, ["export_time", "dataset"], "left")
        .fillna(0)
        .selectExpr(
            "*", "min(files) OVER (PARTITION BY export_time) > 0 AS export_complete"
        )
    )


def audit_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run :func:`audit_exports` on the files in a landing directory."""
    dataset_names = [dataset.name for dataset in DATASETS]
    return audit_exports(Landing(spark, landing_dir).read_lines(dataset_names))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archived exports for missing datasets, changed headers and malformed records."""
    return audit_exports(Lake(spark, data_dir).read(LANDING_LINES))
