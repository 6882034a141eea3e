"""Shared fixtures: a local Spark session configured to expose bugs, and sample data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from martwright.plans.marketplace import FOLLOWUPS
from martwright.session import build_session
from martwright.sources.lake import Lake
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write all source tables with nulls, duplicates, ties and unparseable strings."""
    folder = tmp_path_factory.mktemp("messy")
    rows = samples.generate_messy_rows()
    samples.write_archive_lines(folder, samples.generate_messy_files(rows))
    return samples.write_bronze(
        folder, rows | {FOLLOWUPS: samples.generate_messy_followups()}
    )


@pytest.fixture
def bronze(tmp_path) -> Callable[..., str]:
    """Return a function that writes or overwrites bronze tables from rows keyed by dataset name."""

    def write_tables(**rows: list[dict]) -> str:
        rows_by_dataset = {
            dataset: rows.pop(dataset.name, []) for dataset in samples.SOURCES
        }
        assert not rows, f"no such datasets: {list(rows)}"
        return samples.write_bronze(tmp_path / "bronze", rows_by_dataset)

    return write_tables


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override Spark session settings for one test."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def scans_of(configure, monkeypatch) -> Callable[[str], int]:
    """Count a folder's file scans across the physical plans of a test's Parquet writes."""
    configure({"spark.sql.maxMetadataStringLength": "9999"})
    original_write = DataFrameWriter.parquet
    scans = []

    def record_scans(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        scans.extend(line for line in plan.splitlines() if "FileScan" in line)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans)
    return lambda folder: sum(f"/{folder}" in scan for scan in scans)
