"""Append CSV exports to bronze, one batch per export, without trimming or casting values."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import union_by_name
from martwright.plans.bronze.loads import Loads
from martwright.plans.dataset import LOAD_METADATA_COLUMNS, Dataset
from martwright.plans.marketplace import DATASETS
from martwright.session import run_concurrently
from martwright.sources.lake import Lake
from martwright.sources.landing import LANDING_LINES, Landing


def load_exports(
    landing: Landing, dataset: Dataset, lake: Lake, later_by: timedelta = timedelta()
) -> int:
    """Load a dataset's new files into bronze; return the number of exports with new files.

    ``later_by`` shifts the export timestamps forward, so each export is loaded as a new batch.
    """
    files = [
        file._replace(time=file.time + later_by) for file in landing.files(dataset.name)
    ]
    return Loads(lake, dataset).load(files)


def restore_landing(data_dir: str, lake: Lake) -> Landing:
    """Idempotently restore the files archived in ``data_dir`` to the lake's landing directory."""
    landing = Landing(lake.spark, f"{lake.root}/landing")
    restore_marker = lake.root / "_landing.restored"
    if not restore_marker.exists():
        if landing.root.names():
            raise FileExistsError(
                f"{landing.root} already holds other or half-restored files"
            )
        is_known_dataset = F.col("dataset").isin([dataset.name for dataset in DATASETS])
        landing.lay_out(
            Lake(lake.spark, data_dir).read(LANDING_LINES, is_known_dataset)
        )
        restore_marker.write_json(data_dir)
    return landing


def bronze_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived files, load them, and return every bronze row with its ``fields``."""
    lake = Lake(spark, out_dir)
    landing = restore_landing(data_dir, lake)
    run_concurrently(
        spark, *[partial(load_exports, landing, dataset, lake) for dataset in DATASETS]
    )
    return union_by_name(
        lake.read(dataset.bronze).selectExpr(
            f"'{dataset.name}' AS dataset",
            f"{dataset.fields} AS fields",
            *LOAD_METADATA_COLUMNS,
        )
        for dataset in DATASETS
    )
