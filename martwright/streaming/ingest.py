"""Append each arriving CSV file to bronze exactly once."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.aggregates import summarise
from martwright.operators.joins import union_by_name
from martwright.plans.bronze.ingest import restore_landing
from martwright.plans.bronze.loads import Loads
from martwright.plans.dataset import Dataset
from martwright.plans.marketplace import DATASETS
from martwright.session import run_concurrently
from martwright.sources.lake import Lake
from martwright.sources.landing import Landing
from martwright.streaming.job import trigger


def start_landing_stream(
    landing: Landing, dataset: Dataset, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start ingesting a dataset's landing files, resuming from the last checkpoint.

    A file's load batch is derived from its export rather than processing time, so it does not
    matter how files are grouped on arrival. The stream only discovers files, because their headers
    determine how they are parsed. Each micro-batch loads their exports the same way as a batch
    run, sharing the same log of loaded files.
    """

    def load_batch(arrivals_df: DataFrame, epoch_id: int) -> None:
        export_timestamps = [row.stamp for row in arrivals_df.distinct().collect()]
        Loads(lake, dataset).load(landing.files(dataset.name, export_timestamps))

    lake.location(dataset.bronze).make_folder()
    return (
        landing.arrivals(dataset.name)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{lake.root}/_checkpoints/{dataset.bronze.name}")
        .trigger(**trigger(every))
        .start()
    )


def _summarise_batches(dataset: Dataset, bronze_df: DataFrame) -> DataFrame:
    return summarise(
        bronze_df.selectExpr(f"'{dataset.name}' AS dataset", "*"),
        ["dataset", "batch_id"],
        records="count(*)",
        null_values=" + ".join(f"count_if({name} IS NULL)" for name in dataset.columns),
        characters=" + ".join(
            f"sum(coalesce(length({name}), 0))" for name in dataset.columns
        ),
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files export by export, stopping and resuming the streams each time.

    Returns the stored record, null and character counts per dataset and batch.
    """
    lake = Lake(spark)
    staging = restore_landing(data_dir, lake)
    landing = Landing(spark, f"{lake.root}/arrived")
    exports = {dataset: staging.exports(dataset.name) for dataset in DATASETS}

    def ingest_export(dataset: Dataset, export_time: datetime) -> None:
        export = exports[dataset][export_time]
        export.move_to(landing.folder(dataset.name) / export.name)
        start_landing_stream(landing, dataset, lake).awaitTermination()

    for dataset in DATASETS:
        lake.location(dataset.bronze).make_folder()
    for export_time in sorted(set().union(*exports.values())):
        run_concurrently(
            spark,
            *[
                partial(ingest_export, d, export_time)
                for d in DATASETS
                if export_time in exports[d]
            ],
        )
    return union_by_name(
        _summarise_batches(dataset, lake.read(dataset.bronze)) for dataset in DATASETS
    )
