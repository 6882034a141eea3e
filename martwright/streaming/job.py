"""Base class and helpers for starting, resuming and backfilling streams over bronze tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.dataset import Dataset
from martwright.session import WRITE_OPTIONS, run_concurrently, overridden
from martwright.sources.lake import Lake, Table


def trigger(every: str | None) -> dict[str, object]:
    """Return trigger options for an interval such as ``"5 minutes"``, or else ``availableNow``."""
    return {"processingTime": every} if every else {"availableNow": True}


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


class StreamJob(ABC):
    """A job that streams from append-only bronze folders and stores its tables in its own folder.

    Spark retries an interrupted micro-batch with the same epoch ID. Every write is keyed by that
    ID, which gives exactly-once semantics.

    Attributes:
        datasets: the streaming input datasets.
        lookups: static tables, snapshotted when the job first starts.
        clock: the ingestion time column that determines the order of a backfill.
        settings: Spark configuration overrides for this stream only.
    """

    name: ClassVar[str]
    datasets: ClassVar[Sequence[Dataset]]
    lookups: ClassVar[Sequence[Table]] = ()
    clock: ClassVar[str] = "ingestion_date"

    def __init__(self, source: Lake, out: Lake):
        self.source, self.out = source, out
        self.lake = out.within(self.name)
        self.settings: dict[str, str] = {}

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one input stream for each of ``datasets``."""
        return streams[0]

    @abstractmethod
    def update(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch of transformed rows to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(
        self, every: str | None = None, inbox: Lake | None = None
    ) -> StreamingQuery:
        """Start or resume streaming from the source's bronze folders or a backfill's ``inbox``."""
        spark = self.lake.spark
        run_concurrently(
            spark, *[partial(self._keep_copy, table) for table in self.lookups]
        )
        streams = [
            (inbox or self.source).read_stream(dataset.bronze)
            for dataset in self.datasets
        ]
        with overridden(spark, self.settings):
            return (
                self.transform(*streams)
                .writeStream.outputMode("update")
                .foreachBatch(self.update)
                .option("checkpointLocation", f"{self.lake.root}/checkpoint")
                .trigger(**trigger(every))
                .start()
            )

    def _keep_copy(self, table: Table) -> None:
        if not self.lake.is_complete(table):
            self.lake.replace(table, self.source.get(table))


def split_into_load_periods(
    bronze_df: DataFrame, time_col: str, num_periods: int
) -> list[str]:
    """Return SQL predicates that split a table into consecutive periods with similar load counts."""
    load_time = F.col(time_col).cast("timestamp_ntz").alias("time")
    quantiles = F.percentile_approx(
        "time", [i / num_periods for i in range(1, num_periods + 1)]
    )
    upper_bounds = (
        bronze_df.select(load_time)
        .distinct()
        .agg(quantiles.cast("array<string>"))
        .first()[0]
    )
    if upper_bounds is None:
        return ["true"] * num_periods
    bound_predicates = [
        "false",
        *(f"{time_col} <= TIMESTAMP_NTZ '{end}'" for end in upper_bounds[:-1]),
        "true",
    ]
    return [f"NOT ({start}) AND {end}" for start, end in pairwise(bound_predicates)]


def replay(
    job_class: type[StreamJob], source: Lake, out: Lake, num_periods: int = 3
) -> DataFrame:
    """Backfill a job from stored bronze tables, oldest loads first, and return its result.

    The stream stops after each load period, and a new job instance resumes from the stored state.
    """
    job = job_class(source, out)
    inbox = job.lake.within("inbox")
    if inbox.root.exists():
        raise FileExistsError(
            f"{job.lake.root} was backfilled before; start the job to go on"
        )
    tables = [dataset.bronze for dataset in job.datasets]

    def append_to_inbox(table: Table, period: str) -> None:
        writer = source.read(table, period).write.options(**WRITE_OPTIONS)
        writer.parquet(inbox.location(table).uri, "append")

    for periods in zip(
        *(
            split_into_load_periods(source.read(t), job.clock, num_periods)
            for t in tables
        )
    ):
        run_concurrently(
            source.spark,
            *[partial(append_to_inbox, *pair) for pair in zip(tables, periods)],
        )
        # The next period evicts expired state anyway, so empty micro-batches are unnecessary.
        job.settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        job.start(inbox=inbox).awaitTermination()
        job = job_class(source, out)
    return job.result()
