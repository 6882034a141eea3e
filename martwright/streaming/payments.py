"""Match the order stream with the payment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, union_by_name, prefilter_by_keys
from martwright.plans.marketplace import ORDERS, PAYMENTS
from martwright.session import run_concurrently, staged
from martwright.sources.lake import Lake
from martwright.sources.versioned import VersionedTable, month_partition_sql
from martwright.streaming.job import StreamJob, replay

MATCH_WINDOW_HOURS = 45 * 24

# An event is either an order or one of its payments.
EVENT_KEY = ("order_id", "is_payment", "payment_sequential")
EVENT_SCHEMA = (
    "order_id string, is_payment boolean, payment_sequential int, seen timestamp_ntz"
)


def _get_earliest_events(events: DataFrame) -> DataFrame:
    return summarise(events, EVENT_KEY, seen="min(seen)")


def _get_new_or_earlier_events(
    events: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Return events that are new or predate their stored timestamp, which is added as ``known``."""
    stored_times = prefilter_by_keys(
        stored_events, events.select(*EVENT_KEY)
    ).withColumnRenamed("seen", "known")
    joined_df = lookup_join(
        _get_earliest_events(events), stored_times, EVENT_KEY, match_nulls=True
    )
    return joined_df.where("known IS NULL OR seen < known")


def _compute_match_outcomes(parts: DataFrame) -> DataFrame:
    """Aggregate partial order and payment records per order and classify the match outcome."""
    return summarise(
        parts,
        ["order_id"],
        order_seen="min(order_seen)",
        payment_seen="min(payment_seen)",
        payments="sum(payments)",
    ).selectExpr(
        "*",
        f"""CASE WHEN payment_seen IS NULL THEN 'unpaid'
                 WHEN order_seen IS NULL THEN 'no_order'
                 WHEN abs(order_seen - payment_seen) <= INTERVAL {MATCH_WINDOW_HOURS} HOURS THEN 'matched'
                 ELSE 'delayed' END AS outcome""",
    )


class PaymentMatching(StreamJob):
    """Maintains each order's match outcome: matched, delayed, unpaid, or paid without an order.

    Either side may arrive first, with an unbounded delay between them, so a watermarked join would
    lose matches. The streams are unioned instead. Events are deduplicated against a table of
    first-seen timestamps, and only new or earlier events update the outcomes.
    """

    name = "payment_matching"
    datasets = (ORDERS, PAYMENTS)

    def __init__(self, source: Lake, out: Lake):
        super().__init__(source, out)
        self.sightings = VersionedTable(
            self.lake, "sightings", EVENT_SCHEMA, EVENT_KEY, month_partition_sql("seen")
        )
        self.outcomes = VersionedTable(
            self.lake,
            "outcomes",
            """order_id string, order_seen timestamp_ntz, payment_seen timestamp_ntz,
               payments bigint, outcome string""",
            ["order_id"],
            month_partition_sql("least(order_seen, payment_seen)"),
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        valid_events = union_by_name(
            dataset.valid_rows(stream_df).selectExpr(
                "*", f"{dataset is PAYMENTS} AS is_payment"
            )
            for dataset, stream_df in zip(self.datasets, streams)
        )
        keyed_events = valid_events.dropna(subset=["order_id"])
        return keyed_events.selectExpr(*EVENT_KEY, "ingestion_timestamp AS seen")

    def update(self, batch_df: DataFrame, epoch_id: int) -> None:
        with staged(
            _get_new_or_earlier_events(batch_df, self.sightings.read(epoch_id - 1))
        ) as changed_events:
            previous_partitions = self.sightings.partitions_of(
                changed_events.selectExpr("known AS seen").dropna()
            )
            keys = changed_events.select(*EVENT_KEY)
            outcome_updates = changed_events.selectExpr(
                "order_id",
                "if(is_payment, NULL, seen) AS order_seen",
                "if(is_payment, seen, NULL) AS payment_seen",
                "int(is_payment AND known IS NULL) AS payments",
                "NULL AS outcome",
            )
            run_concurrently(
                self.lake.spark,
                lambda: self.sightings.replace_keys(
                    epoch_id, keys, changed_events, within=previous_partitions
                ),
                lambda: self.outcomes.merge(
                    epoch_id, outcome_updates, _compute_match_outcomes
                ),
            )

    def result(self) -> DataFrame:
        return self.outcomes.read()


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the order and payment streams to identify unpaid orders and orphan payments."""
    return replay(PaymentMatching, Lake(spark, data_dir), Lake(spark, out_dir))
