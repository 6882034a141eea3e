"""Count incoming orders in sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import epoch
from martwright.operators.aggregates import summarise
from martwright.operators.joins import union_by_name
from martwright.plans.dataset import LOAD_METADATA_SCHEMA
from martwright.plans.marketplace import ORDERS, PURCHASED_AT
from martwright.session import cached
from martwright.sources.lake import Lake, Table
from martwright.sources.versioned import VersionedTable
from martwright.streaming.job import StreamJob, replay

ALLOWED_LATENESS_HOURS = 45 * 24
WINDOW, SLIDE = "24 hours", "6 hours"

LATE_ORDERS = Table("late_orders", f"{ORDERS.schema}, {LOAD_METADATA_SCHEMA}")


def _to_utc_instant(timestamp_col: str) -> Column:
    """Interpret a timezone-naive timestamp as UTC, because a watermark needs an instant."""
    unix_seconds = (F.col(timestamp_col) - epoch()).cast("decimal(20,6)")
    return F.timestamp_seconds(unix_seconds)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task, while an aggregation combines
    them before the shuffle. In a stream, ``current_timestamp`` is fixed per micro-batch, even
    across retries.
    """
    timestamped_df = df.withColumn("seen", F.current_timestamp())
    flagged_df = summarise(timestamped_df, df.columns, is_first="min(seen) = max(seen)")
    return flagged_df.where("is_first").drop("is_first")


class OrderWindows(StreamJob):
    """Counts distinct (order, purchase time) pairs per sliding window.

    Rows beyond the allowed lateness go to a separate table. Rows must arrive in ingestion order.
    Spark keeps a pair in state only until the watermark shows that any duplicate of it would be
    too late anyway.
    """

    name = "order_windows"
    datasets = (ORDERS,)
    clock = "ingestion_timestamp"

    def __init__(self, source: Lake, out: Lake):
        super().__init__(source, out)
        self.settings["spark.sql.streaming.multipleWatermarkPolicy"] = "min"
        schema = "window_start timestamp_ntz, window_end timestamp_ntz, orders bigint"
        self.windows = VersionedTable(
            self.lake, "windows", schema, ["window_start", "window_end"]
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        orders = ORDERS.valid_rows(*streams).withColumns(
            {
                "bought": _to_utc_instant(PURCHASED_AT),
                "loaded": _to_utc_instant("ingestion_timestamp"),
            }
        )
        is_too_late = F.expr(
            f"unix_micros(loaded) - unix_micros(bought) > {ALLOWED_LATENESS_HOURS} * 3600000000"
        )

        # The global watermark is the minimum of these two, so an erroneous future purchase time
        # cannot advance it. Add one hour of delay because rows exactly at the watermark are dropped.
        delay = f"{ALLOWED_LATENESS_HOURS + 1} hours"
        late_orders = (
            orders.withWatermark("loaded", delay)
            .where(is_too_late)
            .select(*LATE_ORDERS.types)
        )
        events = orders.where(~is_too_late).select("order_id", PURCHASED_AT, "bought")
        new_events = _deduplicate_stream(events.withWatermark("bought", delay)).drop(
            "bought"
        )
        return union_by_name(
            [late_orders.withColumn("too_late", F.lit(True)), new_events]
        )

    def update(self, batch_df: DataFrame, epoch_id: int) -> None:
        with cached(batch_df):
            # Spark also runs empty micro-batches, just to evict expired state.
            if not batch_df.count():
                self.windows.skip(epoch_id)
                return
            self.lake.append_once(LATE_ORDERS, batch_df.where("too_late"), epoch_id)
            events = batch_df.where("too_late IS NULL").select(
                F.window(PURCHASED_AT, WINDOW, SLIDE)
            )
            increments = events.selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "1L AS orders",
            )
            self.windows.merge(epoch_id, increments, self._add_up)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return summarise(counts, self.windows.key, orders="sum(orders)")

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_order_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the bronze orders into sliding 24-hour counts to monitor order volume."""
    return replay(OrderWindows, Lake(spark, data_dir), Lake(spark, out_dir))
