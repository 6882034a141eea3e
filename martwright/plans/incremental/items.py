"""Incrementally upsert item batches into silver, and repair and replay quarantined items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.aggregates import summarise
from martwright.operators.screening import QUARANTINED
from martwright.plans.dataset import BATCH_COLUMNS, LOAD_METADATA_COLUMNS
from martwright.plans.incremental.batches import (
    BATCH_SCHEMA,
    LOAD_MONTH,
    pending_merges,
)
from martwright.plans.marketplace import ITEMS
from martwright.plans.silver.jobs import append_invalid_rows
from martwright.sources.lake import Lake, Table
from martwright.sources.versioned import VersionedTable

MERGED_ITEMS_DIR = "merged_items"

DECIMAL_COMMA_REPAIR = (r"^(\d++),(\d++)\z", "$1.$2")
DAY_FIRST_DATE_REPAIR = (r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)\z", "$3-$2-$1 $4")

# Regex pattern and replacement for each repairable column. The whole value must match.
REPAIR_RULES = {
    "price": DECIMAL_COMMA_REPAIR,
    "freight_value": DECIMAL_COMMA_REPAIR,
    "shipping_limit_date": DAY_FIRST_DATE_REPAIR,
}

UNRECOVERED_ITEMS = Table(
    "unrecovered_order_items",
    f"{ITEMS.bronze.schema}, failed_columns array<string>, failed_rules array<string>",
)


def merged_items(lake: Lake) -> VersionedTable:
    """Return the silver items table with merge metadata: batch, first batch and repair status.

    Each item has up to two rows: its latest unrepaired and latest ``repaired`` version. The later
    of the two is flagged ``is_current`` and exposed to other jobs as the silver table.
    """
    schema = (
        f"{ITEMS.silver.schema}, {BATCH_SCHEMA},"
        " first_ingestion_date date, first_batch_id bigint, repaired boolean, is_current boolean"
    )
    return VersionedTable(lake, "silver_items", schema, ITEMS.key, LOAD_MONTH)


def _to_item_versions(validated: DataFrame, repaired: bool) -> DataFrame:
    first_seen = {f"first_{name}": F.col(name) for name in BATCH_COLUMNS}
    flags = {"repaired": F.lit(repaired), "is_current": F.lit(True)}
    return ITEMS.accept(validated).withColumns(first_seen | flags)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version per item and repair status; on a tie, mark the unrepaired current."""
    latest = summarise(
        versions,
        [*ITEMS.key, "repaired"],
        kept=f"max(struct({', '.join(ITEMS.version_order)}))",
        first_seen="min(struct(first_ingestion_date, first_batch_id))",
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(ITEMS.key)} ORDER BY kept DESC, repaired)"
    return latest.selectExpr("*", "kept.*", "first_seen.*", f"{rank} = 1 AS is_current")


def merge_item_batches(
    source: Lake, target: Lake, first_load_before: str | None
) -> VersionedTable:
    """Merge each new batch of items, reading only that batch and the target table."""
    lake = target.within(MERGED_ITEMS_DIR)
    table = merged_items(lake)
    for merge in pending_merges(table, source, [ITEMS], first_load_before):
        validated = ITEMS.screen(source.read(ITEMS.bronze, merge.batches))
        # Write invalid rows first: once the merge is committed, the batch is never read again.
        append_invalid_rows(ITEMS, validated, lake, merge.version)
        table.merge(
            merge.version,
            _to_item_versions(validated, False),
            _get_latest_versions,
            merge.merged,
        )
    target.serve(ITEMS.silver, table.folder, "is_current")
    return table


def merge_silver_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_before: str | None = "2023-12-01",
) -> DataFrame:
    """Upsert new item batches; return the unrepaired items with their first and current batch."""
    table = merge_item_batches(
        Lake(spark, data_dir), Lake(spark, out_dir), first_load_before
    )
    unrepaired_items = table.read().where("NOT repaired")
    return unrepaired_items.select(*ITEMS.silver.types, "first_batch_id", "batch_id")


def repair_formats(quarantined: DataFrame) -> DataFrame:
    """Normalise decimal commas and day-first timestamps, leaving other values unchanged."""
    return quarantined.withColumns(
        {name: F.regexp_replace(name, *rule) for name, rule in REPAIR_RULES.items()}
    )


def replay_quarantine(lake: Lake) -> None:
    """Merge quarantined items that are valid after repair, keeping their original batch metadata.

    The quarantine table is left unchanged for auditing. Rows that still fail validation are
    written to a separate table with their failure reasons.
    """
    table = merged_items(lake)
    quarantined = ITEMS.bronze.shape(lake.read(ITEMS.set_aside[QUARANTINED]))
    validated = ITEMS.screen(
        repair_formats(quarantined.withColumn("as_loaded", F.struct(*ITEMS.columns)))
    )
    invalid_rows = validated.where("NOT valid").select(
        "as_loaded.*", *LOAD_METADATA_COLUMNS, "failed_columns", "failed_rules"
    )
    lake.replace(UNRECOVERED_ITEMS, invalid_rows)
    table.merge(
        table.version + 1,
        _to_item_versions(validated, True),
        _get_latest_versions,
        table.note,
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all item batches, replay the quarantine and return current items with a repair flag."""
    target = Lake(spark, out_dir)
    table = merge_item_batches(Lake(spark, data_dir), target, first_load_before=None)
    replay_quarantine(target.within(MERGED_ITEMS_DIR))
    return table.read().where("is_current").select(*ITEMS.silver.types, "repaired")
