"""Process new and late-arriving files incrementally through all layers.

Each table tracks the loads it has processed, so each job determines its own backlog and is a no-op
when rerun or up to date. A full rebuild is only forced when rows have been deleted from bronze or
another job has overwritten the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.aggregates import summarise
from martwright.operators.joins import union_by_name
from martwright.operators.key_sets import KeySet
from martwright.plans.bronze.ingest import restore_landing
from martwright.plans.bronze.loads import Loads
from martwright.plans.dataset import Dataset
from martwright.plans.incremental.batches import PURCHASE_MONTH
from martwright.plans.incremental.silver import IncrementalSilverTable
from martwright.plans.marketplace import CUSTOMERS, DATASETS, ITEMS, ORDERS
from martwright.plans.marts import jobs as mart_jobs
from martwright.plans.marts.tables import (
    MART_PRODUCT,
    MART_SELLER,
    MARTS,
    SHARED_INTERMEDIATE_TABLES,
)
from martwright.plans.runs.end_to_end import LAYERS, run_stages
from martwright.plans.silver.jobs import append_invalid_rows
from martwright.plans.star import jobs as star_jobs
from martwright.plans.star.tables import LOAD_ORDER
from martwright.session import staged, write_through
from martwright.sources.files import Location
from martwright.sources.lake import Lake, Table, derive
from martwright.sources.landing import Landing
from martwright.sources.versioned import VersionedTable

UNTOUCHED = "untouched"
MERGED = "merged"
REBUILT = "rebuilt"
CONTROL_TOTALS = star_jobs.CONTROL_TOTALS | mart_jobs.CONTROL_TOTALS

# Per dataset: the number of ``loads`` processed into silver and the version it was last ``rebuilt`` at.
Progress = Mapping[str, Mapping[str, int]]


class IncrementalUpdate:
    """Per-table incremental update jobs. Each returns the action it took."""

    def __init__(self, lake: Lake):
        self.lake, self.own = lake, lake.within("merged")

    def silver(self, dataset: Dataset) -> str:
        """Merge new loads into silver and append invalid rows to the quarantine and reject tables."""
        loads = Loads(self.lake, dataset)
        silver = IncrementalSilverTable(self.own, dataset)
        table = silver.table
        load_count = loads.count()
        new_rows = None
        if self.lake.serves(dataset.silver, table.folder):
            if table.note["loads"] == load_count:
                return UNTOUCHED
            new_rows = loads.rows_of(range(table.note["loads"], load_count))
        version = table.version + 1
        df = self.lake.read(dataset.bronze) if new_rows is None else new_rows
        # Write invalid rows first: once the version is committed, these loads are never read again.
        append_invalid_rows(
            dataset, dataset.screen(df), self.lake, version, start_over=new_rows is None
        )
        if new_rows is None:
            silver.rebuild(version, df, {"loads": load_count, "rebuilt": version})
        else:
            silver.merge(version, df, table.note | {"loads": load_count})
        self.lake.serve(dataset.silver, table.folder)
        return REBUILT if new_rows is None else MERGED

    def fact(self, fact: Table) -> str:
        """Recompute the orders affected by new rows and rewrite only their month partitions."""
        table = VersionedTable(
            self.own, fact.name, fact.schema, fact.sort_by, PURCHASE_MONTH
        )
        current = self._progress(fact)
        previous = table.note if self.lake.serves(fact, table.folder) else None
        if previous == current:
            return UNTOUCHED
        if not (backlog := previous and self._backlog(previous, current)):
            table.replace(table.version + 1, self.lake.compute(fact), current)
            self.lake.serve(fact, table.folder)
            return REBUILT
        with staged(self._affected_orders(backlog)) as order_ids:
            order_tables = [
                dataset.silver for dataset in backlog if dataset is not CUSTOMERS
            ]
            order_keys = KeySet(order_ids)
            inputs = {
                silver: order_keys.matching(self.lake.read(silver))
                for silver in order_tables
            }
            customer_ids = order_keys.likely(self.lake.read(ORDERS.silver)).select(
                "customer_id"
            )
            customer_keys = KeySet(customer_ids, order_keys.count)
            inputs[CUSTOMERS.silver] = customer_keys.likely(
                self.lake.read(CUSTOMERS.silver)
            )
            updates = derive(fact, inputs)
            table.replace_keys(
                table.version + 1,
                order_ids,
                updates,
                current,
                key_count=order_keys.count,
            )
        return MERGED

    def whole(self, table: Table) -> str:
        """Fully rebuild a dimension or mart if its stored upstream tables have changed."""
        if not self._is_due(table):
            return UNTOUCHED
        current = self._progress(table)
        star_jobs.rebuild(self.lake, table)
        self._record(table).write_json(current)
        return REBUILT

    def shared_steps(self, exit_stack: ExitStack) -> None:
        """Stage shared intermediates until ``exit_stack`` closes, if enough marts are stale to benefit."""
        if self._is_due(MART_SELLER) and self._is_due(MART_PRODUCT):
            exit_stack.enter_context(self.lake.sharing(*SHARED_INTERMEDIATE_TABLES))

    def _is_due(self, table: Table) -> bool:
        progress_file = self._record(table)
        current = self._progress(table)
        return not (
            self.lake.is_complete(table)
            and progress_file.exists()
            and progress_file.read_json() == current
        )

    def _record(self, table: Table) -> Location:
        return self.own.root / f"{table.name}.json"

    def _progress(self, table: Table) -> Progress:
        datasets = [
            dataset for dataset in DATASETS if dataset.bronze.name in table.sources
        ]
        return {
            dataset.name: IncrementalSilverTable(self.own, dataset).table.note
            for dataset in datasets
        }

    def _backlog(
        self, previous: Progress, current: Progress
    ) -> dict[Dataset, DataFrame] | None:
        """Return the bronze rows added between two states, or ``None`` if changes were not append-only."""
        backlog = {}
        for dataset in (dataset for dataset in DATASETS if dataset.name in current):
            before = previous[dataset.name]
            after = current[dataset.name]
            new_rows = Loads(self.lake, dataset).rows_of(
                range(before["loads"], after["loads"])
            )
            if new_rows is None or before["rebuilt"] != after["rebuilt"]:
                return None
            backlog[dataset] = new_rows
        return backlog

    def _affected_orders(self, backlog: Mapping[Dataset, DataFrame]) -> DataFrame:
        valid_backlog = {
            dataset: dataset.valid_rows(df) for dataset, df in backlog.items()
        }
        customer_ids = valid_backlog.pop(CUSTOMERS).select("customer_id")
        customer_orders = KeySet(customer_ids).matching(self.lake.read(ORDERS.silver))
        return (
            union_by_name([customer_orders, *valid_backlog.values()])
            .select("order_id")
            .dropna()
            .distinct()
        )


def update(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    *,
    retry_after_seconds: float = 0,
) -> dict[str, Any]:
    """Ingest new files from ``landing_dir`` and update all tables in ``out_dir``.

    Returns, per table, the number of exports loaded or whether it was untouched, merged or
    rebuilt. The resulting tables match those of a full run. If an entire dataset is late, its
    tables stay empty until it arrives.
    """
    landing = Landing(spark, landing_dir)
    lake = Lake(spark, out_dir)
    if not landing.root.exists():
        raise FileNotFoundError(landing_dir)
    jobs = IncrementalUpdate(lake)
    exit_stack = ExitStack()
    pipeline = [
        {
            d.bronze.name: partial(Loads(lake, d).load, landing.files(d.name))
            for d in DATASETS
        },
        {d.silver.name: partial(jobs.silver, d) for d in DATASETS},
        *(
            {t.name: partial(jobs.fact if t.month_of else jobs.whole, t) for t in stage}
            for stage in LOAD_ORDER
        ),
        {"shared_steps": partial(jobs.shared_steps, exit_stack)},
        {mart.name: partial(jobs.whole, mart) for mart in MARTS},
    ]
    with exit_stack:
        results = run_stages(
            lake, pipeline, f"update-{uuid.uuid4().hex}", retry_after_seconds
        )
    del results["shared_steps"]
    return results


def incremental_run(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run_before: str = "2023-07-01",
    late_items_before: str = "2024-01-01",
) -> DataFrame:
    """Replay archived files into a new lake in three runs and return control totals for each run.

    Run 1 loads the exports before ``first_run_before``. Run 2 loads the rest, except for item
    files before ``late_items_before``, which are held back as late-arriving data for run 3.
    """

    def get_run_number(dataset: Dataset, export_time: datetime) -> int:
        if export_time < datetime.fromisoformat(first_run_before):
            return 1
        return (
            3
            if dataset is ITEMS
            and export_time < datetime.fromisoformat(late_items_before)
            else 2
        )

    lake = Lake(spark)
    staging = restore_landing(data_dir, lake)
    landing = Landing(spark, f"{lake.root}/arrived")
    arrivals: list[tuple[int, Location, Location]] = [
        (
            get_run_number(dataset, export_time),
            export,
            landing.folder(dataset.name) / export.name,
        )
        for dataset in DATASETS
        for export_time, export in staging.exports(dataset.name).items()
    ]
    landing.root.make_folder()
    run_totals = []
    for run_number in (1, 2, 3):
        for scheduled_run, export, target in arrivals:
            if scheduled_run == run_number:
                export.move_to(target)
        update(spark, landing.root.uri, lake.root.uri)
        run_totals.append(
            write_through(
                _compute_control_totals(lake).selectExpr(f"{run_number} AS run_no", "*")
            )
        )
    return union_by_name(run_totals)


def _compute_control_totals(lake: Lake) -> DataFrame:
    return union_by_name(
        summarise(
            lake.read(table),
            layer=f"'{layer}'",
            table_name=f"'{table.name.removeprefix('bronze_')}'",
            row_count="count(*)",
            total=f"double(sum({CONTROL_TOTALS.get(table, 'NULL')}))",
        )
        for layer, tables in LAYERS.items()
        for table in tables
    ).selectExpr(
        "* EXCEPT (total)", "if(layer = 'mart', coalesce(total, 0), total) AS total"
    )
