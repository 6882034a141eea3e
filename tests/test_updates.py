"""Check that rollbacks and incremental updates from late-arriving files match a full run."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from martwright.plans.marketplace import DATASETS, ITEMS
from martwright.plans.runs.incremental import incremental_run, update
from martwright.plans.star.tables import FACT_ORDERS
from martwright.session import get_shared_dir
from tests.comparing import rows_of
from tests.samples import (
    LOAD_TIMESTAMPS,
    to_csv_text,
    customer,
    item,
    generate_messy_rows,
    order,
    make_payment,
    write_archive_lines,
)


def write_landing_rows(
    landing_dir: Path, file_name: str, **rows_by_dataset: list[dict]
) -> None:
    """Write each row to ``file_name`` in the export partition for its dataset and load time."""
    for dataset in DATASETS:
        for load_ts in LOAD_TIMESTAMPS:
            export_rows = [
                row
                for row in rows_by_dataset.get(dataset.name, [])
                if row.get("loaded", LOAD_TIMESTAMPS[0]) == load_ts
            ]
            if export_rows:
                path = (
                    landing_dir
                    / f"dataset={dataset.name}/export={load_ts:%Y%m%dT%H%M%S}"
                    / file_name
                )
                path.parent.mkdir(parents=True, exist_ok=True)
                records = [list(map(row.get, dataset.columns)) for row in export_rows]
                path.write_bytes(to_csv_text([dataset.columns, *records]).encode())


def test_each_run_reports_metrics_and_late_item_does_not_overwrite_newer_version(
    spark, tmp_path
):
    def build_csv(dataset, *rows: dict) -> str:
        return to_csv_text(
            [dataset.columns, *(list(map(row.get, dataset.columns)) for row in rows)]
        )

    initial_row = order("a") | customer("a") | item("a") | make_payment("a", "11")
    files = {
        (d.name, LOAD_TIMESTAMPS[0], "a.csv"): build_csv(d, initial_row)
        for d in DATASETS[:-1]
    }
    late_csv = build_csv(ITEMS, item("a", price="200"), item("a", 2, price="3"))
    files[ITEMS.name, LOAD_TIMESTAMPS[4], "a.csv"] = late_csv
    files[ITEMS.name, LOAD_TIMESTAMPS[6], "a.csv"] = build_csv(
        ITEMS, item("a", price="40")
    )
    metrics_df = incremental_run(spark, write_archive_lines(tmp_path, files))
    assert metrics_df.count() == 90

    def get_metrics_by_run(table_name: str) -> list[tuple]:
        table_metrics_df = metrics_df.where(f"table_name = '{table_name}'").sort(
            "run_no"
        )
        return rows_of(table_metrics_df.select("row_count", "total"))

    assert get_metrics_by_run("order_items") == [(1, None), (2, None), (4, None)]
    assert get_metrics_by_run("fact_order_items") == [(1, 10), (1, 40), (2, 43)]
    assert get_metrics_by_run("silver_geolocation") == [(0, None)] * 3
    assert get_metrics_by_run("mart_seller") == [(1, 1), (1, 1), (1, 2)]
