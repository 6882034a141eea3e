"""End-to-end CLI tests, from raw CSV files to SQL query results."""

from __future__ import annotations

import inspect
import json

import pytest

from martwright import catalog
from martwright.cli import main
from martwright.plans.marketplace import DATASETS
from tests.comparing import rows_of
from tests.samples import to_csv_text, customer, item, order, make_payment


@pytest.fixture
def exports() -> dict[str, str]:
    """Return a single-record CSV export for each dataset, all built from the same order."""
    values = order("a") | customer("a") | item("a") | make_payment("a", "11.5")
    return {
        d.name: to_csv_text([d.columns, list(map(values.get, d.columns))])
        for d in DATASETS
    }


def test_audit_run_and_sql_commands(spark, exports, tmp_path, capsys):
    for dataset_name, csv_text in exports.items():
        (tmp_path / f"shop_{dataset_name}_dataset.csv").write_text(csv_text)
    main(["audit", str(tmp_path)])
    assert capsys.readouterr().out.count("|true") == len(exports)
    main(["run", str(tmp_path), str(tmp_path / "lake"), "--retry-after", "0"])
    assert json.loads(capsys.readouterr().out)["silver_reviews"]["rejected"] == 1
    main(["sql", str(tmp_path / "lake"), "SELECT city, total_payments FROM mart_city"])
    assert "|ory |11.5" in capsys.readouterr().out


def test_job_command_passes_options_as_job_parameters(spark, bronze, tmp_path):
    orders = [order("a", "2022-03-01 00:00:00"), order("b", "2022-04-01 00:00:00")]
    data_dir = bronze(orders=orders, customers=[customer("a"), customer("b")])
    output_path = str(tmp_path / "result")
    main(
        [
            "job",
            "sales_daily_restatement",
            data_dir,
            "--known-on",
            "2022-03-15",
            "--save",
            output_path,
        ]
    )
    assert rows_of(
        spark.read.parquet(output_path).select("orders_then", "orders_now")
    ) == [(0, 1)]


def test_all_jobs_and_streams_have_docstrings():
    assert all(
        map(
            inspect.getdoc,
            [*catalog.discover_jobs().values(), *catalog.discover_streams().values()],
        )
    )
