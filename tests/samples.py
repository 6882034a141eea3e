"""Small tables for tests. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.plans.dataset import Dataset
from martwright.plans.marketplace import DATASETS, FOLLOWUPS

SOURCES = (*DATASETS, FOLLOWUPS)

LOAD_TIMESTAMPS = [
    datetime(2023, 1, 2, 3),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 7, 1, 4),
    datetime(2023, 7, 1, 16),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 1, 3),
    datetime(2024, 1, 1, 3),
]

EDGE_CASE_VALUES = {
    "int": [
        *["2.0", "2.7", "02", "+2", " 1\n", ".", "-.5", "-1", "70000"],
        *["", "1e3", "2147483648", "٣"],
    ],
    "double": [
        *["1290e-2", " 7.5\t", "12.", "0", "-0", "-3", "1.005"],
        *["12,90", "NaN", "1e999", "1d", ""],
    ],
    "timestamp_ntz": [
        "2023-03-12 02:30:00",
        "2023-11-05 01:30:00",
        "2023-01-31 23:59:59",
        "2023-02-01 00:00:00",
        "2024-03-01 00:00:00",
        "2023-02-30 10:00:00",
        "2023-02-03 24:00:00",
        "2023-02-03T10:00:00",
        "2023-02-03 10:00:00\n",
        "03/02/2023 10:00:00",
        "2023-02-03",
    ],
}

CITY_SPELLINGS = [
    "Sãn Vale",
    "SÃN VALE",
    "san vale",
    " san vale ",
    "san vale\u0301",
    "sanvale",
]
CITIES = [*CITY_SPELLINGS, "Ory", "ôr", ""]
STATUSES = ["delivered"] * 4 + ["shipped"] * 2 + ["canceled", "Delivered"]

# Zip prefixes near the antimeridian, near a pole, and clustered in one town.
ZIP_COORDINATES = {
    "00100": (0, 179.9),
    "00200": (0.1, -179.9),
    "30000": (89.9, 10),
    "30001": (89.9, -170),
    **{f"5000{i}": (-23 + i / 7, -46) for i in range(10)},
}


def order(
    order_id: str, bought: str | None = "2023-01-01 10:00:00", **values: object
) -> dict:
    """Build a valid bronze order row whose customer id matches :func:`customer`."""
    ids = {"order_id": order_id, "customer_id": f"of {order_id}"}
    return {
        **ids,
        "order_status": "delivered",
        "order_purchase_timestamp": bought,
        **values,
    }


def customer(order_id: str, unique_id: str | None = "ann", **values: object) -> dict:
    """Build the bronze customer row for an order."""
    address = {"customer_city": "Ory", "customer_state": "ab"}
    return {
        "customer_id": f"of {order_id}",
        "customer_unique_id": unique_id,
        **address,
        **values,
    }


def item(order_id: str, number: object = 1, **values: object) -> dict:
    """Build a valid bronze order item row."""
    ids = {
        "order_id": order_id,
        "order_item_id": str(number),
        "product_id": "p",
        "seller_id": "s",
    }
    return {**ids, "price": "10", "freight_value": "1", **values}


def make_payment(order_id: str, amount: str, number: int = 1, **values: object) -> dict:
    """Build a valid bronze payment row."""
    ids = {"order_id": order_id, "payment_sequential": str(number)}
    return {**ids, "payment_installments": "1", "payment_value": amount, **values}


def make_review(order_id: str, score: int, **values: object) -> dict:
    """Build a valid bronze review row."""
    return {
        "review_id": "r",
        "order_id": order_id,
        "review_score": str(score),
        **values,
    }


def write_bronze(
    output_dir: Path, rows_by_dataset: Mapping[Dataset, Iterable[Mapping]]
) -> str:
    """Write each dataset's bronze table. ``loaded`` sets ingestion time; omitted fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for dataset in SOURCES:
        rows = list(rows_by_dataset.get(dataset, ()))
        load_timestamps = [row.get("loaded", LOAD_TIMESTAMPS[0]) for row in rows]
        columns = {
            c: pa.array([row.get(c) for row in rows], "string") for c in dataset.columns
        }
        columns |= {name: columns[name].cast("int64") for name in dataset.typed}
        columns |= {
            "ingestion_timestamp": pa.array(load_timestamps, pa.timestamp("us")),
            "ingestion_date": pa.array(
                [ts.date() for ts in load_timestamps], pa.date32()
            ),
            "batch_id": pa.array(
                [int(f"{ts:%Y%m%d%H%M%S}") for ts in load_timestamps], "int64"
            ),
            "source_file": pa.array([f"{dataset.name}_dataset"] * len(rows), "string"),
        }
        pq.write_table(pa.table(columns), output_dir / f"{dataset.bronze.name}.parquet")
    return str(output_dir)


def write_archive_lines(
    output_dir: Path, files: Mapping[tuple[str, datetime, str], str]
) -> str:
    """Archive ``files``, keyed by (dataset, export time, file name), as shuffled lines."""
    output_dir.mkdir(parents=True, exist_ok=True)
    lines = [
        (*file_key, line_no, text)
        for file_key, content in files.items()
        for line_no, text in enumerate(content.split("\n"), 1)
    ]
    random.Random(0).shuffle(lines)
    schema = pa.schema(
        {
            "line_id": pa.int64(),
            "dataset": pa.string(),
            "export_time": pa.timestamp("us"),
            "file_name": pa.string(),
            "line_no": pa.int32(),
            "line_text": pa.string(),
        }
    )
    rows = [dict(zip(schema.names, (i, *line))) for i, line in enumerate(lines)]
    pq.write_table(
        pa.Table.from_pylist(rows, schema), output_dir / "landing_lines.parquet"
    )
    return str(output_dir)


def to_csv_text(
    records: Iterable[Sequence[str | None]], quote_all: bool = False
) -> str:
    """Serialize records as CSV without a trailing newline."""

    def format_record(record: Sequence[str | None]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    return "\n".join(map(format_record, records))


def _generate_random_row(rng: random.Random) -> dict:
    """Generate column values for all datasets, using small ranges to force duplicate keys and ties."""
    order_number = rng.randrange(70)
    loaded_at = rng.choice(LOAD_TIMESTAMPS)
    order_age = timedelta(hours=rng.choice([6, 7, 400, 1080, 2000]))
    purchased_at = loaded_at.replace(hour=0, minute=0) - order_age
    zip_prefix = rng.choice(list(ZIP_COORDINATES))

    def random_event_time(max_days: int) -> str:
        return str(purchased_at + timedelta(hours=rng.randrange(-6, 24 * max_days)))

    address = {
        "zip_code_prefix": rng.choice([zip_prefix] * 9 + ["100"]),
        "city": rng.choice(CITIES),
        "state": rng.choice(["ab", "AB", "Cd"]),
    }
    comments = ["fine", 'bad, "very"\n\nbad 😠', "back\\", "\r\n", " ", "#1", '"']
    return {
        "loaded": loaded_at,
        "order_id": f"o{order_number}",
        "customer_id": f"c{order_number + rng.choice([0, 0, 0, 1, 70])}",
        "customer_unique_id": f"u{rng.choice([0, order_number // 2, order_number // 2 + 1])}",
        "product_id": f"p{rng.randrange(14)}",
        "seller_id": f"s{rng.choice([order_number % 9, order_number % 9, rng.randrange(30)])}",
        "review_id": f"r{order_number + rng.randrange(2)}",
        "order_status": rng.choice(STATUSES),
        "order_purchase_timestamp": str(purchased_at),
        "order_approved_at": random_event_time(1),
        "order_delivered_carrier_date": random_event_time(5),
        "order_delivered_customer_date": rng.choice([None, random_event_time(40)]),
        "order_estimated_delivery_date": random_event_time(30),
        "order_item_id": str(rng.randint(1, 4)),
        "shipping_limit_date": random_event_time(4),
        "price": rng.choice(["10.00", "10.00", "12.35", "40", "1000.10", "0.99"]),
        "freight_value": rng.choice(["0", "2.35"]),
        "payment_sequential": str(rng.randint(1, 2)),
        "payment_type": rng.choice(["card", "voucher"]),
        "payment_installments": str(rng.randint(0, 9)),
        "payment_value": rng.choice(["10.00", "12.35", "22.35"]),
        "review_score": str(rng.randint(1, 5)),
        "review_comment_title": rng.choice([None, *comments]),
        "review_comment_message": rng.choice(comments),
        "review_creation_date": random_event_time(50),
        "review_answer_timestamp": random_event_time(50),
        "product_category_name": rng.choice(["toys", "TOYS", "tools", "zoo"]),
        "geolocation_lat": str(ZIP_COORDINATES[zip_prefix][0] + rng.random() / 20),
        "geolocation_lng": str(ZIP_COORDINATES[zip_prefix][1] + rng.random() / 20),
        **{
            f"{entity}_{name}": value
            for entity in ("customer", "seller", "geolocation")
            for name, value in address.items()
        },
    }


def generate_messy_rows(seed: int = 1) -> dict[Dataset, list[dict]]:
    """Generate rows with nulls, duplicates, ties, numeric edge cases and invalid timestamps."""
    rng = random.Random(seed)

    def generate_row(dataset: Dataset) -> dict:
        values = _generate_random_row(rng)
        for name, data_type in dataset.types.items():
            values.setdefault(name, str(rng.randint(1, 3)))
            random_draw = rng.random()
            if random_draw < 0.05:
                values[name] = None
            elif random_draw < 0.12 and data_type in EDGE_CASE_VALUES:
                values[name] = rng.choice(EDGE_CASE_VALUES[data_type])
        return values

    row_counts = {
        "order_items": 400,
        "products": 25,
        "sellers": 50,
        "order_reviews": 120,
    }
    rows_by_dataset = {
        d: [generate_row(d) for _ in range(row_counts.get(d.name, 220))]
        for d in DATASETS
    }
    return {
        dataset: rows + rng.sample(rows, len(rows) // 8)
        for dataset, rows in rows_by_dataset.items()
    }


def generate_messy_followups(seed: int = 1) -> list[dict]:
    """Generate follow-up messages with duplicate keys, nulls and slightly malformed timestamps."""
    rng = random.Random(seed)
    timestamps = [
        None,
        "12.03.2023 02:30",
        "01.01.0001 00:00",
        "31.12.9999 23:59",
        "10.10.1582 10:00",
    ]
    timestamps += [
        "",
        " 01.02.2023 10:00",
        "01.02.2023 10:00 ",
        "1.02.2023 10:00",
        "30.02.2023 10:00",
    ]
    timestamps += [
        "01.02.2023 24:00",
        "01.02.0000 10:00",
        "01.02.2023 10:00:00",
        "2023-02-01 10:00:00",
    ]
    return [
        {
            "loaded": rng.choice(LOAD_TIMESTAMPS[:2]),
            "followup_id": str(rng.randrange(90)),
            "order_id": rng.choice([None, "o1", "o1", "unknown"]),
            "sent_at": rng.choice(timestamps),
            "message": rng.choice([None, "", "late", "LATE\n😠"]),
        }
        for _ in range(400)
    ]


def generate_messy_files(
    rows_by_dataset: Mapping[Dataset, Sequence[Mapping]], seed: int = 1
) -> dict:
    """Render rows as CSV exports with reordered, extra and missing columns and ragged records."""
    rng, files = random.Random(seed), {}
    for dataset, records in rows_by_dataset.items():
        for file_index, (load_index, file_name) in enumerate(
            [(0, "a.csv"), (1, "a.csv"), (1, "_b [é]%.csv")]
        ):
            header = list(dataset.columns)
            if file_index == 2:
                header = rng.sample([*header[:-1], "channel"], len(header))
            lines = [header]
            for record in records[file_index::3]:
                values = [record.get(column) for column in header]
                ragged_variants = [
                    [values[:-1]],
                    [[*values, "surplus"]],
                    [[], values],
                    [[None]],
                    [[" "]],
                ]
                lines += rng.choice([[values]] * 40 + ragged_variants)
            files[dataset.name, LOAD_TIMESTAMPS[load_index], file_name] = to_csv_text(
                lines, quote_all=file_index == 1
            )
    files["sellers", LOAD_TIMESTAMPS[2], "header only.csv"] = "seller_id,seller_city"
    files["sellers", LOAD_TIMESTAMPS[2], "../" + "é" * 200] = (
        "\nseller_id,SELLER_CITY\n#x,\\\n,\n"
    )
    files["orders", LOAD_TIMESTAMPS[2], "empty.csv"] = ""
    files["coupons", LOAD_TIMESTAMPS[3], "a.csv"] = "code\nfree"
    return files
