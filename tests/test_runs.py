"""Tests for CSV ingestion and for interrupted, resumed and repeated pipeline runs."""

from __future__ import annotations

import gzip
import os

import pytest

from martwright.plans.bronze.audit import audit_landing
from martwright.plans.bronze.ingest import restore_landing
from martwright.plans.marketplace import SELLERS
from martwright.sources.lake import Lake
from tests.comparing import assert_matches_definition

EXPORT_PARTITION = "dataset=sellers/export=20240101T030000"


def sellers(lake: Lake):
    return lake.read(SELLERS.bronze).select("batch_id", "seller_id", "seller_city")


def test_landing_audit_matches_archive_with_small_input_splits(
    spark, tiny_dir, lake, configure
):
    landing = restore_landing(tiny_dir, lake)
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    audit_df = audit_landing(spark, landing.root.uri)
    assert_matches_definition(audit_df, "landing_file_audit", tiny_dir)
