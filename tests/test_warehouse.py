"""Tests for JDBC loads into an embedded, in-process database."""

from __future__ import annotations

import pytest
from martwright.plans.star.tables import DIM_CUSTOMER, DIM_LOCATION, FACT_ORDER_ITEMS
from martwright.sources.warehouse import (
    SETTINGS_PREFIX,
    configured_warehouse,
    embedded_warehouse,
)
from tests.comparing import rows_of
from tests.samples import order


@pytest.fixture
def warehouse(spark):
    with embedded_warehouse(spark) as database:
        yield database


def test_jdbc_url_and_credentials_are_read_from_session_config(spark, configure):
    # The URL and credentials are dummy values; no connection is opened.
    credentials = {"user": "loader", "password": "not-a-secret"}
    settings = {
        "url": "jdbc:example:marts",
        "type.string": "TEXT",
        "connections": "4",
        **credentials,
    }
    configure({SETTINGS_PREFIX + name: value for name, value in settings.items()})
    with configured_warehouse(spark) as warehouse:
        assert (warehouse.url, warehouse.properties) == (
            "jdbc:example:marts",
            credentials,
        )
        assert (warehouse.sql_types["string"], warehouse.connections) == ("TEXT", 4)
        assert "not-a-secret" not in repr(warehouse)
