"""Reports whose groups hold few lines each deal the lines out before they group them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from basketry.operators import  release
from basketry.sources.schemas import PURCHASE_LINE_SCHEMA

# Made up for the test.
VALUES = {
    "order_date": dt.date(2021, 3, 1), "purchase_price_per_unit": Decimal("2.50"), "Quantity": 1, "shipping_address_state": "OH",
    "Title": "t", "asin_isbn_product_code": "P", "Category": "BOOK", "survey_responseid": "B1", "ingested_at": dt.datetime(2021, 3, 2),
}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([tuple(VALUES[name] for name in PURCHASE_LINE_SCHEMA.names)], PURCHASE_LINE_SCHEMA)


def plan_of(rows, capsys) -> str:
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out


def test_released_buyers_are_dealt_out_by_the_join(spark, raw, capsys):
    """Spark splits a buyer with very many lines only then."""
    answers = ", ".join(f"{name} {'boolean' if name == 'q_demos_hispanic' else 'string'}" for name in release.ANSWERS)
    survey = spark.createDataFrame([("B1", dt.datetime(2021, 1, 1), *[None] * 7)], f"survey_responseid string, recorded_at timestamp, {answers}")
    assert "REBALANCE" in plan_of(release.anonymise(survey, raw).purchases, capsys)
