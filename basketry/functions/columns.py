"""Column expressions shared by every report.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Promotion ("Prime Day") dates that set the amazon_prime_day flag, two per year.
PROMOTION_DATES = (
    "2018-07-16", "2018-07-17",
    "2019-07-15", "2019-07-16",
    "2020-10-13", "2020-10-14",
    "2021-06-21", "2021-06-22",
    "2022-07-12", "2022-07-13",
)

# Inclusive last order date counted in the respondent summary.
SUMMARY_CUTOFF = "2022-12-31"

# Category label given to the per-year subtotal rows of the category report.
SUBTOTAL_LABEL = "ALL_CATEGORIES"

# The seven reporting dimensions: metric name and the survey column it reads.
DIMENSION_COLUMNS = (
    ("age", "q_demos_age"),
    ("hispanic", "q_demos_hispanic"),
    ("race", "q_demos_race"),
    ("education", "q_demos_education"),
    ("income", "q_demos_income"),
    ("gender", "q_demos_gender"),
    ("state", "q_demos_state"),
)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_literals(dates: Iterable[str | dt.date]) -> list[Column]:
    return [F.lit(as_date(d)) for d in dates]


def promotion_flag(order_date: Column, dates: Iterable[str | dt.date] = PROMOTION_DATES) -> Column:
    """True on a promotion date; false otherwise, including a NULL date."""
    return F.when(order_date.isin(*date_literals(dates)), F.lit(True)).otherwise(F.lit(False))


def order_year(order_date: Column) -> Column:
    """Calendar year of the order as a long; NULL for a NULL date."""
    return F.year(order_date).cast("long")


def line_spend(price: Column, quantity: Column) -> Column:
    """Unit price times quantity, exact, NULL if either side is NULL."""
    return price * quantity


def hispanic_band(flag: Column) -> Column:
    """'yes' for true; 'no' for false and for an unanswered question."""
    return F.when(flag == F.lit(True), F.lit("yes")).otherwise(F.lit("no"))


def default_dimensions() -> dict[str, Column]:
    """Metric name -> band expression for the seven survey dimensions."""
    dims: dict[str, Column] = {}
    for metric, column in DIMENSION_COLUMNS:
        expr = hispanic_band(F.col(column)) if metric == "hispanic" else F.col(column)
        dims[metric] = expr.cast("string")
    return dims


def normalized_label(label: Column, case: str = "lower") -> Column:
    """Outer white space removed, re-cased, inner spaces turned into underscores."""
    trimmed = F.regexp_replace(label, r"^\s+|\s+$", "")
    cased = F.lower(trimmed) if case == "lower" else F.upper(trimmed)
    return F.regexp_replace(cased, " ", "_")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def ensure_dimensions(dimensions: Mapping[str, Column] | None) -> dict[str, Column]:
    return dict(dimensions) if dimensions is not None else default_dimensions()
