"""Declared input schemas and the checks that guard them.

Purchases are a closed schema: the eight declared columns are required and
anything else is dropped at staging. The survey is open: the key and the
seven dimension columns are required and every other column is carried
through untouched. Names match case-insensitively, as in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Raw purchase line columns in their landed spelling, with their declared types.
PURCHASE_COLUMNS = (
    ("order_date", T.DateType()),
    ("purchase_price_per_unit", T.DecimalType(18, 2)),
    ("Quantity", T.LongType()),
    ("shipping_address_state", T.StringType()),
    ("Title", T.StringType()),
    ("asin_isbn_product_code", T.StringType()),
    ("Category", T.StringType()),
    ("survey_responseid", T.StringType()),
)

PURCHASE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PURCHASE_COLUMNS])

# Arrival time of a purchase line in the landing area; not part of staging.
INGESTED_AT = "ingested_at"

PURCHASE_LINE_SCHEMA = T.StructType(
    PURCHASE_SCHEMA.fields + [T.StructField(INGESTED_AT, T.TimestampType(), True)]
)

# Survey columns every job needs; the rest of the survey passes through.
SURVEY_REQUIRED = (
    ("survey_responseid", T.StringType()),
    ("q_demos_age", T.StringType()),
    ("q_demos_hispanic", T.BooleanType()),
    ("q_demos_race", T.StringType()),
    ("q_demos_education", T.StringType()),
    ("q_demos_income", T.StringType()),
    ("q_demos_gender", T.StringType()),
    ("q_demos_state", T.StringType()),
)


class SchemaError(ValueError):
    """An input table lacks a required column or holds it with an unusable type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _readable_as(actual: T.DataType, declared: T.DataType) -> bool:
    """Whether ``actual`` converts to ``declared`` without loss."""
    if actual == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(actual, _INTEGRAL)
    if isinstance(declared, T.DecimalType):
        if isinstance(actual, T.DecimalType):
            return (
                actual.scale <= declared.scale
                and actual.precision - actual.scale <= declared.precision - declared.scale
            )
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(declared, T.StringType):
        return isinstance(actual, (T.StringType, T.VarcharType, T.CharType))
    return False


def resolve_columns(df: DataFrame, required, table: str) -> dict[str, str]:
    """Map each required name to the column that holds it, checking its type.

    Returns ``{declared name: actual name}``; raises :class:`SchemaError`
    naming every missing or mistyped column at once.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    found: dict[str, str] = {}
    problems: list[str] = []
    for name, declared in required:
        field = by_lower.get(name.lower())
        if field is None:
            problems.append(f"missing column {name}")
        elif not _readable_as(field.dataType, declared):
            problems.append(
                f"column {field.name} is {field.dataType.simpleString()}, "
                f"expected {declared.simpleString()}"
            )
        else:
            found[name] = field.name
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))
    return found
