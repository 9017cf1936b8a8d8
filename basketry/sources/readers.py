"""Scans of the three raw inputs.

``InputPaths`` names where a data folder keeps each table; the readers are
plain Parquet scans, so column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.schemas import (
    PURCHASE_COLUMNS,
    SURVEY_REQUIRED,
    resolve_columns,
)


@dataclass(frozen=True)
class InputPaths:
    """Locations of the raw tables inside one data folder."""

    root: str
    purchases_name: str = "purchase_lines.parquet"
    survey_name: str = "survey_responses.parquet"
    codebook_name: str = "survey_codebook.parquet"

    @property
    def purchases(self) -> str:
        return f"{self.root.rstrip('/')}/{self.purchases_name}"

    @property
    def survey(self) -> str:
        return f"{self.root.rstrip('/')}/{self.survey_name}"

    @property
    def codebook(self) -> str:
        return f"{self.root.rstrip('/')}/{self.codebook_name}"


def read_purchase_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw purchase lines as landed, every column kept."""
    return spark.read.format(fmt).load(path)


def read_survey(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the raw survey export, every column kept."""
    return spark.read.format(fmt).load(path)


def read_codebook(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the survey's question list (fixed size, one row per question)."""
    return spark.read.format(fmt).load(path)


def checked_purchases(raw: DataFrame) -> DataFrame:
    """Raw purchase lines with the eight declared columns present and typed.

    Raises :class:`~basketry.sources.schemas.SchemaError` before any data is
    read when a column is missing or cannot be read as its declared type.
    Columns are cast to the declared types; extra columns stay.
    """
    found = resolve_columns(raw, PURCHASE_COLUMNS, "purchase_lines")
    renamed = {found[name]: (name, dtype) for name, dtype in PURCHASE_COLUMNS}
    cols = []
    for field in raw.schema.fields:
        if field.name in renamed:
            name, dtype = renamed[field.name]
            expr = F.col(f"`{field.name}`")
            if field.dataType != dtype:
                expr = expr.cast(dtype)
            cols.append(expr.alias(name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return raw.select(*cols)


def checked_survey(raw: DataFrame) -> DataFrame:
    """Raw survey with the key and seven dimension columns present and typed.

    Other columns, documented or not, pass through unchanged in input order.
    """
    found = resolve_columns(raw, SURVEY_REQUIRED, "survey_responses")
    wanted = {actual: name for name, actual in found.items()}
    cols = [
        F.col(f"`{f.name}`").alias(wanted.get(f.name, f.name)) for f in raw.schema.fields
    ]
    return raw.select(*cols)
