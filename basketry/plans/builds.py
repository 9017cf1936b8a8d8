"""Build runs: read the raw inputs, check them, store tables, expose views.

Tables are stored under their models' names in the session's catalog and views
last for the session, so any later query can read a model by name. A rerun
replaces the tables; a run that stops part way leaves those that it had not
yet finished as they were.

Every ``run_*`` function takes ``(spark, data_dir)`` plus an optional
``store_root``, the folder for the tables' files; without one they go below the
session's shared folder (see :func:`~basketry.sources.tables.default_root`).
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, quality, release, segments, staging, summaries
from basketry.sources.readers import (
    InputPaths,
    checked_purchases,
    checked_survey,
    read_purchase_lines,
    read_survey,
)
from basketry.sources.tables import publish_table, publish_tables

log = logging.getLogger(__name__)

#: Models that are stored; the others are views.
STORED_MODELS = ("respondent_purchases", "daily_activity", "category_by_year", "category_by_segment")


class Model(NamedTuple):
    name: str
    materialization: str
    rows: DataFrame


def _row_counts(models: list[Model]) -> DataFrame:
    """One (model, materialization, row_count) row per model, counted by Spark."""
    parts = [
        model.rows.select(
            F.lit(model.name).alias("model"),
            F.lit(model.materialization).alias("materialization"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for model in models
    ]
    return reduce(DataFrame.unionByName, parts)


def _column_profile(model: Model) -> DataFrame:
    """One row per column of a model: its position, name and type, the model's rows, and how many lack a value."""
    rows = model.rows
    nulls = [F.count_if(F.col(f"`{name}`").isNull()) for name in rows.columns]
    columns = [
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), missing.alias("null_count"))
        for i, ((name, kind), missing) in enumerate(zip(rows.dtypes, nulls), start=1)
    ]
    counted = rows.agg(F.count(F.lit(1)).alias("row_count"), F.array(*columns).alias("columns"))
    return counted.select("row_count", F.explode("columns").alias("c")).select(
        F.lit(model.name).alias("model"), F.lit(model.materialization).alias("materialization"),
        "c.position", "c.column_name", "c.data_type", "row_count", "c.null_count",
    )


def publish_models(raw_purchases: DataFrame, raw_survey: DataFrame, store_root: str | None = None) -> list[Model]:
    """Build the nine reporting models and publish each under its name: four as stored tables, five as views.

    Both inputs' required columns are checked before anything is written. Views read the inputs.
    """
    checked_purchases(raw_purchases)
    purchases, survey = staging.stage_purchases(raw_purchases), checked_survey(raw_survey)
    models = {
        "stage_purchases": purchases,
        "stage_survey": staging.stage_survey(raw_survey),
        "respondent_summary": summaries.respondent_summary(purchases),
        "respondent_purchases": staging.respondent_purchases(survey, purchases),
        "segment_totals": segments.segment_totals(survey, purchases),
        "segment_categories": segments.segment_categories(survey, purchases),
        "daily_activity": summaries.daily_activity(purchases),
        "category_by_year": summaries.category_by_year(purchases),
        "category_by_segment": segments.category_by_segment(survey, purchases),
    }
    tables = publish_tables({name: models[name] for name in STORED_MODELS}, store_root)
    for name in models.keys() - tables.keys():
        models[name].createOrReplaceTempView(name)
    spark = raw_purchases.sparkSession
    return [Model(name, "table" if name in tables else "view", spark.table(name)) for name in models]


def _checked_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw purchases and survey, failing fast on a missing or mistyped column."""
    paths = InputPaths(data_dir)
    raw_purchases = read_purchase_lines(spark, paths.purchases)
    raw_survey = read_survey(spark, paths.survey)
    checked_purchases(raw_purchases)
    checked_survey(raw_survey)
    return raw_purchases, raw_survey


def run_purchases_ingest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load raw purchase lines against the declared schema and store them staged.

    A missing or mistyped column raises before anything is written. Extra
    columns (such as the arrival time) are dropped. Returns the stored rows.
    """
    raw = read_purchase_lines(spark, InputPaths(data_dir).purchases)
    staged = staging.stage_purchases(raw)
    return publish_table(staged, "stage_purchases", store_root)


def run_purchases_cleanup(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store purchases ready for analysis, and the lines left out in a table of their own.

    ``purchases_cleanup`` has one row per purchase however often it was delivered;
    ``purchases_quarantine`` has the unusable lines as they landed, with what they lack.
    Every raw line is in one of them. Returns the stored purchases.
    """
    raw = read_purchase_lines(spark, InputPaths(data_dir).purchases)
    tables = {"purchases_cleanup": cleaning.merge_deliveries(raw), "purchases_quarantine": cleaning.unusable_lines(raw)}
    return publish_tables(tables, store_root)["purchases_cleanup"]


def run_anonymised_release(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store a copy of respondents and purchases that can be shared.

    ``released_respondents`` has answers only in combinations of at least ten respondents;
    ``released_purchases`` has their purchase lines, linked by ``release_id``. Neither has a
    survey ID. Returns the stored respondents.
    """
    raw_purchases, raw_survey = _checked_inputs(spark, data_dir)
    released = release.anonymise(checked_survey(raw_survey), raw_purchases)
    tables = {"released_respondents": released.respondents, "released_purchases": released.purchases}
    return publish_tables(tables, store_root)["released_respondents"]


def run_survey_ingest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the raw survey, check its required columns, and store it unchanged.

    Every other column passes through in input order. Returns the stored rows.
    """
    raw = read_survey(spark, InputPaths(data_dir).survey)
    staged = staging.stage_survey(checked_survey(raw))
    return publish_table(staged, "stage_survey", store_root)


def run_purchase_summaries_build(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store daily activity and category by year; expose the respondent summary.

    Reads only purchase lines. Returns one row per model with its row count.
    """
    raw = read_purchase_lines(spark, InputPaths(data_dir).purchases)
    purchases = staging.stage_purchases(raw)
    tables = {"daily_activity": summaries.daily_activity(purchases), "category_by_year": summaries.category_by_year(purchases)}
    stored = publish_tables(tables, store_root)
    summaries.respondent_summary(purchases).createOrReplaceTempView("respondent_summary")
    models = [Model(name, "table", rows) for name, rows in stored.items()]
    return _row_counts([*models, Model("respondent_summary", "view", spark.table("respondent_summary"))])


def run_segment_report_build(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the survey-purchase join, then the category-by-segment report.

    The report is aggregated from per-buyer reductions of the staged inputs
    rather than from the stored join, which gives the same rows without
    reading the joined table again. Returns the stored report rows.
    """
    raw_purchases, raw_survey = _checked_inputs(spark, data_dir)
    purchases, survey = staging.stage_purchases(raw_purchases), checked_survey(raw_survey)
    publish_table(staging.respondent_purchases(survey, purchases), "respondent_purchases", store_root)
    return publish_table(segments.category_by_segment(survey, purchases), "category_by_segment", store_root)


def run_full_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild every reporting model from the raw purchase lines and survey.

    1. Check both inputs' required columns; a missing one stops the run
       before anything is written.
    2. Run the three column tests and log their failures, which aren't fatal.
    3. Publish the nine models (:func:`publish_models`).

    Returns one row per model: name, materialization and row count.
    """
    raw_purchases, raw_survey = _checked_inputs(spark, data_dir)
    for test in quality.data_tests(staging.stage_purchases(raw_purchases), staging.stage_survey(raw_survey)).collect():
        level = logging.INFO if test["status"] == "pass" else logging.WARNING
        log.log(level, "data test %s on %s.%s: %s failures", test["test"], test["model"],
                test["column_name"], test["failures"])
    return _row_counts(publish_models(raw_purchases, raw_survey, store_root))


def build_warehouse(spark: SparkSession, purchases: str = "purchase_lines", survey: str = "survey_responses", store_root: str | None = None) -> DataFrame:
    """Build every model from two tables or views of the catalog, and describe what was published.

    ``purchases`` and ``survey`` are names, with a catalog and database if need be. Returns one
    row per model and column, read back from the published models.
    """
    models = publish_models(spark.table(purchases), spark.table(survey), store_root)
    return reduce(DataFrame.unionByName, map(_column_profile, models))


def run_named_warehouse_build(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Give the files of a data folder their tables' names, then build every model by name."""
    paths = InputPaths(data_dir)
    read_purchase_lines(spark, paths.purchases).createOrReplaceTempView("purchase_lines")
    read_survey(spark, paths.survey).createOrReplaceTempView("survey_responses")
    return build_warehouse(spark, store_root=store_root)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three column tests over the staged inputs, with pass/fail status."""
    paths = InputPaths(data_dir)
    purchases = staging.stage_purchases(read_purchase_lines(spark, paths.purchases))
    survey = staging.stage_survey(read_survey(spark, paths.survey))
    return quality.data_tests(purchases, survey)
