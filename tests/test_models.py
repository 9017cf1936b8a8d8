"""Model jobs meet their quality bars on sf0.01 and keep their output shapes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyspark.sql.functions as F

from basketry.modeling import forecast, predictors
from basketry.plans import reports


def test_income_model_beats_majority_band(spark, sf001):
    purchases = reports.staged_purchases(spark, sf001)
    survey = reports.staged_survey(spark, sf001)
    options = [o for r in reports.codebook_rows(spark, sf001) if r["column_name"] == "q_demos_income"
               for o in r["answer_options"]]
    predictions, report = predictors.income_predictions(purchases, survey, options)
    assert report.holdout_size >= 0.2 * (report.holdout_size + report.training_size)
    assert report.passes
    buyers = purchases.where(F.col("survey_responseid").isNotNull()).select("survey_responseid").distinct()
    assert predictions.count() == buyers.count()
    allowed = set(options) - {predictors.UNLABELLED_INCOME}
    assert {r[0] for r in predictions.select("predicted_income").distinct().collect()} <= allowed


def test_features_are_computed_once(spark, sf001):
    """Describing the features starts no job that computes them."""
    purchases = reports.staged_purchases(spark, sf001)
    spark.sparkContext.setJobGroup("features", "describing the features")
    try:
        predictors.purchase_features(purchases)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("features")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_median_price_is_the_lower_one_of_all_lines(spark):
    prices = [("A", 1), ("A", 1), ("A", 1), ("A", 5), ("A", 9), ("B", 2), ("B", 4), ("C", None), ("A", None)]
    lines = spark.createDataFrame(prices, "survey_responseid string, purchase_price_per_unit int")
    assert {tuple(row) for row in predictors.median_prices(lines).collect()} == {("A", 1.0), ("B", 2.0)}


def test_category_fill_beats_twice_majority(spark, sf001):
    lines = reports.raw_lines(spark, sf001)
    suggestions, report = predictors.category_suggestions(lines)
    assert report.holdout_size >= 0.2 * (report.holdout_size + report.training_size)
    assert report.holdout_accuracy > 2 * report.majority_share
    expected = lines.where(F.col("Category").isNull() & F.col("Title").isNotNull()).select("Title").distinct()
    assert suggestions.count() == expected.count()
    scores = suggestions.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= scores[0] <= scores[1] <= 1.0


def test_forecast_covers_next_quarter(spark, sf001):
    purchases = reports.staged_purchases(spark, sf001)
    result = forecast.forecast_category_spend(purchases)
    categories = forecast.monthly_category_spend(purchases).select("category").distinct().count()
    assert result.count() == 3 * categories
    assert result.where(F.col("forecast_spend") < 0).count() == 0


def test_short_history_is_forecast_near_its_mean(spark):
    """Three months that triple each time don't go on tripling."""
    lines = spark.createDataFrame(
        [("BOOKS", "2022-01-15", 10), ("BOOKS", "2022-02-15", 30), ("BOOKS", "2022-03-15", 90)],
        "category string, order_date string, total_spend int",
    ).withColumn("order_date", F.to_date("order_date"))
    rows = forecast.forecast_category_spend(lines).orderBy("horizon").collect()
    assert [r["history_months"] for r in rows] == [3, 3, 3]
    assert all(35 < r["forecast_spend"] < 60 for r in rows)
