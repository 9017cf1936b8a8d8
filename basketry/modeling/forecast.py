"""Monthly spend forecast per product category.

Spend is first summed per (normalised category, calendar month) by Spark,
so each category's history is one row per month (a few dozen rows however
many lines there are). Each history is then fitted independently with
``applyInPandas``: the mean of the last 24 months, a trend through them, and
month-of-year offsets within each year. Trend and offsets are damped, the more
the shorter the history, so that a new category is forecast close to its mean.
Categories are spread across tasks by the grouping shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import normalized_label

TREND_MONTHS = 24
# Added to the trend's sum of squared months: that of a single year (143), so a year's trend counts half.
TREND_DAMPING = 143.0
# Years without any offset that are averaged with those there are.
SEASON_DAMPING = 2

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("forecast_month", T.DateType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("forecast_spend", T.DoubleType()),
        T.StructField("history_months", T.IntegerType()),
        T.StructField("last_month_spend", T.DoubleType()),
    ]
)


def monthly_category_spend(purchases: DataFrame) -> DataFrame:
    """Spend per normalised category label and calendar month (dated, categorised lines)."""
    return (
        purchases.where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
        .groupBy(
            normalized_label(F.col("category"), "upper").alias("category"),
            F.trunc("order_date", "month").alias("month"),
        )
        .agg(F.coalesce(F.sum("total_spend"), F.lit(0)).cast("double").alias("spend"))
    )


def forecast_category_spend(purchases: DataFrame, horizon: int = 3) -> DataFrame:
    """Spend forecast for each category over the ``horizon`` months after the data ends."""
    history = monthly_category_spend(purchases)
    last = history.agg(F.max("month")).first()[0]
    if last is None:
        return purchases.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    last_index = last.year * 12 + last.month - 1

    def fit(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("month")
        idx = np.array([m.year * 12 + m.month - 1 for m in pdf["month"]])
        series = pd.Series(pdf["spend"].to_numpy(), index=idx)
        full = series.reindex(np.arange(idx.min(), last_index + 1), fill_value=0.0)
        t = full.index.to_numpy().astype(float)
        y = full.to_numpy()
        recent_t, recent_y = t[-TREND_MONTHS:], y[-TREND_MONTHS:]
        middle, level = recent_t.mean(), recent_y.mean()
        spread = recent_t - middle
        slope = spread @ (recent_y - level) / (spread @ spread + TREND_DAMPING)
        # Each month against the line through the twelve months it belongs to, counted back from the last.
        frame = pd.DataFrame({"year": (last_index - full.index) // 12, "month": full.index % 12, "t": t, "y": y})
        yearly = frame.groupby("year")[["t", "y"]].transform("mean")
        off = frame["y"] - yearly["y"] - slope * (frame["t"] - yearly["t"])
        by_month = off.groupby(frame["month"])
        seasonal = by_month.sum() / (by_month.count() + SEASON_DAMPING)
        rows = []
        for h in range(1, horizon + 1):
            target = last_index + h
            value = level + slope * (target - middle) + seasonal.get(target % 12, 0.0)
            rows.append(
                {
                    "category": pdf["category"].iloc[0],
                    "forecast_month": pd.Timestamp(year=target // 12, month=target % 12 + 1, day=1).date(),
                    "horizon": h,
                    "forecast_spend": max(0.0, float(value)),
                    "history_months": int(len(y)),
                    "last_month_spend": float(y[-1]),
                }
            )
        return pd.DataFrame(rows)

    return history.groupBy("category").applyInPandas(fit, FORECAST_SCHEMA)


def backtest_error(purchases: DataFrame, horizon: int = 3) -> DataFrame:
    """Mean absolute error of the forecast against the last ``horizon`` known months.

    The model is refitted without those months and compared with what was
    actually spent, per category, beside the error of repeating the last
    known month. A category with no line in a held-back month spent nothing
    that month; a category first seen in the held-back months has nothing to
    forecast from and is left out of both errors. One row: both errors and
    the number of (category, month) forecasts scored.
    """
    history = monthly_category_spend(purchases)
    last = history.agg(F.max("month")).first()[0]
    cut = F.add_months(F.lit(last), -horizon)
    trained_on = purchases.where(F.trunc("order_date", "month") <= cut)
    predicted = forecast_category_spend(trained_on, horizon)
    actual = history.where(F.col("month") > cut)
    joined = predicted.join(
        actual.withColumnRenamed("month", "forecast_month"), ["category", "forecast_month"], "left"
    ).fillna({"spend": 0.0})
    return joined.agg(
        F.avg(F.abs(F.col("forecast_spend") - F.col("spend"))).alias("model_mae"),
        F.avg(F.abs(F.col("last_month_spend") - F.col("spend"))).alias("naive_mae"),
        F.count(F.lit(1)).alias("forecasts"),
    )
