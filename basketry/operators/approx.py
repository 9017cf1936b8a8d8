"""Sketch-based variants for cheap refreshes over very large histories.

Distinct buyers use HyperLogLog sketches that merge map-side, so no per-buyer
rows are shuffled. Quantiles use the
Greenwald-Khanna summary behind ``percentile_approx``. Row counts and spend
stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import ID, approx_measures
from basketry.operators.segments import ROWS, SPEND, reduce_purchases, unpivot_bands, attach_reduced
from basketry.functions.columns import default_dimensions

# Relative standard deviation of the distinct-count sketch.
DEFAULT_RSD = 0.02
# Sketches per product have up to 2^13 registers: a standard error of 1.2%.
PRODUCT_SKETCH_BITS = 13


def approx_daily_users(purchases: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Daily activity with an estimated distinct-buyer count."""
    return (
        purchases.groupBy("order_date", "order_year")
        .agg(*approx_measures(rsd))
        .select("order_date", "order_year", "users", "purchases", "total_spend")
    )


def approx_segment_users(survey: DataFrame, purchases: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Segment totals with an estimated distinct-buyer count per band."""
    dims = default_dimensions()
    joined = attach_reduced(survey, reduce_purchases(purchases))
    long = unpivot_bands(joined, dims, [ID, ROWS, SPEND])
    return long.groupBy("metric", "demo_band").agg(
        F.approx_count_distinct(ID, rsd).alias("users"),
        F.sum(F.coalesce(F.col(ROWS), F.lit(1))).alias("purchases"),
        F.sum(SPEND).alias("total_spend"),
    ).select("demo_band", "metric", "users", "purchases", "total_spend")


def approx_product_buyers(purchases: DataFrame, bits: int = PRODUCT_SKETCH_BITS) -> DataFrame:
    """Estimated distinct buyers and exact purchase rows per product code.

    There are many products, most with few buyers; these sketches stay as
    small as the buyers they have seen.
    """
    users = F.hll_sketch_estimate(F.hll_sketch_agg(ID, bits))
    code = "asin_isbn_product_code"
    return (
        purchases.where(F.col(code).isNotNull())
        .groupBy(code)
        .agg(F.coalesce(users, F.lit(0)).alias("users"), F.count(F.lit(1)).alias("purchases"))
    )


def approx_category_spend_quantiles(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line spend per category.

    The rank error is at most ``1 / accuracy`` of the category's lines.
    """
    spend = F.col("total_spend").cast("double")
    q = F.percentile_approx(spend, [0.5, 0.9, 0.99], accuracy)
    return (
        purchases.where(F.col("total_spend").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "category",
            "lines",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
