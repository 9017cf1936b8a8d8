"""Comparisons of respondents: what segments pay for the same products, which categories set them apart, and what a life change does."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import PROMOTION_DATES, as_date, ensure_dimensions, line_spend
from basketry.functions.measures import ID
from basketry.operators import cleaning
from basketry.operators.cleaning import NEEDED, clean_labels, current_answers, merge_deliveries
from basketry.operators.products import CODE
from basketry.operators.segments import unpivot_bands
from basketry.sources.readers import checked_purchases

#: The year that the survey's question on life changes is about.
CHANGE_YEAR = 2021
#: Bands with fewer expected buyers or non-buyers are pooled.
LEAST_EXPECTED = 5


def segment_price_index(survey: DataFrame, purchases: DataFrame) -> DataFrame:
    """Price changes of the products that a survey segment bought in two years running, chained to an index.

    A product's price is what the segment spent on it in a year by the quantity. Each change is a geometric
    mean of the products' price ratios, weighted by their average share of spend in both years.
    The index is 100 in a segment's first year and ends where no product was bought in both years.
    Lines are summed per buyer, product and year before they meet the survey.
    """
    priced = purchases.where(F.col(CODE).isNotNull() & F.col("order_year").isNotNull() & (F.col("purchase_price_per_unit") > 0) & (F.col("quantity") > 0))
    product = ["order_year", CODE]
    own = priced.groupBy(ID, *product).agg(F.sum("total_spend").alias("spend"), F.sum("quantity").alias("quantity"))
    banded = unpivot_bands(survey.join(own, ID), ensure_dimensions(None), [*product, "spend", "quantity"]).where("demo_band is not null")
    bought = banded.groupBy("metric", "demo_band", *product).agg(F.sum("spend").alias("spend"), F.sum("quantity").alias("quantity"))
    bought = bought.select("metric", "demo_band", *product, F.col("spend").cast("double"), (F.col("spend").cast("double") / F.col("quantity")).alias("price"))

    by_year = Window.partitionBy("metric", "demo_band", CODE).orderBy("order_year")
    follows = F.lag("order_year").over(by_year) == F.col("order_year") - 1
    before = bought.withColumns({"spend_before": F.when(follows, F.lag("spend").over(by_year)), "price_before": F.when(follows, F.lag("price").over(by_year))})
    ratio, now = F.log(F.col("price") / F.col("price_before")), F.when(F.col("spend_before").isNotNull(), F.col("spend"))
    means = [F.sum(spend * ratio) / F.sum(spend) for spend in (now, F.col("spend_before"))]
    years = before.groupBy("metric", "demo_band", "order_year").agg(F.count("spend_before").alias("matched_products"), ((means[0] + means[1]) / 2).alias("change"))

    segment = Window.partitionBy("metric", "demo_band").orderBy("order_year")
    placed = years.withColumn("broken", F.col("change").isNull() & (F.row_number().over(segment) > 1))
    index = 100 * F.exp(F.coalesce(F.sum("change").over(segment), F.lit(0.0)))
    unbroken = F.count_if("broken").over(segment) == 0
    return placed.select("metric", "demo_band", "order_year", "matched_products", F.exp("change").alias("price_change"), F.when(unbroken, index).alias("price_index"))


def chi_square_tail(value: pd.Series, freedom: pd.Series) -> pd.Series:
    """Probability that a chi-square variable with whole degrees of freedom exceeds ``value``."""

    def tail(x: float, k: int) -> float:
        # Q(a + 1, y) = Q(a, y) + y^a e^-y / gamma(a + 1), from Q(1, y) = e^-y or Q(1/2, y) = erfc(sqrt(y)).
        y, a = x / 2, 1.0 if k % 2 == 0 else 0.5
        total = math.exp(-y) if k % 2 == 0 else math.erfc(math.sqrt(y))
        while a < k / 2:
            total += math.exp(a * math.log(y) - y - math.lgamma(a + 1)) if y else 0.0
            a += 1
        return min(total, 1.0)

    return pd.Series([tail(x, int(k)) if k > 0 and x == x else None for x, k in zip(value, freedom)], dtype="float64")


def segment_category_tests(survey: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Chi-square tests of whether the share of a category's buyers differs between the bands of a survey question.

    Each respondent counts once, with their latest answers, if they have usable purchases. Bands in which
    fewer than five buyers or non-buyers are expected are pooled. The p-values are corrected for their
    number (Benjamini-Hochberg). After the first aggregation there is a row per question, band and category.
    """
    bought = clean_labels(checked_purchases(raw_lines).dropna(subset=list(NEEDED))).select(ID, "category").distinct()
    answered = unpivot_bands(current_answers(survey), ensure_dimensions(None), [ID])
    bands = answered.select(ID, "metric", F.trim("demo_band").alias("band")).where("band is not null")
    bands = bands.join(bought.select(ID).distinct(), ID, "left_semi")
    sizes = bands.groupBy("metric", "band").agg(F.count("*").alias("size"))
    buyers = bands.join(bought.where("category is not null"), ID).groupBy("metric", "category", "band").agg(F.count("*").alias("buyers"))

    totals = buyers.groupBy("metric", "category").agg(F.sum("buyers").alias("users"))
    base = sizes.groupBy("metric").agg(F.sum("size").alias("base_users"))
    # Bands without a buyer count as well.
    cells = totals.join(base, "metric").join(sizes, "metric").join(buyers, ["metric", "category", "band"], "left").fillna(0, ["buyers"])
    expected = F.col("size") * F.col("users") / F.col("base_users")
    rare = F.least(expected, F.col("size") - expected) < LEAST_EXPECTED
    pooled = cells.withColumn("band", F.when(~rare, F.struct("band"))).groupBy("metric", "category", "base_users", "users", "band").agg(F.sum("size").alias("size"), F.sum("buyers").alias("buyers"))
    # Buyers and non-buyers deviate by the same number.
    squares = (F.col("buyers") - expected) ** 2 * (1 / expected + 1 / (F.col("size") - expected))
    tests = pooled.groupBy("metric", "category", "base_users", "users").agg(
        F.count("*").alias("bands"), F.min(F.least(expected, F.col("size") - expected)).alias("min_expected"), F.sum(F.when(expected < F.col("size"), squares).otherwise(0.0)).alias("chi_square")
    )
    tests = tests.withColumn("chi_square", F.when(F.col("bands") > 1, F.col("chi_square")))
    tests = tests.withColumn("effect_size", F.sqrt(F.col("chi_square") / F.col("base_users"))).withColumn("p_value", F.pandas_udf(chi_square_tail, "double")("chi_square", F.col("bands") - 1))
    falling = Window.orderBy(F.desc_nulls_last("p_value"), "metric", "category")
    place = F.count("p_value").over(Window.partitionBy()) - F.row_number().over(falling) + 1
    ranked = tests.withColumn("scaled", F.col("p_value") * F.count("p_value").over(Window.partitionBy()) / place)
    return ranked.withColumn("adjusted_p", F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), F.min("scaled").over(falling)))).drop("scaled")


def life_change_category_shift(survey: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """How the share of a category's buyers moved in the year of a life change, against everyone without that change.

    One row per life change and category bought in that year or the one before. Shares are of a group's
    respondents with purchases in that year, so repeated survey rows and deliveries change nothing.
    The life changes and categories, both short lists of labels, are paired by year.
    """
    pieces = F.explode(F.split("q_life_changes", ",")).alias("life_change")
    named = survey.where(F.col(ID).isNotNull()).select(ID, pieces).select(ID, F.trim("life_change").alias("life_change")).where("life_change <> ''").distinct()
    usable = clean_labels(checked_purchases(raw_lines).dropna(subset=list(NEEDED)))
    year = F.year("order_date").alias("year")
    bought = usable.select(ID, year, "category").where(F.col("year").between(CHANGE_YEAR - 1, CHANGE_YEAR))
    # A row without a category stands for any purchase of that year.
    kinds = F.explode(F.array_distinct(F.array("category", F.lit(None)))).alias("category")
    active = bought.distinct().select(ID, "year", kinds).distinct().join(survey.select(ID).distinct(), ID, "left_semi")

    years = F.explode(F.array(*(F.struct(F.lit(y).alias("year"), F.col(f"in_{y}").alias("users")) for y in (CHANGE_YEAR - 1, CHANGE_YEAR)))).alias("x")

    def by_year(rows: DataFrame, *keys: str) -> DataFrame:
        """Respondents per year, with a row for both years of each group."""
        counts = (F.count_if(F.col("year") == y).alias(f"in_{y}") for y in (CHANGE_YEAR - 1, CHANGE_YEAR))
        return rows.groupBy(*keys).agg(*counts).select(*keys, years).select(*keys, "x.*")

    everyone = by_year(active, "category")
    affected = by_year(named.join(active, ID, "left"), "life_change", "category")
    categories = everyone.where("category is not null").withColumnRenamed("users", "buyers")
    totals = everyone.where("category is null").select("year", F.col("users").alias("base"))
    changes = by_year(named.join(active.where("category is null"), ID, "left"), "life_change").withColumnRenamed("users", "affected_base")
    own = affected.where("category is not null").withColumnRenamed("users", "affected_buyers")
    cells = categories.join(totals, "year").join(changes, "year").join(own, ["life_change", "category", "year"], "left").fillna(0, ["affected_buyers"])
    shares = {
        "affected": F.try_divide("affected_buyers", "affected_base"),
        "others": F.try_divide(F.col("buyers") - F.col("affected_buyers"), F.col("base") - F.col("affected_base")),
    }
    wide = [F.max(F.when(F.col("year") == y, share)).alias(f"{group}_{y}") for group, share in shares.items() for y in (CHANGE_YEAR - 1, CHANGE_YEAR)]
    users = F.max(F.when(F.col("year") == CHANGE_YEAR, F.col("affected_base"))).alias("affected_users")
    moved = [F.col(f"{group}_{CHANGE_YEAR}") - F.col(f"{group}_{CHANGE_YEAR - 1}") for group in shares]
    return cells.groupBy("life_change", "category").agg(users, *wide).withColumn("shift", moved[0] - moved[1])


def promotion_net_effect(raw_lines: DataFrame) -> DataFrame:
    """How much of a promotion's extra spend was new, and how much was only moved from the weeks around it.

    Per promotion of two days and category. The usual level is the spend of the four weeks that end
    four weeks before the promotion; the four weeks on either side of it are compared with that level.
    Each purchase counts once however often it was delivered. Only days near a promotion are read.
    """
    firsts = [as_date(date) for date in PROMOTION_DATES[::2]]
    near = [F.col("order_date").between(first - dt.timedelta(56), first + dt.timedelta(29)) for first in firsts]
    purchases = merge_deliveries(raw_lines.where(reduce(or_, near)))
    promotion = F.explode(F.array_compact(F.array(*(F.when(is_near, F.lit(first)) for is_near, first in zip(near, firsts))))).alias("first")
    placed = purchases.select("category", "order_date", line_spend(F.col("purchase_price_per_unit"), F.col("quantity")).alias("spend"), promotion)
    day = F.datediff("order_date", "first")

    def spend(begin: int, end: int):
        return F.coalesce(F.sum(F.when(day.between(begin, end), F.col("spend"))), F.lit(0)).cast("decimal(38,2)")

    sums = placed.groupBy(F.year("first").cast("long").alias("order_year"), "category").agg(
        spend(0, 1).alias("promotion_spend"), spend(-56, -29).alias("usual"), spend(-28, -1).alias("before"), spend(2, 29).alias("after")
    )
    extra = F.col("promotion_spend").cast("double") - F.col("usual").cast("double") / 14
    changes = [(F.col(side) - F.col("usual")).cast("decimal(38,2)").alias(f"{side}_change") for side in ("before", "after")]
    found = sums.select("order_year", "category", "promotion_spend", extra.alias("extra_spend"), *changes)
    return found.withColumn("net_effect", F.col("extra_spend") + F.col("before_change").cast("double") + F.col("after_change").cast("double"))


# What the reports return, as SQL (DuckDB dialect).

PROMOTION_NET_EFFECT_SQL = f"""
WITH purchases AS ({cleaning.PURCHASES_CLEANUP_SQL}),
promotions(first) AS (VALUES (DATE '2018-07-16'), (DATE '2019-07-15'), (DATE '2020-10-13'), (DATE '2021-06-21'), (DATE '2022-07-12')),
sums AS (
  SELECT year(first) AS order_year, category,
         coalesce(sum(purchase_price_per_unit * quantity) FILTER (WHERE order_date - first IN (0, 1)), 0) AS promotion_spend,
         coalesce(sum(purchase_price_per_unit * quantity) FILTER (WHERE order_date - first BETWEEN -56 AND -29), 0) AS usual,
         coalesce(sum(purchase_price_per_unit * quantity) FILTER (WHERE order_date - first BETWEEN -28 AND -1), 0) AS before,
         coalesce(sum(purchase_price_per_unit * quantity) FILTER (WHERE order_date - first BETWEEN 2 AND 29), 0) AS after
  FROM purchases JOIN promotions ON order_date - first BETWEEN -56 AND 29
  GROUP BY ALL
)
SELECT order_year, category, promotion_spend, CAST(promotion_spend AS DOUBLE) - CAST(usual AS DOUBLE) / 14 AS extra_spend,
       before - usual AS before_change, after - usual AS after_change,
       CAST(promotion_spend AS DOUBLE) - CAST(usual AS DOUBLE) / 14 + CAST(before - usual AS DOUBLE) + CAST(after - usual AS DOUBLE) AS net_effect
FROM sums
"""

LIFE_CHANGE_CATEGORY_SHIFT_SQL = """
WITH named AS (
  SELECT DISTINCT survey_responseid AS id, trim(piece, ' ') AS life_change
  FROM (SELECT survey_responseid, unnest(string_split(q_life_changes, ',')) AS piece FROM survey_responses)
  WHERE survey_responseid IS NOT NULL AND trim(piece, ' ') <> ''
), bought AS (
  SELECT DISTINCT survey_responseid AS id, year(order_date) AS y,
         nullif(replace(upper(trim(Category, ' ')), ' ', '_'), '') AS category
  FROM purchase_lines
  WHERE year(order_date) IN (2020, 2021) AND purchase_price_per_unit IS NOT NULL AND Quantity IS NOT NULL
    AND survey_responseid IN (SELECT survey_responseid FROM survey_responses WHERE survey_responseid IS NOT NULL)
), grouped AS (
  SELECT c.life_change, b.*, EXISTS (SELECT 1 FROM named n WHERE n.id = b.id AND n.life_change = c.life_change) AS affected
  FROM bought b CROSS JOIN (SELECT DISTINCT life_change FROM named) c
), bases AS (
  SELECT life_change,
         count(DISTINCT id) FILTER (WHERE affected AND y = 2020) AS a0, count(DISTINCT id) FILTER (WHERE affected AND y = 2021) AS a1,
         count(DISTINCT id) FILTER (WHERE NOT affected AND y = 2020) AS o0, count(DISTINCT id) FILTER (WHERE NOT affected AND y = 2021) AS o1
  FROM grouped GROUP BY 1
), shares AS (
  SELECT life_change, category, any_value(a1) AS affected_users,
         count(DISTINCT id) FILTER (WHERE affected AND y = 2020) / nullif(any_value(a0), 0) AS affected_2020,
         count(DISTINCT id) FILTER (WHERE affected AND y = 2021) / nullif(any_value(a1), 0) AS affected_2021,
         count(DISTINCT id) FILTER (WHERE NOT affected AND y = 2020) / nullif(any_value(o0), 0) AS others_2020,
         count(DISTINCT id) FILTER (WHERE NOT affected AND y = 2021) / nullif(any_value(o1), 0) AS others_2021
  FROM grouped JOIN bases USING (life_change)
  WHERE category IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, (affected_2021 - affected_2020) - (others_2021 - others_2020) AS shift FROM shares
"""
