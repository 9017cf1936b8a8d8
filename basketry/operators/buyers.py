"""Buyer lists: the heaviest buyers, and buyers on one side of the survey join only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import ID
from basketry.operators.staging import STAGE_PURCHASES_SQL


def _survey_ids(survey: DataFrame) -> DataFrame:
    return survey.where(F.col(ID).isNotNull()).select(ID).distinct()


def top_buyers(purchases: DataFrame, survey: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` buyers with the most purchase rows, with spend and survey presence.

    Ranked by rows, then spend (NULL last), then ID. Spark keeps a top-k per
    task, so only ``k`` rows per task reach the final sort. The survey check
    semi-joins the survey IDs against the ``k`` chosen IDs; both broadcast
    sides hold at most ``k`` rows.
    """
    per_buyer = (
        purchases.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_spend").alias("total_spend"))
    )
    order = [F.col("purchases").desc(), F.col("total_spend").desc_nulls_last(), F.col(ID).asc()]
    top = per_buyer.orderBy(*order).limit(k)
    in_survey = _survey_ids(survey).join(F.broadcast(top.select(ID)), ID, "left_semi")
    flagged = top.join(F.broadcast(in_survey.withColumn("__found", F.lit(True))), ID, "left")
    ranked = flagged.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank", ID, "purchases", "total_spend",
        F.coalesce(F.col("__found"), F.lit(False)).alias("in_survey"),
    )


def unsurveyed_buyers(purchases: DataFrame, survey: DataFrame) -> DataFrame:
    """Buyers no survey row carries, with rows, spend and date range."""
    per_buyer = (
        purchases.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("total_spend").alias("total_spend"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return per_buyer.join(_survey_ids(survey), ID, "left_anti")


def non_buyers(purchases: DataFrame, survey: DataFrame) -> DataFrame:
    """Survey IDs that no purchase line carries, with their survey row counts."""
    buyer_ids = purchases.where(F.col(ID).isNotNull()).select(ID).distinct()
    per_id = survey.where(F.col(ID).isNotNull()).groupBy(ID).agg(F.count(F.lit(1)).alias("n_survey_rows"))
    return per_id.join(buyer_ids, ID, "left_anti")


def buyer_category_loyalty(purchases: DataFrame, cover: tuple[int, int] = (4, 5)) -> DataFrame:
    """Per buyer: how concentrated their categorised purchases are.

    * ``lines`` and ``categories``: the buyer's lines with a category, and
      how many distinct categories they fall in (uncategorised lines are
      left out of every column);
    * ``top_category`` with ``top_category_lines`` and ``top_category_share``:
      the category with the most lines (ties: the smaller name) and its share
      of ``lines``;
    * ``category_spend``: summed spend over those lines (a NULL line spend
      counts as nothing);
    * ``cover_categories``: the fewest categories, taken by spend largest
      first (ties: the smaller name), whose spend reaches the ``cover``
      fraction (numerator, denominator; default 4/5) of ``category_spend``;
      NULL when that spend is not positive. The comparison is exact decimal
      arithmetic.

    Lines are reduced per (buyer, category) on the map side, so the
    per-buyer windows see one row per category however many lines a buyer
    has, and the final grouping reuses the windows' partitioning by buyer.
    """
    num, den = cover
    per_category = (
        purchases.where(F.col(ID).isNotNull() & F.col("category").isNotNull())
        .groupBy(ID, "category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("total_spend"), F.lit(0).cast("decimal(38,2)")).alias("spend"),
        )
    )
    by_spend = Window.partitionBy(ID).orderBy(F.col("spend").desc(), F.col("category").asc())
    ranked = per_category.select(
        ID,
        "category",
        "n",
        "spend",
        F.row_number().over(by_spend).alias("spend_rank"),
        F.sum("spend").over(by_spend.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
        F.sum("spend").over(Window.partitionBy(ID)).alias("total"),
    )
    reached = F.col("running") * F.lit(den) >= F.col("total") * F.lit(num)
    per_buyer = ranked.groupBy(ID).agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("categories"),
        F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("top_category"),
        F.max("n").alias("top_category_lines"),
        F.max("total").alias("category_spend"),
        F.min(F.when(reached, F.col("spend_rank"))).alias("__cover"),
    )
    return per_buyer.select(
        ID,
        "lines",
        "categories",
        "top_category",
        "top_category_lines",
        (F.col("top_category_lines") / F.col("lines")).alias("top_category_share"),
        "category_spend",
        F.when(F.col("category_spend") > 0, F.col("__cover")).cast("int").alias("cover_categories"),
    )


def buyer_activity(purchases: DataFrame) -> DataFrame:
    """Per buyer: last order date, distinct order days and spend (NULL spend as 0)."""
    return (
        purchases.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_date").alias("order_days"),
            F.coalesce(F.sum("total_spend"), F.lit(0).cast("decimal(38,2)")).alias("total_spend"),
        )
    )


def rfm_boundaries(activity: DataFrame, bins: int = 5, accuracy: int = 10_000) -> DataFrame:
    """One row: the data's last order date and the ``bins`` - 1 inner score boundaries.

    Boundaries are approximate quantiles (Greenwald-Khanna, rank error about
    1/``accuracy``) of the last order day, order days and spend over all
    buyers; the sketch merges map-side, so no task holds every buyer.
    """
    probs = [i / bins for i in range(1, bins)]
    return activity.agg(
        F.max("last_order_date").alias("as_of_date"),
        F.percentile_approx(F.unix_date("last_order_date"), probs, accuracy).alias("recency_bounds"),
        F.percentile_approx("order_days", probs, accuracy).alias("frequency_bounds"),
        F.percentile_approx(F.col("total_spend").cast("double"), probs, accuracy).alias("monetary_bounds"),
    )


def _score(bounds: str, value) -> F.Column:
    # 1 + the number of boundaries below the value: a value equal to a
    # boundary stays in the lower band, and a NULL value scores 1.
    return (F.lit(1) + F.size(F.filter(F.col(bounds), lambda b: b < value))).cast("int")


def buyer_rfm_scores(purchases: DataFrame, bins: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and monetary scores (1 = lowest band, ``bins`` = highest) per buyer.

    Recency is days from the buyer's last order to the last order date in
    the data (more recent scores higher); frequency is distinct order days;
    monetary is summed line spend. Each score places the buyer among all
    buyers by approximate quantile boundaries (:func:`rfm_boundaries`).
    ``rfm_cell`` joins the three digits, e.g. ``"545"``.

    The boundaries are one row, broadcast to every buyer. Spark plans that
    as a nested-loop join whose build side is that single row, so its cost
    is linear in buyers, and adaptive execution reuses the per-buyer
    aggregate's shuffle for both sides: the lines are scanned once and
    nothing is collected to the driver.
    """
    activity = buyer_activity(purchases)
    bounds = rfm_boundaries(activity, bins, accuracy).withColumn("__k", F.lit(0))
    joined = activity.withColumn("__k", F.lit(0)).join(F.broadcast(bounds), "__k")
    scored = joined.select(
        ID,
        "last_order_date",
        F.datediff("as_of_date", "last_order_date").alias("recency_days"),
        "order_days",
        "total_spend",
        _score("recency_bounds", F.unix_date("last_order_date")).alias("recency_score"),
        _score("frequency_bounds", F.col("order_days")).alias("frequency_score"),
        _score("monetary_bounds", F.col("total_spend").cast("double")).alias("monetary_score"),
    )
    return scored.withColumn(
        "rfm_cell", F.concat_ws("", "recency_score", "frequency_score", "monetary_score")
    )


# Reference SQL (DuckDB dialect) for the buyer lists.

_STAGED = f"WITH stage_purchases AS ({STAGE_PURCHASES_SQL})"

TOP_BUYERS_SQL = f"""{_STAGED},
per_buyer AS (
  SELECT survey_responseid, count(*) AS purchases, sum(total_spend) AS total_spend
  FROM stage_purchases WHERE survey_responseid IS NOT NULL GROUP BY 1
),
ranked AS (
  SELECT *, row_number() OVER (
           ORDER BY purchases DESC, total_spend DESC NULLS LAST, survey_responseid ASC) AS rank
  FROM per_buyer
)
SELECT CAST(rank AS INTEGER) AS rank, survey_responseid, purchases, total_spend,
       survey_responseid IN (SELECT survey_responseid FROM survey_responses
                             WHERE survey_responseid IS NOT NULL) AS in_survey
FROM ranked WHERE rank <= 100
"""

UNSURVEYED_BUYERS_SQL = """
SELECT survey_responseid,
       count(*) AS purchases,
       CAST(sum(purchase_price_per_unit * Quantity) AS DECIMAL(38, 2)) AS total_spend,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM purchase_lines
WHERE survey_responseid IS NOT NULL
  AND survey_responseid NOT IN (SELECT survey_responseid FROM survey_responses
                                WHERE survey_responseid IS NOT NULL)
GROUP BY 1
"""

NON_BUYERS_SQL = """
SELECT survey_responseid, count(*) AS n_survey_rows
FROM survey_responses
WHERE survey_responseid IS NOT NULL
  AND survey_responseid NOT IN (SELECT survey_responseid FROM purchase_lines
                                WHERE survey_responseid IS NOT NULL)
GROUP BY 1
"""

BUYER_CATEGORY_LOYALTY_SQL = f"""{_STAGED},
per_category AS (
  SELECT survey_responseid, category, count(*) AS n, coalesce(sum(total_spend), 0) AS spend
  FROM stage_purchases
  WHERE survey_responseid IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY survey_responseid ORDER BY spend DESC, category) AS spend_rank,
         sum(spend) OVER (PARTITION BY survey_responseid ORDER BY spend DESC, category
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(spend) OVER (PARTITION BY survey_responseid) AS total,
         row_number() OVER (PARTITION BY survey_responseid ORDER BY n DESC, category) AS line_rank
  FROM per_category
)
SELECT survey_responseid,
       sum(n) AS lines,
       count(*) AS categories,
       max(CASE WHEN line_rank = 1 THEN category END) AS top_category,
       max(n) AS top_category_lines,
       CAST(max(n) AS DOUBLE) / sum(n) AS top_category_share,
       max(total) AS category_spend,
       CAST(CASE WHEN max(total) > 0 THEN min(CASE WHEN running * 5 >= total * 4 THEN spend_rank END) END AS INTEGER)
         AS cover_categories
FROM ranked
GROUP BY 1
"""
