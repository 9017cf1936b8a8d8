"""Product and category reports over staged purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import ID
from basketry.operators.staging import STAGE_PURCHASES_SQL

CODE = "asin_isbn_product_code"
#: Cells of the largest matrix that counting category pairs holds at once.
MATRIX_CELLS = 1 << 24


def product_catalog(raw_lines: DataFrame) -> DataFrame:
    """One row per product code: usual title and category, variety, dates, buyers.

    The usual title (and category) is the non-NULL value on most of the
    code's rows, ties broken by the smallest in code-point order.

    One grouping-sets aggregation counts rows per (code, title), per
    (code, category) and per (code, buyer), combining map-side; a second
    aggregation per code then picks each usual value with ``min_by`` over
    (-rows, value) and counts titles and buyers from their own sets. A code
    bought by a large share of all buyers is spread over the first
    aggregation's shuffle by its titles, categories and buyers, and every
    aggregate keeps a fixed-size buffer.
    """
    lines = raw_lines.where(F.col(CODE).isNotNull())
    grouped = lines.groupingSets(
        [[CODE, "Title"], [CODE, "Category"], [CODE, ID]], CODE, "Title", "Category", ID
    ).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("order_date").alias("__first"),
        F.max("order_date").alias("__last"),
        F.grouping_id().alias("__set"),
    )
    # grouping_id sets one bit per grouping column left out, in the order
    # (code, Title, Category, buyer), so each set has its own number.
    by_title = F.col("__set") == F.lit(0b0011)
    by_category = F.col("__set") == F.lit(0b0101)
    by_buyer = F.col("__set") == F.lit(0b0110)

    def usual(in_set: Column, column: str) -> Column:
        value = F.when(in_set, F.col(column))
        return F.min_by(value, F.when(value.isNotNull(), F.struct(-F.col("__n"), value)))

    return grouped.groupBy(CODE).agg(
        usual(by_title, "Title").alias("title"),
        usual(by_category, "Category").alias("category"),
        F.count(F.when(by_title, F.col("Title"))).alias("title_variants"),
        F.min(F.when(by_title, F.col("__first"))).alias("first_order_date"),
        F.max(F.when(by_title, F.col("__last"))).alias("last_order_date"),
        F.count(F.when(by_buyer, F.col(ID))).alias("users"),
        F.sum(F.when(by_title, F.col("__n"))).alias("purchases"),
    )


def product_price_range(purchases: DataFrame) -> DataFrame:
    """Lowest, highest and number of distinct unit prices per code and year."""
    return (
        purchases.where(F.col(CODE).isNotNull())
        .groupBy(CODE, "order_year")
        .agg(
            F.min("purchase_price_per_unit").alias("min_price"),
            F.max("purchase_price_per_unit").alias("max_price"),
            F.count_distinct("purchase_price_per_unit").alias("distinct_prices"),
            F.count(F.lit(1)).alias("purchases"),
        )
    )


def repeat_products(purchases: DataFrame) -> DataFrame:
    """Products a buyer bought on two or more distinct days."""
    return (
        purchases.where(F.col(ID).isNotNull() & F.col(CODE).isNotNull() & F.col("order_date").isNotNull())
        .groupBy(ID, CODE)
        .agg(
            F.count_distinct("order_date").alias("order_dates"),
            F.count(F.lit(1)).alias("purchases"),
            F.sum("quantity").alias("total_quantity"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .where(F.col("order_dates") >= 2)
    )


def top_products_by_year(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes with the most distinct buyers in each order year.

    Ties: more purchase rows first, then the smaller code. The rank filter
    lets Spark keep a running top-k per task before the per-year shuffle.
    """
    per_code = (
        purchases.where(F.col("order_year").isNotNull() & F.col(CODE).isNotNull())
        .groupBy("order_year", CODE)
        .agg(F.count_distinct(ID).alias("users"), F.count(F.lit(1)).alias("purchases"))
    )
    w = Window.partitionBy("order_year").orderBy(
        F.col("users").desc(), F.col("purchases").desc(), F.col(CODE).asc()
    )
    return (
        per_code.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("order_year", "rank", CODE, "users", "purchases")
    )


def category_year_growth(purchases: DataFrame) -> DataFrame:
    """Spend per category and year and its change against the previous year."""
    per_year = (
        purchases.where(F.col("category").isNotNull() & F.col("order_year").isNotNull())
        .groupBy("category", "order_year")
        .agg(F.sum("total_spend").alias("total_spend"))
    )
    w = Window.partitionBy("category").orderBy("order_year")
    prev_year = F.lag("order_year").over(w)
    prev_spend = F.lag("total_spend").over(w)
    with_prev = per_year.select(
        "category",
        "order_year",
        "total_spend",
        F.when(prev_year == F.col("order_year") - 1, prev_spend).alias("prev_spend"),
    )
    growth = F.when(
        F.col("prev_spend") != 0,
        (F.col("total_spend") - F.col("prev_spend")).cast("double") / F.col("prev_spend").cast("double"),
    )
    return with_prev.withColumn("spend_growth", growth)


def category_co_purchase(purchases: DataFrame) -> DataFrame:
    """Distinct buyers who bought from both categories, for every category pair.

    Each buyer becomes one row with the set of their categories. A task takes
    these rows batch by batch and multiplies the batch's buyer-by-category
    matrix by its own transpose, so a buyer's category pairs are never emitted
    as rows: a batch sends at most one row per category pair it saw, and a
    final sum combines them. Memory is bounded by ``MATRIX_CELLS``, however
    many buyers or categories there are.
    """
    baskets = (
        purchases.where(F.col(ID).isNotNull() & F.col("category").isNotNull())
        .groupBy(ID)
        .agg(F.collect_set("category").alias("categories"))
        .select("categories")
    )
    cells = MATRIX_CELLS

    # Defined here so it ships to Python workers by value.
    def co_occurrence(batches):
        """Buyers per category pair, summed within each batch."""
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            sets = batch.column(0)
            bought = sets.flatten().dictionary_encode()
            order = np.array(sorted(range(len(bought.dictionary)), key=bought.dictionary.cast("binary").to_pylist().__getitem__), int)
            labels, n = bought.dictionary.take(pa.array(order)), len(order)
            category = np.argsort(order)[bought.indices.to_numpy()]
            buyer = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
            side = max(1, cells // max(n, 1))
            for start in range(0, len(sets), side):
                low, high = np.searchsorted(buyer, [start, start + side])
                held = np.zeros((min(side, len(sets) - start), n), np.float32)
                held[buyer[low:high] - start, category[low:high]] = 1
                for first in range(0, n, side):
                    users = np.triu(held[:, first : first + side].T @ held, first + 1)
                    a, b = np.nonzero(users)
                    columns = [labels.take(pa.array(a + first)), labels.take(pa.array(b)), pa.array(users[a, b].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["category_a", "category_b", "users"])

    partial = baskets.mapInArrow(co_occurrence, "category_a string, category_b string, users long")
    return partial.groupBy("category_a", "category_b").agg(F.sum("users").alias("users"))


# Reference SQL (DuckDB dialect) for the product reports; the tests compare
# the DataFrame plans with it over the same tables.

_STAGED = f"WITH stage_purchases AS ({STAGE_PURCHASES_SQL})"

PRODUCT_CATALOG_SQL = """
WITH coded AS (SELECT * FROM purchase_lines WHERE asin_isbn_product_code IS NOT NULL),
titles AS (
  SELECT asin_isbn_product_code, Title, row_number() OVER (
           PARTITION BY asin_isbn_product_code ORDER BY count(*) DESC, Title ASC) AS rn
  FROM coded WHERE Title IS NOT NULL GROUP BY 1, 2
),
categories AS (
  SELECT asin_isbn_product_code, Category, row_number() OVER (
           PARTITION BY asin_isbn_product_code ORDER BY count(*) DESC, Category ASC) AS rn
  FROM coded WHERE Category IS NOT NULL GROUP BY 1, 2
),
per_code AS (
  SELECT asin_isbn_product_code,
         count(DISTINCT Title) AS title_variants,
         min(order_date) AS first_order_date,
         max(order_date) AS last_order_date,
         count(DISTINCT survey_responseid) AS users,
         count(*) AS purchases
  FROM coded GROUP BY 1
)
SELECT p.asin_isbn_product_code, t.Title AS title, c.Category AS category, p.title_variants,
       p.first_order_date, p.last_order_date, p.users, p.purchases
FROM per_code AS p
LEFT JOIN titles AS t ON t.asin_isbn_product_code = p.asin_isbn_product_code AND t.rn = 1
LEFT JOIN categories AS c ON c.asin_isbn_product_code = p.asin_isbn_product_code AND c.rn = 1
"""

PRODUCT_PRICE_RANGE_SQL = f"""{_STAGED}
SELECT asin_isbn_product_code, order_year,
       min(purchase_price_per_unit) AS min_price,
       max(purchase_price_per_unit) AS max_price,
       count(DISTINCT purchase_price_per_unit) AS distinct_prices,
       count(*) AS purchases
FROM stage_purchases
WHERE asin_isbn_product_code IS NOT NULL
GROUP BY 1, 2
"""

REPEAT_PRODUCTS_SQL = f"""{_STAGED}
SELECT survey_responseid, asin_isbn_product_code,
       count(DISTINCT order_date) AS order_dates,
       count(*) AS purchases,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM stage_purchases
WHERE survey_responseid IS NOT NULL AND asin_isbn_product_code IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT order_date) >= 2
"""

TOP_PRODUCTS_BY_YEAR_SQL = f"""{_STAGED},
per_code AS (
  SELECT order_year, asin_isbn_product_code,
         count(DISTINCT survey_responseid) AS users, count(*) AS purchases
  FROM stage_purchases
  WHERE order_year IS NOT NULL AND asin_isbn_product_code IS NOT NULL
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_year
             ORDER BY users DESC, purchases DESC, asin_isbn_product_code ASC) AS rank
  FROM per_code
)
SELECT order_year, CAST(rank AS INTEGER) AS rank, asin_isbn_product_code, users, purchases
FROM ranked WHERE rank <= 10
"""

CATEGORY_YEAR_GROWTH_SQL = f"""{_STAGED},
per_year AS (
  SELECT category, order_year, sum(total_spend) AS total_spend
  FROM stage_purchases
  WHERE category IS NOT NULL AND order_year IS NOT NULL
  GROUP BY 1, 2
)
SELECT cur.category, cur.order_year, cur.total_spend, prev.total_spend AS prev_spend,
       CASE WHEN prev.total_spend <> 0
            THEN CAST(cur.total_spend - prev.total_spend AS DOUBLE) / CAST(prev.total_spend AS DOUBLE)
       END AS spend_growth
FROM per_year AS cur
LEFT JOIN per_year AS prev
  ON prev.category = cur.category AND prev.order_year = cur.order_year - 1
"""

CATEGORY_CO_PURCHASE_SQL = f"""{_STAGED},
bought AS (
  SELECT DISTINCT survey_responseid, category FROM stage_purchases
  WHERE survey_responseid IS NOT NULL AND category IS NOT NULL
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS users
FROM bought AS a
JOIN bought AS b ON a.survey_responseid = b.survey_responseid AND a.category < b.category
GROUP BY 1, 2
"""
