"""Clean inputs for analysis: purchases counted once however often they were delivered, and the history of survey answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import ID
from basketry.functions.rows import deal_rows
from basketry.sources.readers import checked_purchases
from basketry.sources.schemas import INGESTED_AT

#: When a survey submission was recorded.
RECORDED_AT = "recorded_at"
#: A line without one of these can't be analysed.
NEEDED = (ID, "order_date", "purchase_price_per_unit", "Quantity")
PURCHASE = (
    "order_date", "purchase_price_per_unit", "quantity", "shipping_address_state",
    "title", "asin_isbn_product_code", "category", ID,
)


def clean_labels(lines: DataFrame) -> DataFrame:
    """The eight purchase columns with labels spelled one way, and the arrival time.

    Outer spaces go, and what is empty then becomes NULL. States and categories are in upper
    case, and categories have underscores for spaces. Cleaning twice changes nothing more.
    """
    trimmed = {name: F.nullif(F.trim(F.col(name)), F.lit("")) for name in ("shipping_address_state", "title", "category")}
    trimmed["shipping_address_state"] = F.upper(trimmed["shipping_address_state"])
    trimmed["category"] = F.replace(F.upper(trimmed["category"]), F.lit(" "), F.lit("_"))
    return lines.select(*(trimmed.get(name, F.col(name)).alias(name) for name in (*PURCHASE, INGESTED_AT)))


def unusable_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that lack a buyer, date, price or quantity, unchanged, with the names of what is ``missing``."""
    missing = F.filter(F.array(*(F.when(F.col(name).isNull(), F.lit(name.lower())) for name in NEEDED)), lambda name: name.isNotNull())
    return raw.withColumn("missing", missing).where(F.size("missing") > 0)


def merge_deliveries(raw: DataFrame) -> DataFrame:
    """One row per purchase: its cleaned columns, how often it was delivered, and when first.

    Usable lines that are equal after cleaning are one purchase, whenever they arrived.
    """
    usable = checked_purchases(raw).dropna(subset=list(NEEDED))
    return deal_rows(clean_labels(usable), *PURCHASE).groupBy(*PURCHASE).agg(F.count(F.lit(1)).alias("deliveries"), F.min(INGESTED_AT).alias("first_ingested_at"))


def submissions(survey: DataFrame) -> DataFrame:
    """Survey rows with an ID as (ID, recorded_at, answers); all other columns are answers."""
    answers = [F.col(name) for name in survey.columns if name not in (ID, RECORDED_AT)]
    return survey.where(F.col(ID).isNotNull()).select(ID, RECORDED_AT, F.struct(*answers).alias("answers"))


def answer_versions(submitted: DataFrame) -> DataFrame:
    """Each respondent's different answers in turn, with the time from and until which they held.

    ``submitted`` has one row per ID and time. A submission that repeats the answers before it
    continues their version. The current version has no ``valid_to``.
    """
    in_order = Window.partitionBy(ID).orderBy(RECORDED_AT)
    before = F.lag("answers").over(in_order)
    changes = submitted.withColumn("new", ~F.col("answers").eqNullSafe(before)).where("new")
    return changes.select(ID, "answers.*", F.col(RECORDED_AT).alias("valid_from"), F.lead(RECORDED_AT).over(in_order).alias("valid_to"))


def answer_history(survey: DataFrame) -> DataFrame:
    """All versions of each respondent's answers.

    Of submissions with one time, the greatest counts: answers are compared in turn, NULL first.
    """
    return answer_versions(submissions(survey).groupBy(ID, RECORDED_AT).agg(F.max("answers").alias("answers")))


def current_answers(survey: DataFrame) -> DataFrame:
    """The latest answers of each respondent, one row per ID."""
    latest = submissions(survey).groupBy(ID).agg(F.max(F.struct(RECORDED_AT, "answers")).alias("latest"))
    return latest.select(ID, "latest.answers.*")


# What each job returns, as SQL (DuckDB dialect).

PURCHASES_CLEANUP_SQL = """
WITH cleaned AS (
  SELECT order_date, purchase_price_per_unit, Quantity AS quantity,
         nullif(upper(trim(shipping_address_state, ' ')), '') AS shipping_address_state,
         nullif(trim(Title, ' '), '') AS title,
         asin_isbn_product_code,
         nullif(replace(upper(trim(Category, ' ')), ' ', '_'), '') AS category,
         survey_responseid, ingested_at
  FROM purchase_lines
  WHERE survey_responseid IS NOT NULL AND order_date IS NOT NULL
    AND purchase_price_per_unit IS NOT NULL AND Quantity IS NOT NULL
)
SELECT order_date, purchase_price_per_unit, quantity, shipping_address_state, title,
       asin_isbn_product_code, category, survey_responseid,
       count(*) AS deliveries, timezone('UTC', min(ingested_at)) AS first_ingested_at
FROM cleaned
GROUP BY ALL
"""
