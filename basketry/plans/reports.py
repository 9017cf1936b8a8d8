"""Runnable reports: each function reads a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``purchase_lines.parquet``, ``survey_responses.parquet`` and
``survey_codebook.parquet``. Results are lazy; nothing is collected except
the codebook, which has one row per survey question and does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import approx, buyers, comparisons, families, products, quality, segments, staging, summaries
from basketry.sources.readers import (
    InputPaths,
    checked_survey,
    read_codebook,
    read_purchase_lines,
    read_survey,
)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchase_lines(spark, InputPaths(data_dir).purchases)


def staged_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_purchases(raw_lines(spark, data_dir))


def staged_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_survey(read_survey(spark, InputPaths(data_dir).survey))


def checked_staged_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_survey(staged_survey(spark, data_dir))


def codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_codebook(spark, InputPaths(data_dir).codebook)


def codebook_rows(spark: SparkSession, data_dir: str) -> list:
    """The question list, ordered by its position in the form."""
    return codebook(spark, data_dir).orderBy("position").collect()


# Staging and the survey join -------------------------------------------------

def stage_purchases_report(spark, data_dir):
    return staged_purchases(spark, data_dir)


def stage_survey_report(spark, data_dir):
    return staged_survey(spark, data_dir)


def respondent_purchases_report(spark, data_dir):
    return staging.respondent_purchases(
        checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir)
    )


# Purchase-only summaries -------------------------------------------------------

def respondent_summary_report(spark, data_dir):
    return summaries.respondent_summary(staged_purchases(spark, data_dir))


def respondent_summary_snapshots_report(spark, data_dir):
    return summaries.respondent_summary_snapshots(staged_purchases(spark, data_dir))


def daily_activity_report(spark, data_dir):
    return summaries.daily_activity(staged_purchases(spark, data_dir))


def category_by_year_report(spark, data_dir):
    return summaries.category_by_year(staged_purchases(spark, data_dir))


def monthly_activity_report(spark, data_dir):
    return summaries.monthly_activity(staged_purchases(spark, data_dir))


def shipping_state_activity_report(spark, data_dir):
    return summaries.shipping_state_activity(staged_purchases(spark, data_dir))


def prime_day_by_year_report(spark, data_dir):
    return summaries.prime_day_by_year(staged_purchases(spark, data_dir))


def prime_day_category_lift_report(spark, data_dir):
    return summaries.prime_day_category_lift(staged_purchases(spark, data_dir))


def respondent_category_spend_report(spark, data_dir):
    return summaries.respondent_category_spend(staged_purchases(spark, data_dir))


def respondent_year_activity_report(spark, data_dir):
    return summaries.respondent_year_activity(staged_purchases(spark, data_dir))


def late_arrivals_report(spark, data_dir):
    return summaries.late_arrivals(raw_lines(spark, data_dir))


def basket_size_distribution_report(spark, data_dir):
    return summaries.basket_size_distribution(staged_purchases(spark, data_dir))


def buyer_cohorts_report(spark, data_dir):
    return summaries.buyer_cohorts(staged_purchases(spark, data_dir))


def yearly_retention_report(spark, data_dir):
    return summaries.yearly_retention(staged_purchases(spark, data_dir))


def rolling_daily_users_report(spark, data_dir):
    return summaries.rolling_daily_users(staged_purchases(spark, data_dir))


# Segment reports ----------------------------------------------------------------

def segment_totals_report(spark, data_dir):
    return segments.segment_totals(checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


def segment_categories_report(spark, data_dir):
    return segments.segment_categories(checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


def category_by_segment_report(spark, data_dir):
    survey = checked_staged_survey(spark, data_dir)
    purchases = staged_purchases(spark, data_dir)
    return segments.category_by_segment(survey, purchases)


def segment_category_share_report(spark, data_dir):
    return segments.segment_category_share(category_by_segment_report(spark, data_dir))


def segment_category_penetration_report(spark, data_dir):
    return segments.segment_category_penetration(category_by_segment_report(spark, data_dir))


def segment_category_index_report(spark, data_dir):
    return segments.segment_category_index(category_by_segment_report(spark, data_dir))


def segment_daily_activity_report(spark, data_dir):
    return segments.segment_daily_activity(checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


def segment_totals_by_year_report(spark, data_dir):
    return segments.segment_totals_by_year(checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


def segment_prime_day_report(spark, data_dir):
    return segments.segment_prime_day(checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


def segment_crosstab_report(spark, data_dir):
    return segments.segment_crosstab(checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


def segment_share_of_wallet_report(spark, data_dir):
    return segments.segment_share_of_wallet(checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


def top_categories_by_segment_report(spark, data_dir):
    return segments.top_categories_by_segment(segment_categories_report(spark, data_dir))


def question_segment_totals_report(spark, data_dir):
    questions = [r["column_name"] for r in codebook_rows(spark, data_dir)]
    return segments.question_segment_totals(
        staged_survey(spark, data_dir), staged_purchases(spark, data_dir), questions
    )


def respondent_demographic_summary_report(spark, data_dir):
    return segments.respondent_demographic_summary(
        checked_staged_survey(spark, data_dir), summaries.respondent_summary(staged_purchases(spark, data_dir))
    )


def branch_reconciliation_report(spark, data_dir):
    return segments.branch_reconciliation(staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


# Products and buyers ---------------------------------------------------------------

def product_catalog_report(spark, data_dir):
    return products.product_catalog(raw_lines(spark, data_dir))


def product_price_range_report(spark, data_dir):
    return products.product_price_range(staged_purchases(spark, data_dir))


def repeat_products_report(spark, data_dir):
    return products.repeat_products(staged_purchases(spark, data_dir))


def top_products_by_year_report(spark, data_dir):
    return products.top_products_by_year(staged_purchases(spark, data_dir))


def category_year_growth_report(spark, data_dir):
    return products.category_year_growth(staged_purchases(spark, data_dir))


def category_co_purchase_report(spark, data_dir):
    return products.category_co_purchase(staged_purchases(spark, data_dir))


def top_buyers_report(spark, data_dir):
    return buyers.top_buyers(staged_purchases(spark, data_dir), staged_survey(spark, data_dir))


def buyer_category_loyalty_report(spark, data_dir):
    return buyers.buyer_category_loyalty(staged_purchases(spark, data_dir))


def buyer_rfm_scores_report(spark, data_dir):
    return buyers.buyer_rfm_scores(staged_purchases(spark, data_dir))


def unsurveyed_buyers_report(spark, data_dir):
    return buyers.unsurveyed_buyers(staged_purchases(spark, data_dir), staged_survey(spark, data_dir))


def non_buyers_report(spark, data_dir):
    return buyers.non_buyers(staged_purchases(spark, data_dir), staged_survey(spark, data_dir))


# Data quality ------------------------------------------------------------------------

def purchases_missing_respondent_report(spark, data_dir):
    return quality.null_violations(staged_purchases(spark, data_dir))


def survey_duplicate_keys_report(spark, data_dir):
    return quality.duplicate_keys(staged_survey(spark, data_dir))


def survey_missing_keys_report(spark, data_dir):
    return quality.null_violations(staged_survey(spark, data_dir))


def purchases_profile_report(spark, data_dir):
    return quality.profile(staged_purchases(spark, data_dir))


def survey_profile_report(spark, data_dir):
    return quality.profile(staged_survey(spark, data_dir))


def respondent_purchases_profile_report(spark, data_dir):
    return quality.respondent_purchases_profile(checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


def duplicate_purchase_rows_report(spark, data_dir):
    return quality.duplicate_rows(raw_lines(spark, data_dir))


def schema_drift_check_report(spark, data_dir):
    return quality.schema_drift(
        spark, raw_lines(spark, data_dir), staged_survey(spark, data_dir), codebook(spark, data_dir)
    )


def category_variants_report(spark, data_dir):
    return quality.category_variants(raw_lines(spark, data_dir))


def survey_answer_counts_report(spark, data_dir):
    return quality.survey_answer_counts(staged_survey(spark, data_dir), codebook_rows(spark, data_dir))


def race_option_counts_report(spark, data_dir):
    return quality.race_option_counts(staged_survey(spark, data_dir))


# Sketch-based variants -----------------------------------------------------------------

def approx_daily_users_report(spark, data_dir):
    return approx.approx_daily_users(staged_purchases(spark, data_dir))


def approx_segment_users_report(spark, data_dir):
    return approx.approx_segment_users(checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


def approx_product_buyers_report(spark, data_dir):
    return approx.approx_product_buyers(staged_purchases(spark, data_dir))


def approx_category_spend_quantiles_report(spark, data_dir):
    return approx.approx_category_spend_quantiles(staged_purchases(spark, data_dir))


def product_families_report(spark, data_dir):
    return families.product_families(products.product_catalog(raw_lines(spark, data_dir)))


def segment_price_index_report(spark, data_dir):
    return comparisons.segment_price_index(checked_staged_survey(spark, data_dir), staged_purchases(spark, data_dir))


def segment_category_tests_report(spark, data_dir):
    return comparisons.segment_category_tests(checked_staged_survey(spark, data_dir), raw_lines(spark, data_dir))


def life_change_category_shift_report(spark, data_dir):
    return comparisons.life_change_category_shift(checked_staged_survey(spark, data_dir), raw_lines(spark, data_dir))


def promotion_net_effect_report(spark, data_dir):
    return comparisons.promotion_net_effect(raw_lines(spark, data_dir))
