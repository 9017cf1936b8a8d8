"""A copy of the data that can be shared: no respondent's combination of demographic answers is rare."""

from __future__ import annotations

import secrets
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import ID
from basketry.operators.cleaning import current_answers
from basketry.sources.readers import checked_purchases
from basketry.sources.schemas import PURCHASE_COLUMNS

#: Answers in the order in which they are given up, the most telling first.
ANSWERS = ("q_demos_state", "q_demos_race", "q_demos_income", "q_demos_education", "q_demos_age", "q_demos_gender", "q_demos_hispanic")
#: Every released combination of answers belongs to at least so many respondents.
LEAST_ALIKE = 10
RELEASE_ID = "release_id"
#: Purchase columns that aren't released.
WITHHELD = (ID, "shipping_address_state")


class Release(NamedTuple):
    respondents: DataFrame
    purchases: DataFrame


def suppress_rare(respondents: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """Respondents with answers removed until no combination is rare; those who stay rare are left out.

    One answer is given up in each round, by all whose combination is rare when the round begins.
    The rounds work on the different combinations, whose number is bounded by the form's options,
    so that respondents are counted once and looked up once. A missing answer counts as a value.
    """
    given, current = F.struct(*ANSWERS), [F.col(f"now.{name}").alias(name) for name in ANSWERS]
    combinations = respondents.groupBy(given.alias("given")).agg(F.count(F.lit(1)).alias("n")).withColumn("now", F.col("given"))
    alike = F.sum("n").over(Window.partitionBy("now"))
    for name in ANSWERS:
        combinations = combinations.withColumn("alike", alike)
        kept = F.when(F.col("alike") >= least, F.col(f"now.{name}"))
        combinations = combinations.withColumn("now", F.struct(*(kept.alias(name) if name == other else F.col(f"now.{other}") for other in ANSWERS)))
    released = combinations.withColumn("alike", alike).where(F.col("alike") >= least).select("given", "now")
    others = [name for name in respondents.columns if name not in ANSWERS]
    return respondents.select(*others, given.alias("given")).join(released, "given").select(*others, *current)


def anonymise(survey: DataFrame, raw_lines: DataFrame, least: int = LEAST_ALIKE) -> Release:
    """Respondents with their latest answers and number of purchase lines, and those lines, linked by a new ID.

    The new IDs are hashes with a secret that is drawn for this call and not kept. So a task
    that runs again gives the same IDs, while two releases can't be linked by them.
    """
    answers = [F.col(name) if name == "q_demos_hispanic" else F.trim(name).alias(name) for name in ANSWERS]
    released = suppress_rare(current_answers(survey).select(ID, *answers), least)
    new_id = F.sha2(F.concat(F.lit(secrets.token_hex(32)), ID), 256).alias(RELEASE_ID)
    lines = checked_purchases(raw_lines).where(F.col(ID).isNotNull())
    counts = lines.groupBy(ID).agg(F.count(F.lit(1)).alias("purchases"))
    respondents = released.join(counts, ID, "left").select(new_id, *ANSWERS, F.coalesce("purchases", F.lit(0)).alias("purchases"))
    shared = [name for name, _ in PURCHASE_COLUMNS if name not in WITHHELD]
    # Dealt out anew, as Spark splits a buyer with very many lines only if the join itself deals out both sides.
    buyers = released.select(ID).hint("rebalance")
    return Release(respondents, lines.join(buyers, ID).select(new_id, *shared))
