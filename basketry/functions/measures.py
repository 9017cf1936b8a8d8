"""The three measures repeated at every reporting grain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID = "survey_responseid"


def measures(id_col: str = ID, spend_col: str = "total_spend") -> list[Column]:
    """users (exact distinct non-NULL IDs), purchases (rows) and total_spend.

    ``users`` is not additive: every grain recounts it from rows.
    """
    return [
        F.count_distinct(F.col(id_col)).alias("users"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col(spend_col)).alias("total_spend"),
    ]


def approx_measures(rsd: float = 0.02, id_col: str = ID, spend_col: str = "total_spend") -> list[Column]:
    """As :func:`measures`, with a HyperLogLog++ estimate for ``users``.

    At ``rsd=0.02`` the relative standard error is 2%, so 95% of estimates
    fall within about 4% of the exact count, and the sketch merges without a
    shuffle of the IDs themselves.
    """
    return [
        F.approx_count_distinct(F.col(id_col), rsd).alias("users"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col(spend_col)).alias("total_spend"),
    ]
