"""Cleaned purchases and the history of survey answers, against SQL and plain Python."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from basketry.operators import cleaning
from basketry.plans import builds, reports

from compare import assert_same_rows, duck_views, normalize_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_purchases_cleanup(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    for _ in range(2):
        cleaned = builds.run_purchases_cleanup(spark, data, str(tmp_path))
        assert_same_rows(cleaned, duck_views(data), cleaning.PURCHASES_CLEANUP_SQL)
        unusable = spark.table("purchases_quarantine")
        lines = reports.raw_lines(spark, data)
        needed = ["survey_responseid", "order_date", "purchase_price_per_unit", "Quantity"]
        assert normalize_rows(unusable.drop("missing").collect()) == normalize_rows(lines.exceptAll(lines.dropna(subset=needed)).collect())
        assert all(row["missing"] == [name.lower() for name in needed if row[name] is None] for row in unusable.collect())
        assert cleaned.agg(F.sum("deliveries")).first()[0] + unusable.count() == lines.count()


def test_cleaning_twice_changes_nothing(spark, odd_dir):
    once = cleaning.clean_labels(reports.raw_lines(spark, odd_dir).withColumn("category", F.concat(F.lit("  "), "Category", F.lit(" ß "))))
    assert normalize_rows(cleaning.clean_labels(once).collect()) == normalize_rows(once.collect())


def plain_history(rows):
    """Versions of (id, time, answers...) rows."""
    found = []
    for name, own in groupby(sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]), key=lambda r: r[0]):
        by_time = {}
        for _, time, *answers in own:
            by_time[time] = max(by_time.get(time, answers), answers, key=lambda a: [(x is not None, x) for x in a])
        versions = []
        for time, answers in sorted(by_time.items()):
            if not versions or versions[-1][1] != answers:
                versions.append((time, answers))
        found += [(name, *answers, time, after) for (time, answers), (after, _) in zip(versions, [*versions[1:], (None, None)])]
    return found
