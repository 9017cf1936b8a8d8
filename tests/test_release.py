"""The shareable copy: the same respondents and answers as by plain Python, and nothing that leads back."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from basketry.operators import cleaning, release
from basketry.plans import builds, reports

from compare import normalize_rows


def plain_release(rows, least=10):
    """(key, answers...) rows with answers given up in turn."""
    current = {key: list(answers) for key, *answers in rows}
    for i in range(7):
        sizes = Counter(map(tuple, current.values()))
        for answers in [a for a in current.values() if sizes[tuple(a)] < least]:
            answers[i] = None
    sizes = Counter(map(tuple, current.values()))
    return {key: tuple(answers) for key, answers in current.items() if sizes[tuple(answers)] >= least}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_release_of_the_survey(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    stored = builds.run_anonymised_release(spark, data, str(tmp_path))
    latest = cleaning.current_answers(reports.staged_survey(spark, data)).select("survey_responseid", *release.ANSWERS).collect()
    expected = plain_release([(r[0], *(x.strip(" ") if isinstance(x, str) else x for x in r[1:])) for r in latest])
    lines = [r.asDict() for r in reports.raw_lines(spark, data).collect()]
    counts = Counter(r["survey_responseid"] for r in lines)

    assert stored.columns == ["release_id", *release.ANSWERS, "purchases"]
    found = stored.collect()
    assert normalize_rows([tuple(r)[1:] for r in found]) == normalize_rows([(*answers, counts[key]) for key, answers in expected.items()])
    assert min(Counter(tuple(r)[1:8] for r in found).values()) >= 10

    purchases = spark.table("released_purchases")
    shared = ["order_date", "purchase_price_per_unit", "Quantity", "Title", "asin_isbn_product_code", "Category"]
    assert purchases.columns == ["release_id", *shared]
    released = purchases.collect()
    assert normalize_rows([tuple(r)[1:] for r in released]) == normalize_rows([tuple(r[c] for c in shared) for r in lines if r["survey_responseid"] in expected])
    assert Counter(r[0] for r in released) == Counter({r["release_id"]: r["purchases"] for r in found if r["purchases"]})
    assert len({r["release_id"] for r in found}) == len(found)
    old = {r[0] for r in latest}
    assert not any(value in old for r in [*found, *released] for value in r)


def test_rare_answers_of_made_up_respondents(spark):
    rng = random.Random(8)
    rows = [(i, *(rng.choice([None, "", "a", "a", "a", "b"]) for _ in range(6)), rng.choice([None, True, False])) for i in range(400)]
    people = spark.createDataFrame(rows, ", ".join(["key long", *(f"{name} string" for name in release.ANSWERS[:6]), "q_demos_hispanic boolean"]))
    for least in (1, 3, 10, 500):
        found = {r[0]: tuple(r)[1:] for r in release.suppress_rare(people, least).collect()}
        assert found == plain_release(rows, least)
    assert len(release.suppress_rare(people.limit(0)).collect()) == 0


def test_releases_cannot_be_linked(spark, odd_dir):
    survey, lines = reports.staged_survey(spark, odd_dir), reports.raw_lines(spark, odd_dir)
    first, second = ({r[0] for r in release.anonymise(survey, lines).respondents.collect()} for _ in range(2))
    assert len(first) == len(second) and not first & second
