"""Reports that are compared with plain Python: yearly categories, product families and segment comparisons."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from basketry.operators import cleaning, comparisons, families
from basketry.plans import reports

from compare import normalize_rows

DIMENSIONS = {
    "age": "q_demos_age", "hispanic": "q_demos_hispanic", "race": "q_demos_race", "education": "q_demos_education",
    "income": "q_demos_income", "gender": "q_demos_gender", "state": "q_demos_state",
}


def band(metric, row):
    value = row[DIMENSIONS[metric]]
    return ("yes" if value else "no") if metric == "hispanic" else value


def same(found, expected):
    """Whether two rows are equal but for rounding; None only equals None."""
    return [x is None for x in found] == [x is None for x in expected] and [x for x in found if x is not None] == pytest.approx([x for x in expected if x is not None], rel=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_category_by_year(spark, request, folder):
    data = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in reports.raw_lines(spark, data).collect():
        year = r["order_date"] and r["order_date"].year
        groups[year, False, r["Category"]].append(r)
        groups[year, True, "ALL_CATEGORIES"].append(r)
    expected = []
    for (year, _, category), lines in groups.items():
        spends = [r["purchase_price_per_unit"] * r["Quantity"] for r in lines if r["purchase_price_per_unit"] is not None and r["Quantity"] is not None]
        expected.append((year, category, len({r["survey_responseid"] for r in lines} - {None}), len(lines), sum(spends) if spends else None))
    assert normalize_rows(reports.category_by_year_report(spark, data).collect()) == normalize_rows(expected)


def plain_families(titles):
    """Families by comparing all different word sets with each other."""
    sets = {code: frozenset(w.lower() for w in re.findall(r"[^\W_]+", title or "")) for code, title in titles}
    first = {}
    for code in sorted(sets):
        if sets[code]:
            first.setdefault(sets[code], code)
    family = dict.fromkeys(first)
    words = list(first)
    parent = list(range(len(words)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(words):
        for j in range(i):
            shared = len(x & words[j])
            if 5 * shared >= 4 * (len(x) + len(words[j]) - shared):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    family = {x: first[words[root(i)]] for i, x in enumerate(words)}
    named = {code: family.get(sets[code], code) for code in sets}
    sizes = Counter(named.values())
    return {code: (name, sizes[name]) for code, name in named.items()}


def test_families_of_made_up_titles(spark):
    titles = [
        ("c", "Red Kettle, 2 l, steel"), ("b", "steel KETTLE red 2 L"), ("a", None), ("d", "!!!"), ("e", "Kettle"), ("f", "kettle kettle"),
        ("g", "one two three four"), ("h", "one two three four five"), ("i", "one two three four five six"), ("j", "two three four five six seven"),
        ("k", "Größe Ölofen 3 قدر"), ("l", "größe ölofen 3 قدر neu"), ("m", "one two"), ("n", "one three"), ("o", ""),
    ]
    found = families.product_families(spark.createDataFrame(titles, "asin_isbn_product_code string, title string"))
    expected = plain_families(titles)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected
    assert expected["c"] == expected["b"] == ("b", 2) and expected["g"] == expected["i"] == ("g", 3) and expected["l"] == ("k", 2)


def test_families_of_the_catalog(spark, odd_dir):
    catalog = reports.product_catalog_report(spark, odd_dir).where("asin_isbn_product_code < 'B03'")
    titles = [(r["asin_isbn_product_code"], r["title"]) for r in catalog.collect()]
    found = {r[0]: (r[1], r[2]) for r in families.product_families(catalog).collect()}
    assert found == plain_families(titles) and len(found) > 500


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_segment_price_index(spark, request, folder):
    data = request.getfixturevalue(folder)
    sums = defaultdict(lambda: [0, 0])
    joined = reports.respondent_purchases_report(spark, data).where("order_year is not null and asin_isbn_product_code is not null and purchase_price_per_unit > 0 and quantity > 0")
    for r in joined.collect():
        for metric in DIMENSIONS:
            if band(metric, r) is not None:
                own = sums[metric, band(metric, r), r["order_year"], r["asin_isbn_product_code"]]
                own[0] += r["total_spend"]
                own[1] += r["quantity"]
    years = defaultdict(dict)
    for (metric, name, year, code), (spend, quantity) in sums.items():
        years[metric, name].setdefault(year, {})[code] = (float(spend), float(spend) / quantity)
    expected = {}
    for segment, by_year in years.items():
        index = 100.0
        for i, year in enumerate(sorted(by_year)):
            now, before = by_year[year], by_year.get(year - 1, {})
            matched = now.keys() & before.keys()
            totals = [sum(x[c][0] for c in matched) for x in (now, before)]
            change = math.exp(sum((now[c][0] / totals[0] + before[c][0] / totals[1]) / 2 * math.log(now[c][1] / before[c][1]) for c in matched)) if matched else None
            if i:
                index = index and change and index * change
            expected[(*segment, year)] = (len(matched), change, index)
    found = {tuple(r[:3]): tuple(r[3:]) for r in reports.segment_price_index_report(spark, data).collect()}
    assert found.keys() == expected.keys()
    assert all(same(found[k], expected[k]) for k in expected)
    assert any(change for _, change, _ in expected.values())


def tail(x, k, steps=200_000):
    """Upper tail of the chi-square distribution by the trapezium rule over the square root of the variable."""
    low, high = math.sqrt(x), math.sqrt(x) + 14
    step = (high - low) / steps
    density = [t ** (k - 1) * math.exp(-t * t / 2) for t in (low + i * step for i in range(steps + 1))]
    return (sum(density) - (density[0] + density[-1]) / 2) * step / (2 ** (k / 2 - 1) * math.gamma(k / 2))


def test_chi_square_tail():
    cases = [(x, k) for k in (1, 2, 3, 8, 51) for x in (0.0, 0.3, 4.0, 60.0)]
    found = comparisons.chi_square_tail(*(pd.Series(c) for c in zip(*cases)))
    assert found.tolist() == pytest.approx([tail(*case) for case in cases], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_segment_category_tests(spark, request, folder):
    data = request.getfixturevalue(folder)
    bought = defaultdict(set)
    for r in cleaning.merge_deliveries(reports.raw_lines(spark, data)).select("survey_responseid", "category").distinct().collect():
        bought[r[0]].add(r[1])
    people = [r for r in cleaning.answer_history(reports.staged_survey(spark, data)).where("valid_to is null").collect() if r["survey_responseid"] in bought]
    expected = {}
    for metric in DIMENSIONS:
        bands = defaultdict(list)
        for r in people:
            if band(metric, r) is not None:
                bands[band(metric, r).strip(" ")].append(bought[r["survey_responseid"]])
        base = sum(map(len, bands.values()))
        for category in {c for own in bands.values() for x in own for c in x if c}:
            users = sum(category in x for own in bands.values() for x in own)
            cells, pooled = [], [0, 0]
            for own in bands.values():
                cell = [len(own), sum(category in x for x in own)]
                share = len(own) * users / base
                if min(share, len(own) - share) < 5:
                    pooled = [a + b for a, b in zip(pooled, cell)]
                else:
                    cells.append(cell)
            cells += [pooled] if pooled[0] else []
            shares = [(n * users / base, n - n * users / base, b) for n, b in cells]
            least = min(min(x[:2]) for x in shares)
            square = sum((b - e) ** 2 / e + (b - e) ** 2 / rest for e, rest, b in shares) if len(cells) > 1 else None
            expected[metric, category] = [base, users, len(cells), least, square, square and math.sqrt(square / base)]
    found = {(r["metric"], r["category"]): r for r in reports.segment_category_tests_report(spark, data).collect()}
    assert found.keys() == expected.keys()
    assert all(same(found[k][2:8], expected[k]) for k in expected)
    tested = sorted((k for k in found if found[k]["p_value"] is not None), key=lambda k: found[k]["p_value"])
    assert tested and all((found[k]["p_value"] is None) == (expected[k][2] == 1) for k in found)
    least = 1.0
    for place in range(len(tested), 0, -1):
        row = found[tested[place - 1]]
        least = min(least, row["p_value"] * len(tested) / place)
        assert row["adjusted_p"] == pytest.approx(least, rel=1e-9)
