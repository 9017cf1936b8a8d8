"""Demographic segment reports over the survey-purchase join.

A segment is a (metric, demo_band) pair: ``metric`` names a survey
dimension such as ``age`` and ``demo_band`` is the answer. Every report
here has the row semantics of aggregating the left join of survey to
purchases: a survey row without purchases counts as one user and one
purchase with NULL spend (and NULL category, date, year or flag); buyers
missing from the survey are left out; a repeated survey ID multiplies its
purchases.

The plans do not materialise that join. Purchases are first reduced to one
row per (buyer, extra keys) with a row count ``n`` and summed spend, on the
map side, so a buyer holding a large share of all lines shrinks to a few
rows before any shuffle. Survey rows are then joined to those reductions
and unpivoted; ``purchases`` is ``sum(coalesce(n, 1))``. The results equal
the aggregates over the materialised join row for row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import ensure_dimensions
from basketry.functions.measures import ID
from basketry.functions.rows import deal_apart
from basketry.operators.staging import RESPONDENT_PURCHASES_SQL, STAGE_PURCHASES_SQL
from basketry.operators.summaries import RESPONDENT_SUMMARY_SQL

ROWS = "__n"
SPEND = "__spend"
# Columns of which a buyer has so many values that few lines share one.
_FINE_KEYS = ("category", "order_date")
# Metric name of the band that holds every surveyed buyer once.
_ALL_SURVEYED = "__all_surveyed"


def reduce_purchases(purchases: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (non-NULL buyer ID, keys) with line count and summed spend.

    Lines are dealt out by fine keys first, as the tasks that read them could merge few.
    """
    lines = purchases.where(F.col(ID).isNotNull())
    fine = [key for key in keys if key in _FINE_KEYS]
    if fine:
        lines = deal_apart(lines, ID, *fine)
    return lines.groupBy(ID, *keys).agg(F.count(F.lit(1)).alias(ROWS), F.sum("total_spend").alias(SPEND))


def attach_reduced(survey: DataFrame, reduced: DataFrame) -> DataFrame:
    """Survey rows left-joined to per-buyer reductions (survey preserved).

    Merged after a shuffle on the buyer: purchases are scanned once, and a
    survey held in a few files doesn't push every joined row through a few
    tasks, as it would if the reductions were broadcast to it. A buyer with
    many lines has been reduced to a few rows by then.
    """
    return survey.join(reduced.hint("merge"), ID, "left")


def unpivot_bands(df: DataFrame, dims: Mapping[str, Column], keep: Sequence[str]) -> DataFrame:
    """One row per input row and dimension: (metric, demo_band, *keep)."""
    banded = df.select(*[F.col(c) for c in keep], *[e.alias(f"__dim_{m}") for m, e in dims.items()])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"__dim_{m}").alias("demo_band")) for m in dims])
    )
    return banded.select(*[F.col(c) for c in keep], stacked.alias("__seg")).select(
        *[F.col(c) for c in keep], "__seg.metric", "__seg.demo_band"
    )


def band_structs(dims: Mapping[str, Column]) -> list[Column]:
    return [F.struct(F.lit(m).alias("metric"), band.alias("demo_band")) for m, band in dims.items()]


def band_measures(survey: DataFrame, reduced: DataFrame, bands: Sequence[Column], keys: Sequence[str] = ()) -> DataFrame:
    """Measures per band and ``keys``; each survey row is in all ``bands``, structs of the same fields.

    Survey rows are first merged into one per respondent with the bands and how many rows are in
    each. As ``reduced`` has one row per buyer and ``keys``, no respondent then comes twice in a
    group, and users are counted without keeping their IDs apart.
    """
    stacked = survey.select(ID, F.explode(F.array(*bands)).alias("band"))
    fields = stacked.select("band.*").columns
    counted = stacked.groupBy(ID, "band").agg(F.count(F.lit(1)).alias("copies"))
    respondents = counted.groupBy(ID).agg(F.collect_list(F.struct("band.*", "copies")).alias("__bands"))
    long = attach_reduced(respondents, reduced).select(ID, *keys, ROWS, SPEND, F.explode("__bands").alias("__band"))
    copies = F.col("__band.copies")
    return long.groupBy(*(F.col(f"__band.{name}").alias(name) for name in fields), *keys).agg(
        F.count(ID).alias("users"),
        F.sum(copies * F.coalesce(F.col(ROWS), F.lit(1))).alias("purchases"),
        F.sum(copies * F.col(SPEND)).cast("decimal(38,2)").alias("total_spend"),
    )


def segment_measures_by(
    survey: DataFrame,
    purchases: DataFrame,
    keys: Sequence[str] = (),
    dimensions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Measures per (metric, demo_band, *keys) over the survey-purchase join.

    ``keys`` are purchase columns (such as ``category`` or ``order_date``);
    survey rows without purchases fall into the NULL key.
    """
    return segment_measures_from_reduced(survey, reduce_purchases(purchases, keys), keys, dimensions)


def segment_measures_from_reduced(
    survey: DataFrame,
    reduced: DataFrame,
    keys: Sequence[str] = (),
    dimensions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """As :func:`segment_measures_by`, from purchases already reduced per buyer.

    ``reduced`` holds one row per (non-NULL buyer ID, keys) with the row
    count in ``ROWS`` and summed spend in ``SPEND``; incremental jobs keep
    it between batches.
    """
    return band_measures(survey, reduced, band_structs(ensure_dimensions(dimensions)), keys)


def segment_totals(survey: DataFrame, purchases: DataFrame, dimensions: Mapping[str, Column] | None = None) -> DataFrame:
    """Buyers, purchase rows and spend for every band of every dimension.

    Within one metric, ``purchases`` sums to the row count of the
    survey-purchase join; a NULL band is a group of its own.
    """
    return segment_measures_by(survey, purchases, (), dimensions).select(
        "demo_band", "metric", "users", "purchases", "total_spend"
    )


def segment_categories(survey: DataFrame, purchases: DataFrame, dimensions: Mapping[str, Column] | None = None) -> DataFrame:
    """As :func:`segment_totals`, split by product category.

    Respondents without purchases share the NULL category with real
    uncategorised purchases.
    """
    return segment_measures_by(survey, purchases, ("category",), dimensions).select(
        "demo_band", "category", "metric", "users", "purchases", "total_spend"
    )


def category_by_segment(
    survey: DataFrame, purchases: DataFrame, dimensions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Each segment's all-category totals beside its per-category measures.

    Both levels are grouping sets of each buyer's categories, so purchases are
    scanned once. A respondent without purchases is in both. The totals are
    then copied to the segment's category rows, of which there are at most as
    many as categories. A NULL band has NULL ``base_*`` columns.
    """
    per_category = reduce_purchases(purchases, ("category",))
    both = per_category.groupingSets([[ID, "category"], [ID]], ID, "category").agg(
        F.sum(ROWS).alias(ROWS), F.sum(SPEND).alias(SPEND), F.grouping("category").cast("int").alias("__is_total")
    )
    segment = ["metric", "demo_band"]
    levels = band_measures(survey, both, band_structs(ensure_dimensions(dimensions)), ("category", "__is_total"))
    # Respondents without purchases have no level yet.
    level = F.explode(F.when(F.col("__is_total").isNull(), F.array(F.lit(0), F.lit(1))).otherwise(F.array("__is_total")))
    levels = levels.withColumn("__is_total", level).groupBy(*segment, "category", "__is_total").agg(
        *(F.sum(measure).cast(kind).alias(measure) for measure, kind in (("users", "long"), ("purchases", "long"), ("total_spend", "decimal(38,2)")))
    )
    is_total = F.col("__is_total") == 1

    def total(measure: str) -> Column:
        copied = F.max(F.when(is_total, F.col(measure))).over(Window.partitionBy(*segment))
        return F.when(F.col("demo_band").isNotNull(), copied).alias(f"base_{measure}")

    measures = ["users", "purchases", "total_spend"]
    with_totals = levels.select("demo_band", "category", "metric", *measures, *map(total, measures), "__is_total")
    return with_totals.where(~is_total).drop("__is_total")


def segment_category_share(report: DataFrame) -> DataFrame:
    """Each category's share of its segment's purchase rows and spend."""
    purchase_share = F.when(
        F.col("base_purchases") != 0, F.col("purchases").cast("double") / F.col("base_purchases")
    )
    spend_share = F.when(
        F.col("base_total_spend") != 0,
        F.col("total_spend").cast("double") / F.col("base_total_spend").cast("double"),
    )
    return report.select(
        "demo_band", "category", "metric", "purchases", "base_purchases",
        purchase_share.alias("purchase_share"), spend_share.alias("spend_share"),
    )


def segment_category_penetration(report: DataFrame) -> DataFrame:
    """Share of a segment's users who have lines in each category.

    ``penetration`` is the category's distinct users over the segment's
    distinct users, from the category-by-segment report, so it keeps that
    report's row semantics: the NULL category row holds respondents without
    purchases together with buyers of uncategorised lines, and a NULL band
    has no segment totals and so no penetration.
    """
    return report.select(
        "demo_band",
        "category",
        "metric",
        "users",
        "base_users",
        F.when(F.col("base_users") != 0, F.col("users").cast("double") / F.col("base_users")).alias("penetration"),
    )


def segment_category_index(report: DataFrame) -> DataFrame:
    """Category share within a segment against its share among all joined rows.

    Every joined row is in exactly one band of a metric, so the overall shares
    are sums over the metric's bands in the report itself.
    """
    in_category = F.sum("purchases").over(Window.partitionBy("metric", "category"))
    overall = in_category / F.sum("purchases").over(Window.partitionBy("metric"))
    share = F.when(F.col("base_purchases") != 0, F.col("purchases").cast("double") / F.col("base_purchases"))
    return report.select(
        "demo_band", "category", "metric",
        share.alias("purchase_share"),
        overall.cast("double").alias("overall_share"),
    ).withColumn("purchase_index", F.col("purchase_share") / F.col("overall_share"))


def segment_daily_activity(survey: DataFrame, purchases: DataFrame) -> DataFrame:
    """Measures per segment and order date; non-buyers fall on the NULL date."""
    return segment_measures_by(survey, purchases, ("order_date",)).select(
        "metric", "demo_band", "order_date", "users", "purchases", "total_spend"
    )


def segment_totals_by_year(survey: DataFrame, purchases: DataFrame) -> DataFrame:
    """Measures per segment and order year; non-buyers fall in the NULL year."""
    return segment_measures_by(survey, purchases, ("order_year",)).select(
        "metric", "demo_band", "order_year", "users", "purchases", "total_spend"
    )


def segment_prime_day(survey: DataFrame, purchases: DataFrame) -> DataFrame:
    """Measures per segment on promotion days against other days.

    Survey rows without purchases have a NULL flag and form their own group.
    """
    return segment_measures_by(survey, purchases, ("amazon_prime_day",)).select(
        "metric", "demo_band", "amazon_prime_day", "users", "purchases", "total_spend"
    )


def segment_crosstab(survey: DataFrame, purchases: DataFrame, dimensions: Mapping[str, Column] | None = None) -> DataFrame:
    """Measures for every pair of bands from two different dimensions.

    Pairs are unordered, ``metric_a`` before ``metric_b`` alphabetically.
    """
    dims = ensure_dimensions(dimensions)
    names = sorted(dims)
    reduced = reduce_purchases(purchases)
    pairs = [
        F.struct(
            F.lit(a).alias("metric_a"), dims[a].alias("band_a"),
            F.lit(b).alias("metric_b"), dims[b].alias("band_b"),
        )
        for i, a in enumerate(names)
        for b in names[i + 1:]
    ]
    return band_measures(survey, reduced, pairs)


def segment_share_of_wallet(
    survey: DataFrame, purchases: DataFrame, dimensions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Each segment's share of the category spend of all surveyed buyers.

    Unlike the reports above, a buyer counts once per segment: survey rows
    are reduced to distinct (buyer, metric, band) before the join, so a
    response ID repeated in the survey does not multiply its purchases, and
    respondents without purchases add nothing. Only lines of buyers present
    in the survey count; uncategorised lines form the NULL category. A buyer
    whose repeated survey rows give different answers sits in each of those
    bands, so one metric's shares can add up to more than one.

    Purchases are reduced per (buyer, category) on the map side first, so a
    buyer holding a large share of all lines becomes one row per category
    before the join. The category denominators come out of the same join
    and aggregation, as one extra band holding every surveyed buyer once,
    so the purchase lines are scanned a single time.
    """
    dims = ensure_dimensions(dimensions)
    every_buyer = {**dims, _ALL_SURVEYED: F.lit(None).cast("string")}
    bands = unpivot_bands(survey.where(F.col(ID).isNotNull()), every_buyer, [ID]).distinct()
    # One row per (buyer, metric, band, category), so a plain row count is
    # the exact number of distinct buyers.
    per_segment = (
        bands.join(reduce_purchases(purchases, ("category",)), ID)
        .groupBy("metric", "demo_band", "category")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum(ROWS).alias("purchases"),
            F.sum(SPEND).alias("total_spend"),
        )
    )
    overall = F.col("metric") == F.lit(_ALL_SURVEYED)
    by_category = Window.partitionBy("category")
    with_totals = per_segment.select(
        "*",
        F.max(F.when(overall, F.col("users"))).over(by_category).alias("category_users"),
        F.max(F.when(overall, F.col("total_spend"))).over(by_category).alias("category_spend"),
    ).where(~overall)
    return with_totals.select(
        "metric",
        "demo_band",
        "category",
        "users",
        "purchases",
        "total_spend",
        "category_users",
        "category_spend",
        (F.col("users").cast("double") / F.col("category_users")).alias("user_share"),
        F.when(
            F.col("category_spend") != 0,
            F.col("total_spend").cast("double") / F.col("category_spend").cast("double"),
        ).alias("spend_share"),
    )


def top_categories_by_segment(detail: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the most purchase rows in each segment.

    Ties go to the category first in code-point order. The rank filter lets
    Spark keep a running top-k per task before the shuffle.
    """
    w = Window.partitionBy("metric", "demo_band").orderBy(F.col("purchases").desc(), F.col("category").asc())
    ranked = detail.where(F.col("category").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "metric", "demo_band", "rank", "category", "purchases", "total_spend"
    )


def question_segment_totals(
    survey: DataFrame, purchases: DataFrame, questions: Sequence[str]
) -> DataFrame:
    """Measures for every answer of every listed survey question.

    Answers are taken whole as strings (booleans as 'true'/'false'); a
    NULL answer is a group.
    """
    reduced = reduce_purchases(purchases)
    answers = [F.struct(F.lit(q).alias("column_name"), F.col(f"`{q}`").cast("string").alias("answer")) for q in questions]
    return band_measures(survey, reduced, answers)


def respondent_demographic_summary(survey: DataFrame, summary: DataFrame) -> DataFrame:
    """Every survey row's seven answers beside its buyer summary.

    Survey rows, copies and NULL IDs included, are preserved; the summary
    holds one row per ID, so the join does not multiply rows.
    """
    dims = [
        "q_demos_age", "q_demos_hispanic", "q_demos_race", "q_demos_education",
        "q_demos_income", "q_demos_gender", "q_demos_state",
    ]
    s = summary.where(F.col(ID).isNotNull()).select(
        F.col(ID).alias("__sid"), "purchases", "total_spend", "first_order_date", "last_order_date"
    )
    joined = survey.select(ID, *dims).join(s, F.col(ID) == F.col("__sid"), "left")
    return joined.select(ID, *dims, "purchases", "total_spend", "first_order_date", "last_order_date")


def branch_reconciliation(survey: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase rows and spend per order year before and after the survey join.

    Each purchase with a non-NULL ID counts once per survey row carrying the
    ID, so missing buyers add nothing and repeated IDs add several times.
    """
    before = purchases.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("purchases_all"), F.sum("total_spend").alias("spend_all")
    )
    copies = survey.where(F.col(ID).isNotNull()).groupBy(ID).agg(F.count(F.lit(1)).alias("__copies"))
    reduced = reduce_purchases(purchases, ("order_year",))
    after = (
        reduced.join(copies, ID, "inner")
        .groupBy("order_year")
        .agg(
            F.sum(F.col(ROWS) * F.col("__copies")).alias("purchases_joined"),
            F.sum(F.col(SPEND) * F.col("__copies")).cast("decimal(38,2)").alias("spend_joined"),
        )
        .withColumnRenamed("order_year", "__year")
    )
    joined = before.join(after, before["order_year"].eqNullSafe(after["__year"]), "left")
    return joined.select(
        "order_year",
        "purchases_all",
        F.coalesce(F.col("purchases_joined"), F.lit(0)).cast("long").alias("purchases_joined"),
        "spend_all",
        "spend_joined",
    )


# Reference SQL (DuckDB dialect): the segment reports as plain GROUP BY and
# UNION ALL over the materialised survey-purchase join, one branch per
# dimension; the tests compare the reduced-then-joined plans against it.

_JOINED = f"WITH respondent_purchases AS ({RESPONDENT_PURCHASES_SQL})"

# Band expression of each dimension in SQL, in reporting order.
_SQL_BANDS = (
    ("age", "q_demos_age"),
    ("hispanic", "CASE WHEN q_demos_hispanic = true THEN 'yes' ELSE 'no' END"),
    ("race", "q_demos_race"),
    ("education", "q_demos_education"),
    ("income", "q_demos_income"),
    ("gender", "q_demos_gender"),
    ("state", "q_demos_state"),
)

_MEASURES_SQL = (
    "count(DISTINCT survey_responseid) AS users, count(*) AS purchases, "
    "sum(total_spend) AS total_spend"
)


def _branches(select_keys: str, group_keys: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {select_keys.format(band=band, metric=metric)}, {_MEASURES_SQL} "
        f"FROM respondent_purchases GROUP BY {group_keys}"
        for metric, band in _SQL_BANDS
    )


SEGMENT_TOTALS_SQL = f"""{_JOINED}
{_branches("{band} AS demo_band, '{metric}' AS metric", "1, 2")}
"""

SEGMENT_CATEGORIES_SQL = f"""{_JOINED}
{_branches("{band} AS demo_band, category, '{metric}' AS metric", "1, 2, 3")}
"""

_BANDED_SQL = "\nUNION ALL\n".join(
    f"SELECT *, {band} AS demo_band, '{metric}' AS metric FROM respondent_purchases" for metric, band in _SQL_BANDS
)

# One pass gives each band's categories and its total; an unanswered question has no total to compare with.
_REPORT_CTES = f"""grouped AS (
  SELECT demo_band, category, metric, grouping(category) AS is_total, {_MEASURES_SQL}
  FROM ({_BANDED_SQL})
  GROUP BY GROUPING SETS ((metric, demo_band, category), (metric, demo_band))
),
compared AS (
  SELECT *, first_value(struct_pack(u := users, p := purchases, s := total_spend))
              OVER (PARTITION BY metric, demo_band ORDER BY is_total DESC) AS total
  FROM grouped
),
report AS (
  SELECT demo_band, category, metric, users, purchases, total_spend,
         CASE WHEN demo_band IS NOT NULL THEN total.u END AS base_users,
         CASE WHEN demo_band IS NOT NULL THEN total.p END AS base_purchases,
         CASE WHEN demo_band IS NOT NULL THEN total.s END AS base_total_spend
  FROM compared
  WHERE is_total = 0
)"""

CATEGORY_BY_SEGMENT_SQL = f"""{_JOINED},
{_REPORT_CTES}
SELECT * FROM report
"""

SEGMENT_CATEGORY_SHARE_SQL = f"""
WITH report AS ({CATEGORY_BY_SEGMENT_SQL})
SELECT demo_band, category, metric, purchases, base_purchases,
       CASE WHEN base_purchases <> 0 THEN CAST(purchases AS DOUBLE) / base_purchases END AS purchase_share,
       CASE WHEN base_total_spend <> 0 THEN CAST(total_spend AS DOUBLE) / CAST(base_total_spend AS DOUBLE) END AS spend_share
FROM report
"""

SEGMENT_CATEGORY_PENETRATION_SQL = f"""
WITH report AS ({CATEGORY_BY_SEGMENT_SQL})
SELECT demo_band, category, metric, users, base_users,
       CASE WHEN base_users <> 0 THEN CAST(users AS DOUBLE) / base_users END AS penetration
FROM report
"""

SEGMENT_CATEGORY_INDEX_SQL = f"""{_JOINED},
{_REPORT_CTES},
overall AS (
  SELECT category,
         CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM respondent_purchases) AS overall_share
  FROM respondent_purchases GROUP BY category
)
SELECT r.demo_band, r.category, r.metric,
       CAST(r.purchases AS DOUBLE) / r.base_purchases AS purchase_share,
       o.overall_share,
       (CAST(r.purchases AS DOUBLE) / r.base_purchases) / o.overall_share AS purchase_index
FROM report AS r
LEFT JOIN overall AS o ON r.category IS NOT DISTINCT FROM o.category
"""

SEGMENT_DAILY_ACTIVITY_SQL = f"""{_JOINED}
{_branches("'{metric}' AS metric, {band} AS demo_band, order_date", "1, 2, 3")}
"""

SEGMENT_TOTALS_BY_YEAR_SQL = f"""{_JOINED}
{_branches("'{metric}' AS metric, {band} AS demo_band, order_year", "1, 2, 3")}
"""

SEGMENT_PRIME_DAY_SQL = f"""{_JOINED}
{_branches("'{metric}' AS metric, {band} AS demo_band, amazon_prime_day", "1, 2, 3")}
"""

SEGMENT_CROSSTAB_SQL = f"""{_JOINED}
""" + "\nUNION ALL\n".join(
    f"SELECT '{ma}' AS metric_a, {ba} AS band_a, '{mb}' AS metric_b, {bb} AS band_b, {_MEASURES_SQL} "
    f"FROM respondent_purchases GROUP BY 1, 2, 3, 4"
    for ma, ba in sorted(_SQL_BANDS)
    for mb, bb in sorted(_SQL_BANDS)
    if ma < mb
)

TOP_CATEGORIES_BY_SEGMENT_SQL = f"""
WITH detail AS ({SEGMENT_CATEGORIES_SQL}),
ranked AS (
  SELECT metric, demo_band, category, purchases, total_spend,
         row_number() OVER (PARTITION BY metric, demo_band ORDER BY purchases DESC, category ASC) AS rank
  FROM detail WHERE category IS NOT NULL
)
SELECT metric, demo_band, CAST(rank AS INTEGER) AS rank, category, purchases, total_spend
FROM ranked WHERE rank <= 5
"""

RESPONDENT_DEMOGRAPHIC_SUMMARY_SQL = f"""
WITH summary AS ({RESPONDENT_SUMMARY_SQL})
SELECT s.survey_responseid, s.q_demos_age, s.q_demos_hispanic, s.q_demos_race,
       s.q_demos_education, s.q_demos_income, s.q_demos_gender, s.q_demos_state,
       m.purchases, m.total_spend, m.first_order_date, m.last_order_date
FROM survey_responses AS s
LEFT JOIN summary AS m ON m.survey_responseid = s.survey_responseid
"""

BRANCH_RECONCILIATION_SQL = f"""{_JOINED},
stage_purchases AS ({STAGE_PURCHASES_SQL}),
all_rows AS (
  SELECT order_year, count(*) AS purchases_all, sum(total_spend) AS spend_all
  FROM stage_purchases GROUP BY order_year
),
joined_rows AS (
  SELECT order_year, count(*) AS purchases_joined, sum(total_spend) AS spend_joined
  FROM respondent_purchases
  WHERE survey_responseid IN (SELECT survey_responseid FROM stage_purchases)
  GROUP BY order_year
)
SELECT a.order_year, a.purchases_all, coalesce(j.purchases_joined, 0) AS purchases_joined,
       a.spend_all, j.spend_joined
FROM all_rows AS a
LEFT JOIN joined_rows AS j ON a.order_year IS NOT DISTINCT FROM j.order_year
"""

_SURVEY_BANDS_SQL = "\nUNION ALL\n".join(
    f"SELECT survey_responseid, '{metric}' AS metric, {band} AS demo_band "
    f"FROM survey_responses WHERE survey_responseid IS NOT NULL"
    for metric, band in _SQL_BANDS
)

SEGMENT_SHARE_OF_WALLET_SQL = f"""
WITH stage_purchases AS ({STAGE_PURCHASES_SQL}),
bands AS (SELECT DISTINCT * FROM ({_SURVEY_BANDS_SQL})),
lines AS (
  SELECT * FROM stage_purchases
  WHERE survey_responseid IN (SELECT survey_responseid FROM survey_responses WHERE survey_responseid IS NOT NULL)
),
per_segment AS (
  SELECT b.metric, b.demo_band, l.category,
         count(DISTINCT l.survey_responseid) AS users, count(*) AS purchases, sum(l.total_spend) AS total_spend
  FROM bands AS b JOIN lines AS l ON b.survey_responseid = l.survey_responseid
  GROUP BY 1, 2, 3
),
per_category AS (
  SELECT category, count(DISTINCT survey_responseid) AS category_users, sum(total_spend) AS category_spend
  FROM lines GROUP BY 1
)
SELECT s.*, c.category_users, c.category_spend,
       CAST(s.users AS DOUBLE) / c.category_users AS user_share,
       CASE WHEN c.category_spend <> 0 THEN CAST(s.total_spend AS DOUBLE) / CAST(c.category_spend AS DOUBLE) END AS spend_share
FROM per_segment AS s JOIN per_category AS c ON s.category IS NOT DISTINCT FROM c.category
"""
