"""Reports without reference SQL, checked against brute-force versions over sf0.01 and odd rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyspark.sql.functions as F
import pytest

from basketry.operators import buyers
from basketry.plans import reports

from compare import normalize_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_question_segment_totals_sum_to_join_rows(spark, data_dir):
    result = reports.question_segment_totals_report(spark, data_dir)
    joined_rows = reports.respondent_purchases_report(spark, data_dir).count()
    sums = {r["column_name"]: r["p"] for r in result.groupBy("column_name").agg(F.sum("purchases").alias("p")).collect()}
    questions = [r["column_name"] for r in reports.codebook_rows(spark, data_dir)]
    assert set(sums) == set(questions)
    assert set(sums.values()) == {joined_rows}
    # The age question equals the age rows of the segment totals.
    age = result.where("column_name = 'q_demos_age'").select(
        F.col("answer").alias("demo_band"), "users", "purchases", "total_spend")
    seg = reports.segment_totals_report(spark, data_dir).where("metric = 'age'").drop("metric")
    assert normalize_rows(age.collect()) == normalize_rows(seg.select(age.columns).collect())


def test_survey_answer_counts_brute_force(spark, data_dir):
    result = reports.survey_answer_counts_report(spark, data_dir)
    survey = pd.read_parquet(f"{data_dir}/survey_responses.parquet")
    codebook = pd.read_parquet(f"{data_dir}/survey_codebook.parquet")
    expected = []
    for _, q in codebook.iterrows():
        col = survey[q["column_name"]]
        values = col.map(lambda v: None if pd.isna(v) else ("true" if v is True else "false" if v is False else v))
        for answer, n in values.value_counts(dropna=False).items():
            answer = None if pd.isna(answer) else answer
            listed = None if answer is None else answer in list(q["answer_options"])
            expected.append((q["column_name"], q["metric"], answer, int(n), listed))
    assert normalize_rows(result.collect()) == normalize_rows(expected)


def _profile_brute(df: pd.DataFrame):
    return [(c, len(df), int(df[c].isna().sum()), int(df[c].dropna().astype(str).nunique())) for c in df.columns]


def test_survey_profile_brute_force(spark, data_dir):
    result = reports.survey_profile_report(spark, data_dir)
    survey = pd.read_parquet(f"{data_dir}/survey_responses.parquet")
    assert normalize_rows(result.collect()) == normalize_rows(_profile_brute(survey))


def test_schema_drift_reports_missing_columns(spark, data_dir):
    from basketry.operators.quality import schema_drift

    lines, survey = reports.raw_lines(spark, data_dir), reports.staged_survey(spark, data_dir)
    codebook = spark.createDataFrame([("q_never_asked",)], "column_name string")
    rows = schema_drift(spark, lines.drop("Title"), survey.select("survey_responseid"), codebook).collect()
    missing = {(r["table_name"], r["column_name"]) for r in rows if r["status"] == "missing"}
    assert missing == {("purchase_lines", "Title"), ("survey_responses", "q_never_asked")}


def test_schema_drift_reports_nothing_on_matching_tables(spark, data_dir):
    rows = reports.schema_drift_check_report(spark, data_dir).collect()
    # recorded_at is present in the survey but not among the documented questions.
    assert {(r["table_name"], r["column_name"], r["status"]) for r in rows} == {
        ("purchase_lines", "ingested_at", "extra"),
        ("survey_responses", "recorded_at", "extra"),
    }


def _within(est, exact):
    if exact < 20:
        return abs(est - exact) <= 1
    return abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize(
    "approx_name, exact_name, keys",
    [
        ("approx_daily_users", "daily_activity", ["order_date"]),
        ("approx_segment_users", "segment_totals", ["metric", "demo_band"]),
    ],
)
def test_approx_users_within_bounds(spark, data_dir, approx_name, exact_name, keys):
    approx = getattr(reports, f"{approx_name}_report")(spark, data_dir)
    exact = getattr(reports, f"{exact_name}_report")(spark, data_dir)
    a = approx.alias("a").join(exact.alias("e"), [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys])
    rows = a.select(F.col("a.users").alias("est"), F.col("e.users").alias("exact"),
                    (F.col("a.purchases") == F.col("e.purchases")).alias("same_rows")).collect()
    assert len(rows) == exact.count() == approx.count()
    assert all(r["same_rows"] for r in rows)
    ok = sum(_within(r["est"], r["exact"]) for r in rows)
    assert ok >= 0.95 * len(rows)
    assert all(abs(r["est"] - r["exact"]) <= max(1, 0.15 * r["exact"]) for r in rows)


def test_approx_quantiles_rank_error(spark, data_dir):
    result = {r["category"]: r for r in reports.approx_category_spend_quantiles_report(spark, data_dir).collect()}
    staged = reports.staged_purchases(spark, data_dir).where("total_spend IS NOT NULL")
    spends = staged.select("category", F.col("total_spend").cast("double").alias("s")).toPandas()
    for category, group in spends.groupby("category", dropna=False):
        key = None if pd.isna(category) else category
        row = result[key]
        values = group["s"].to_numpy()
        n = len(values)
        assert row["lines"] == n
        for f, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert (values < v).sum() <= (f + 0.01) * n
            assert (values <= v).sum() >= (f - 0.01) * n


def test_buyer_rfm_scores_brute_force(spark, data_dir):
    purchases = reports.staged_purchases(spark, data_dir)
    bounds = buyers.rfm_boundaries(buyers.buyer_activity(purchases)).first()
    result = reports.buyer_rfm_scores_report(spark, data_dir).toPandas().set_index("survey_responseid")
    lines = purchases.select("survey_responseid", "order_date", "total_spend").toPandas()
    lines = lines[lines["survey_responseid"].notna()]
    lines["spend"] = lines["total_spend"].map(lambda v: 0.0 if v is None else float(v))
    lines["day"] = lines["order_date"].map(lambda d: None if d is None else (d - dt.date(1970, 1, 1)).days)
    per_buyer = lines.groupby("survey_responseid").agg(
        last_day=("day", "max"), order_days=("order_date", "nunique"), spend=("spend", "sum"))
    assert set(result.index) == set(per_buyer.index)
    as_of = lines["day"].max()
    assert bounds["as_of_date"] == dt.date(1970, 1, 1) + dt.timedelta(days=int(as_of))

    # Each boundary sits near its quantile rank among the buyers.
    for column, key in (("last_day", "recency_bounds"), ("order_days", "frequency_bounds"), ("spend", "monetary_bounds")):
        values = per_buyer[column].dropna().to_numpy(dtype=float)
        for p, b in zip((0.2, 0.4, 0.6, 0.8), bounds[key]):
            assert (values < b).mean() <= p + 0.01 and (values <= b).mean() >= p - 0.01, (column, p, b)

    def score(value, bs):
        return 1 if pd.isna(value) else 1 + sum(b < value for b in bs)

    for buyer, row in per_buyer.iterrows():
        got = result.loc[buyer]
        r, f, m = (score(row["last_day"], bounds["recency_bounds"]), score(row["order_days"], bounds["frequency_bounds"]),
                   score(row["spend"], bounds["monetary_bounds"]))
        assert (got["recency_score"], got["frequency_score"], got["monetary_score"]) == (r, f, m), buyer
        assert got["rfm_cell"] == f"{r}{f}{m}"
        assert got["order_days"] == row["order_days"]
        assert float(got["total_spend"]) == pytest.approx(row["spend"])
        expected_recency = None if pd.isna(row["last_day"]) else int(as_of - row["last_day"])
        assert (None if pd.isna(got["recency_days"]) else int(got["recency_days"])) == expected_recency
