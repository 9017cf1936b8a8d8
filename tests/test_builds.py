"""Build runs: schema checks stop a run before writing; reruns and stops never mix tables."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from basketry.plans import builds, reports
from basketry.sources.schemas import SchemaError
from basketry.sources.tables import publish_table, publish_tables

from compare import normalize_rows


def _rows(df):
    return normalize_rows(df.collect())


@pytest.fixture()
def bad_dir(spark, sf001, tmp_path):
    """A data folder whose purchase lines lack the Quantity column."""
    folder = tmp_path / "bad"
    lines = reports.raw_lines(spark, sf001).drop("Quantity")
    lines.coalesce(1).write.parquet(str(folder / "purchase_lines.parquet"))
    reports.staged_survey(spark, sf001).write.parquet(str(folder / "survey_responses.parquet"))
    return str(folder)


def test_ingest_rejects_missing_column_without_writing(spark, bad_dir, tmp_path):
    root = tmp_path / "store"
    with pytest.raises(SchemaError, match="Quantity"):
        builds.run_purchases_ingest(spark, bad_dir, store_root=str(root))
    assert not root.exists()
    with pytest.raises(SchemaError):
        builds.run_full_refresh(spark, bad_dir, store_root=str(tmp_path / "full"))
    assert not (tmp_path / "full").exists()


def test_ingest_rejects_mistyped_column(spark, sf001, tmp_path):
    folder = tmp_path / "typed"
    lines = reports.raw_lines(spark, sf001).withColumn("order_date", F.col("order_date").cast("string"))
    lines.write.parquet(str(folder / "purchase_lines.parquet"))
    with pytest.raises(SchemaError, match="order_date"):
        builds.run_purchases_ingest(spark, str(folder), store_root=str(tmp_path / "store"))


def test_survey_ingest_keeps_unknown_columns(spark, sf001, tmp_path):
    stored = builds.run_survey_ingest(spark, sf001, store_root=str(tmp_path / "s"))
    raw = reports.staged_survey(spark, sf001)
    assert stored.columns == raw.columns
    assert _rows(stored) == _rows(raw)


def test_full_refresh_rerun_and_interrupted_run(spark, sf001, tmp_path):
    root = str(tmp_path / "full")
    first = {r["model"]: (r["materialization"], r["row_count"]) for r in builds.run_full_refresh(spark, sf001, root).collect()}
    assert len(first) == 9
    assert sum(1 for m, _ in first.values() if m == "table") == 4
    assert first["daily_activity"][1] == reports.daily_activity_report(spark, sf001).count()
    stored = spark.table("category_by_segment")
    before = _rows(stored)

    # A run that stops while it writes leaves the table as it was.
    failing = stored.withColumn("users", F.when(F.col("users") > 3, F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("users")))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_table(failing, "category_by_segment", root)
    assert _rows(spark.table("category_by_segment")) == before

    again = {r["model"]: (r["materialization"], r["row_count"]) for r in builds.run_full_refresh(spark, sf001, root).collect()}
    assert again == first
    assert _rows(spark.table("category_by_segment")) == before == _rows(stored)
    assert before == _rows(reports.category_by_segment_report(spark, sf001))


def test_segment_report_build_returns_written_report(spark, sf001, tmp_path):
    written = builds.run_segment_report_build(spark, sf001, store_root=str(tmp_path / "seg"))
    assert _rows(written) == _rows(reports.category_by_segment_report(spark, sf001))
    joined = spark.table("respondent_purchases")
    assert joined.count() == reports.respondent_purchases_report(spark, sf001).count()


def test_purchase_summaries_build(spark, sf001, tmp_path):
    counts = {r["model"]: r["row_count"] for r in builds.run_purchase_summaries_build(spark, sf001, str(tmp_path / "p")).collect()}
    assert counts["respondent_summary"] == reports.respondent_summary_report(spark, sf001).count()
    assert spark.table("respondent_summary").count() == counts["respondent_summary"]
    for name, report in (("daily_activity", reports.daily_activity_report), ("category_by_year", reports.category_by_year_report)):
        assert _rows(spark.table(name)) == _rows(report(spark, sf001))
        assert counts[name] == spark.table(name).count()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_named_build_publishes_every_model(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    told = builds.run_named_warehouse_build(spark, data, str(tmp_path / "named")).collect()
    models = {name: getattr(reports, f"{name}_report")(spark, data) for name in (
        "stage_purchases", "stage_survey", "respondent_summary", "respondent_purchases", "segment_totals",
        "segment_categories", "daily_activity", "category_by_year", "category_by_segment",
    )}
    assert {r["model"] for r in told} == models.keys()
    for name, expected in models.items():
        published, columns = spark.table(name), sorted((r for r in told if r["model"] == name), key=lambda r: r["position"])
        rows = published.collect()
        assert normalize_rows(rows) == _rows(expected)
        assert [(r["column_name"], r["data_type"]) for r in columns] == expected.dtypes == published.dtypes
        assert [r["null_count"] for r in columns] == [sum(row[i] is None for row in rows) for i in range(len(columns))]
        assert {r["row_count"] for r in columns} == {len(rows)}
        assert {r["materialization"] for r in columns} == {"table" if name in builds.STORED_MODELS else "view"}
    assert _rows(builds.build_warehouse(spark, store_root=str(tmp_path / "again"))) == normalize_rows(told)


def test_published_tables_replace_views_and_other_tables(spark, tmp_path):
    spark.range(7).createOrReplaceTempView("numbers")
    first = publish_table(spark.range(3), "numbers", str(tmp_path))
    second = publish_tables({"numbers": first.selectExpr("id", "id as again"), "others": spark.range(2)}, str(tmp_path))
    assert spark.table("numbers").columns == ["id", "again"]
    assert (first.count(), second["numbers"].count(), spark.table("others").count()) == (3, 3, 2)
    assert publish_tables({}) == {}
