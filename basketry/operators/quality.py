"""Data-quality checks and profiles.

A check returns the offending rows and passes when there are none. The
three column tests (purchase ID not NULL, survey ID unique, survey ID not
NULL) are also summarised by :func:`data_tests`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import normalized_label
from basketry.functions.measures import ID
from basketry.functions.rows import deal_rows
from basketry.operators.staging import JOINED_PURCHASE_COLUMNS, STAGE_PURCHASES_SQL, STAGED_PURCHASE_COLUMNS
from basketry.sources.schemas import PURCHASE_COLUMNS


def null_violations(df: DataFrame, key: str = ID) -> DataFrame:
    """Rows whose ``key`` is NULL, all columns kept, copies kept.

    An empty string is a value, not NULL.
    """
    return df.where(F.col(key).isNull())


def duplicate_keys(df: DataFrame, key: str = ID) -> DataFrame:
    """Non-NULL keys carried by two or more rows, with how many rows carry each."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def data_tests(purchases: DataFrame, survey: DataFrame, key: str = ID) -> DataFrame:
    """The three column tests with their failing counts and pass/fail status."""
    purchase_nulls = purchases.select(
        F.lit("not_null").alias("test"),
        F.lit("stage_purchases").alias("model"),
        F.lit(key).alias("column_name"),
        F.count_if(F.col(key).isNull()).alias("failures"),
    )
    survey_unique = duplicate_keys(survey, key).select(
        F.lit("unique").alias("test"),
        F.lit("stage_survey").alias("model"),
        F.lit(key).alias("column_name"),
        F.count(F.lit(1)).alias("failures"),
    )
    survey_nulls = survey.select(
        F.lit("not_null").alias("test"),
        F.lit("stage_survey").alias("model"),
        F.lit(key).alias("column_name"),
        F.count_if(F.col(key).isNull()).alias("failures"),
    )
    tests = purchase_nulls.unionByName(survey_unique).unionByName(survey_nulls)
    return tests.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def profile(df: DataFrame, times: str | None = None) -> DataFrame:
    """Row, NULL and distinct non-NULL value counts for every column.

    Each row is unpivoted into (column, value-as-string) pairs and reduced
    per pair map-side before the shuffle, so a column with few distinct
    values costs little whatever the row count. Strings compare exactly as
    stored; decimals and dates compare by value through their canonical
    string form, and timestamps as instants, whatever the session's time zone.
    Column ``times``, if named, says how many rows each row stands for.
    """
    names = [c for c in df.columns if c != times]
    rows = F.lit(1) if times is None else F.col(times)

    def written(name: str) -> Column:
        value = F.col(f"`{name}`")
        return (F.unix_micros(value) if isinstance(df.schema[name].dataType, T.TimestampType) else value).cast("string")

    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("pos"), written(c).alias("value"))
                for i, c in enumerate(names)
            ]
        )
    )
    per_value = (
        df.select(pairs.alias("p"), rows.alias("n"))
        .groupBy("p.pos", "p.value")
        .agg(F.sum("n").alias("n"))
    )
    per_column = per_value.groupBy("pos").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_values"),
    )
    lookup = F.create_map(*[x for i, c in enumerate(names) for x in (F.lit(i), F.lit(c))])
    return per_column.select(
        lookup[F.col("pos")].alias("column_name"),
        F.col("row_count").cast("long"),
        F.col("null_count").cast("long"),
        F.col("distinct_values").cast("long"),
    )


def respondent_purchases_profile(survey: DataFrame, purchases: DataFrame) -> DataFrame:
    """The profile of the survey-purchase join, without building the join.

    A survey row stands for as many joined rows as its buyer has lines, at
    least one; a line for as many as there are survey rows with its ID. So the
    wide survey columns are profiled per respondent and not per line.
    """
    lines = purchases.where(F.col(ID).isNotNull()).groupBy(F.col(ID).alias("__buyer")).agg(F.count(F.lit(1)).alias("__lines"))
    answers = survey.join(lines, survey[ID] == lines["__buyer"], "left").drop("__buyer")
    copies = survey.where(F.col(ID).isNotNull()).groupBy(F.col(ID).alias("__buyer")).agg(F.count(F.lit(1)).alias("__times"))
    matched = purchases.join(copies, purchases[ID] == copies["__buyer"]).select(*JOINED_PURCHASE_COLUMNS, "__times")
    # Respondents without lines have NULL in every purchase column.
    nulls = [F.lit(None).cast(purchases.schema[c].dataType).alias(c) for c in JOINED_PURCHASE_COLUMNS]
    unmatched = answers.where(F.col("__lines").isNull()).agg(F.count(F.lit(1)).alias("__times")).where("__times > 0")
    weighted = answers.withColumn("__times", F.coalesce("__lines", F.lit(1))).drop("__lines")
    return profile(weighted, "__times").unionByName(profile(matched.unionByName(unmatched.select(*nulls, "__times")), "__times"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Complete rows occurring two or more times (NULL equal to NULL), with counts."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return (
        deal_rows(df, *cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def category_variants(raw_lines: DataFrame, column: str = "Category") -> DataFrame:
    """Normal forms of category labels reached by two or more raw spellings."""
    per_label = (
        raw_lines.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_label.groupBy(normalized_label(F.col("label")).alias("normalized_label"))
        .agg(
            F.sort_array(F.collect_list("label")).alias("spellings"),
            F.sum("n").alias("rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def schema_drift(
    spark: SparkSession,
    purchases: DataFrame,
    survey: DataFrame,
    codebook: DataFrame,
) -> DataFrame:
    """Expected-but-missing and present-but-undocumented input columns.

    The expected survey columns are the key plus every question in the
    codebook, which has one row per question and does not grow, so its names
    are read to the driver like a schema.
    """
    expected_purchases = [name for name, _ in PURCHASE_COLUMNS]
    questions = [r["column_name"] for r in codebook.select("column_name").collect()]
    expected_survey = [ID, *[q for q in questions if q.lower() != ID]]
    rows = _drift_rows("purchase_lines", expected_purchases, purchases.columns)
    rows += _drift_rows("survey_responses", expected_survey, survey.columns)
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("status", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _drift_rows(table: str, expected: Sequence[str], actual: Sequence[str]) -> list[tuple]:
    expected_lower = {e.lower() for e in expected}
    actual_lower = {a.lower() for a in actual}
    rows = [(table, e, "missing") for e in expected if e.lower() not in actual_lower]
    rows += [(table, a, "extra") for a in actual if a.lower() not in expected_lower]
    return rows


def survey_answer_counts(survey: DataFrame, codebook_rows: Sequence) -> DataFrame:
    """Rows per answer of every codebook question, flagged if the form offers it.

    ``codebook_rows`` are the collected codebook rows (one per question);
    each question's metric and offered answers become literals of the plan.
    """
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r["column_name"]).alias("column_name"),
                    F.lit(r["metric"]).cast("string").alias("metric"),
                    F.col(f"`{r['column_name']}`").cast("string").alias("answer"),
                    F.array(*[F.lit(o) for o in r["answer_options"]]).cast("array<string>").alias("options"),
                )
                for r in codebook_rows
            ]
        )
    )
    long = survey.select(stacked.alias("q")).select("q.*")
    counted = long.groupBy("column_name", "metric", "answer").agg(
        F.count(F.lit(1)).alias("respondents"), F.first("options").alias("options")
    )
    return counted.select(
        "column_name",
        "metric",
        "answer",
        "respondents",
        F.when(F.col("answer").isNotNull(), F.array_contains("options", F.col("answer"))).alias("listed"),
    )


def race_option_counts(survey: DataFrame, column: str = "q_demos_race") -> DataFrame:
    """Respondents choosing each race option, alone or with others.

    The multi-select answer is split at commas, pieces trimmed, empty pieces
    dropped. ``multi_respondents`` counts those with a row choosing two or
    more distinct options.
    """
    options = F.filter(
        F.transform(F.split(F.col(column), ","), lambda s: F.regexp_replace(s, r"^\s+|\s+$", "")),
        lambda s: s != "",
    )
    rows = survey.where(F.col(ID).isNotNull() & F.col(column).isNotNull()).select(
        ID, F.array_distinct(options).alias("opts")
    )
    exploded = rows.select(
        ID, (F.size("opts") >= 2).alias("multi"), F.explode("opts").alias("race_option")
    )
    return exploded.groupBy("race_option").agg(
        F.count_distinct(ID).alias("respondents"),
        F.count_distinct(F.when(F.col("multi"), F.col(ID))).alias("multi_respondents"),
    )


# Reference SQL (DuckDB dialect) for the checks and profiles.

_STAGED = f"WITH stage_purchases AS ({STAGE_PURCHASES_SQL})"

PURCHASES_MISSING_RESPONDENT_SQL = f"""{_STAGED}
SELECT * FROM stage_purchases WHERE survey_responseid IS NULL
"""

SURVEY_DUPLICATE_KEYS_SQL = """
SELECT survey_responseid, count(*) AS n_rows
FROM survey_responses WHERE survey_responseid IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

SURVEY_MISSING_KEYS_SQL = "SELECT * FROM survey_responses WHERE survey_responseid IS NULL"

DATA_TESTS_RUN_SQL = f"""{_STAGED},
tests AS (
  SELECT 'not_null' AS test, 'stage_purchases' AS model, 'survey_responseid' AS column_name,
         count(*) FILTER (WHERE survey_responseid IS NULL) AS failures
  FROM stage_purchases
  UNION ALL
  SELECT 'unique', 'stage_survey', 'survey_responseid', count(*)
  FROM (SELECT survey_responseid FROM survey_responses WHERE survey_responseid IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'not_null', 'stage_survey', 'survey_responseid',
         count(*) FILTER (WHERE survey_responseid IS NULL)
  FROM survey_responses
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM tests
"""

PURCHASES_PROFILE_SQL = f"""{_STAGED}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_values FROM stage_purchases"
    for c in STAGED_PURCHASE_COLUMNS
)

DUPLICATE_PURCHASE_ROWS_SQL = """
SELECT order_date, purchase_price_per_unit, Quantity, shipping_address_state, Title,
       asin_isbn_product_code, Category, survey_responseid, ingested_at, count(*) AS n_copies
FROM purchase_lines
GROUP BY ALL
HAVING count(*) >= 2
"""

CATEGORY_VARIANTS_SQL = r"""
WITH labels AS (
  SELECT Category AS label, count(*) AS n FROM purchase_lines
  WHERE Category IS NOT NULL GROUP BY 1
)
SELECT replace(lower(regexp_replace(label, '^\s+|\s+$', '', 'g')), ' ', '_') AS normalized_label,
       list_sort(list(label)) AS spellings,
       CAST(sum(n) AS BIGINT) AS rows
FROM labels
GROUP BY 1
HAVING count(*) >= 2
"""

RACE_OPTION_COUNTS_SQL = r"""
WITH answers AS (
  SELECT survey_responseid,
         list_distinct(list_filter(
           list_transform(string_split(q_demos_race, ','),
                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda x: x <> '')) AS opts
  FROM survey_responses
  WHERE survey_responseid IS NOT NULL AND q_demos_race IS NOT NULL
),
chosen AS (
  SELECT survey_responseid, len(opts) >= 2 AS multi, unnest(opts) AS race_option FROM answers
)
SELECT race_option,
       count(DISTINCT survey_responseid) AS respondents,
       count(DISTINCT CASE WHEN multi THEN survey_responseid END) AS multi_respondents
FROM chosen
GROUP BY 1
"""
