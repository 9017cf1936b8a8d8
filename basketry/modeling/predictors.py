"""Supervised models trained with Spark ML: income band from purchases, category from titles.

Both hold out a deterministic share of their training examples (by a hash
of the key, cut at an approximate quantile so the share holds at any size),
train on the rest, and report hold-out accuracy beside the majority-label
baseline.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import normalized_label
from basketry.functions.measures import ID

log = logging.getLogger(__name__)

UNLABELLED_INCOME = "Prefer not to say"


@dataclass(frozen=True)
class HoldoutReport:
    holdout_accuracy: float | None
    majority_share: float | None
    holdout_size: int
    training_size: int

    @property
    def passes(self) -> bool:
        return (
            self.holdout_accuracy is not None
            and self.majority_share is not None
            and self.holdout_accuracy > self.majority_share
        )


def holdout_flag(df: DataFrame, key: str, fraction: float = 0.3, seed: int = 17) -> DataFrame:
    """Add ``in_holdout``: true for about ``fraction`` of distinct keys, chosen by hash."""
    h = F.xxhash64(F.col(key), F.lit(seed)).cast("double")
    hashed = df.withColumn("__h", h)
    cut = hashed.approxQuantile("__h", [fraction], 0.001)
    threshold = cut[0] if cut else float("inf")
    return hashed.withColumn("in_holdout", F.col("__h") <= F.lit(threshold)).drop("__h")


# Income band from purchase history -------------------------------------------------

def income_labels(survey: DataFrame, allowed: list[str]) -> DataFrame:
    """Income band per ID from its latest survey row, trimmed; unlabelled dropped."""
    latest = survey.where(F.col(ID).isNotNull()).groupBy(ID).agg(
        F.max_by(F.regexp_replace("q_demos_income", r"^\s+|\s+$", ""), F.col("recorded_at")).alias("label")
    )
    return latest.where(F.col("label").isin(*allowed))


def median_prices(purchases: DataFrame) -> DataFrame:
    """Each buyer's median unit price, ``median``: the lowest that half of their priced lines don't exceed.

    Lines are counted per price first, so what is sorted for a buyer are prices, not lines.
    """
    priced = purchases.where(F.col("purchase_price_per_unit").isNotNull())
    per_price = priced.groupBy(ID, "purchase_price_per_unit").agg(F.count(F.lit(1)).alias("n"))
    of_buyer = Window.partitionBy(ID)
    cheapest_first = of_buyer.orderBy("purchase_price_per_unit").rowsBetween(Window.unboundedPreceding, 0)
    placed = per_price.withColumns({"up_to": F.sum("n").over(cheapest_first), "all": F.sum("n").over(of_buyer)})
    upper_half = placed.where(F.col("up_to") * 2 >= F.col("all"))
    return upper_half.groupBy(ID).agg(F.min("purchase_price_per_unit").cast("double").alias("median"))


def purchase_features(purchases: DataFrame, buckets: int = 16) -> DataFrame:
    """Numeric purchase profile per buyer: volume, spend, prices and category mix.

    The category mix is each buyer's spend share per hashed category bucket
    (labels normalised first), reduced per (buyer, bucket) before any
    per-buyer row is built, so a buyer with very many lines still yields
    one bounded row.
    """
    p = purchases.where(F.col(ID).isNotNull())
    spend = F.coalesce(F.col("total_spend").cast("double"), F.lit(0.0))
    totals = p.groupBy(ID).agg(
        F.log1p(F.count(F.lit(1))).alias("f_rows"),
        F.log1p(F.sum(spend)).alias("f_spend"),
        F.log1p(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double")).alias("f_qty"),
        F.log1p(F.coalesce(F.avg(F.col("purchase_price_per_unit").cast("double")), F.lit(0.0))).alias("f_price"),
        F.coalesce(F.avg(F.log1p(F.col("purchase_price_per_unit").cast("double"))), F.lit(0.0)).alias("f_log_price"),
    )
    medians = median_prices(p).select(ID, F.log1p("median").alias("f_median_price"))
    days = p.select(ID, "order_date").distinct().groupBy(ID).agg(F.log1p(F.count("order_date")).alias("f_days"))
    bucket = F.pmod(F.xxhash64(normalized_label(F.col("category"), "upper")), F.lit(buckets)).cast("int")
    per_category = p.groupBy(ID, "category").agg(F.sum(spend).alias("s"))
    per_bucket = per_category.groupBy(ID, bucket.alias("b")).agg(F.sum("s").alias("s"), F.count("category").alias("n"))
    mix = per_bucket.groupBy(ID).agg(
        F.map_from_entries(F.collect_list(F.struct("b", "s"))).alias("m"), F.log1p(F.sum("n")).alias("f_categories")
    )
    mix = mix.select(
        ID,
        "f_categories",
        F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)),
                    lambda i: F.coalesce(F.col("m")[i], F.lit(0.0))).alias("mix"),
    )
    mix = mix.select(
        ID,
        "f_categories",
        F.transform("mix", lambda x: x / F.greatest(F.aggregate("mix", F.lit(0.0), lambda a, y: a + y),
                                                    F.lit(1e-9))).alias("mix"),
    )
    numeric = ["f_rows", "f_spend", "f_qty", "f_price", "f_log_price", "f_median_price", "f_days", "f_categories"]
    joined = totals.join(days, ID).join(mix, ID).join(medians, ID, "left").fillna(0.0, "f_median_price")
    # Single columns: to learn the length of a vector column, the assembler would compute all features once more.
    shares = {f"mix_{i}": F.col("mix")[i] for i in range(buckets)}
    assembler = VectorAssembler(inputCols=[*numeric, *shares], outputCol="features")
    return assembler.transform(joined.withColumns(shares)).select(ID, "features")


def income_predictions(
    purchases: DataFrame, survey: DataFrame, income_options: list[str]
) -> tuple[DataFrame, HoldoutReport]:
    """Predicted income band and its probability for every buyer with purchase lines."""
    allowed = [o for o in income_options if o != UNLABELLED_INCOME]
    features = purchase_features(purchases)
    labels = holdout_flag(income_labels(survey, allowed), ID)
    # Stored, as training, the report and the predictions each read it.
    data = features.join(labels, ID, "left").checkpoint()
    labelled = data.where(F.col("label").isNotNull())
    train = labelled.where(~F.col("in_holdout"))
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="frequencyDesc")
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                            maxIter=200, regParam=0.05, elasticNetParam=0.0)
    model = Pipeline(stages=[indexer, lr]).fit(train)
    labels_order = model.stages[0].labels
    scored = model.stages[1].transform(data)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_income", labels=labels_order)
    out = to_label.transform(scored).select(
        ID,
        "predicted_income",
        F.array_max(vector_to_array("probability")).alias("probability"),
        F.coalesce(F.col("in_holdout") & F.col("label").isNotNull(), F.lit(False)).alias("in_holdout"),
        "label",
    )
    report = _report(out.where(F.col("in_holdout")), "label", "predicted_income", train, "label")
    log.info("income model: hold-out accuracy %s vs majority band %s", report.holdout_accuracy, report.majority_share)
    return out.drop("label"), report


# Category from title -------------------------------------------------------------------

def title_training_set(raw_lines: DataFrame) -> DataFrame:
    """One row per distinct title with a category: its most frequent normalised label."""
    labelled = raw_lines.where(F.col("Title").isNotNull() & F.col("Category").isNotNull())
    per_label = labelled.groupBy(F.col("Title").alias("title"),
                                 normalized_label(F.col("Category"), "upper").alias("label")).count()
    return per_label.groupBy("title").agg(
        F.min_by("label", F.struct(-F.col("count"), F.col("label"))).alias("label")
    )


def category_suggestions(raw_lines: DataFrame, num_features: int = 1 << 16) -> tuple[DataFrame, HoldoutReport]:
    """Suggested category and score for each distinct title seen without a category."""
    titles = holdout_flag(title_training_set(raw_lines), "title")
    train = titles.where(~F.col("in_holdout"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="frequencyDesc"),
            RegexTokenizer(inputCol="title", outputCol="tokens", pattern=r"\W+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            NaiveBayes(featuresCol="tf", labelCol="label_idx", modelType="multinomial", smoothing=0.5),
        ]
    )
    model = pipeline.fit(train)
    labels_order = model.stages[0].labels

    def featurize(df: DataFrame) -> DataFrame:
        for stage in model.stages[1:]:
            df = stage.transform(df)
        return df

    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels_order)

    held = to_label.transform(featurize(titles.where(F.col("in_holdout"))))
    report = _report(held, "label", "predicted_category", train, "label")
    log.info("category model: hold-out accuracy %s vs majority label %s", report.holdout_accuracy,
             report.majority_share)

    missing = raw_lines.where(F.col("Category").isNull() & F.col("Title").isNotNull()).select(
        F.col("Title").alias("title")
    ).distinct()
    scored = to_label.transform(featurize(missing))
    out = scored.select(
        "title", "predicted_category", F.array_max(vector_to_array("probability")).alias("score")
    )
    return out, report


def _report(held: DataFrame, truth: str, predicted: str, train: DataFrame, train_label: str) -> HoldoutReport:
    acc = held.agg(
        F.avg((F.col(truth) == F.col(predicted)).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    top = train.groupBy(train_label).count().agg(
        (F.max("count") / F.sum("count")).alias("share"), F.sum("count").alias("n")
    ).first()
    return HoldoutReport(acc["acc"], top["share"], acc["n"], top["n"] or 0)
