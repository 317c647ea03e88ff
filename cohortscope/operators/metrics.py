"""Distributed evaluation: regression error metrics and per-class reports.

Regression metrics are one aggregation (partial sums per task, one tiny final
merge).  Classification reports start from the confusion counts -- one row per
observed (label, prediction) pair, at most classes^2 rows -- so nothing but
those counts ever leaves the executors.  Undefined ratios (a zero
denominator) are 0.0 in reports and NULL for R-squared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """``<by...>, n, rmse, mse, mae, r2`` over rows with non-NULL label and prediction.

    ``mse`` is the mean squared error, ``rmse`` its root, ``r2`` is
    ``1 - mse / var_pop(label)`` (NULL when the label is constant); without
    ``by`` an empty input gives one row with ``n = 0`` and NULL metrics.
    """
    by = list(by)
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(F.col(label).cast("double")).alias("__var"))
    r2 = F.when(F.col("__var") != 0, F.lit(1.0) - F.col("mse") / F.col("__var"))
    return agg.select(*by, "n", F.sqrt("mse").alias("rmse"), "mse", "mae", r2.alias("r2"))


def confusion_counts(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """``label, prediction, n``: one row per observed pair (NULL label or prediction dropped)."""
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return rows.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def class_counts(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Per class in the union of labels and predictions: ``label, tp, predicted, support``.

    Predictions are cast to the label's type, so 2.0 and 2 are the same class.
    """
    label_type = dict(df.dtypes)[label]
    cells = confusion_counts(df.withColumn(prediction, F.col(prediction).cast(label_type)), label, prediction)
    sides = F.explode(F.array(
        F.struct(F.col("label").alias("cls"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"),
                 F.lit(0).cast("long").alias("predicted"), F.col("n").alias("support")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("long").alias("tp"),
                 F.col("n").alias("predicted"), F.lit(0).cast("long").alias("support"))))
    exploded = cells.select(sides.alias("s")).select("s.*")
    return exploded.groupBy(F.col("cls").alias("label")).agg(
        F.sum("tp").cast("long").alias("tp"), F.sum("predicted").cast("long").alias("predicted"),
        F.sum("support").cast("long").alias("support"))


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def report_from_counts(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support from ``class_counts`` output."""
    tp, pred, sup = F.col("tp"), F.col("predicted"), F.col("support")
    return counts.select("label", _ratio(tp, pred).alias("precision"), _ratio(tp, sup).alias("recall"),
                         _ratio(F.lit(2) * tp, pred + sup).alias("f1"), "support")


def classification_report(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """``label, precision, recall, f1, support`` for every class that is true or predicted."""
    return report_from_counts(class_counts(df, label, prediction))


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """The report footer: macro and weighted averages with accuracy and total support."""
    report = report_from_counts(counts).join(counts.select("label", "tp"), on="label")
    totals = report.agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f"),
        F.sum("support").alias("total"), F.sum("tp").alias("hits"))
    acc = _ratio(F.col("hits"), F.col("total"))
    rows = F.explode(F.array(
        F.struct(F.lit("macro").alias("average"), F.col("m_p").alias("precision"),
                 F.col("m_r").alias("recall"), F.col("m_f").alias("f1")),
        F.struct(F.lit("weighted").alias("average"), _ratio(F.col("w_p"), F.col("total")).alias("precision"),
                 _ratio(F.col("w_r"), F.col("total")).alias("recall"),
                 _ratio(F.col("w_f"), F.col("total")).alias("f1"))))
    return totals.select(rows.alias("r"), acc.alias("accuracy"), F.col("total").cast("long").alias("support")) \
        .select("r.average", "r.precision", "r.recall", "r.f1", "accuracy", "support")


def classification_summary(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """``average ('macro' | 'weighted'), precision, recall, f1, accuracy, support``."""
    return summary_from_counts(class_counts(df, label, prediction))
