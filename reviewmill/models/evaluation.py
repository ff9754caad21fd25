"""Evaluate predictions. All metrics derive from the confusion counts, so rows are scanned once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from reviewmill.sources.stored import StoredTable

METRICS = ("precision", "recall", "f1")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``reviews`` for each observed pair of ``label`` and ``predicted``."""
    return predictions.groupBy(*by, "label", "predicted").agg(
        count("*").alias("reviews")
    )


def confusion_matrix(predictions: DataFrame, classes: int) -> DataFrame:
    """Return confusion counts for every pair of classes, including pairs with a zero count."""
    cell_index = col("id").cast("int")
    zero_counts = predictions.sparkSession.range(classes**2, numPartitions=1).select(
        (cell_index / classes).cast("int").alias("label"),
        (cell_index % classes).alias("predicted"),
        lit(0).alias("reviews"),
    )
    observed = predictions.select("label", "predicted", lit(1).alias("reviews"))
    cells = observed.unionByName(zero_counts).groupBy("label", "predicted")
    return cells.agg(F.sum("reviews").alias("reviews"))


def class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``support``, ``predicted``, ``hits``, precision, recall and F1 per ``class``."""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("reviews")).otherwise(0))

    is_label, is_predicted = (
        col(name) == col("class") for name in ("label", "predicted")
    )
    class_counts = (
        counts.withColumn("class", explode(array_distinct(array("label", "predicted"))))
        .groupBy(*by, "class")
        .agg(
            count_where(is_label).alias("support"),
            count_where(is_predicted).alias("predicted"),
            count_where(is_label & is_predicted).alias("hits"),
        )
    )
    true_positives = col("hits")
    support = col("support")
    predicted = col("predicted")
    return class_counts.withColumns(
        {
            "precision": safe_divide(true_positives, predicted),
            "recall": safe_divide(true_positives, support),
            "f1": safe_divide(2 * true_positives, support + predicted),
        }
    )


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a report with an ``entry`` per class, then 'accuracy', 'macro avg' and 'weighted avg'."""
    total_support = F.sum("support")

    def build_row(entry: Column, metrics: Sequence[Column], support: Column) -> Column:
        metric_columns = (value.alias(name) for name, value in zip(METRICS, metrics))
        return struct(entry.alias("entry"), *metric_columns, support.alias("support"))

    class_row = build_row(
        col("class").cast("string"), list(map(col, METRICS)), col("support")
    )
    overall = {
        "accuracy": [safe_divide(F.sum("hits"), total_support)] * len(METRICS),
        "macro avg": list(map(avg, METRICS)),
        "weighted avg": [
            safe_divide(F.sum(col(m) * col("support")), total_support) for m in METRICS
        ],
    }
    summary_rows = array(
        *(
            build_row(lit(entry), values, total_support)
            for entry, values in overall.items()
        )
    )
    report_rows = when(
        total_support > 0, concat(sort_array(collect_list(class_row)), summary_rows)
    )
    reports = class_metrics(counts, by).groupBy(*by).agg(report_rows.alias("lines"))
    return reports.select(*by, inline("lines"))


def write_evaluation(
    predictions: DataFrame, output_dir: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write the confusion counts and classification report under ``name``; return the report."""
    spark = predictions.sparkSession
    report_dir = f"{output_dir}/reports/{name}"
    counts = StoredTable(spark, f"{report_dir}/confusion").replace(
        confusion_counts(predictions, by)
    )
    report = StoredTable(spark, f"{report_dir}/class_report").replace(
        class_report(counts.read(), by)
    )
    return report.read()


def summary_metrics(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``accuracy`` and ``macro_f1`` for each group in a classification report."""

    def get_f1(entry: str) -> Column:
        return F.max(when(col("entry") == entry, col("f1")))

    return report.groupBy(*by).agg(
        get_f1("accuracy").alias("accuracy"), get_f1("macro avg").alias("macro_f1")
    )
