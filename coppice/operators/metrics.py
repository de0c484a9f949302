"""Classification metrics for any number of runs at once.

All metrics derive from three counts per class, which are partially aggregated before the shuffle.
Rows with a null label or prediction are ignored, and division by zero returns 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from coppice.functions.numbers import safe_divide

# Maps each logged metric key to its output column name.
METRIC_COLUMNS = {
    "accuracy": "accuracy",
    "f1_score": "f1_score",
    "precision": "precision_score",
    "recall": "recall_score",
}


def compute_confusion_counts(
    predictions: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per true and predicted class. Supports batch and streaming DataFrames."""
    return (
        predictions.dropna(subset=[label_col, "prediction"])
        .groupBy(*group_cols, label_col, "prediction")
        .agg(count("*").alias("n_rows"))
    )


def compute_class_metrics(
    predictions: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute counts, precision, recall and F1 for every class seen as a label or a prediction.

    Args:
        weight: Column holding the row count of pre-aggregated input, such as the output of
            ``compute_confusion_counts``.
    """
    row_weight = col(weight) if weight else lit(1)
    # Explode each row in two: position 0 holds the true class and position 1 the predicted class.
    exploded = predictions.dropna(subset=[label_col, "prediction"]).select(
        *group_cols,
        row_weight.cast("bigint").alias("_n"),
        (col(label_col) == col("prediction")).alias("_hit"),
        posexplode(array(label_col, "prediction")).alias("_role", "_class"),
    )

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, col("_n")).otherwise(0))

    counts = exploded.groupBy(*group_cols, col("_class").alias(label_col)).agg(
        weighted_count_if(col("_role") == 0).alias("support"),
        weighted_count_if(col("_role") == 1).alias("predicted"),
        weighted_count_if((col("_role") == 0) & col("_hit")).alias("correct"),
    )
    support = col("support")
    predicted = col("predicted")
    correct = col("correct")
    return counts.withColumns(
        {
            "precision_score": safe_divide(correct, predicted),
            "recall_score": safe_divide(correct, support),
            "f1_score": safe_divide(2 * correct, predicted + support),
        }
    )


def compute_weighted_metrics(
    predictions: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute accuracy and support-weighted F1, precision and recall."""
    n_rows = F.sum("support")
    accuracy = safe_divide(F.sum("correct"), n_rows)

    def weighted_average(metric_col: str) -> Column:
        return safe_divide(F.sum(col(metric_col) * col("support")), n_rows).alias(
            metric_col
        )

    return (
        compute_class_metrics(predictions, label_col, group_cols, weight)
        .groupBy(*group_cols)
        .agg(
            n_rows.alias("n_rows"),
            accuracy.alias("accuracy"),
            weighted_average("f1_score"),
            weighted_average("precision_score"),
            # Weighting by support cancels recall's denominator, so weighted recall equals accuracy.
            accuracy.alias("recall_score"),
        )
        .filter(col("n_rows") > 0)
    )


def compute_confusion_by_model_type(
    predictions: DataFrame, runs: DataFrame, label_col: str
) -> DataFrame:
    """Aggregate the confusion matrix by model type, using ``unknown`` for runs not in ``runs``."""
    model_type = coalesce("model_type", lit("unknown")).alias("model_type")
    row_total = F.sum("n_rows").over(Window.partitionBy("model_type", label_col))
    return (
        compute_confusion_counts(predictions, label_col, ["run_id"])
        .join(runs.select("run_id", "model_type"), "run_id", "left")
        .groupBy(model_type, label_col, "prediction")
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_runs"))
        .withColumn("row_share", col("n_rows") / row_total)
    )
