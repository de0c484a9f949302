"""Queries that evaluate and compare training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.functions.text import class_name
from coppice.models.model import MODEL_TYPES
from coppice.operators import metrics, runs
from coppice.plans import release
from coppice.queries.common import PREDICTIONS, shallow_clone_lake
from coppice.sources.frames import read_table
from coppice.spec import FOREST
from coppice.tables import TRAINING_RUNS


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and support-weighted F1, precision and recall."""
    predictions = read_table(spark, data_dir, PREDICTIONS)
    return metrics.compute_weighted_metrics(predictions, FOREST.label, ["run_id"])


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for each run, to show which cover types it misclassifies."""
    label = FOREST.label
    class_metrics = metrics.compute_class_metrics(
        read_table(spark, data_dir, PREDICTIONS), label, ["run_id"]
    )
    cover_name = class_name(col(label), FOREST).alias("cover_name")
    return class_metrics.select("run_id", label, cover_name, *class_metrics.columns[2:])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model type, pooled across its runs."""
    predictions = read_table(spark, data_dir, PREDICTIONS)
    training_runs = read_table(spark, data_dir, TRAINING_RUNS)
    return metrics.compute_confusion_by_model_type(
        predictions, training_runs, FOREST.label
    )


def log_candidate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log holdout metrics for pending runs, mark them finished and return the full run log."""
    lake = shallow_clone_lake(spark, data_dir, TRAINING_RUNS)
    release.finish_pending_runs(lake, read_table(spark, data_dir, PREDICTIONS), FOREST)
    return lake.read(TRAINING_RUNS, flag="updated").select(
        "run_id",
        runs.run_name().alias("run_name"),
        "status",
        "updated",
        runs.get_param("test_samples").alias("test_samples"),
        *runs.metric_columns(),
    )


def best_model_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner and runner-up of each training cycle, with their accuracies."""
    return runs.select_winners_and_runners_up(
        read_table(spark, data_dir, TRAINING_RUNS)
    )


def metric_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model types in each model family by their best run on each metric."""
    return runs.build_leaderboard(read_table(spark, data_dir, TRAINING_RUNS))


def compare_cycle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each cycle's accuracy by model type and flag improvement over the previous cycle."""
    return runs.compare_cycles(read_table(spark, data_dir, TRAINING_RUNS), MODEL_TYPES)
