"""Queries on the run history, which has one row per candidate trained in a cycle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    create_map,
    desc,
    greatest,
    inline,
    lit,
    map_concat,
    map_filter,
    struct,
    try_element_at,
    when,
)

from coppice.functions.numbers import nan_to_null
from coppice.functions.text import compact_utc
from coppice.operators.metrics import METRIC_COLUMNS, compute_weighted_metrics
from coppice.operators.ordered import with_preceding_aggregates

CYCLE_KEY = ("model_prefix", "cycle_id")


def get_metric(key: str) -> Column:
    """Return a logged metric, or null if it is missing, null or NaN."""
    return nan_to_null(try_element_at("metrics", lit(key)))


def metric_columns() -> list[Column]:
    return [get_metric(key).alias(column) for key, column in METRIC_COLUMNS.items()]


def get_param(key: str) -> Column:
    return try_element_at("params", lit(key))


def model_name() -> Column:
    return concat("model_prefix", lit("_"), "model_type")


def run_name() -> Column:
    return concat("model_type", compact_utc(col("started_at")))


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(col("status") == "FINISHED")


def get_candidate_runs(runs: DataFrame) -> DataFrame:
    """Return the finished runs that logged an accuracy, with an ``accuracy`` column added."""
    finished = filter_finished_runs(runs).withColumn("accuracy", get_metric("accuracy"))
    return finished.filter(col("accuracy").isNotNull()).drop("params", "metrics")


def rank_experiment_runs(runs: DataFrame, experiment: str) -> DataFrame:
    """Rank an experiment's finished runs that logged an accuracy.

    ``place`` is 1 plus the number of runs with a higher accuracy, so ties share a rank.
    """
    experiment_runs = filter_finished_runs(runs).filter(
        get_param("experiment") == experiment
    )
    experiment_runs = experiment_runs.withColumn(
        "shortfall", -get_metric("accuracy")
    ).filter(col("shortfall").isNotNull())
    score_counts = experiment_runs.groupBy("shortfall").count()
    preceding_counts = with_preceding_aggregates(
        score_counts, [], ["shortfall"], sums={"ahead": col("count")}
    )
    ranks = preceding_counts.select(
        "shortfall", (col("ahead") + 1).cast("int").alias("place")
    )
    return experiment_runs.join(ranks, "shortfall").drop("shortfall")


def _ranking_order() -> list[Column]:
    """Return sort keys for descending accuracy, breaking ties by candidate order, then run id."""
    return [(-col("accuracy")).alias("negated"), col("candidate_order"), col("run_id")]


def select_cycle_winners(candidates: DataFrame) -> DataFrame:
    """Select the best candidate in each cycle. Supports batch and streaming DataFrames."""
    best_run = F.min(struct(*_ranking_order(), "model_type", "started_at", "accuracy"))
    return (
        candidates.groupBy(*CYCLE_KEY)
        .agg(
            best_run.alias("best"),
            count("*").alias("n_candidates"),
            F.max("started_at").alias("last_started_at"),
        )
        .select(*CYCLE_KEY, "n_candidates", "last_started_at", "best.*")
        .withColumns({"model_name": model_name(), "new_acc": col("accuracy")})
        .drop("negated", "candidate_order", "accuracy")
    )


def select_winners_and_runners_up(runs: DataFrame) -> DataFrame:
    """Return one row per cycle with its winner and its second-ranked candidate."""
    candidates = get_candidate_runs(runs)
    # Spark also applies a row-number limit before the shuffle, so large cycles do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(*CYCLE_KEY).orderBy(*_ranking_order())
    )
    top_two = candidates.withColumn("place", row_number).filter(col("place") <= 2)

    def value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(when(col("place") == rank, col(col_name)))

    pivoted = top_two.groupBy(*CYCLE_KEY).agg(
        value_at_rank(1, "run_id").alias("run_id"),
        value_at_rank(1, "model_type").alias("model_type"),
        value_at_rank(1, "accuracy").alias("accuracy"),
        value_at_rank(2, "model_type").alias("runner_up_type"),
        value_at_rank(2, "accuracy").alias("runner_up_accuracy"),
    )
    candidate_counts = candidates.groupBy(*CYCLE_KEY).agg(
        count("*").alias("n_candidates")
    )
    return pivoted.join(candidate_counts, list(CYCLE_KEY)).select(
        *CYCLE_KEY,
        "run_id",
        "model_type",
        "accuracy",
        "n_candidates",
        "runner_up_type",
        "runner_up_accuracy",
        col("accuracy").eqNullSafe(col("runner_up_accuracy")).alias("tied"),
    )


def build_leaderboard(runs: DataFrame) -> DataFrame:
    """Rank model types by their best run per family and metric, with min and max values."""
    metric_structs = [
        struct(lit(k).alias("metric"), get_metric(k).alias("value"))
        for k in METRIC_COLUMNS
    ]
    metric_values = filter_finished_runs(runs).select(
        "model_prefix",
        "model_type",
        "run_id",
        "started_at",
        inline(array(*metric_structs)),
    )
    best_run = F.min(struct((-col("value")).alias("negated"), "started_at", "run_id"))
    rank_window = Window.partitionBy("model_prefix", "metric").orderBy(
        desc("max_value")
    )
    return (
        metric_values.filter(col("value").isNotNull())
        .groupBy("model_prefix", "metric", "model_type")
        .agg(
            count("*").alias("n_runs"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            best_run["run_id"].alias("best_run_id"),
        )
        .withColumn("place", F.rank().over(rank_window))
    )


def compare_cycles(runs: DataFrame, model_types: Sequence[str]) -> DataFrame:
    """Pivot accuracy by model type per cycle, comparing the best to the family's last scored cycle."""
    accuracy = when(col("status") == "FINISHED", get_metric("accuracy"))
    accuracy_cols = [
        F.max(when(col("model_type") == t, accuracy)).alias(t) for t in model_types
    ]
    cycles = (
        runs.groupBy(*CYCLE_KEY)
        .agg(F.min("started_at").alias("started_at"), *accuracy_cols)
        .withColumn("best_accuracy", greatest(lit(None), *model_types))
    )
    order_cols = ["started_at", "cycle_id"]
    best_accuracy = col("best_accuracy")
    numbered = with_preceding_aggregates(
        cycles,
        by=["model_prefix"],
        order=order_cols,
        sums={"n_earlier": lit(1).cast("bigint")},
        maxima={
            "previous": when(
                best_accuracy.isNotNull(), struct(*order_cols, best_accuracy)
            )
        },
    )
    previous_best = col("previous.best_accuracy")
    return numbered.select(
        *CYCLE_KEY,
        (col("n_earlier") + 1).alias("cycle_no"),
        "started_at",
        *model_types,
        best_accuracy,
        previous_best.alias("previous_best"),
        (best_accuracy > previous_best).alias("improved"),
    )


def evaluate_pending_runs(
    runs: DataFrame, predictions: DataFrame, label_col: str
) -> DataFrame:
    """Return the ``RUNNING`` runs that have holdout predictions, with their metrics as columns."""
    pending = runs.filter(col("status") == "RUNNING")
    return pending.join(
        compute_weighted_metrics(predictions, label_col, ["run_id"]), "run_id"
    )


def mark_runs_finished(evaluated_runs: DataFrame) -> DataFrame:
    """Mark the output of ``evaluate_pending_runs`` as finished, preserving other params and metrics."""
    metrics = {key: col(column) for key, column in METRIC_COLUMNS.items()}
    return evaluated_runs.withColumns(
        {
            "status": lit("FINISHED"),
            "params": _merge_map_entries(
                "params", {"test_samples": col("n_rows").cast("string")}
            ),
            "metrics": _merge_map_entries("metrics", metrics),
        }
    ).drop("n_rows", *METRIC_COLUMNS.values())


def _merge_map_entries(map_col: str, entries: Mapping[str, Column]) -> Column:
    updates = create_map(
        *(part for key, value in entries.items() for part in (lit(key), value))
    )
    unchanged = map_filter(map_col, lambda key, _: ~key.isin(list(entries)))
    return coalesce(map_concat(unchanged, updates), updates)
