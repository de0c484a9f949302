"""Offline evaluation: score saved models on current data and backtest new ones on historical data."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from coppice.models import store
from coppice.models.candidates import BASELINE, FitFunction, fit_candidates
from coppice.models.scoring import predict_with_all_models
from coppice.operators import history, registry
from coppice.operators import runs as run_history
from coppice.operators.bounded import broadcast_if_small
from coppice.operators.metrics import compute_weighted_metrics
from coppice.operators.sampling import (
    AUDIT_SAMPLE_ROWS,
    TEST_FRACTION,
    class_sizes,
    sample_rows,
)
from coppice.session import checkpoint, run_concurrently
from coppice.sources.frames import conform_to_schema, create_empty_df, create_local_df
from coppice.spec import DatasetSpec

_SCORES_SCHEMA = (
    "model_name string, model_version bigint, n_rows bigint, accuracy double, f1_score double, "
    "mean_confidence double"
)
_BACKTEST_SCHEMA = (
    "step int, n_batches bigint, n_rows bigint, test_samples bigint, n_classes bigint, "
    "majority_share double, accuracy double, f1_score double"
)


def evaluate_models(
    df: DataFrame, stored_models: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Compute accuracy, weighted F1 and mean confidence for every saved model.

    ``df`` must have no missing values.
    """
    spark, label_col = df.sparkSession, spec.label
    result = create_empty_df(spark, _SCORES_SCHEMA)
    for model_group in store.load_in_groups(stored_models, spec):
        predictions = predict_with_all_models(
            df, [saved.model for saved in model_group], spec, [label_col]
        )
        confusion_counts = checkpoint(
            predictions.groupBy("position", label_col, "prediction").agg(
                count("*").alias("n"), F.sum("confidence").alias("confidence")
            )
        )
        mean_confidence = (F.sum("confidence") / F.sum("n")).alias("mean_confidence")
        scores = (
            compute_weighted_metrics(
                confusion_counts, label_col, ["position"], weight="n"
            )
            .join(confusion_counts.groupBy("position").agg(mean_confidence), "position")
            .join(store.build_position_lookup(spark, model_group), "position")
        )
        result = result.union(conform_to_schema(scores, _SCORES_SCHEMA))
    return result


def rescore_production(
    curated: DataFrame,
    versions: DataFrame,
    stored_models: DataFrame,
    runs: DataFrame,
    spec: DatasetSpec,
) -> DataFrame:
    """Evaluate the saved Production models on ``curated`` and add their originally logged accuracy."""
    join_keys = list(registry.VERSION_KEY)
    production_versions = versions.filter(registry.is_production()).select(
        *join_keys, "run_id"
    )
    logged_accuracy = runs.select(
        "run_id", run_history.get_metric("accuracy").alias("logged_accuracy")
    )
    scores = evaluate_models(
        curated, stored_models.join(production_versions, join_keys, "semi"), spec
    )
    joined = scores.join(production_versions, join_keys).join(
        logged_accuracy, "run_id", "left"
    )
    return joined.select(*scores.columns, "logged_accuracy")


def estimate_accuracy(
    curated: DataFrame,
    stored_models: DataFrame,
    spec: DatasetSpec,
    sample_size: int = AUDIT_SAMPLE_ROWS,
) -> DataFrame:
    """Estimate every saved model's accuracy on one shared sample of ``sample_size`` rows."""
    n_rows = curated.count()
    sample = checkpoint(
        sample_rows(curated.select("id", *spec.values), sample_size, n_rows=n_rows)
    )
    return evaluate_models(sample, stored_models, spec).select(
        *registry.VERSION_KEY,
        lit(n_rows).cast("bigint").alias("n_rows"),
        col("n_rows").alias("n_sampled"),
        "accuracy",
    )


def backtest(
    curated: DataFrame,
    spec: DatasetSpec,
    n_steps: int = 4,
    candidate: Mapping[str, FitFunction] = BASELINE,
) -> DataFrame:
    """Retrain one candidate on expanding windows of the batch history, each with its own holdout."""
    spark = curated.sparkSession
    batch_positions = broadcast_if_small(history.rank_batches_by_arrival(curated))
    total_batches = batch_positions.count()
    window_sizes = (
        [math.ceil(step * total_batches / n_steps) for step in range(1, n_steps + 1)]
        if total_batches
        else []
    )

    def retrain(n_batches: int) -> dict:
        window_df = curated.join(
            batch_positions.filter(col("position") <= n_batches), "batch", "semi"
        )
        fitted = fit_candidates(window_df, spec, candidate)
        class_counts = (
            fitted.class_sizes if fitted else class_sizes(window_df, spec.label)
        ).values()
        (metrics,) = fitted.holdout_metrics().values() if fitted else [{}]
        return {
            "n_batches": n_batches,
            "n_rows": sum(class_counts),
            "test_samples": math.ceil(sum(class_counts) * TEST_FRACTION),
            "n_classes": len(class_counts),
            "majority_share": max(class_counts) / sum(class_counts),
            **metrics,
        }

    distinct_sizes = sorted(set(window_sizes))
    results = dict(
        zip(
            distinct_sizes,
            run_concurrently(spark, [partial(retrain, n) for n in distinct_sizes]),
        )
    )
    steps = [
        {"step": step, **results[n]} for step, n in enumerate(window_sizes, start=1)
    ]
    return create_local_df(spark, steps, _BACKTEST_SCHEMA)
