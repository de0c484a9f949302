"""Training statistics over the curated table, both current and cumulative as of each batch.

Batches are ordered by their earliest ``processed_at``, then by batch number. The table is
aggregated to one row per batch before any running totals are computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    unix_micros,
    var_pop,
    when,
)

from coppice.operators.ordered import with_row_number, with_preceding_aggregates
from coppice.operators.sampling import holdout_size
from coppice.session import checkpoint
from coppice.spec import DatasetSpec

_ARRIVAL_ORDER = ["arrived_at", "batch"]


def _aggregate_by_batch(curated: DataFrame, *aggregates: Column) -> DataFrame:
    return curated.groupBy("batch").agg(
        F.min("processed_at").alias("arrived_at"),
        count("*").alias("batch_rows"),
        *aggregates,
    )


def rank_batches_by_arrival(curated: DataFrame) -> DataFrame:
    """Return each batch with its 1-based ``position`` in arrival order."""
    return with_row_number(
        _aggregate_by_batch(curated), [], _ARRIVAL_ORDER, "position"
    ).select("batch", "position")


def compute_training_profile(curated: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the dataset parameters a training run logs: one row, or none for an empty table."""
    class_batch_counts = curated.groupBy(spec.label, "batch").count()
    # Grouping sets produce one row per class and one per batch in a single pass.
    marginal_counts = class_batch_counts.groupingSets(
        [[spec.label], ["batch"]], spec.label, "batch"
    ).agg(F.sum("count").alias("n_rows"), (grouping("batch") == 1).alias("is_class"))
    class_rows = when(col("is_class"), col("n_rows"))
    totals = marginal_counts.agg(
        F.sum(class_rows).alias("n_rows"),
        count(class_rows).alias("n_classes"),
        F.min(class_rows).alias("smallest_class_rows"),
        count("batch").alias("n_batches"),
        F.max("batch").alias("max_batch"),
    )
    test_size = holdout_size(col("n_rows"))
    train_size = col("n_rows") - test_size
    splittable = (col("smallest_class_rows") >= 2) & (
        least(train_size, test_size) >= col("n_classes")
    )
    return totals.filter(col("n_rows") > 0).select(
        lit(len(spec.features)).alias("n_features_raw"),
        "n_classes",
        train_size.alias("train_samples"),
        test_size.alias("test_samples"),
        "n_batches",
        "max_batch",
        "smallest_class_rows",
        splittable.alias("splittable"),
    )


def compute_growth_profile(curated: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the dataset parameters that retraining would have logged after each batch.

    Cumulative distinct counts are computed as running sums of first occurrences.
    """
    batches = checkpoint(_aggregate_by_batch(curated))
    values = array(col(spec.label).cast("string"), *spec.categories)
    new_value_counts = (
        curated.select("batch", posexplode(values).alias("source", "value"))
        .distinct()
        .join(batches, "batch")
        .groupBy("source", "value")
        .agg(F.min(struct(*_ARRIVAL_ORDER))["batch"].alias("batch"))
        .groupBy("batch")
        .agg(
            count_if(col("source") == 0).alias("new_classes"),
            count_if(col("source") > 0).alias("new_categories"),
        )
    )
    increments = {
        "n_batches": lit(1).cast("bigint"),
        "n_rows": col("batch_rows"),
        "n_classes": coalesce("new_classes", lit(0)),
        "n_categories": coalesce("new_categories", lit(0)),
    }
    cumulative = with_preceding_aggregates(
        batches.join(new_value_counts, "batch", "left"),
        [],
        _ARRIVAL_ORDER,
        increments,
        {"max_batch": col("batch")},
    ).withColumns(
        {name: col(name) + value for name, value in increments.items()}
        | {"max_batch": greatest("max_batch", "batch")}
    )
    test_size = holdout_size(col("n_rows"))
    return cumulative.select(
        "batch",
        "n_batches",
        "max_batch",
        "n_rows",
        "n_classes",
        (col("n_rows") - test_size).alias("train_samples"),
        test_size.alias("test_samples"),
        (col("n_categories") + len(spec.measures)).alias("n_features"),
        (col("batch") < col("max_batch")).alias("late"),
    )


def fit_cumulative_scalers(curated: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the scaler mean and scale that retraining would have fitted after each batch.

    Batch moments are centred on the first batch's mean. That batch is included in every cumulative
    total, so the final subtraction avoids the catastrophic cancellation of raw sums of squares.
    """
    measure_stats = [
        struct(
            lit(name).alias("feature_name"),
            avg(name).alias("batch_mean"),
            var_pop(name).alias("batch_variance"),
            F.min(name).cast("double").alias("low"),
            F.max(name).cast("double").alias("high"),
        )
        for name in spec.measures
    ]
    batch_stats = checkpoint(
        _aggregate_by_batch(curated, array(*measure_stats).alias("measures")).select(
            *_ARRIVAL_ORDER, "batch_rows", inline("measures")
        )
    )
    first_batch_means = batch_stats.groupBy("feature_name").agg(
        min_by("batch_mean", struct(*_ARRIVAL_ORDER)).alias("origin")
    )
    offset = col("batch_mean") - col("origin")
    sums = {
        "n_batches": lit(1).cast("bigint"),
        "n_rows": col("batch_rows"),
        "offsets": col("batch_rows") * offset,
        "squares": col("batch_rows") * (col("batch_variance") + offset * offset),
    }
    maxima = {"highest": col("high"), "negated_lowest": -col("low")}
    # Safe to broadcast: ``first_batch_means`` has one row per measure.
    with_origin = batch_stats.join(broadcast(first_batch_means), "feature_name")
    cumulative = with_preceding_aggregates(
        with_origin, ["feature_name"], _ARRIVAL_ORDER, sums, maxima
    ).withColumns(
        {name: col(name) + value for name, value in sums.items()}
        | {name: greatest(name, value) for name, value in maxima.items()}
    )
    is_constant = col("highest") == -col("negated_lowest")
    mean_offset = col("offsets") / col("n_rows")
    variance = greatest(
        col("squares") / col("n_rows") - mean_offset * mean_offset, lit(0.0)
    )
    return cumulative.select(
        "batch",
        "feature_name",
        "n_batches",
        "n_rows",
        when(is_constant, col("highest"))
        .otherwise(col("origin") + mean_offset)
        .alias("mean"),
        when(is_constant, 1.0).otherwise(sqrt(variance)).alias("scale"),
    )


def compute_retraining_backlog(runs: DataFrame, curated: DataFrame) -> DataFrame:
    """Count the batches and rows curated since each model family's last finished run started.

    Families and batches are unioned into one timeline, newest first, so the batches preceding a
    family are its backlog. This avoids a range join between families and batches.
    """
    finished_run_start = when(col("status") == "FINISHED", col("started_at"))
    families = runs.groupBy("model_prefix").agg(
        F.max(finished_run_start).alias("last_trained_at")
    )
    never_trained_age = lit(2**63 - 1)
    families = families.withColumn(
        "age", coalesce(-unix_micros("last_trained_at"), never_trained_age)
    )
    batches = curated.groupBy("batch").agg(
        (-unix_micros(F.max("processed_at"))).alias("age"),
        count("*").alias("batch_rows"),
    )
    # A family's null ``batch`` sorts first, so a batch with the same timestamp is not counted as new.
    timeline = with_preceding_aggregates(
        families.unionByName(batches, allowMissingColumns=True),
        by=[],
        order=["age", "batch", "model_prefix"],
        sums={
            "new_batches": col("batch").isNotNull().cast("bigint"),
            "new_rows": col("batch_rows"),
        },
    )
    return timeline.filter(col("batch").isNull()).select(
        "model_prefix",
        "last_trained_at",
        "new_batches",
        "new_rows",
        (col("new_batches") > 0).alias("due"),
    )
