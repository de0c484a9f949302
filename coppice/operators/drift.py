"""Detect schema drift in the feed's response bodies and distribution drift in its values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    map_keys,
    map_values,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from coppice.functions import variants
from coppice.operators.copies import deduplicate_by_key
from coppice.operators.features import measure
from coppice.operators.feed import is_successful_response
from coppice.operators.ordered import with_preceding_aggregates
from coppice.session import checkpoint, configured
from coppice.spec import DatasetSpec

DECLARED_KEYS = ("batch_number", "data")

_RESPONSE_COLUMNS = ("group_number", "response_id", "received_at")
_VALUE = ["column", "value"]
_COLUMN_OF_BATCH = ["batch", "column"]


def profile_feed_schema(responses_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Count the JSON types seen for each top-level key and cell position, per group.

    Keys come from every successful response whose body is a strict JSON object; a duplicate key
    takes its last value. Cells come from bodies with status ``ok``. Ingestion ignores keys and
    positions that are not ``declared`` and sets cells of the wrong type to null, so schema drift
    shows up here first.

    Each body is parsed once and aggregated to one row per field and type before the shuffle.
    """
    bodies_df = deduplicate_by_key(
        responses_df.filter(is_successful_response()).select(
            *_RESPONSE_COLUMNS, "body"
        ),
        "response_id",
    )
    # Wrap the parse in a generator (explode) so that it is evaluated only once.
    parsed = explode(
        array(variants.object_fields(variants.parse_json_strict(col("body"))))
    )
    envelope = col("envelope")

    def build_record(keys: Column, values: Column) -> Column:
        return struct(keys.cast("array<string>").alias("keys"), values.alias("values"))

    data_rows = transform(
        variants.extract_response_rows(envelope),
        lambda row: build_record(lit(None), row),
    )
    top_level = array(build_record(map_keys(envelope), map_values(envelope)))
    key, position = col("key"), col("position")
    with configured(responses_df.sparkSession, variants.ALLOW_DUPLICATE_KEYS_CONF):
        per_response_df = (
            bodies_df.select(*_RESPONSE_COLUMNS, parsed.alias("envelope"))
            .select(
                *_RESPONSE_COLUMNS,
                inline(concat(top_level, coalesce(data_rows, array()))),
            )
            .select(
                *_RESPONSE_COLUMNS,
                "keys",
                posexplode("values").alias("position", "value"),
            )
            .groupBy(
                *_RESPONSE_COLUMNS,
                get("keys", position).alias("key"),
                when(col("keys").isNull(), position).alias("position"),
                variants.json_type(col("value")).alias("json_type"),
            )
            .count()
        )
        profile_df = per_response_df.groupBy(
            "group_number",
            when(key.isNull(), "cell").otherwise("key").alias("place"),
            coalesce(key, position.cast("string")).alias("field"),
            "json_type",
            coalesce(key.isin(*DECLARED_KEYS), position < len(spec.values)).alias(
                "declared"
            ),
        ).agg(
            F.sum("count").alias("n_values"),
            count("*").alias("n_responses"),
            F.min("received_at").alias("first_seen_at"),
        )
        return checkpoint(profile_df)


def compute_batch_drift(
    raw_df: DataFrame, history_df: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Compute the ``distance`` from the history and the ``n_unseen`` count per batch and column.

    Measures use the Kolmogorov-Smirnov statistic, the largest gap between the two empirical CDFs,
    and a value is unseen if it is outside the history's range. Categorical columns and the label
    use the total variation distance, and a value is unseen if it is absent from the history. Both
    distances are exact, lie in [0, 1] and are null if either side has no values. Null and NaN are
    ignored.

    Both distances only need evaluating at values present in the batch, so the history is aggregated
    once and joined on those values rather than cross joined with every batch.
    """
    numeric_cols = {name: measure(name) for name in spec.measures}
    categorical_cols = {
        name: col(name).cast("string") for name in (*spec.categories, spec.label)
    }
    column_names = lit([*numeric_cols, *categorical_cols])
    counts = array(
        *(count(column) for column in (numeric_cols | categorical_cols).values())
    ).alias("counts")
    history_counts = lit(history_df.agg(counts).first().counts).cast("array<bigint>")
    totals_df = (
        raw_df.groupBy("batch")
        .agg(counts)
        .select("batch", posexplode("counts").alias("column", "n_values"))
        .withColumn("n_history", history_counts[col("column")])
    )
    totals_df = checkpoint(totals_df)
    distances_df = _ks_distances(
        raw_df, history_df, numeric_cols, totals_df
    ).unionByName(
        _categorical_distances(
            raw_df, history_df, categorical_cols, len(numeric_cols), totals_df
        )
    )
    return totals_df.join(distances_df, _COLUMN_OF_BATCH, "left").select(
        "batch",
        column_names[col("column")].alias("column_name"),
        "n_values",
        when(col("n_history") > 0, col("distance")).alias("distance"),
        zeroifnull("n_unseen").alias("n_unseen"),
    )


def _value_counts(
    df: DataFrame,
    columns: Mapping[str, Column],
    first_index: int,
    count_col: str,
    *group_cols: str,
) -> DataFrame:
    """Count each non-null ``value`` per ``column``, numbering the columns from ``first_index``."""
    values_df = df.select(
        *group_cols, posexplode(array(*columns.values())).alias(*_VALUE)
    )
    values_df = values_df.filter(col("value").isNotNull()).withColumn(
        "column", col("column") + first_index
    )
    return values_df.groupBy(*group_cols, *_VALUE).agg(count("*").alias(count_col))


def _frequency_difference(batch_count: Column, history_count: Column) -> Column:
    return batch_count / col("n_values") - try_divide(history_count, "n_history")


def _ks_distances(
    raw_df: DataFrame,
    history_df: DataFrame,
    columns: Mapping[str, Column],
    totals_df: DataFrame,
) -> DataFrame:
    batch_count = col("n")
    history_count = col("n_known")
    batch_counts_df = _value_counts(raw_df, columns, 0, "n", "batch")
    batch_counts_df = with_preceding_aggregates(
        batch_counts_df, _COLUMN_OF_BATCH, ["value"], {"below": batch_count}
    )
    batch_values_df = _value_counts(raw_df, columns, 0, "n").select(
        *_VALUE, lit(0).alias("n_known")
    )
    history_counts_df = _value_counts(history_df, columns, 0, "n_known").union(
        batch_values_df
    )
    history_counts_df = history_counts_df.groupBy(*_VALUE).agg(
        F.sum(history_count).alias("n_known")
    )
    history_counts_df = with_preceding_aggregates(
        history_counts_df, ["column"], ["value"], {"known_below": history_count}
    )

    batch_below = col("below")
    history_below = col("known_below")
    # The batch CDF minus the history CDF is largest at a batch value and smallest just before one.
    cdf_gap = greatest(
        _frequency_difference(batch_below + batch_count, history_below + history_count),
        -_frequency_difference(batch_below, history_below),
    )
    out_of_range = (history_below + history_count == 0) | (
        history_below == col("n_history")
    )
    return (
        batch_counts_df.join(history_counts_df, _VALUE)
        .join(totals_df, _COLUMN_OF_BATCH)
        .groupBy(*_COLUMN_OF_BATCH)
        .agg(
            F.abs(F.max(cdf_gap)).alias("distance"),
            F.sum(when(out_of_range, batch_count)).alias("n_unseen"),
        )
    )


def _categorical_distances(
    raw_df: DataFrame,
    history_df: DataFrame,
    columns: Mapping[str, Column],
    first_index: int,
    totals_df: DataFrame,
) -> DataFrame:
    batch_count = col("n")
    history_count = col("n_known")
    # Frequencies sum to 1 on both sides, so the positive differences sum to half the L1 distance.
    total_variation = F.sum(
        greatest(
            _frequency_difference(batch_count, zeroifnull(history_count)), lit(0.0)
        )
    )
    return (
        _value_counts(raw_df, columns, first_index, "n", "batch")
        .join(
            _value_counts(history_df, columns, first_index, "n_known"), _VALUE, "left"
        )
        .join(totals_df, _COLUMN_OF_BATCH)
        .groupBy(*_COLUMN_OF_BATCH)
        .agg(
            least(total_variation, lit(1.0)).alias("distance"),
            F.sum(when(history_count.isNull(), batch_count)).alias("n_unseen"),
        )
    )
