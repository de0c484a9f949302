"""Standard scaling and one-hot encoding, with the fitted state stored as tables.

Scaling divides by the population standard deviation, or by 1 for a constant column. There is one
indicator per category seen during fitting, in code-point order; null and unseen values encode as
all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from coppice import tables
from coppice.functions.numbers import is_finite, nan_to_null
from coppice.operators.bounded import broadcast_if_small
from coppice.operators.ordered import with_row_number
from coppice.sources.frames import conform_to_schema
from coppice.spec import DatasetSpec


def _moment_aggregates(name: str) -> str:
    """Return the aggregates ``_with_scale`` needs as SQL, far cheaper to build for many columns."""
    return (
        f"count(`{name}`) AS n_rows, avg(`{name}`) AS mean, stddev_pop(`{name}`) AS std, "
        f"min(`{name}`) AS low, max(`{name}`) AS high"
    )


def _with_scale(moments_df: DataFrame) -> DataFrame:
    """Add ``scale``, detecting constant columns by min == max to avoid rounding errors."""
    is_constant = F.col("low") == F.col("high")
    return moments_df.withColumns(
        {
            "mean": when(is_constant, F.col("low")).otherwise(F.col("mean")),
            "std": when(is_constant, 0.0).otherwise(F.col("std")),
            "scale": when(is_constant | (F.col("std") == 0), 1.0).otherwise(
                F.col("std")
            ),
        }
    ).drop("low", "high")


def measure(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return nan_to_null(F.col(name).cast("double"))


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mean, standard deviation and scale in one pass, one row per non-empty column."""
    aggregates_sql = ", ".join(
        f"struct({_moment_aggregates(name)})" for name in columns
    )
    moments_df = (
        df.select(*(measure(name).alias(name) for name in columns))
        .agg(expr(f"array({aggregates_sql}) AS columns"))
        .select(posexplode("columns").alias("feature_index", "moments"))
        .select(
            get(lit(list(columns)), F.col("feature_index")).alias("feature_name"),
            "feature_index",
            "moments.*",
        )
    )
    return _with_scale(moments_df.filter(F.col("n_rows") > 0))


def standardise(
    df: DataFrame, scaler_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their z-scores; a column missing from ``scaler_df`` becomes null."""
    params_df = scaler_df.filter(F.col("feature_name").isin(list(columns)))
    scaled_cols = dict.fromkeys(columns, lit(None).cast("double"))
    for row in params_df.select("feature_name", "mean", "scale").collect():
        scaled_cols[row.feature_name] = (
            measure(row.feature_name) - row.mean
        ) / row.scale
    return df.withColumns(scaled_cols)


def standardise_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Compute z-scores per position of an array of any length, one row per finite element."""
    elements_df = (
        df.select(key, posexplode(vector_col).alias("feature_index", "value"))
        .withColumn("value", F.col("value").cast("double"))
        .filter(is_finite(F.col("value")))
    )
    moments = expr(f"struct({_moment_aggregates('value')})").alias("moments")
    moments_df = elements_df.groupBy("feature_index").agg(moments)
    scaler_df = _with_scale(moments_df.select("feature_index", "moments.*"))
    return elements_df.join(broadcast_if_small(scaler_df), "feature_index").select(
        key, "feature_index", expr("(value - mean) / scale").alias("scaled_value")
    )


def feature_cross(*columns: str) -> Column:
    """Cross measures into one category per exact combination of values; null if any is missing."""
    # Adding zero normalises -0.0 to 0.0, and distinct doubles always cast to distinct strings.
    string_cols = [(measure(name) + 0.0).cast("string") for name in columns]
    return reduce(lambda acc, col: concat(acc, lit("/"), col), string_cols)


def distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as ``source_index`` and ``category``."""
    values = array(*columns).cast("array<string>")
    return (
        df.select(posexplode(values).alias("source_index", "category"))
        .filter(F.col("category").isNotNull())
        .distinct()
    )


def fit_indicators(
    df: DataFrame, columns: Sequence[str], first_index: int = 0
) -> DataFrame:
    """Return the ``feature_index``, ``source`` column and ``category`` of each indicator."""
    categories_df = distinct_categories(df, columns)
    indexed_df = with_row_number(
        categories_df, [], ["source_index", "category"], "slot"
    )
    source = get(lit(list(columns)).cast("array<string>"), F.col("source_index"))
    return indexed_df.select(
        (F.col("slot") - 1 + first_index).cast("int").alias("feature_index"),
        concat(source, lit("="), "category").alias("feature_name"),
        source.alias("source"),
        "category",
    )


def with_indicator_slots(
    df: DataFrame, indicators_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_slot`` for each column: the index of its active indicator, or null if none."""
    for name in columns:
        lookup_df = indicators_df.filter(F.col("source") == name).select(
            F.col("category").alias(name), F.col("feature_index").alias(f"{name}_slot")
        )
        df = df.join(broadcast_if_small(lookup_df), name, "left")
    return df


def fit_features(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Fit the full preprocessor and return it as one table: scaled measures, then indicators."""
    scaler_df = fit_scaler(df, spec.measures).withColumn(
        "source", F.col("feature_name")
    )
    indicators_df = fit_indicators(df, spec.categories, first_index=len(spec.measures))
    schema = tables.FEATURES.schema
    return conform_to_schema(scaler_df, schema).union(
        conform_to_schema(indicators_df, schema)
    )


def to_sparse_features(
    df: DataFrame, features_df: DataFrame, spec: DatasetSpec, keys: Sequence[str]
) -> DataFrame:
    """Return sparse feature vectors, with one row per non-null measure and per active indicator."""
    scaled_df = standardise(
        df, features_df.filter(F.col("category").isNull()), spec.measures
    )
    encoded_df = with_indicator_slots(scaled_df, features_df, spec.categories)

    def build_entry(index: Column, name: Column, value: Column) -> Column:
        return struct(
            index.alias("feature_index"),
            name.alias("feature_name"),
            value.alias("feature_value"),
        )

    entries = [
        build_entry(lit(i), lit(name), F.col(name))
        for i, name in enumerate(spec.measures)
    ]
    entries += [
        build_entry(F.col(f"{name}_slot"), concat(lit(f"{name}="), name), lit(1.0))
        for name in spec.categories
    ]
    return encoded_df.select(*keys, inline(array(*entries))).dropna(
        subset=["feature_index", "feature_value"]
    )
