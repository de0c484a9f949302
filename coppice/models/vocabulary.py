"""Category weights of a high-cardinality regression, stored as a table and joined to the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

# One weight per class. ``source_index`` is the index of the dataset's categorical column.
SCHEMA = "category string, weights array<double>, source_index int"


def write(vocabulary_df: DataFrame, folder: str) -> None:
    vocabulary_df.write.partitionBy("source_index").parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(folder)


def with_weights(
    df: DataFrame,
    vocabulary_df: DataFrame,
    source_index: int,
    category: Column,
    output_col: str,
) -> DataFrame:
    """Add the weights of each row's ``category`` as ``output_col``; null if it is null or unknown.

    The vocabulary is partitioned by source column, so Spark broadcasts a column's weights only if
    that partition's files are small.
    """
    weights_df = vocabulary_df.filter(col("source_index") == source_index)
    weights_df = weights_df.select(
        col("category").alias("_category"), col("weights").alias(output_col)
    )
    return df.join(weights_df, category == col("_category"), "left").drop("_category")
