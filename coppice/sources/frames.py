"""Create DataFrames from Parquet files and small in-memory collections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.session import apply_tuning_defaults
from coppice.sources import files
from coppice.tables import Table

_BYTES_PER_TASK = 32 << 20


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: Table, spread_by: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema.

    Pass ``spread_by`` before expensive per-row work: a table too small to provide one row group
    per core is then repartitioned by that column. Larger tables are never shuffled.
    """
    apply_tuning_defaults(spark)
    path = table_path(data_dir, table)
    df = spark.read.schema(table.schema).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread_by and files.size_in_bytes(spark, path) < num_cores * _BYTES_PER_TASK:
        return df.repartition(num_cores, spread_by)
    return df


@cache
def parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has column ``name``, ignoring case unless Spark is case-sensitive."""
    if name in df.columns:
        return True
    matches_ignoring_case = name.lower() in map(str.lower, df.columns)
    return (
        matches_ignoring_case
        and df.sparkSession.conf.get("spark.sql.caseSensitive").lower() != "true"
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    select_exprs = [
        f"CAST({f'`{field.name}`' if has_column(df, field.name) else 'NULL'} "
        f"AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in parse_schema(schema)
    ]
    return df.selectExpr(*select_exprs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def get_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(parse_schema(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without Python tasks."""
    table = pa.Table.from_pylist(list(rows), get_arrow_schema(schema))
    return (
        spark.createDataFrame(table, schema)
        if len(table)
        else create_empty_df(spark, schema)
    )
