"""What the operators share on the Spark side: session settings, scratch tables, document ids."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    transform,
    translate,
)

from coppice.operators.copies import deduplicate_by_key
from coppice.session import (
    configured,
    new_scratch_path,
    ship_package,
    apply_tuning_defaults,
)
from coppice.sources import files
from coppice.sources.frames import get_arrow_schema

_SESSION_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Tasks pack rows as they arrive. If a retried one packs them otherwise, its readers rerun.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A row may hold megabytes of packed arrays, so the writer checks its buffers after every row.
_PACKED_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.column.statistics.enabled": "false",
}

NON_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def configure_session(spark: SparkSession) -> None:
    """Make a session ready for Python tasks that take whole texts in batches of bounded size."""
    apply_tuning_defaults(spark)
    ship_package(spark)
    for key, value in _SESSION_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_batches(
    df: DataFrame, function: Callable, schema: str, *arguments
) -> DataFrame:
    """Run ``function(batches, *arguments)`` in every task; it yields lists of output columns."""
    configure_session(df.sparkSession)
    layout = get_arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches, *arguments):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=layout)

    task.__name__ = function.__name__
    return df.mapInArrow(task, schema)


def deduplicate_by_doc_id(
    docs: DataFrame, prefer: Sequence[str] = ("text",)
) -> DataFrame:
    """One row per ``doc_id``, for operators whose results are keyed by it.

    Rows without an id are left out. Of rows that share one, the row whose text sorts last stays.
    """
    return deduplicate_by_key(docs.filter(col("doc_id").isNotNull()), "doc_id", prefer)


def split_alphanumeric_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; none for null."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(ALPHANUMERIC_WORD_PATTERN), 0
    )


def split_on_whitespace(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for null."""
    return regexp_extract_all(
        coalesce(text, lit("")), lit(NON_WHITESPACE_WORD_PATTERN), 0
    )


def ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it.

    The optimizer may otherwise inline it into a lambda, where it would run once per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def unused_column_name(df: DataFrame) -> str:
    """A column name that ``df`` does not have."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any that have the same names."""
    holder = unused_column_name(df)
    held = df.withColumn(holder, fields)
    names = held.schema[holder].dataType.names
    return held.withColumns({name: col(holder)[name] for name in names}).drop(holder)


def write_table(
    df: DataFrame, path: str, packed: bool = False, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet to a new folder, and free the job's shuffle files as soon as it has ended."""
    writer = df.write.options(
        compression="zstd", **(_PACKED_PARQUET_OPTIONS if packed else {})
    )
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        writer.partitionBy(*partition_by).parquet(path)


@dataclass(frozen=True)
class Buckets:
    """Folders of packed rows that are stored by ``key``, so that a join on it need not move them.

    Spark knows buckets only of catalog tables. A folder is therefore named as an external table in
    the current database for as long as it is used; dropping that name leaves the files alone.
    """

    key: str
    count: int

    def write(self, df: DataFrame, path: str, partition_by: str) -> None:
        """As :func:`write_table`. A task writes one file for each bucket that it has rows of."""
        spark = df.sparkSession
        rows = df.select(*df.drop(partition_by).columns, partition_by)
        columns = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
        with self._named(
            spark, path, columns, f"PARTITIONED BY ({partition_by})"
        ) as name:
            with configured(spark, _SHUFFLE_CLEANUP_CONF):
                rows.write.insertInto(name)

    @contextmanager
    def read(self, spark: SparkSession, path: str, schema: str) -> Iterator[DataFrame]:
        """One partition's folder, for the length of a block."""
        with self._named(spark, path, schema) as name:
            yield spark.table(name)

    @contextmanager
    def _named(
        self, spark: SparkSession, path: str, schema: str, parts: str = ""
    ) -> Iterator[str]:
        name = f"coppice_{uuid.uuid4().hex}"
        settings = {"compression": "zstd", **_PACKED_PARQUET_OPTIONS}
        options = ", ".join(f"'{key}' '{value}'" for key, value in settings.items())
        system, location = files.get_filesystem_and_path(spark, path)
        whole = system.makeQualified(location).toString()
        quoted = whole.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS ({options}) {parts} "
            f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{quoted}'"
        )
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE {name}")


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has itself created in this run."""
    system, location = files.get_filesystem_and_path(spark, folder)
    system.delete(location, True)


class Workspace:
    """Intermediate tables in the shared folder, where they outlive any executor."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.folder = new_scratch_path(spark, purpose)
        self._tables = 0

    def table(
        self, df: DataFrame, packed: bool = False, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ``df`` once and read it back. ``packed`` is for rows of large binary values."""
        self._tables += 1
        path = f"{self.folder}/table-{self._tables}"
        write_table(df, path, packed, partition_by)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """A :class:`Workspace` that is deleted on leaving; checkpoint whatever must last longer."""
    space = Workspace(spark, purpose)
    try:
        yield space
    finally:
        delete_owned_folder(spark, space.folder)
