"""Parquet tables with atomic multi-table transactions.

Spark cannot atomically swap the files of a Parquet table, so files are never overwritten or
deleted. Each write goes to a new directory, and a transaction commits by publishing a versioned
JSON manifest that lists the directories of every table. Readers use the latest manifest, so they
never see a partial commit, and a failed job leaves only unreferenced directories. Concurrency is
optimistic: if two jobs start from the same version, the second to commit fails instead of writing
duplicate rows.

Small writes are compacted as they accumulate to keep the manifest short. Compacted rows keep their
original write number, so incremental readers still see only new rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, wait
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from coppice.session import run_in_background, new_scratch_path, apply_tuning_defaults
from coppice.sources import files
from coppice.sources.frames import conform_to_schema, create_empty_df, parse_schema
from coppice.tables import Table

_SEQUENCE = "write_number"
_BUCKET = "bucket"
_FIRST_WRITTEN = "first_write_number"
# Write kinds that add rows, and write kinds that supersede earlier rows with the same key.
_BRINGING = ("adopt", "append", "upsert")
_REPLACING = ("upsert", "delete")
MAX_SMALL_WRITES = 16
_SMALL_BYTES = 64 << 20
# Readers skip Parquet pages using min/max statistics, so this is roughly the minimum read per file.
_ROWS_PER_PAGE = 1_000


class ConcurrentModificationError(RuntimeError):
    """Another job committed first. None of this transaction's writes are visible; retry it."""


class Snapshot:
    """A point-in-time view of a lake's tables.

    Attributes:
        marks: Progress markers that jobs commit atomically with their rows.
    """

    def __init__(self, spark: SparkSession, root: str, state: dict):
        self.spark = spark
        self.root = root
        self._state = state
        self.marks: dict[str, int] = state["marks"]

    def last_write(self, table: Table) -> int:
        """Return the table's latest write number, or 0 if it is unwritten or only adopted."""
        return max((part["number"] for part in self._parts(table)), default=0)

    def read(
        self,
        table: Table,
        *,
        since: int | None = None,
        only: Sequence[int] | None = None,
        flag: str | None = None,
    ) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        Args:
            since: Read only the files written after this write number (see ``last_write``).
            only: Cluster column values to filter on; buckets that contain none of them are pruned.
            flag: Name of an extra boolean column: true for rows written to the lake, false for
                adopted rows.
        """
        parts = [
            part
            for part in self._parts(table)
            if since is None or part["number"] > since
        ]
        df = self._live_rows(table, parts, only)
        if df is None:
            return create_empty_df(
                self.spark, table.schema + (f", {flag} boolean" if flag else "")
            )
        if since is not None:
            df = df.filter(col(_SEQUENCE) > since)
        return (df.withColumn(flag, col(_SEQUENCE) > 0) if flag else df).drop(_SEQUENCE)

    def _live_rows(
        self, table: Table, parts: list[dict], only: Sequence[int] | None = None
    ) -> DataFrame | None:
        """Return the rows of ``parts`` not superseded within them, with their write numbers."""
        df = self._scan(table, parts, _BRINGING, only)
        if df is None:
            return None
        first_data_idx = next(
            idx for idx, part in enumerate(parts) if part["kind"] != "delete"
        )
        cutoffs_df = self._cutoffs(table, parts[first_data_idx + 1 :], only)
        if cutoffs_df is not None:
            same_key = [col(f"kept.{name}") == col(f"cut.{name}") for name in table.key]
            is_older = col(f"kept.{_SEQUENCE}") < col(f"cut.{_SEQUENCE}")
            df = df.alias("kept").join(
                cutoffs_df.alias("cut"), [*same_key, is_older], "left_anti"
            )
        return df

    def _cutoffs(
        self, table: Table, parts: list[dict], only: Sequence[int] | None = None
    ) -> DataFrame | None:
        """Return each key upserted or deleted in ``parts``, with its latest such write number."""
        changes_df = self._scan(table, parts, _REPLACING, only)
        if changes_df is None:
            return None
        return changes_df.groupBy(*table.key).agg(F.max(_SEQUENCE).alias(_SEQUENCE))

    def _parts(self, table: Table) -> list[dict]:
        return self._state["tables"].get(table.name, [])

    def _scan(
        self,
        table: Table,
        parts: list[dict],
        kinds: Sequence[str],
        only: Sequence[int] | None,
    ) -> DataFrame | None:
        """Read ``parts`` with one scan per write kind, regardless of the number of directories."""
        scans = []
        for kind in kinds:
            paths = [part["path"] for part in parts if part["kind"] == kind]
            if not paths:
                continue
            if kind == "adopt":
                df = self.spark.read.schema(table.schema).parquet(*paths)
                df = df.withColumn(_SEQUENCE, lit(0).cast("bigint"))
            else:
                base_path = f"{self.root}/{table.name}"
                metadata_ddl = (
                    f"{_FIRST_WRITTEN} bigint, {_SEQUENCE} bigint, {_BUCKET} int"
                )
                reader = self.spark.read.schema(
                    f"{table.schema}, {metadata_ddl}"
                ).option("basePath", base_path)
                df = reader.parquet(*(f"{base_path}/{path}" for path in paths))
                df = df.withColumn(_SEQUENCE, coalesce(_FIRST_WRITTEN, _SEQUENCE))
                if only is not None and kind != "delete":
                    buckets = {value % self._state["buckets"] for value in only}
                    df = df.filter(col(_BUCKET).isin(sorted(buckets)))
            if only is not None:
                df = df.filter(col(table.cluster_by).isin(list(only)))
            scans.append(df.select(*parse_schema(table.schema).names, _SEQUENCE))
        return reduce(DataFrame.union, scans) if scans else None


class Transaction(Snapshot):
    """A writable snapshot. Writes run concurrently and are visible to its own reads."""

    def __init__(self, spark: SparkSession, root: str, state: dict):
        super().__init__(spark, root, state)
        self._writes: list[tuple[Table, Future]] = []

    def read(self, table: Table, **options) -> DataFrame:
        for written_table, future in self._writes:
            if written_table.name == table.name:
                future.result()
        return super().read(table, **options)

    def adopt(self, table: Table, path: str) -> None:
        """Initialize a table from existing Parquet data without moving or modifying the files."""
        if self._parts(table):
            raise ValueError(f"{table.name} already has rows")
        if files.exists(self.spark, path):
            part = {
                "number": 0,
                "kind": "adopt",
                "path": files.qualify_path(self.spark, path),
            }
            self._state["tables"][table.name] = [part]

    def append(self, table: Table, df: DataFrame) -> None:
        self._write(table, "append", df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert ``df``, replacing all existing rows that have a matching key."""
        self._write(table, "upsert", df)

    def replace(self, table: Table, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete all rows matching ``keys_df``, even keys absent from ``df``, and append ``df``."""
        self._write(table, "delete", keys_df.select(*table.key))
        self._write(table, "append", df)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        self._state["tables"][table.name] = []
        self._write(table, "append", df)

    def compact(self, table: Table, everything: bool = False) -> None:
        """Compact recent small writes, or all writes if ``everything``, dropping superseded rows.

        An older write is included only if it is small or not much larger than the newer writes
        combined, so each row is rewritten a logarithmic number of times. Output files are
        range-partitioned by the cluster column.
        """
        self.wait()
        parts = self._parts(table)
        self._merge(table, 0 if everything else len(parts) - self._n_unsettled(table))

    def _compact_piled_up(self) -> None:
        for table in {table for table, _ in self._writes}:
            n_parts = len(self._parts(table))
            if (
                n_parts > MAX_SMALL_WRITES
                and (n := self._n_unsettled(table)) > MAX_SMALL_WRITES
            ):
                self._merge(table, n_parts - n)
        self.wait()

    def _n_unsettled(self, table: Table) -> int:
        """Count the table's most recent parts that are eligible for compaction."""
        parts, total_bytes = self._parts(table), 0
        for count, part in enumerate(reversed(parts)):
            if "bytes" not in part:
                prefix = "" if part["kind"] == "adopt" else f"{self.root}/{table.name}/"
                part["bytes"] = files.size_in_bytes(self.spark, prefix + part["path"])
            if part["bytes"] > max(2 * total_bytes, _SMALL_BYTES):
                return count
            total_bytes += part["bytes"]
        return len(parts)

    def _merge(self, table: Table, start_idx: int) -> None:
        """Compact the parts from ``start_idx`` on into at most two: tombstones and live rows."""
        retained = self._parts(table)[:start_idx]
        to_merge = self._parts(table)[start_idx:]
        df = self._live_rows(table, to_merge)
        if df is None:
            return
        cutoffs_df = self._cutoffs(table, to_merge) if retained else None
        write_number = to_merge[-1]["number"]
        self._state["tables"][table.name] = retained
        if cutoffs_df is not None:
            tombstones_df = cutoffs_df.withColumnRenamed(_SEQUENCE, _FIRST_WRITTEN)
            self._store(table, "delete", tombstones_df, write_number)
        df = self._bucketed(table, df.withColumnRenamed(_SEQUENCE, _FIRST_WRITTEN))
        if table.cluster_by:
            df = df.repartitionByRange(
                _BUCKET, *filter(None, [table.cluster_by, table.unique])
            )
        else:
            df = df.hint("rebalance")
        self._store(table, "append", df, write_number)

    def wait(self) -> None:
        """Block until all pending writes finish, then raise the first failure, if any."""
        wait([future for _, future in self._writes])
        for _, future in self._writes:
            future.result()

    def _write(self, table: Table, kind: str, df: DataFrame) -> None:
        if kind != "append" and not table.key:
            raise ValueError(f"{table.name} has no key to replace rows by")
        self._state["writes"] += 1
        if kind != "delete":
            df = self._bucketed(table, conform_to_schema(df, table.schema))
        self._store(table, kind, df, self._state["writes"])

    def _bucketed(self, table: Table, df: DataFrame) -> DataFrame:
        if not table.cluster_by:
            return df
        return df.withColumn(
            _BUCKET, pmod(table.cluster_by, lit(self._state["buckets"]))
        )

    def _store(self, table: Table, kind: str, df: DataFrame, write_number: int) -> None:
        path = f"{_SEQUENCE}={write_number}/attempt=a{uuid.uuid4().hex[:12]}"
        part = {"number": write_number, "kind": kind, "path": path}
        self._state["tables"][table.name] = [*self._parts(table), part]
        writer, out_dir = df.write, f"{self.root}/{table.name}/{path}"
        if table.cluster_by and kind != "delete":
            writer = df.sortWithinPartitions(
                _BUCKET, table.cluster_by
            ).write.partitionBy(_BUCKET)
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        self._writes.append(
            (table, run_in_background(self.spark, lambda: writer.parquet(out_dir)))
        )


class Lake:
    """A directory of tables on a file system shared by all executors.

    ``buckets`` is the number of partition directories per write to a clustered table. It is fixed
    by the lake's first transaction.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        apply_tuning_defaults(spark)
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._buckets = buckets
        self._version = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._newest_state())

    def read(self, table: Table, **options) -> DataFrame:
        return self.snapshot().read(table, **options)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes atomically when the block exits, or none of them if it raises."""
        state = self._newest_state()
        initial_state_json = json.dumps(state)
        transaction = Transaction(self.spark, self.root, state)
        try:
            yield transaction
        finally:
            wait([future for _, future in transaction._writes])
        transaction.wait()
        transaction._compact_piled_up()
        if json.dumps(state) != initial_state_json:
            state["version"] += 1
            path = self._commit_path(state["version"])
            if not files.write_file_if_absent(
                self.spark, path, json.dumps(state).encode()
            ):
                raise ConcurrentModificationError(f"{path} was written by another job")

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _newest_state(self) -> dict:
        self._version = _find_last_consecutive(
            lambda version: files.exists(self.spark, self._commit_path(version)),
            self._version,
        )
        if self._version == 0:
            return {
                "version": 0,
                "writes": 0,
                "buckets": self._buckets,
                "marks": {},
                "tables": {},
            }
        return json.loads(
            files.read_bytes(self.spark, self._commit_path(self._version))
        )


def _find_last_consecutive(predicate: Callable[[int], bool], start: int) -> int:
    """Find the last consecutive integer after ``start`` that satisfies ``predicate``.

    Uses exponential search to limit the number of probes. Returns ``start`` if there is none.
    """
    step = 1
    while True:
        if predicate(start + step):
            start, step = start + step, step * 2
        elif step == 1:
            return start
        else:
            step = 1
