"""An incremental, log-structured index of sparse suffix arrays.

Each window of ``min_length`` bytes selects one suffix based only on its content (its minimizer, as
in Grabowski and Raniszewski, "Sampled suffix array with minimizers", 2017). Equal windows select
equal suffixes, so sorting the sampled suffixes by their first ``prefix_bytes`` bytes groups the
anchors of every long repeat together, using about one entry per 40 bytes.

Each new batch is sorted into such an array and merge-scanned against every level. It then becomes a
level of rank 0, and levels of equal rank merge as in a binary counter (Bentley and Saxe, 1980).
After n batches, log2(n) + 1 bounds both the number of levels and the rewrites per entry.

All levels are sharded by the same prefix hash, so scans and merges run per shard. Prefixes are
unique within a level. Suffixes that share a prefix are emitted separately as *seeds* by the first
task that finds the match, so even a passage in a third of all documents causes no shard skew.

Levels are bucketed by shard and read without a shuffle. Only the new batch is shuffled.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, struct, when

from coppice.llm import arrays
from coppice.llm.arrays import Batches
from coppice.llm.runtime import Buckets, map_batches, delete_owned_folder
from coppice.sources import files
from coppice.sources.frames import create_empty_df

_RUNS_SCHEMA = "shard int, origin int, entries binary"
_STORED_RUNS_SCHEMA = "shard int, entries binary"
_SEEDS_SCHEMA = (
    "prefix_hash long, doc_id long, position int, reach short, windows short"
)
# A run's origin is either a level's rank or one of these sentinel values.
_SEED, _NEW = -2, -1
_TEXT_BYTES_PER_SHARD = 16 << 20
_WINDOW_BATCH_SIZE = 1 << 16
_RUN_ENTRIES = 400_000
# Spark's bucket limit per table. Any additional shards have to share buckets.
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class IndexLayout:
    """Parameters that are fixed for the lifetime of an index.

    Attributes:
        min_length: Minimum repeat length, in bytes.
        prefix_bytes: Number of leading bytes of a suffix used as the sort key. Lower values give a
            smaller index and more false-positive seeds, but do not affect results.
        shards: Number of shards. See :meth:`for_corpus`.
    """

    min_length: int = 100
    prefix_bytes: int = 24
    shards: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.prefix_bytes <= self.min_length < 1 << 15:
            raise ValueError("0 < prefix_bytes <= min_length < 32768 must hold")

    @classmethod
    def for_corpus(
        cls, n_bytes: int, min_length: int = 100, min_shards: int = 1
    ) -> IndexLayout:
        """Return a layout whose shards fit in task memory for up to ``n_bytes`` of indexed text."""
        required_shards = math.ceil(n_bytes / _TEXT_BYTES_PER_SHARD * 100 / min_length)
        return cls(
            min_length, min(24, (min_length + 1) // 2), max(required_shards, min_shards)
        )

    @property
    def choices(self) -> int:
        """The number of candidate minimizer positions per window."""
        return self.min_length - self.prefix_bytes + 1

    @property
    def buckets(self) -> Buckets:
        return Buckets("shard", min(self.shards, _MAX_BUCKETS))

    @property
    def entry(self) -> np.dtype:
        """Entry dtype: a suffix selected by ``windows`` windows starting ``reach`` bytes before it."""
        pointer_fields = [
            ("doc_id", "<i8"),
            ("position", "<i4"),
            ("reach", "<i2"),
            ("windows", "<i2"),
        ]
        return np.dtype([("prefix", f"S{self.prefix_bytes}"), *pointer_fields])


class SuffixIndex:
    """A suffix index stored in ``folder``. An existing index is reopened with its saved layout.

    A batch is committed when its manifest is written, so an interrupted ``add`` is safe to retry.
    Levels superseded by a merge are deleted only if this instance wrote them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: IndexLayout = IndexLayout()
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.layout = layout
        self.batches: list[str] = []
        self.closed = False
        self._written: set[str] = set()
        while files.exists(spark, path := self._manifest(len(self.batches))):
            manifest = json.loads(files.read_bytes(spark, path))
            self.layout = IndexLayout(**manifest["layout"])
            self.batches.append(manifest["data"])
            self.closed = manifest["last"]

    @property
    def levels(self) -> dict[int, str]:
        """The path of each level, keyed by rank. Rank r covers 2**r batches."""
        n = 0 if self.closed else len(self.batches)
        ranks = [rank for rank in range(n.bit_length()) if n >> rank & 1]
        return {
            rank: self._part(self.batches[(n >> rank << rank) - 1], rank)
            for rank in ranks
        }

    def add(self, docs: DataFrame, last: bool = False) -> int:
        """Index ``docs(doc_id, text)`` and return the batch number. Ids must be new and unique.

        With ``last``, the batch is scanned for seeds but not stored as a level, and the index is
        closed to further batches.
        """
        if self.closed:
            raise ValueError(f"the index in {self.folder} has had its last batch")
        layout, levels = self.layout, self.levels
        rank = next(rank for rank in range(len(levels) + 1) if rank not in levels)
        batch_name = f"batch-{uuid.uuid4().hex}"
        with self._beside_levels(docs) as shards:
            output_runs = map_batches(
                shards, _scan_and_merge, _RUNS_SCHEMA, layout, None if last else rank
            )
            layout.buckets.write(
                output_runs, f"{self.folder}/{batch_name}", partition_by="origin"
            )
        manifest = json.dumps(
            {"layout": asdict(layout), "data": batch_name, "last": last}
        ).encode()
        if not files.write_file_if_absent(
            self.spark, self._manifest(len(self.batches)), manifest
        ):
            raise RuntimeError(f"another writer has added a batch to {self.folder}")
        self.batches.append(batch_name)
        self.closed = last
        self._written.add(self._part(batch_name, rank))
        for obsolete_path in self._written.intersection(
            levels[lower_rank] for lower_rank in range(rank)
        ):
            delete_owned_folder(self.spark, obsolete_path)
        return len(self.batches) - 1

    def seeds(self, since: int = 0) -> DataFrame:
        """Return every suffix that shares its prefix with a suffix from batch ``since`` or later.

        The result may contain duplicates.
        """

        def read_seeds(batches: list[str]) -> DataFrame:
            runs = self._read([self._part(batch_name, _SEED) for batch_name in batches])
            return map_batches(runs, _list_seeds, _SEEDS_SCHEMA, self.layout)

        new_seeds = read_seeds(self.batches[since:])
        if not since:
            return new_seeds
        affected_prefixes = new_seeds.select("prefix_hash").distinct()
        return new_seeds.union(
            read_seeds(self.batches[:since]).join(
                affected_prefixes, "prefix_hash", "semi"
            )
        )

    @contextmanager
    def _beside_levels(self, docs: DataFrame) -> Iterator[DataFrame]:
        """Yield one row per shard: the sorted ``runs`` of ``docs``, joined with a column per level."""
        layout = self.layout
        texts = docs.select(col("doc_id").cast("long"), "text")
        runs = map_batches(texts, _sort_batch, _RUNS_SCHEMA, layout)
        # Shards with no new entries must still be included in the merge.
        all_shards = self.spark.range(layout.shards).selectExpr("int(id) AS shard")
        padded_runs = runs.unionByName(all_shards, allowMissingColumns=True)
        run = when(col("entries").isNotNull(), struct("origin", "entries"))
        by_shard = padded_runs.repartition(layout.buckets.count, "shard").groupBy(
            "shard"
        )
        shards = by_shard.agg(collect_list(run).alias("runs"))
        with ExitStack() as stack:
            for rank, path in self.levels.items():
                if not files.exists(self.spark, path):
                    continue
                level = stack.enter_context(
                    layout.buckets.read(self.spark, path, _STORED_RUNS_SCHEMA)
                )
                shards = shards.join(
                    level.toDF("shard", str(rank)).hint("merge"), "shard", "left"
                )
            yield shards

    def _manifest(self, batch_number: int) -> str:
        return f"{self.folder}/manifest-{batch_number}.json"

    def _part(self, batch_name: str, origin: int) -> str:
        return f"{self.folder}/{batch_name}/origin={origin}"

    def _read(self, paths: list[str]) -> DataFrame:
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return create_empty_df(self.spark, _STORED_RUNS_SCHEMA)
        return self.spark.read.schema(_STORED_RUNS_SCHEMA).parquet(*paths)


def sample_suffixes(batch: pa.RecordBatch, layout: IndexLayout) -> Iterator[np.ndarray]:
    """Yield the index entries for a batch of texts, in text order and in chunks of bounded size."""
    data, offsets = arrays.concat_texts(batch["text"], padding=8 + layout.prefix_bytes)
    doc_ids = batch["doc_id"].to_numpy()
    length = layout.min_length
    uint64_view = arrays.sliding_byte_view(data, "<u8")
    prefixes = arrays.sliding_byte_view(data, f"S{layout.prefix_bytes}")
    boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for begin in range(0, offsets[-1] - length + 1, _WINDOW_BATCH_SIZE):
        end = min(begin + _WINDOW_BATCH_SIZE, offsets[-1] - length + 1)
        leading_bytes = uint64_view[begin : end + layout.choices - 1].copy()
        leading_bytes &= arrays.LOW_BYTE_MASKS[min(8, layout.prefix_bytes)]
        minimizers = _leftmost_minima(
            leading_bytes * arrays.GOLDEN_RATIO_64, layout.choices
        )
        is_run_start = arrays.run_start_mask(minimizers)
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [begin, end]))] - begin
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        window_counts = np.diff(run_starts, append=end - begin)
        doc_idx = np.searchsorted(offsets, begin + run_starts, "right") - 1
        within_doc = begin + run_starts + length <= offsets[doc_idx + 1]
        run_starts = run_starts[within_doc]
        doc_idx = doc_idx[within_doc]
        entries = np.empty(len(run_starts), layout.entry)
        entries["prefix"] = prefixes[begin + minimizers[run_starts]]
        entries["doc_id"] = doc_ids[doc_idx]
        entries["position"] = begin + minimizers[run_starts] - offsets[doc_idx]
        entries["reach"] = minimizers[run_starts] - run_starts
        entries["windows"] = window_counts[within_doc]
        yield entries


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, by upper 32 bits."""
    packed = hashes & ~arrays.LOW_BYTE_MASKS[4] | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width += step
    return (packed & arrays.LOW_BYTE_MASKS[4]).view(np.int64)


def _merge(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one array sorted by prefix. The stable sort exploits presorted runs."""
    entries = np.concatenate(runs)
    return entries.take(np.argsort(entries["prefix"], kind="stable"))


def _split_by_shared_prefix(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted entries, return the first per prefix and all those with a duplicated prefix."""
    is_first = arrays.run_start_mask(entries["prefix"])
    return entries.compress(is_first), entries.compress(
        ~(is_first & np.roll(is_first, -1))
    )


def _prefix_hashes(entries: np.ndarray) -> np.ndarray:
    width = entries["prefix"].itemsize
    data = entries["prefix"].tobytes() + bytes(8)
    return arrays.hash_spans(
        data, np.arange(len(entries)) * width, np.full(len(entries), width)
    )


def _runs_to_columns(rows: list[tuple[int, int, np.ndarray]]) -> list:
    packed = (
        (shard, origin, arrays.pack(run)) for shard, origin, run in rows if len(run)
    )
    return list(zip(*packed))


def _sort_batch(batches: Batches, layout: IndexLayout) -> Iterator[list]:
    """Yield sorted runs per shard. Seeds can go to any shard, so they are partitioned by document."""

    def flush(chunks: list[np.ndarray]) -> list:
        distinct, seeds = _split_by_shared_prefix(_merge(chunks))
        shard_keys = _prefix_hashes(distinct), arrays.mix64(
            seeds["doc_id"].astype(np.uint64)
        )
        return _runs_to_columns(
            [
                (shard, origin, entries.take(rows))
                for origin, entries, keys in zip(
                    (_NEW, _SEED), (distinct, seeds), shard_keys
                )
                for shard, rows in arrays.deal(keys, layout.shards)
            ]
        )

    chunks, n_buffered = [], 0
    for batch in batches:
        for entries in sample_suffixes(batch, layout):
            chunks.append(entries)
            n_buffered += len(entries)
            if n_buffered >= _RUN_ENTRIES:
                yield flush(chunks)
                chunks, n_buffered = [], 0
    if n_buffered:
        yield flush(chunks)


def _scan_and_merge(
    batches: Batches, layout: IndexLayout, rank: int | None
) -> Iterator[list]:
    """Match each shard's new entries against every level, then merge with levels below ``rank``."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        shard = row.pop("shard")
        new_runs = [np.empty(0, layout.entry)]
        for run in row.pop("runs"):
            if run["origin"] == _SEED:
                yield [[shard], [_SEED], [run["entries"]]]
            else:
                new_runs.append(arrays.unpack(run["entries"], layout.entry))
        packed_levels = ((int(name), packed) for name, packed in row.items() if packed)
        levels = {
            origin: arrays.unpack(packed, layout.entry)
            for origin, packed in packed_levels
        }
        new_entries, duplicates = _split_by_shared_prefix(_merge(new_runs))
        seeds = [duplicates]
        for level in levels.values():
            candidates = level.take(
                np.searchsorted(level["prefix"], new_entries["prefix"]), mode="clip"
            )
            is_match = candidates["prefix"] == new_entries["prefix"]
            seeds += [candidates.compress(is_match), new_entries.compress(is_match)]
            new_entries = new_entries.compress(~is_match)
        yield _runs_to_columns([(shard, _SEED, np.concatenate(seeds))])
        if rank is not None:
            lower_levels = [level for origin, level in levels.items() if origin < rank]
            yield _runs_to_columns(
                [(shard, rank, _merge([*lower_levels, new_entries]))]
            )


def _list_seeds(batches: Batches, layout: IndexLayout) -> Iterator[list]:
    for batch in batches:
        runs = [
            arrays.unpack(packed, layout.entry)
            for packed in batch["entries"].to_pylist()
        ]
        seeds = np.concatenate(runs)
        pointer_columns = [seeds[name].copy() for name in layout.entry.names[1:]]
        yield [_prefix_hashes(seeds).view(np.int64), *pointer_columns]
