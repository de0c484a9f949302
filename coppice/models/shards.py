"""Sharded storage and scoring for tree ensembles that are too large to handle in one piece.

A sharded ensemble is a Parquet table with one row per *shard*: consecutive trees whose total node
count is within a limit, or a single tree that exceeds it. Tasks write and read the shards; the
driver only tracks their location and size.

For scoring, rows are partitioned into blocks of bounded size and every shard is replicated to every
block. Each task buffers its block, deserializes one shard at a time and accumulates the scores.
Rows are therefore shuffled once regardless of the shard count, and partial scores are never
shuffled. Trees are summed in their original order, so results are bitwise identical for any choice
of shard boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType

from coppice.models.model import Model, ShardMetadata, trees_from_arrow
from coppice.models.trees import Ensemble, Tree
from coppice.session import new_scratch_path, ship_package
from coppice.sources.frames import parse_schema

# About 20 MB in memory with eight classes.
MAX_NODES = 250_000
MAX_BYTES_IN_MEMORY = 1 << 30
# ``sizes`` holds the node count of each tree; ``nodes`` holds the nodes of all trees, concatenated
# and serialized.
SCHEMA = "first_tree bigint, sizes array<bigint>, nodes binary"

_PREDICTION_SCHEMA = "prediction int, confidence double, n_trees int"
# Every block deserializes the whole model, which is not worth the overhead for fewer rows.
_MIN_BLOCK_ROWS = 8_000
_MAX_BLOCK_ROWS = 250_000
# Rows are several megabytes each, so the writer checks its buffer size after every row. Readers
# load one row group at a time.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def cut(trees: Iterable[tuple[int, Tree]], max_nodes: int) -> Iterator[pa.RecordBatch]:
    """Group consecutive ``(index, tree)`` pairs into ``SCHEMA`` rows, one shard at a time."""

    def serialize_shard(buffer: list[tuple[int, Tree]]) -> pa.RecordBatch:
        tree_indices, shard_trees = zip(*buffer)
        nodes = Tree(*map(np.concatenate, zip(*shard_trees)))
        columns = [
            [tree_indices[0]],
            [[len(tree.feature) for tree in shard_trees]],
            [nodes.pack()],
        ]
        return pa.record_batch(columns, ["first_tree", "sizes", "nodes"])

    buffer, remaining_capacity = [], max_nodes
    for tree_index, tree in trees:
        if buffer and len(tree.feature) > remaining_capacity:
            yield serialize_shard(buffer)
            buffer, remaining_capacity = [], max_nodes
        buffer.append((tree_index, tree))
        remaining_capacity -= len(tree.feature)
    if buffer:
        yield serialize_shard(buffer)


def build_shards(trees: DataFrame, max_nodes: int) -> DataFrame:
    """Build shards, tagged by ``model``, from ``(model, n_classes, number, nodes, packed)`` rows.

    Each input row is one tree in either ``stored_models`` format (node list or packed). Trees must
    be sorted within each partition.
    """
    ship_package(trees.sparkSession)

    def deserialize_trees(batch: pa.RecordBatch) -> Iterator[tuple[str, int, Tree]]:
        metadata = zip(
            *(batch[name].to_pylist() for name in ("model", "n_classes", "number"))
        )
        for i, (model, n_classes, tree_index) in enumerate(metadata):
            if packed := batch["packed"][i].as_py():
                yield model, tree_index, Tree.unpack(packed)
            else:
                yield model, tree_index, trees_from_arrow(
                    batch["nodes"][i : i + 1], n_classes
                )[0]

    def shard_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model, model_trees in groupby(
            chain.from_iterable(map(deserialize_trees, batches)), itemgetter(0)
        ):
            for shard in cut(map(itemgetter(1, 2), model_trees), max_nodes):
                yield shard.append_column("model", pa.array([model]))

    return trees.mapInArrow(shard_partition, f"{SCHEMA}, model string")


def reshard(spark: SparkSession, model: Model, max_nodes: int) -> Model:
    """Return the sharded model with its shards split to fit a new ``max_nodes`` limit."""
    ship_package(spark)

    def reshard_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_tree, trees in zip(
                batch["first_tree"].to_pylist(), _unpack_shards(batch)
            ):
                yield from cut(enumerate(trees, first_tree), max_nodes)

    return _write_shards(
        model, read(spark, model.shards.folder).mapInArrow(reshard_partition, SCHEMA)
    )


def write(shards: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).partitionBy(*by).parquet(folder)


def read(spark: SparkSession, folder: str, by: str | None = None) -> DataFrame:
    return spark.read.schema(f"{SCHEMA}, {by}" if by else SCHEMA).parquet(folder)


def shard_count_aggregates() -> list[Column]:
    """Return the ``n_trees`` and ``n_nodes`` aggregates, which avoid reading the tree data."""
    n_nodes = aggregate("sizes", lit(0).cast("bigint"), lambda acc, size: acc + size)
    return [F.sum(F.size("sizes")).alias("n_trees"), F.sum(n_nodes).alias("n_nodes")]


def write_and_attach_shards(model: Model, shards: DataFrame, max_nodes: int) -> Model:
    """Write ``shards`` and attach them to ``model``, collecting only if they fit in one shard."""
    model = _write_shards(model, shards)
    return (
        load_into_memory(shards.sparkSession, model)
        if model.shards.n_nodes <= max_nodes
        else model
    )


def _write_shards(model: Model, shards: DataFrame) -> Model:
    folder = new_scratch_path(shards.sparkSession, "trees")
    write(shards, folder)
    counts = read(shards.sparkSession, folder).agg(*shard_count_aggregates()).first()
    return replace(model, shards=ShardMetadata(folder, *counts))


def load_into_memory(spark: SparkSession, model: Model) -> Model:
    """Return ``model`` with all of its trees in memory, or raise if they exceed the size limit."""
    if not model.shards:
        return model
    n_bytes = model.shards.n_nodes * (len(model.classes) + 3) * 8
    if n_bytes > MAX_BYTES_IN_MEMORY:
        raise ValueError(f"{n_bytes:,} bytes of trees are too much for one process")
    batches = (
        read(spark, model.shards.folder).toArrow().sort_by("first_tree").to_batches()
    )
    trees = Ensemble(
        tree for batch in batches for shard in _unpack_shards(batch) for tree in shard
    )
    _validate_tree_count(model, len(trees))
    return replace(model, trees=trees, shards=None)


def with_prediction_struct(
    df: DataFrame, features: Mapping[str, Column], model: Model
) -> DataFrame:
    """Add an ``_answer`` struct of ``prediction``, ``confidence`` and the ``n_trees`` evaluated.

    Rows are hash-partitioned on their atomic columns, so blocks are balanced if one is a key.
    """
    spark = df.sparkSession
    ship_package(spark)
    n_rows = df.count()
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = max(
        1, min(n_cores, n_rows // _MIN_BLOCK_ROWS), math.ceil(n_rows / _MAX_BLOCK_ROWS)
    )
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    input_df = df.select(
        pmod(xxhash64(*atomic_cols), lit(n_blocks)).cast("int").alias("block"),
        struct("*").alias("row"),
        struct(*(column.alias(name) for name, column in features.items())).alias(
            "features"
        ),
    )
    block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
    replicated_shards_df = read(spark, model.shards.folder).withColumn(
        "block", block_ids
    )
    partitioned_df = input_df.unionByName(
        replicated_shards_df, allowMissingColumns=True
    ).repartitionById(n_blocks, "block")
    sorted_df = partitioned_df.sortWithinPartitions(asc_nulls_first("first_tree"))
    schema = StructType([partitioned_df.schema["row"]]).add(
        "_answer", parse_schema(_PREDICTION_SCHEMA)
    )
    scored_df = sorted_df.mapInArrow(
        lambda batches: _predict_block(model, batches), schema
    )
    return scored_df.select("row.*", "_answer")


def _predict_block(
    model: Model, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_batches, first_shards = [], []
    for batch in batches:
        n_rows = batch["first_tree"].null_count
        row_batches.append(batch[:n_rows].select(["row", "features"]))
        if n_rows < len(batch):
            first_shards.append(batch[n_rows:])
            break
    if not sum(map(len, row_batches)):
        return
    rows = pa.concat_batches(row_batches)
    tree_counts = []
    row_batches.clear()

    def iter_shards() -> Iterator[Ensemble]:
        for trees in chain.from_iterable(
            map(_unpack_shards, chain(first_shards, batches))
        ):
            tree_counts.append(len(trees))
            yield trees

    features = rows["features"].flatten()
    probabilities = model.probabilities(features, iter_shards())
    _validate_tree_count(model, sum(tree_counts))
    measures = features[: len(model.preprocessor.means)]
    null_mask = np.any(
        [column.is_null().to_numpy(zero_copy_only=False) for column in measures], 0
    )
    fields = {
        "prediction": pa.array(
            np.take(model.classes, probabilities.argmax(axis=0)), pa.int32(), null_mask
        ),
        "confidence": pa.array(probabilities.max(axis=0), mask=null_mask),
        "n_trees": pa.array(
            np.full(len(rows), sum(tree_counts), np.int32), mask=null_mask
        ),
    }
    predictions = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    yield from pa.table({"row": rows["row"], "_answer": predictions}).to_batches(
        _MIN_BLOCK_ROWS
    )


def _unpack_shards(shards: pa.RecordBatch) -> Iterator[Ensemble]:
    for sizes, nodes in zip(shards["sizes"], shards["nodes"]):
        yield Tree.unpack(nodes.as_py()).split(sizes.values.to_numpy())


def _validate_tree_count(model: Model, n_trees: int) -> None:
    folder, expected, _ = model.shards
    if n_trees != expected:
        raise ValueError(f"{folder} holds {n_trees:,} trees instead of {expected:,}")
