"""Pack documents into bounded-length training sequences, splitting only oversized documents.

The driver collects only the histogram of piece lengths, and uses it to plan how many sequences get
each combination of lengths (``pack_patterns``). The plan's slots and the pieces are then both
sorted by length, and the n-th piece is assigned to the n-th slot. Row numbers are computed over
evenly sized ranges, so a length shared by a third of all pieces does not skew a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from coppice.llm import arrays
from coppice.llm.pack_patterns import PackingPlan, plan_sequences
from coppice.llm.runtime import deduplicate_by_doc_id, map_batches
from coppice.llm.tokens import Tokenizer
from coppice.operators.bounded import broadcast_if_small
from coppice.operators.ordered import with_preceding_aggregates
from coppice.session import checkpoint

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 4 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)``, append ``end_id``, and split any longer than ``capacity``.

    A null or empty text yields only the end token. Rows with a null id are dropped, rows are
    deduplicated by id, and extra columns are ignored. A long text is tokenized in one call, which
    takes about 20 times its size in memory.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
        ``ids``, as little-endian 32-bit integers. Only a document's last piece can be shorter than
        ``capacity``.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    texts = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_batches(texts, _cut, _PIECES_SCHEMA, tokenizer_bc, capacity, end_id)


def assign_to_sequences(pieces: DataFrame, capacity: int, seed: int = 42) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (in the sequence) to ``pieces(doc_id, piece, length)``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    ordered by a hash of ``seed`` and their key. Other columns pass through, existing ``sequence_id``
    and ``offset`` columns are replaced, and empty input returns no rows. A length that is null or
    outside ``1..capacity`` raises ``ValueError``.
    """
    row = struct("*").alias("row")
    random_key = xxhash64(lit(seed), "doc_id", "piece").alias("draw")
    pieces = pieces.drop("sequence_id", "offset")
    rows = checkpoint(pieces).select(row, "length", random_key, "doc_id", "piece")
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in rows.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]:,} pieces have no length in 1..{capacity}")

    slots, bin_size = _build_slots(pieces.sparkSession, plan_sequences(histogram, seed))
    sort_cols = ["length", "draw", "doc_id", "piece"]
    numbered = with_preceding_aggregates(
        rows, [], sort_cols, {"number": lit(1).cast("long")}
    )
    numbered = numbered.withColumn("stretch", expr(f"number div {bin_size}"))
    assigned = numbered.join(broadcast_if_small(slots), "stretch").filter(
        "number >= first AND number < end"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (number - first) div copies AS sequence_id",
        "first_offset + (number - first) % copies * length AS offset",
    )


def assemble_sequences(assigned: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    pieces = col("pieces")
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    columns = {"ids": ids, "doc_ids": pieces["doc_id"], "offsets": pieces["offset"]}
    return (
        assigned.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumns(columns)
        .drop("pieces")
    )


def _build_slots(
    spark: SparkSession, plans: list[PackingPlan]
) -> tuple[DataFrame, int]:
    """Return the slot table for a binned range join, and the bin size.

    Each length in each plan is a slot that takes the pieces numbered ``[first, end)``. A slot has
    one row for every bin (the ``stretch`` join key) that it overlaps. There are about as many bins
    as slots, so a piece joins to two candidate slots on average.
    """
    slots, first_sequence = [], 0
    for repeats, contents in plans:
        offset = 0
        for length, copies in contents:
            slots.append((length, first_sequence, offset, copies, repeats * copies))
            offset += length * copies
        first_sequence += repeats
    _, *slot_fields, sizes = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    bounds = arrays.counts_to_offsets(sizes)
    first, end = bounds[:-1], bounds[1:]
    bin_size = math.ceil(bounds[-1] / len(slots)) if slots else 1
    slot_indices, bin_offsets = arrays.expand_runs(
        (end - 1) // bin_size - first // bin_size + 1
    )
    names = ["first_sequence", "first_offset", "copies", "first", "end"]
    columns = {
        name: values[slot_indices]
        for name, values in zip(names, [*slot_fields, first, end])
    }
    return (
        spark.createDataFrame(
            pa.table(
                columns | {"stretch": first[slot_indices] // bin_size + bin_offsets}
            )
        ),
        bin_size,
    )


def _cut(
    batches: arrays.Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[list]:
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        ids, counts = tokenizer.value.encode(batch["text"])
        ids = np.insert(ids, counts.cumsum(), end_id).astype("<u4")
        doc_indices, piece_indices = arrays.expand_runs(counts // capacity + 1)
        lengths = np.minimum(
            counts[doc_indices] + 1 - piece_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(ids.itemsize * arrays.counts_to_offsets(lengths)),
            pa.py_buffer(ids),
        ]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        yield [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            piece_indices * capacity,
            lengths,
            packed_ids,
        ]
