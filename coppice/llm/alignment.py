"""Align the output of two tokenizers on the same texts using sparse matrix products.

``A`` and ``B`` are token-by-byte incidence matrices. ``A @ B.T`` gives the *overlaps*: the number
of bytes shared by each pair of tokens. This matrix is block diagonal, splitting at every token
boundary common to both tokenizers, and these boundaries divide the text into *groups*. ``Ga`` and
``Gb`` map tokens to groups, and ``Ga @ Gb.T`` gives the *links*: all token pairs in the same group.

Duplicate ids within a group collapse into one row of ``Ga`` or ``Gb``, with their count as its
value. A long run of one character with no common token boundary therefore has linear rather than
quadratic cost. Groups never cross a chunk boundary (see ``tokens``), so the products are computed
over distinct chunks only.

Texts are read once and never shuffled. A third product, documents by linked id pairs, is stored
with each block of documents. Each block emits a pair only once, both for the corpus-wide
aggregation and for the count lookup. This limits skew: even the hottest key has at most one row
per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    posexplode,
)

from coppice.llm import arrays
from coppice.llm.runtime import deduplicate_by_doc_id, map_batches, write_table
from coppice.llm.sparse import CsrMatrix, sum_by_key
from coppice.llm.tokens import Chunks, Tokenizer
from coppice.operators.bounded import broadcast_if_small

# Available per-document output columns. Positions are zero-based token indices in the document.
OUTPUT_COLUMN_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "string",
    "n_groups": "long",
    "overlaps": "array<struct<a_position:int,b_position:int,n_bytes:int>>",
    "links": "array<struct<a_id:int,b_id:int,n_pairs:long>>",
}
# Set on a block's first row only: its sparse link matrix, and each column's id pair and document count.
_BLOCK_SCHEMA = (
    "block_doc_ids array<long>, block_sizes array<long>, block_columns binary, "
    "block_values binary, block_pairs array<long>, block_counts array<long>"
)
_AGREEMENT_SCHEMA = "doc_id long, n_links long, n_best long, count_sum long"
_BLOCK_BYTES = 4 << 20
_OUTPUT_BATCH_BYTES = 512 << 10
# Each lookup result is bit-packed into a long: column index, count (this many bits), is_best (1 bit).
_COUNT_BITS = 38


@dataclass(frozen=True)
class CorpusAlignment:
    """Output tables of :func:`align_corpus`.

    Attributes:
        documents: ``doc_id`` and the requested output columns.
        pairs: Mapping between the vocabularies, with one row per linked ``a_id`` and ``b_id``.
            ``n_documents`` is the pair's document frequency, and ``is_best`` marks the most
            frequent pair for each ``a_id``, including ties.
    """

    documents: DataFrame
    pairs: DataFrame
    blocks: DataFrame

    def agreement(self) -> DataFrame:
        """Measure how well each document's links agree with the corpus-wide pair counts.

        Returns:
            ``doc_id``, ``n_links`` (token pairs in the same group), ``n_best`` (links whose id pair
            has ``is_best`` set) and ``count_sum`` (the sum of ``n_documents`` over all links).
        """
        pair_stats = self.pairs.selectExpr(
            "shiftleft(bigint(a_id), 32) + b_id AS pair",
            "2 * n_documents + int(is_best) AS terms",
        )
        lookup_keys = self.blocks.select(
            "doc_id", posexplode("block_pairs").alias("place", "pair")
        )
        packed_stats = expr(
            f"shiftleft(bigint(place), {_COUNT_BITS + 1}) + terms"
        ).alias("answer")
        block_stats = lookup_keys.join(broadcast_if_small(pair_stats), "pair").select(
            "doc_id", packed_stats
        )
        by_block = block_stats.repartition("doc_id").groupBy("doc_id")
        block_stats = by_block.agg(collect_list("answer").alias("answers"))
        enriched_blocks = self.blocks.drop("block_pairs", "block_counts").join(
            block_stats, "doc_id", "left"
        )
        return map_batches(enriched_blocks, _judge, _AGREEMENT_SCHEMA)


def align_corpus(
    docs: DataFrame,
    tokenizer_a: Tokenizer,
    tokenizer_b: Tokenizer,
    output_dir: str,
    parts: Sequence[str] = tuple(OUTPUT_COLUMN_TYPES),
    select: Sequence[Column | str] | None = None,
) -> CorpusAlignment:
    """Align each text in ``docs(doc_id, text)``, prefixed with a space, and count the id pairs.

    A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip it.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    Empty input yields no rows. Long texts are not split and need about 50 times their size in memory.

    Args:
        output_dir: New directory for the output tables.
        parts: Columns of ``OUTPUT_COLUMN_TYPES`` to build. ``groups`` has the format
            ``a1,a2|b1;a3|b2,b3``. ``links`` lists each group's distinct id pairs and the number of
            token pairs that each represents.
        select: Projection over ``parts`` to write. Defaults to ``parts`` unchanged.
    """
    spark, output_dir = docs.sparkSession, output_dir.rstrip("/")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{output_dir}/{name}", packed=name == "documents")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    texts = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    schema = ", ".join(
        [
            "doc_id long",
            _BLOCK_SCHEMA,
            *(f"{name} {OUTPUT_COLUMN_TYPES[name]}" for name in parts),
        ]
    )
    aligned = map_batches(
        texts,
        _align,
        schema,
        spark.sparkContext.broadcast((tokenizer_a, tokenizer_b)),
        parts,
    )
    block_cols = aligned.drop(*parts).columns
    documents = materialize(
        aligned.select(*block_cols, *(parts if select is None else select)), "documents"
    )
    blocks = documents.select(*block_cols).filter(col("block_doc_ids").isNotNull())

    partial_counts = blocks.select(
        inline(arrays_zip("block_pairs", "block_counts"))
    ).toDF("pair", "n")
    id_exprs = ["int(shiftright(pair, 32)) AS a_id", "int(pair & 4294967295) AS b_id"]
    totals = (
        partial_counts.filter("n > 0")
        .groupBy("pair")
        .agg(F.sum("n").alias("n_documents"))
    )
    pair_counts = materialize(totals.selectExpr(*id_exprs, "n_documents"), "pairs")
    max_counts = pair_counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    is_best = (col("n_documents") == col("highest")).alias("is_best")
    pairs = pair_counts.join(max_counts, "a_id").select(*pair_counts.columns, is_best)
    return CorpusAlignment(documents.drop(*block_cols[1:]), pairs, blocks)


class _TokenizedChunks(NamedTuple):
    """One tokenizer's output for the distinct chunks: ids, tokens per chunk and bytes per token."""

    ids: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray

    def by_byte(self) -> CsrMatrix:
        n_bytes = int(self.lengths.sum())
        return CsrMatrix.incidence(self.lengths, np.arange(n_bytes), n_bytes)


@dataclass(frozen=True)
class _Alignment:
    chunks: Chunks
    sides: tuple[_TokenizedChunks, _TokenizedChunks]

    @classmethod
    def of(cls, texts: pa.Array, *both: Tokenizer) -> _Alignment:
        chunks = Chunks.of(
            texts, b" ", all(tokenizer.works_by_chunk for tokenizer in both)
        )
        encoded = []
        round_trips = np.ones(len(chunks.distinct), bool)
        for tokenizer in both:
            ids, sizes = tokenizer.encode_chunks(chunks.distinct)
            token_bytes = tokenizer.token_bytes.take(ids)
            round_trips &= np.asarray(
                pc.equal(_join_strings(sizes, token_bytes, ""), chunks.distinct)
            )
            encoded.append((ids, sizes, pc.binary_length(token_bytes).to_numpy()))
        sides = []
        for ids, sizes, lengths in encoded:
            valid_mask = np.repeat(round_trips, sizes)
            sides.append(
                _TokenizedChunks(
                    ids[valid_mask], sizes * round_trips, lengths[valid_mask]
                )
            )
        return cls(chunks.only(chunks.total(~round_trips) == 0), tuple(sides))

    @cached_property
    def overlaps(self) -> CsrMatrix:
        """Matrix of shared byte counts, with a row per A token and a column per B token."""
        a, b = self.sides
        return a.by_byte() @ b.by_byte().transposed()

    @cached_property
    def group_sizes(self) -> list[np.ndarray]:
        """Token counts per group for each side. A group begins where both sides start a new token."""
        token_indices = self.overlaps.rows, self.overlaps.columns
        is_start = arrays.run_start_mask(token_indices[0]) & arrays.run_start_mask(
            token_indices[1]
        )
        return [
            np.diff(indices[is_start], append=len(side.ids))
            for indices, side in zip(token_indices, self.sides)
        ]

    @cached_property
    def first_groups(self) -> np.ndarray:
        """Offset of each chunk's first group, followed by the end offset of the last chunk."""
        a_starts = arrays.counts_to_offsets(self.sides[0].sizes)
        return np.searchsorted(arrays.counts_to_offsets(self.group_sizes[0]), a_starts)

    @cached_property
    def links(self) -> tuple[CsrMatrix, np.ndarray]:
        """Matrix of link counts by chunk and id pair, and the packed id pair for each column."""
        (a_by_group, a_ids), (b_by_group, b_ids) = map(
            _count_ids_by_group, self.sides, self.group_sizes
        )
        links = a_by_group @ b_by_group.transposed()
        pairs = pa.array(
            a_ids[links.rows] << 32 | b_ids[links.columns]
        ).dictionary_encode()
        starts = links.starts[np.searchsorted(a_by_group.columns, self.first_groups)]
        by_chunk = CsrMatrix(
            starts, pairs.indices.to_numpy(), links.values, len(pairs.dictionary)
        )
        return by_chunk, pairs.dictionary.to_numpy()

    def by_document(self) -> tuple:
        """Return link counts by document and id pair as the last five ``_BLOCK_SCHEMA`` columns."""
        chunks, (links, pairs) = self.chunks, self.links
        links = (
            CsrMatrix.incidence(chunks.counts, chunks.codes, len(chunks.distinct))
            @ links
        )
        column_deltas = np.diff(links.columns, prepend=0).astype(np.int32)
        packed = arrays.pack(column_deltas), arrays.pack(links.values)
        return (
            links.sizes,
            *packed,
            pairs,
            np.bincount(links.columns, minlength=len(pairs)),
        )

    @cached_property
    def group_texts(self) -> pa.Array:
        id_strings = [
            _join_strings(sizes, pa.array(side.ids).cast(pa.large_string()), ",")
            for side, sizes in zip(self.sides, self.group_sizes)
        ]
        groups = pc.binary_join_element_wise(
            *id_strings, pa.scalar("|", pa.large_string())
        )
        return _join_strings(np.diff(self.first_groups), groups, ";")

    def part(self, name: str, texts: Chunks) -> pa.Array:
        """Build the named ``OUTPUT_COLUMN_TYPES`` column for a subset of the texts."""
        match name:
            case "a_ids" | "b_ids":
                ids, sizes, _ = self.sides[name == "b_ids"]
                return arrays.list_array(
                    texts.total(sizes), ids.take(texts.places(sizes))
                )
            case "groups":
                return _join_strings(
                    texts.counts, self.group_texts.take(texts.codes), ";"
                )
            case "n_groups":
                return pa.array(texts.total(np.diff(self.first_groups)))
            case "overlaps":
                return self._overlap_lists(texts)
        links, pairs = self.links
        indices = texts.places(links.sizes)
        a_ids, b_ids = np.divmod(pairs[links.columns[indices]], 1 << 32)
        fields = {"a_id": a_ids, "b_id": b_ids, "n_pairs": links.values[indices]}
        return _build_struct_lists(texts.total(links.sizes), fields)

    def _overlap_lists(self, texts: Chunks) -> pa.Array:
        overlaps = self.overlaps
        sizes = np.diff(overlaps.starts[arrays.counts_to_offsets(self.sides[0].sizes)])
        indices, positions = texts.places(sizes), []
        first_chunks = np.repeat(
            arrays.counts_to_offsets(texts.counts)[:-1], texts.counts
        )
        for side, token_indices in zip(self.sides, (overlaps.rows, overlaps.columns)):
            offsets = arrays.counts_to_offsets(side.sizes[texts.codes])
            shifts = (
                offsets[:-1]
                - offsets[first_chunks]
                - arrays.counts_to_offsets(side.sizes)[texts.codes]
            )
            positions.append(
                token_indices[indices] + np.repeat(shifts, sizes[texts.codes])
            )
        fields = dict(
            zip(["a_position", "b_position"], positions),
            n_bytes=overlaps.values[indices],
        )
        return _build_struct_lists(texts.total(sizes), fields)


def _count_ids_by_group(
    side: _TokenizedChunks, group_sizes: np.ndarray
) -> tuple[CsrMatrix, np.ndarray]:
    """Return a count matrix with one row per distinct (group, token id), and each row's token id."""
    groups = np.repeat(np.arange(len(group_sizes)), group_sizes)
    keys, counts = sum_by_key(groups << 32 | side.ids, np.ones(len(groups), np.int64))
    return (
        CsrMatrix(np.arange(len(keys) + 1), keys >> 32, counts, len(group_sizes)),
        keys & 0xFFFFFFFF,
    )


def _join_strings(sizes: np.ndarray, texts: pa.Array, separator: str) -> pa.Array:
    return pc.binary_join(
        arrays.list_array(sizes, texts), pa.scalar(separator, texts.type)
    )


def _build_struct_lists(sizes: np.ndarray, fields: dict[str, np.ndarray]) -> pa.Array:
    return arrays.list_array(
        sizes, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _align(
    batches: arrays.Batches, both: Broadcast, parts: Sequence[str]
) -> Iterator[list]:
    for batch in arrays.split_batches(batches, _BLOCK_BYTES):
        alignment = _Alignment.of(batch["text"], *both.value)
        block = [
            [batch["doc_id"].to_numpy()],
            *([value] for value in alignment.by_document()),
        ]
        for rows in arrays.text_slices(batch["text"], _OUTPUT_BATCH_BYTES):
            texts, n_rows = alignment.chunks.slice(rows), rows.stop - rows.start
            padded_block = (
                value[rows] + [None] * (n_rows - len(value[rows])) for value in block
            )
            yield [
                batch["doc_id"][rows],
                *padded_block,
                *(alignment.part(name, texts) for name in parts),
            ]
        del alignment, texts


def _judge(batches: arrays.Batches) -> Iterator[list]:
    for batch in batches:
        for row in (batch[index : index + 1] for index in range(len(batch))):
            starts = arrays.counts_to_offsets(row["block_sizes"].flatten().to_numpy())
            columns = arrays.unpack(row["block_columns"][0].as_py(), np.int32).cumsum()
            values = arrays.unpack(row["block_values"][0].as_py(), np.int64)
            pair_indices, packed_stats = np.divmod(
                row["answers"].flatten().to_numpy(), 2 << _COUNT_BITS
            )
            pair_stats = np.zeros(pair_indices.max(initial=0) + 1, np.int64)
            pair_stats[pair_indices] = packed_stats
            links = CsrMatrix(starts, columns, values, len(pair_stats))
            sums = map(
                links.times, (np.ones_like(pair_stats), pair_stats & 1, pair_stats >> 1)
            )
            yield [row["block_doc_ids"].flatten(), *sums]
