"""Exact substring deduplication using the suffix index.

The index yields seeds: suffixes that share a prefix. Each seed is extended to a *piece*, the text
of the windows that selected it as their minimizer. Pieces are partitioned by their *core*, a hash
of the substring common to their windows. Each task then compares windows byte for byte and removes
all but the first occurrence of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    octet_length,
    percentile_approx,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from coppice.llm import arrays
from coppice.llm.runtime import (
    NON_WHITESPACE_WORD_PATTERN,
    deduplicate_by_doc_id,
    let,
    map_batches,
    unused_column_name,
    workspace,
)
from coppice.llm.suffix_index import IndexLayout, SuffixIndex
from coppice.operators.bounded import broadcast_if_small
from coppice.session import checkpoint

# A null piece marks a run of windows that are already known to be duplicates.
_PIECES_SCHEMA = "core long, doc_id long, start int, windows int, piece binary"
_RUNS_SCHEMA = "doc_id long, start int, windows int"
# Seeds are bit-packed into integers, which are far cheaper to collect per document than structs.
_PACKED_SEED_EXPR = "(bigint(position) << 32) + (int(reach) << 16) + 2 * windows + int(isnotnull(count))"
_HOT_PREFIX_THRESHOLD = 1_000
_HOT_PREFIX_WINDOWS = 8
_MAX_BATCH_BYTES = 8 << 20


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = 100,
    n_batches: int = 4,
    crowd: int = _HOT_PREFIX_THRESHOLD,
) -> DataFrame:
    """Find the byte spans of ``docs(doc_id, text)`` covered by repeated substrings.

    A substring of ``min_length`` bytes is repeated if it also starts in a document with a smaller
    id, or at a smaller offset in the same document. Substrings are compared as UTF-8 bytes, may
    overlap, and never cross document boundaries. Null text is treated as empty. Rows with a null id
    are dropped, the rest are deduplicated by id, and other columns are ignored. Empty input returns
    no rows. Long texts are indexed whole, using memory of some tens of times their size.

    Args:
        n_batches: Number of id ranges in which the corpus is added to a new index. It does not
            affect the result; more batches lower peak disk usage.
        crowd: Hot prefix threshold. See :func:`group_seeds_by_document`.

    Returns:
        ``doc_id`` and ``spans`` for each document that contains repeats. Spans are sorted, maximal
        ``(start, end)`` intervals, zero-based and end-exclusive.
    """
    docs = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    return _find_spans(docs, min_length, n_batches, crowd)


def _find_spans(
    docs: DataFrame, min_length: int, n_batches: int, crowd: int = _HOT_PREFIX_THRESHOLD
) -> DataFrame:
    """Implement :func:`find_repeated_spans` for documents already deduplicated by id."""
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), "text")
    quantiles = [batch / n_batches for batch in range(1, n_batches + 1)]
    n_bytes, upper_bounds = docs.agg(
        F.sum(octet_length("text")), percentile_approx("doc_id", quantiles)
    ).first()
    layout = IndexLayout.for_corpus(
        n_bytes or 0, min_length, spark.sparkContext.defaultParallelism
    )
    split_points = sorted(set((upper_bounds or [])[:-1]))
    with workspace(spark, "repeats") as repeats_workspace:
        with workspace(spark, "suffix-index") as index_workspace:
            index = SuffixIndex(spark, index_workspace.folder, layout)
            for low, high in zip([None, *split_points], [*split_points, None]):
                batch = docs if low is None else docs.filter(col("doc_id") > low)
                batch = batch if high is None else batch.filter(col("doc_id") <= high)
                index.add(batch, last=high is None)
            seeds = repeats_workspace.table(
                group_seeds_by_document(index.seeds(), crowd)
            )
        return checkpoint(repeats_workspace.table(extend_seeds(seeds, docs, layout)))


def index_batch_and_find_spans(
    index: SuffixIndex, batch: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Add ``batch`` to a persistent index and return its spans, as in :func:`find_repeated_spans`.

    ``corpus`` must contain every indexed document, including the batch, with one row per id.
    """
    batch = deduplicate_by_doc_id(batch.select("doc_id", "text"))
    seeds = group_seeds_by_document(index.seeds(since=index.add(batch)))
    spans = extend_seeds(seeds, corpus, index.layout)
    return checkpoint(spans.join(batch.select("doc_id"), "doc_id", "left_semi"))


def annotate_repeats(
    docs: DataFrame, min_length: int = 100, n_batches: int = 4
) -> DataFrame:
    """Add columns for the spans from :func:`find_repeated_spans` and the text outside them.

    ``spans`` is empty for documents without repeats. ``kept_bytes`` holds exactly the remaining
    bytes. ``kept_text`` also retains characters that a span only partly covers, so it stays valid
    UTF-8; it is null for null text. Existing columns with these three names are overwritten.
    """
    docs = deduplicate_by_doc_id(docs).drop("spans")
    docs_with_spans = docs.join(
        _find_spans(docs, min_length, n_batches), "doc_id", "left"
    )
    spans = coalesce("spans", array().cast("array<struct<start:int,end:int>>"))
    data = col("text").cast("binary")
    return docs_with_spans.withColumns(
        {
            "spans": spans,
            "kept_bytes": let(
                coalesce(data, lit(b"")), lambda data: _remove_span_bytes(data, spans)
            ),
            "kept_text": let(data, lambda data: _remove_span_characters(data, spans)),
        }
    )


def strip_repeats(
    docs: DataFrame, min_length: int = 100, n_batches: int = 4
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` computed by :func:`annotate_repeats`.

    Documents left with no words after stripping are dropped. Documents without repeats are always
    retained, even if blank.
    """
    docs, temp_column = deduplicate_by_doc_id(docs), unused_column_name(docs)
    spans_df = _find_spans(docs, min_length, n_batches).withColumnRenamed(
        "spans", temp_column
    )
    spans = col(temp_column)
    kept_text = let(
        col("text").cast("binary"), lambda data: _remove_span_characters(data, spans)
    )
    stripped_df = docs.join(spans_df, "doc_id", "left").withColumn(
        "text", when(spans.isNull(), col("text")).otherwise(kept_text)
    )
    return stripped_df.filter(
        spans.isNull() | col("text").rlike(NON_WHITESPACE_WORD_PATTERN)
    ).drop(temp_column)


def group_seeds_by_document(
    seeds: DataFrame, crowd: int = _HOT_PREFIX_THRESHOLD
) -> DataFrame:
    """Collect each document's distinct seeds, flagging hot prefixes (more than ``crowd`` seeds).

    To reduce skew, seeds with a hot prefix are split into smaller pieces with longer cores. A line
    shared by many documents is then spread over as many tasks as it has distinct continuations.
    """
    hot_prefixes = seeds.groupBy("prefix_hash").count().filter(col("count") > crowd)
    flagged_seeds = seeds.join(broadcast_if_small(hot_prefixes), "prefix_hash", "left")
    by_document = flagged_seeds.selectExpr(
        "doc_id", f"{_PACKED_SEED_EXPR} AS seed"
    ).repartition("doc_id")
    return by_document.groupBy("doc_id").agg(collect_set("seed").alias("seeds"))


def extend_seeds(seeds: DataFrame, corpus: DataFrame, layout: IndexLayout) -> DataFrame:
    """Return repeated spans by comparing the text around :func:`group_seeds_by_document` seeds."""
    texts = corpus.select(col("doc_id").cast("long"), "text").join(seeds, "doc_id")
    pieces = map_batches(texts, _cut_pieces, _PIECES_SCHEMA, layout)
    sorted_pieces = pieces.repartition("core").sortWithinPartitions(
        "core", "doc_id", "start"
    )
    runs = map_batches(sorted_pieces, _later_windows, _RUNS_SCHEMA, layout.min_length)
    end = col("start") + col("windows") - 1 + layout.min_length
    covered = sort_array(collect_list(_span_struct(col("start"), end)))
    by_document = (
        runs.repartition("doc_id").groupBy("doc_id").agg(covered.alias("covered"))
    )
    return by_document.select(
        "doc_id", let(col("covered"), _merge_intervals).alias("spans")
    )


def _merge_intervals(covered: Column) -> Column:
    """Merge overlapping or adjacent intervals. Both starts and ends must be in ascending order."""
    default = lit(True)
    first_spans = F.filter(
        covered, lambda c, i: coalesce(c.start > get(covered, i - 1).end, default)
    )
    last_spans = F.filter(
        covered, lambda c, i: coalesce(get(covered, i + 1).start > c.end, default)
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: _span_struct(first.start, last.end)
    )


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _remove_span_bytes(data: Column, spans: Column) -> Column:
    starts = array_prepend(transform(spans, lambda span: span.end), 0)
    ends = array_append(transform(spans, lambda span: span.start), F.length(data))
    gaps = zip_with(
        starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return array_join(gaps, "").cast("binary")


def _remove_span_characters(data: Column, spans: Column) -> Column:
    def find_char_boundary(position: Column, step: int) -> Column:
        """Find the nearest UTF-8 boundary in direction ``step``. Characters are at most 4 bytes."""
        candidates = [position + step * distance for distance in range(4)]
        is_continuation = [
            substring(data, pos + 1, lit(1)).between(b"\x80", b"\xbf")
            for pos in candidates
        ]
        return coalesce(
            *(when(~skip, pos) for pos, skip in zip(candidates, is_continuation)),
            position,
        )

    def shrink_to_char_boundaries(span: Column) -> Column:
        return _span_struct(
            find_char_boundary(span.start, 1), find_char_boundary(span.end, -1)
        )

    aligned_spans = F.filter(
        transform(spans, shrink_to_char_boundaries), lambda span: span.start < span.end
    )
    kept_bytes = let(aligned_spans, lambda spans: _remove_span_bytes(data, spans))
    return when(data.isNotNull(), kept_bytes.cast("string"))


def _cut_pieces(batches: arrays.Batches, layout: IndexLayout) -> Iterator[list]:
    """Extract each seed's pieces. Duplicates within a batch are emitted without their bytes."""
    width = layout.min_length + layout.choices
    for batch in batches:
        data, offsets = arrays.concat_texts(batch["text"], padding=width + 8)
        doc_idx = batch["seeds"].value_parent_indices().to_numpy()
        packed = batch["seeds"].flatten().to_numpy()
        position = packed >> 32
        reach = packed >> 16 & 0xFFFF
        windows, is_hot = np.divmod(packed & 0xFFFF, 2)
        # Group windows into bands by distance from the seed; all windows in a band share a core.
        band_size = np.where(
            is_hot, min(_HOT_PREFIX_WINDOWS, layout.choices), layout.choices
        )
        min_distance = reach - windows + 1
        seed_idx, band_offset = arrays.expand_runs(
            reach // band_size - min_distance // band_size + 1
        )
        band_size = band_size[seed_idx]
        band_start = (min_distance[seed_idx] // band_size + band_offset) * band_size
        max_distance = np.minimum(reach[seed_idx], band_start + band_size - 1)
        counts = max_distance - np.maximum(min_distance[seed_idx], band_start) + 1
        doc_ids = batch["doc_id"].to_numpy()[doc_idx[seed_idx]]
        doc_offsets = offsets[doc_idx[seed_idx]]
        starts = position[seed_idx] - max_distance
        core_starts = doc_offsets + position[seed_idx] - band_start
        order = np.lexsort([starts, doc_ids])
        for rows in np.array_split(order, len(order) * width // _MAX_BATCH_BYTES + 1):
            lengths = counts[rows] + layout.min_length - 1
            pieces = _slice_to_binary_array(
                data, doc_offsets[rows] + starts[rows], lengths, width
            )
            is_duplicate = arrays.duplicate_mask(pieces)
            unique_rows = rows[~is_duplicate]
            duplicate_rows = rows[is_duplicate]
            core_hashes = arrays.hash_spans(
                data,
                core_starts[unique_rows],
                layout.min_length + 1 - band_size[unique_rows],
            )
            locations = doc_ids[unique_rows], starts[unique_rows], counts[unique_rows]
            yield [core_hashes.view(np.int64), *locations, pieces.filter(~is_duplicate)]
            runs = _merge_adjacent_runs(
                doc_ids[duplicate_rows], starts[duplicate_rows], counts[duplicate_rows]
            )
            shuffle_keys = arrays.mix64(
                runs[0].view(np.uint64) * arrays.GOLDEN_RATIO_64 + runs[1].astype("u8")
            )
            yield [
                shuffle_keys.view(np.int64),
                *runs,
                pa.nulls(len(shuffle_keys), pa.binary()),
            ]


def _slice_to_binary_array(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, width: int
) -> pa.BinaryArray:
    rows = (
        arrays.sliding_byte_view(data, f"V{width}")[starts]
        .view(np.uint8)
        .reshape(-1, width)
    )
    values = rows[np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]]
    buffers = [
        None,
        *map(
            pa.py_buffer, (arrays.counts_to_offsets(lengths).astype(np.int32), values)
        ),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _merge_adjacent_runs(
    doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Merge consecutive runs of windows that are contiguous within a document."""
    group_starts = np.flatnonzero(
        arrays.run_start_mask(doc_ids, starts - arrays.counts_to_offsets(counts)[:-1])
    )
    return [
        doc_ids[group_starts],
        starts[group_starts],
        np.add.reduceat(counts, group_starts),
    ]


def _later_windows(batches: arrays.Batches, length: int) -> Iterator[list]:
    """Yield runs of windows that duplicate an earlier window. Equal windows have equal cores.

    Pieces are streamed in chunks of bounded size. When a core spans several chunks, only its
    distinct windows are retained, so memory use does not grow with how often a passage occurs.
    """
    current_core, seen = None, set()
    for batch in batches:
        yield batch.filter(batch["piece"].is_null()).select(
            ["doc_id", "start", "windows"]
        ).columns
        batch = batch.filter(batch["piece"].is_valid())
        for chunk in _split_by_size(batch, length):
            data, offsets = arrays.concat_texts(chunk["piece"])
            piece_idx, window_offset = arrays.expand_runs(chunk["windows"].to_numpy())
            windows = arrays.sliding_byte_view(data, f"V{length}")[
                offsets[piece_idx] + window_offset
            ]
            buffers = [None, pa.py_buffer(windows.view(np.uint8))]
            window_array = pa.Array.from_buffers(
                pa.binary(length), len(piece_idx), buffers
            )
            is_duplicate = arrays.duplicate_mask(window_array)
            cores = chunk["core"].to_numpy()[piece_idx]
            for core in dict.fromkeys(cores[[0, -1]].tolist()):
                if core != current_core:
                    current_core, seen = core, set()
                distinct_idx = np.flatnonzero((cores == core) & ~is_duplicate)
                distinct_windows = windows[distinct_idx].tolist()
                is_duplicate[distinct_idx] = [
                    window in seen for window in distinct_windows
                ]
                seen.update(distinct_windows)
            piece_idx = piece_idx[is_duplicate]
            window_offset = window_offset[is_duplicate]
            doc_ids = chunk["doc_id"].to_numpy()[piece_idx]
            starts = chunk["start"].to_numpy()[piece_idx] + window_offset
            yield _merge_adjacent_runs(doc_ids, starts, np.ones_like(window_offset))


def _split_by_size(pieces: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Split ``pieces`` into chunks whose expanded windows total about ``_MAX_BATCH_BYTES``."""
    byte_offsets = arrays.counts_to_offsets(pieces["windows"].to_numpy())[:-1] * length
    boundaries = [
        *np.flatnonzero(
            arrays.run_start_mask(byte_offsets // _MAX_BATCH_BYTES)
        ).tolist(),
        len(pieces),
    ]
    return (pieces[start:end] for start, end in zip(boundaries, boundaries[1:]))
