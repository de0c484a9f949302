"""Benchmark decontamination using a set similarity join with prefix filtering.

Each benchmark item is split into sliding windows of words, and each window into a set of positional
shingles. A document span *contains* a window if enough of these shingles match at the same offsets.
With the shingles sorted by ascending corpus frequency, a span that contains the window must match
one of the first few (Chaudhuri, Ganti and Kaushik, 2006), so only that prefix is joined with the
documents: a window of common words is found through its rarest shingles. A shingle match determines
the span's start position; the span must fit within the document and still be able to reach the
required overlap. The few remaining candidates are verified by comparing their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from coppice.llm import arrays
from coppice.llm.runtime import (
    deduplicate_by_doc_id,
    let,
    map_batches,
    split_alphanumeric_words,
    workspace,
)
from coppice.operators.bounded import broadcast_if_small
from coppice.session import checkpoint

_WINDOWS_SCHEMA = "item_id string, words array<string>, shingles array<long>"
_SCANNED_SCHEMA = (
    "doc_id long, n_words long, positions array<int>, shingles array<long>"
)
_SLICE_BYTES = 1 << 20
# The document scan emits only shingles whose bit is set in a bitmap of this size (8 MiB).
_BITMAP_BITS = 1 << 26


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find word windows from ``benchmark(item_id, text)`` that occur in ``docs(doc_id, text)``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased; a null text
    has no words. An item shorter than a window yields one window, and an item without words yields
    none. Items with a null id still match but are omitted from ``item_ids``. Documents with a null
    id are dropped, rows are deduplicated by id, other columns are ignored, and empty input returns
    no rows. Long texts are scanned in full, using about 20 times their size in memory.

    Args:
        containment: The fraction of a window's shingles that must match at the same offsets. A
            value of 1 requires identical words; lower values tolerate word substitutions.

    Returns:
        One row per document: ``doc_id``, ``n_words``, ``matches`` (the ``start`` and ``length``
        in words of each span that contains a window, sorted), ``n_hit`` (the number of words
        covered by any span), ``item_ids`` (sorted as strings) and ``contaminated``.
    """
    if not (0 < containment <= 1 and 0 < shingle_words <= window_words):
        raise ValueError(
            "0 < containment <= 1 and 0 < shingle_words <= window_words must hold"
        )
    docs = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    items = benchmark.select(col("item_id").cast("string"), "text")
    with workspace(docs.sparkSession, "contamination") as ws:
        item_windows = ws.table(
            map_batches(
                items, _cut_windows, _WINDOWS_SCHEMA, window_words, shingle_words
            )
        )
        windows = item_windows.select("words", "shingles").distinct()
        windows = windows.withColumn(
            "needed", _required_overlap(window_words, containment)
        )
        bitmap, sizes = _build_shingle_bitmap(item_windows, shingle_words)
        doc_shingles = ws.table(
            map_batches(docs, _scan, _SCANNED_SCHEMA, bitmap, sizes)
        )
        candidates = ws.table(_find_candidates(doc_shingles, windows))
        matches = ws.table(_verify_candidates(candidates, docs, shingle_words))
        match_summary = _summarise_matches(
            matches, item_windows.select("words", "item_id")
        )
        result = doc_shingles.select("doc_id", "n_words").join(
            match_summary, "doc_id", "left"
        )
        return checkpoint(
            result.select(
                "doc_id",
                "n_words",
                coalesce("matches", array()).alias("matches"),
                coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
                col("matches").isNotNull().alias("contaminated"),
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Deduplicate ``docs`` by id and drop the rows flagged by :func:`find_contamination`."""
    docs = deduplicate_by_doc_id(docs)
    contaminated = find_contamination(docs, benchmark, **kwargs).filter("contaminated")
    return docs.join(
        broadcast_if_small(contaminated.select("doc_id")), "doc_id", "left_anti"
    )


def _required_overlap(window_words: int, containment: float) -> Column:
    min_overlaps = [
        math.ceil(Fraction(str(containment)) * size) for size in range(window_words + 1)
    ]
    return lit(min_overlaps)[F.size("shingles")]


def _build_shingle_bitmap(
    windows: DataFrame, shingle_words: int
) -> tuple[Broadcast, list[int]]:
    """Return a broadcast bitmap of the benchmark's shingles and the distinct shingle sizes."""
    shingle_size = least(F.size("words"), lit(shingle_words))
    sizes = [row[0] for row in windows.select(shingle_size).distinct().collect()]
    bits = windows.select(explode("shingles").alias("shingle"))
    bits = bits.select((col("shingle").bitwiseAND(_BITMAP_BITS - 1)).alias("bit"))
    masks = bits.groupBy(shiftright("bit", 6).alias("cell"))
    masks = masks.agg(
        expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("mask")
    ).toArrow()
    bitmap = np.zeros(_BITMAP_BITS // 64, "<i8")
    bitmap[masks["cell"].to_numpy()] = masks["mask"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8)), sizes


def _find_candidates(doc_shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return spans that match a window's prefix shingle and pass the position and overlap filters."""
    hits = doc_shingles.select(
        "doc_id", "n_words", inline(arrays_zip("positions", "shingles"))
    )
    hits = hits.toDF("doc_id", "n_words", "position", "shingle")
    frequencies = hits.groupBy("shingle").agg(count("*").alias("frequency"))
    window_shingles = windows.withColumn("size", F.size("shingles")).select(
        "words", "needed", "size", posexplode("shingles").alias("offset", "shingle")
    )
    # Shingles absent from the corpus sort first. They take up a rank but match nothing.
    by_frequency = Window.partitionBy("words").orderBy("frequency", "shingle", "offset")
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    prefixes = ranked.filter("rank <= size - needed + 1 AND frequency > 0").select(
        "shingle",
        "offset",
        "rank",
        "size",
        "needed",
        array_join("words", " ").alias("window"),
    )
    start = col("position") - col("offset")
    length = F.size(split("window", " "))
    aligned = hits.join(broadcast_if_small(prefixes), "shingle").withColumn(
        "start", start
    )
    in_bounds = aligned.filter(
        (col("start") >= 0) & (col("start") + length <= col("n_words"))
    )
    # All matches up to the highest matched rank are counted; only later ranks can add to the overlap.
    max_overlap = count("*") + first("size") - F.max("rank")
    spans = in_bounds.groupBy("doc_id", "start", "window", "needed").agg(
        max_overlap.alias("best")
    )
    return spans.filter("best >= needed").select(
        "doc_id", "start", split("window", " ").alias("words"), "needed"
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Keep candidates whose words reach the required overlap, tokenizing only their documents."""

    def contains_window(words: Column, span: Column) -> Column:
        shingle_size = least(F.size(span.words), lit(shingle_words))
        matched_positions = F.filter(
            sequence(lit(1), F.size(span.words) - shingle_size + 1),
            lambda pos: F.slice(span.words, pos, shingle_size)
            == F.slice(words, span.start + pos, shingle_size),
        )
        return F.size(matched_positions) >= span.needed

    spans = candidates.groupBy("doc_id").agg(
        collect_list(struct("start", "words", "needed")).alias("stretches")
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "semi"
    )
    verified_spans = let(
        split_alphanumeric_words(col("text")),
        lambda words: F.filter("stretches", lambda span: contains_window(words, span)),
    )
    return candidate_docs.join(spans, "doc_id").select("doc_id", inline(verified_spans))


def _summarise_matches(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate the matched spans, covered word count and benchmark item ids per document.

    Items often share a prompt, so many windows map to the same set of items. Each window's item set
    is therefore reduced to a 128-bit digest, and a document joins each distinct set only once.
    """
    items = items.distinct()
    digest = struct(*(bit_xor(xxhash64(lit(seed), "item_id")) for seed in (1, 2)))
    item_sets = checkpoint(items.groupBy("words").agg(digest.alias("item_set")))
    set_members = (
        items.join(item_sets, "words").select("item_set", "item_id").distinct()
    )
    doc_sets = matches.join(item_sets, "words").select("doc_id", "item_set").distinct()
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    spans = collect_set(struct("start", F.size("words").alias("length")))
    summary = matches.groupBy("doc_id").agg(sort_array(spans).alias("matches"))
    summary = summary.join(
        doc_sets.join(set_members, "item_set").groupBy("doc_id").agg(item_ids), "doc_id"
    )
    covered_positions = transform(
        "matches", lambda m: sequence(m.start, m.start + m.length - 1)
    )
    return summary.withColumn(
        "n_hit", F.size(array_distinct(flatten(covered_positions)))
    )


def _cut_windows(
    batches: arrays.Batches, window_words: int, shingle_words: int
) -> Iterator[list]:
    for batch in arrays.split_batches(batches, _SLICE_BYTES // window_words):
        words = arrays.Words.of(batch["text"], arrays.ALPHANUMERIC_TABLE)
        hashes = arrays.shingle_hashes(words.hashes(), words.remaining(), shingle_words)
        lengths = np.minimum(words.counts, window_words)
        item_idx, offsets = arrays.expand_runs(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        starts = words.offsets[item_idx] + offsets
        lengths = lengths[item_idx]
        columns = [batch["item_id"].take(item_idx)]
        shingle_counts = np.maximum(lengths - shingle_words + 1, 1)
        for values, counts in (
            (words.strings(), lengths),
            (hashes.view(np.int64), shingle_counts),
        ):
            window_idx, offsets = arrays.expand_runs(counts)
            columns.append(
                arrays.list_array(counts, values.take(starts[window_idx] + offsets))
            )
        yield columns


def _scan(
    batches: arrays.Batches, sieve: Broadcast, sizes: list[int]
) -> Iterator[list]:
    """Yield each document's word count and the shingles that pass the benchmark bitmap filter."""
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        words = arrays.Words.of(batch["text"], arrays.ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        remaining = words.remaining()
        shingles = np.empty((len(hashes), len(sizes)), np.int64)
        for size_idx, size in enumerate(sizes):
            shingles[:, size_idx] = arrays.shingle_hashes(hashes, remaining, size).view(
                np.int64
            )
        bits = shingles & (_BITMAP_BITS - 1)
        in_bitmap = (sieve.value[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1
        word_idx, size_idx = np.nonzero(
            in_bitmap & (remaining[:, None] >= np.array(sizes, int))
        )
        counts = np.diff(np.searchsorted(word_idx, words.offsets))
        positions = (word_idx - np.repeat(words.offsets[:-1], counts)).astype(np.int32)
        hits = [
            arrays.list_array(counts, values)
            for values in (positions, shingles[word_idx, size_idx])
        ]
        yield [batch["doc_id"], words.counts, *hits]
