"""Near-duplicate clustering with MinHash LSH banding and sequential Bayesian verification.

Documents whose signatures match on a band are candidates. Their signatures are compared one batch
of hashes at a time, and a pair is pruned as soon as the posterior probability that it meets the
threshold falls below the configured miss probability (Satuluri and Parthasarathy, "Bayesian
Locality Sensitive Hashing", 2012). The remaining pairs are verified on their full shingle sets.

Pairs are never materialized as rows. Candidates are partitioned into tiles of bounded size, and
each tile emits only a spanning forest of its links. A bucket too large for one tile is first
compared with its pivot (the smallest id), which resolves a group of near duplicates in linear
time. Only members left outside the bucket's largest cluster are then compared with all others,
tile by tile, so no link is lost.

Pages generated from one template cause bucket skew without being near duplicates. When there are
many of them, an exact prefix filter on their rarest shingles first prunes the pairs that cannot
meet the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from coppice.llm import arrays
from coppice.llm.arrays import Batches
from coppice.llm.components import connected_components
from coppice.llm.runtime import Workspace, deduplicate_by_doc_id, map_batches, workspace
from coppice.operators.bounded import broadcast_if_small
from coppice.session import checkpoint

_SIGNATURES_SCHEMA = "doc_id long, n_shingles long, set_digest binary, signature binary"
_SHINGLE_SETS_SCHEMA = "doc_id long, shingles binary"
_CANDIDATES_SCHEMA = "tile long, doc_id long, known_class long, partners array<long>"
_LINKS_SCHEMA = "doc_id long, other_id long"
_SLICE_BYTES = 512 << 10
_ANY_BAND = 0
# A member of an oversized bucket is replicated to one tile per chunk. The prefix filter runs first
# if that exceeds _FEW_CHUNKS tiles and members average under _SHINGLES_PER_TILE shingles per tile.
_FEW_CHUNKS, _SHINGLES_PER_TILE = 4, 32


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text becomes a single shingle.
        threshold: The minimum Jaccard similarity for two documents to be linked.
        miss_probability: The probability that a pair exactly at the threshold shares no band, and
            the posterior probability below which a candidate is pruned.
        band_rows: Hashes per band. The number of bands is derived from the miss probability.
        batch_hashes: Hashes compared between successive posterior checks.
        tile_documents, tile_shingles: Upper bounds on the expected size of one side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_hashes: int = 32
    tile_documents: int = 128
    tile_shingles: int = 1_000_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold and miss_probability lie strictly between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability, 1 - self.threshold**self.band_rows)
        )

    @cached_property
    def n_hashes(self) -> int:
        return (
            math.ceil(self.bands * self.band_rows / self.batch_hashes)
            * self.batch_hashes
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum matching hashes to keep a pair after each batch, under a uniform prior."""
        similarity = (np.arange(4000) + 0.5) / 4000
        # Only one byte of each min-hash is stored, so different values collide 1 in 256 times.
        match_probability = similarity + (1 - similarity) / 256
        min_matches = []
        for n_compared in range(
            self.batch_hashes, self.n_hashes + 1, self.batch_hashes
        ):
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_probability) + (
                n_compared - matches
            ) * np.log1p(-match_probability)
            weight = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = weight[:, similarity >= self.threshold].sum(
                axis=1
            ) / weight.sum(axis=1)
            min_matches.append(
                min(n_compared, int(np.searchsorted(posterior, self.miss_probability)))
            )
        return min_matches


def cluster_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster ``docs(doc_id, text)`` into the connected components of their similarity graph.

    Words are split on ASCII whitespace with A-Z lower-cased, and shingles are compared by 64-bit
    hashes. A text that is null or has no words has no shingles and is never linked. Rows with a
    null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input
    returns no rows. Each text is hashed in full, using about 15 times its size in memory.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        cluster) and ``kept`` (whether the document has that id).
    """
    docs = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    with workspace(docs.sparkSession, "minhash") as work:
        signatures = work.table(map_batches(docs, _sign, _SIGNATURES_SCHEMA, method))
        by_digest = signatures.filter("n_shingles > 0").groupBy("set_digest")
        distinct_sets = work.table(
            by_digest.agg(
                F.min("doc_id").alias("doc_id"),
                F.first("n_shingles").alias("n_shingles"),
                F.first("signature").alias("signature"),
            )
        )
        clusters = _cluster_distinct_sets(docs, distinct_sets, method, work)
        representatives = distinct_sets.join(clusters, "doc_id", "left").select(
            "set_digest", coalesce("component_id", "doc_id").alias("leader")
        )
        component_id = coalesce("leader", "doc_id")
        return checkpoint(
            signatures.join(representatives, "set_digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate cluster."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        cluster_near_duplicates(docs, method).filter(~col("kept")).select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _cluster_distinct_sets(
    docs: DataFrame, distinct_sets: DataFrame, method: MinHashConfig, work: Workspace
) -> DataFrame:
    members = work.table(_bucket_members(distinct_sets, method))
    oversized = members.filter("chunks > 1")
    tiles = _bucket_tiles(members.filter("chunks = 1")).unionByName(
        _pivot_tiles(oversized)
    )
    clusters = connected_components(
        _find_links(tiles, docs, distinct_sets, method, work), work.table
    )
    if oversized.isEmpty():
        return clusters
    known_class = coalesce("component_id", "doc_id")
    placed = oversized.join(clusters, "doc_id", "left")
    placed = work.table(
        placed.withColumns({"known_class": known_class, "side": known_class})
    )
    layout = work.table(_plan_bucket_layout(placed, method))
    if not (
        skewed_buckets := layout.filter("thronged").select("bucket", "thronged")
    ).isEmpty():
        placed = work.table(
            _apply_prefix_filter(
                placed, broadcast_if_small(skewed_buckets), docs, method
            )
        )
        layout = _plan_bucket_layout(placed, method)
    tiles = work.table(_stray_tiles(placed, layout))
    if tiles.isEmpty():
        return clusters
    links = _find_links(tiles, docs, distinct_sets, method, work)
    return connected_components(links.union(clusters), work.table)


def _bucket_members(distinct_sets: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return the members of each non-singleton bucket, with its pivot id and chunk count."""
    band = col("band")
    band_hashes = substring(
        "signature", band * method.band_rows + 1, lit(method.band_rows)
    )
    banded = distinct_sets.withColumn(
        "band", explode(lit(list(range(method.bands))))
    ).select(
        xxhash64(band, band_hashes).alias("bucket"), "band", "doc_id", "n_shingles"
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"),
        count("*").alias("size"),
        _chunk_count(count("*"), F.sum("n_shingles"), method).alias("chunks"),
    )
    return banded.join(buckets.filter("size > 1").drop("size"), "bucket")


def _chunk_count(
    n_documents: Column, n_shingles: Column, method: MinHashConfig
) -> Column:
    required_chunks = greatest(
        n_documents / method.tile_documents, n_shingles / method.tile_shingles
    )
    return least(ceil(required_chunks), n_documents)


def _chunk_index(chunk_count_column: str) -> Column:
    return pmod(xxhash64("doc_id"), col(chunk_count_column))


def _tile_rows(
    df: DataFrame, tile_keys: list, band, known_class, is_left, is_right
) -> DataFrame:
    """Assign rows to tiles, where ``left`` rows pair with ``right`` rows of other clusters."""
    return df.select(
        xxhash64(*tile_keys).alias("tile"),
        lit(band).alias("band"),
        "doc_id",
        col(known_class).alias("known_class"),
        lit(is_left).alias("left"),
        lit(is_right).alias("right"),
    )


def _bucket_tiles(members: DataFrame) -> DataFrame:
    return _tile_rows(members, ["bucket", "band"], col("band"), "doc_id", True, True)


def _pivot_tiles(oversized: DataFrame) -> DataFrame:
    """Build tiles pairing each member of an oversized bucket with its pivot, once across bands."""
    members = oversized.filter("doc_id != pivot").groupBy("pivot", "doc_id")
    members = members.agg(F.max("chunks").alias("chunks")).withColumn(
        "chunk", _chunk_index("chunks")
    )
    tile_keys = ["pivot", "chunks", "chunk"]
    pivots = members.select(*tile_keys).distinct().withColumn("doc_id", col("pivot"))
    return _tile_rows(pivots, tile_keys, _ANY_BAND, "doc_id", True, False).unionByName(
        _tile_rows(members, tile_keys, _ANY_BAND, "doc_id", False, True)
    )


def _apply_prefix_filter(
    placed: DataFrame, skewed_buckets: DataFrame, docs: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Prune skewed buckets using the shingles that occur only once across all their members.

    At threshold ``t``, the fraction of unshared shingles is at most ``1 - t`` for either document
    of a link, and at most ``(1 - t) / (1 + t)`` for the smaller one (Xiao et al., 2008). Members
    above the first bound are dropped. Those above the second get a null ``side``, since no two of
    them can be linked.
    """
    member_ids = placed.join(skewed_buckets, "bucket").select("doc_id").distinct()
    member_docs = docs.join(broadcast_if_small(member_ids), "doc_id", "left_semi")
    shingles = map_batches(
        member_docs, _list_shingles, "doc_id long, shingle long", method
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    )
    unshared_counts = (
        shingle_counts.filter("n = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_unshared"))
    )
    numerator, denominator = Fraction(str(method.threshold)).as_integer_ratio()

    def exceeds_bound(bound_denominator: int) -> Column:
        exceeds = col("n_unshared") * bound_denominator > col("n_shingles") * (
            denominator - numerator
        )
        return (col("thronged") & exceeds).eqNullSafe(True)

    with_counts = placed.join(skewed_buckets, "bucket", "left").join(
        unshared_counts, "doc_id", "left"
    )
    side = when(~exceeds_bound(denominator + numerator), col("side"))
    return (
        with_counts.filter(~exceeds_bound(denominator))
        .withColumn("side", side)
        .select(*placed.columns)
    )


def _plan_bucket_layout(placed: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return each bucket's chunk counts and largest ``side``, which needs no self-comparison."""
    side_sizes = placed.groupBy("bucket", "side").agg(
        count("*").alias("documents"), F.sum("n_shingles").alias("shingles")
    )
    totals = side_sizes.groupBy("bucket").agg(
        F.max(struct("documents", "side", "shingles")).alias("largest"),
        F.sum("documents").alias("documents"),
        F.sum("shingles").alias("shingles"),
    )
    main_counts = [col("largest.documents"), col("largest.shingles")]
    residual_counts = [
        col("documents") - main_counts[0],
        col("shingles") - main_counts[1],
    ]
    skew_threshold = greatest(
        lit(_FEW_CHUNKS), residual_counts[1] / residual_counts[0] / _SHINGLES_PER_TILE
    )
    return totals.filter(residual_counts[0] > 0).select(
        "bucket",
        col("largest.side").alias("main_side"),
        _chunk_count(*main_counts, method).alias("main_chunks"),
        _chunk_count(*residual_counts, method).alias("stray_chunks"),
        (_chunk_count(*residual_counts, method) > skew_threshold).alias("thronged"),
    )


def _stray_tiles(placed: DataFrame, layout: DataFrame) -> DataFrame:
    """Build tiles pairing each chunk outside a bucket's largest side with all of its chunks."""
    # Residual chunks (outside the largest side) are numbered from 0, then the largest side's.
    n_residual_chunks = col("stray_chunks")
    is_residual = ~col("side").eqNullSafe(col("main_side"))
    own_chunk = when(is_residual, _chunk_index("stray_chunks")).otherwise(
        n_residual_chunks + _chunk_index("main_chunks")
    )
    last_chunk = (
        when(is_residual, n_residual_chunks + col("main_chunks")).otherwise(
            n_residual_chunks
        )
        - 1
    )
    paired = placed.join(layout, "bucket").withColumn("own", own_chunk)
    paired = paired.withColumn(
        "other", explode(sequence(lit(0).cast("long"), last_chunk))
    )
    own_chunk = col("own")
    other_chunk = col("other")
    tile_keys = [
        "bucket",
        "band",
        least(own_chunk, other_chunk),
        greatest(own_chunk, other_chunk),
    ]
    return _tile_rows(
        paired,
        tile_keys,
        col("band"),
        "known_class",
        own_chunk <= other_chunk,
        own_chunk >= other_chunk,
    )


def _find_links(
    tiles: DataFrame,
    docs: DataFrame,
    distinct_sets: DataFrame,
    method: MinHashConfig,
    work: Workspace,
) -> DataFrame:
    """Prune each tile's pairs by signature, then load shingle sets only for the rest and verify."""
    with_signatures = tiles.join(
        distinct_sets.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    columns = [
        "band",
        "doc_id",
        "known_class",
        "left",
        "right",
        "n_shingles",
        "signature",
    ]
    candidates = work.table(
        map_batches(
            _partition_by_tile(with_signatures, columns),
            _prune,
            _CANDIDATES_SCHEMA,
            method,
        )
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    shingle_sets = map_batches(candidate_docs, _pack_sets, _SHINGLE_SETS_SCHEMA, method)
    columns = ["doc_id", "known_class", "partners", "shingles"]
    with_shingles = _partition_by_tile(candidates.join(shingle_sets, "doc_id"), columns)
    return work.table(map_batches(with_shingles, _verify, _LINKS_SCHEMA, method))


def _partition_by_tile(df: DataFrame, columns: list[str]) -> DataFrame:
    return (
        df.select("tile", *columns)
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes of each text, and their offsets."""
    words = arrays.Words.of(texts, arrays.NON_WHITESPACE_TABLE)
    remaining = words.remaining()
    is_shingle_start = remaining >= size
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    shingles = arrays.shingle_hashes(words.hashes(), remaining, size)[is_shingle_start]
    offsets = arrays.counts_to_offsets(is_shingle_start)[words.offsets]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = arrays.run_start_mask(shingles)
    is_first[offsets[:-1][words.counts > 0]] = True
    return shingles[is_first], arrays.counts_to_offsets(is_first)[offsets]


def _sign(batches: Batches, method: MinHashConfig) -> Iterator[list]:
    rng = np.random.default_rng(method.seed)
    multipliers = rng.integers(1 << 32, size=method.n_hashes, dtype=np.uint32) | 1
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        shingles, offsets = _shingle_sets(batch["text"], method.shingle_words)
        sizes = np.diff(offsets)
        non_empty = sizes > 0
        starts = offsets[:-1][sizes > 0]
        min_hashes = np.zeros((method.n_hashes, len(batch)), np.uint64)
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(keys)
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(keys, multiplier, out=permuted), starts
            )
        # Use doc_id as the digest for texts without words, to avoid a hot key.
        digests = np.zeros((len(batch), 2), np.uint64)
        digests[:, 0] = batch["doc_id"].to_numpy().view(np.uint64)
        digests[non_empty, 0] = np.add.reduceat(shingles, starts)
        digests[non_empty, 1] = np.add.reduceat(arrays.mix64(shingles), starts)
        signatures = arrays.mix64(min_hashes.T).astype(np.uint8)
        binary_columns = [
            [row.tobytes() for row in matrix] for matrix in (digests, signatures)
        ]
        yield [batch["doc_id"], sizes, *binary_columns]


def _pack_sets(batches: Batches, method: MinHashConfig) -> Iterator[list]:
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        shingles, offsets = _shingle_sets(batch["text"], method.shingle_words)
        yield [
            batch["doc_id"],
            [part.tobytes() for part in np.split(shingles, offsets[1:-1])],
        ]


def _list_shingles(batches: Batches, method: MinHashConfig) -> Iterator[list]:
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        shingles, offsets = _shingle_sets(batch["text"], method.shingle_words)
        yield [
            batch["doc_id"].to_numpy().repeat(np.diff(offsets)),
            shingles.view(np.int64),
        ]


def filter_candidate_pairs(
    signatures: np.ndarray, first: np.ndarray, second: np.ndarray, method: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs whose posterior stays above the miss probability after every batch."""
    matches = np.zeros(len(first), int)
    for batch_index, min_matches in enumerate(method.least_matches):
        hashes = signatures[
            :,
            batch_index * method.batch_hashes : (batch_index + 1) * method.batch_hashes,
        ]
        matches += (hashes[first] == hashes[second]).sum(axis=1)
        keep_mask = matches >= min_matches
        first = first[keep_mask]
        second = second[keep_mask]
        matches = matches[keep_mask]
        if not len(first):
            break
    return first, second


def _prune(batches: Batches, method: MinHashConfig) -> Iterator[list]:
    for batch in arrays.rebatch_by_key(batches, "tile"):
        tile, band, doc_ids, cluster_ids, is_left, is_right, sizes = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[:-1]
        )
        signatures = np.frombuffer(
            arrays.concat_texts(batch["signature"], padding=0)[0], np.uint8
        )
        signatures = signatures.reshape(len(batch), method.n_hashes)
        band_keys = signatures[:, : method.bands * method.band_rows].copy()
        band_keys = band_keys.view(f"S{method.band_rows}")
        partners: dict[int, np.ndarray] = {}
        tile_offsets = [
            *np.flatnonzero(arrays.run_start_mask(tile)).tolist(),
            len(batch),
        ]
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            pair_mask = is_left[start:end, None] & is_right[start:end]
            pair_mask = (pair_mask | pair_mask.T) & (
                cluster_ids[start:end, None] != cluster_ids[start:end]
            )
            first, second = (start + indices for indices in np.nonzero(pair_mask))
            smaller, larger = np.sort([sizes[first], sizes[second]], axis=0)
            is_candidate = (first < second) & (smaller + 1 > method.threshold * larger)
            first = first[is_candidate]
            second = second[is_candidate]
            # Deduplicate pairs across bands: compare each only in the first band it shares.
            earlier_bands = band_keys[:, : band[start]]
            is_new_pair = ~(earlier_bands[first] == earlier_bands[second]).any(axis=1)
            if is_new_pair.any():
                first, second = filter_candidate_pairs(
                    signatures, first[is_new_pair], second[is_new_pair], method
                )
                for row in {*first.tolist(), *second.tolist()}:
                    partners[row] = doc_ids[second[first == row]]
        rows = list(partners)
        yield [tile[rows], doc_ids[rows], cluster_ids[rows], list(partners.values())]


def _verify(batches: Batches, method: MinHashConfig) -> Iterator[list]:
    threshold = Fraction(str(method.threshold))
    links = []
    for _, rows in arrays.group_sorted_rows(batches):
        links += _spanning_links(list(rows), threshold)
        if len(links) >= 10_000:
            yield list(zip(*links))
            links = []
    yield list(zip(*links))


def _spanning_links(rows: list[tuple], threshold: Fraction) -> list[tuple[int, int]]:
    """Merge a tile's clusters by union-find on exact Jaccard links, skipping connected pairs."""
    cluster_by_doc = {doc_id: known_class for doc_id, known_class, _, _ in rows}
    shingle_sets = {
        doc_id: np.frombuffer(shingles, np.uint64) for doc_id, _, _, shingles in rows
    }
    parent = {known_class: known_class for known_class in cluster_by_doc.values()}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for doc_id, known_class, partners, _ in rows:
        for partner in partners:
            low, high = sorted(
                (find_root(known_class), find_root(cluster_by_doc[partner]))
            )
            if low != high and _meets_jaccard_threshold(
                shingle_sets[doc_id], shingle_sets[partner], threshold
            ):
                parent[high] = low
    return [(node, find_root(node)) for node in parent if find_root(node) != node]


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    overlap = int((right.take(np.searchsorted(right, left), mode="clip") == left).sum())
    return overlap * threshold.denominator >= threshold.numerator * (
        len(left) + len(right) - overlap
    )
