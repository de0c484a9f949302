"""Exact hard negative mining for contrastive training, using cover trees.

A negative is hard if it scores almost as high against the anchor as a positive does. One that
scores even higher is probably mislabelled, so negatives are selected from a score range below the
positive's score.

Rows are hash-partitioned by id into partitions of bounded size, and one cover tree is built per
partition, once. Anchors are broadcast in blocks of bounded size. Each task searches its trees in
sequence, pruning each tree with the results of the previous ones, and returns only its top k per
query. As a result, rows are shuffled once, row pairs are never shuffled, and hot labels or vectors
cause no skew because neither is a shuffle key.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from coppice.llm import arrays
from coppice.llm.cover_tree import NO_SCORE, TopKResults, CoverTree, QueryBatch
from coppice.llm.runtime import map_batches, workspace
from coppice.operators.copies import deduplicate_by_key
from coppice.session import checkpoint
from coppice.sources.frames import create_empty_df

TRIPLES_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
    "negative_score long"
)
_SEARCH_RESULTS_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, id long, score long"
)
_VALUES_PER_TREE = 2_000_000
_TASKS_PER_CORE = 2


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[float, float] = (0.3, 0.9),
    scale: int = 256,
    block_values: int = 4_000_000,
) -> DataFrame:
    """Mine training triples from ``df(vec_id, embedding, label)``, with integer ids and labels.

    Each component ``x`` is quantized to ``floor(scale * x)``, so scores are exact integer inner
    products. Rows are ranked by descending score, with ties broken by ascending id. An anchor's
    positives are the top-ranked other rows with the same label. The negatives for each positive are
    the top-ranked rows with a different label whose score lies within ``window`` (inclusive), given
    as fractions of the positive's score. If fewer rows qualify than requested, all are returned.

    A row is dropped if its id, label or vector is null, a component is null or not finite, or its
    squared norm exceeds 63 bits. Rows are deduplicated by id, shorter vectors are zero-padded,
    other columns are ignored, and empty input returns no rows.

    Args:
        is_anchor: A boolean column that selects the anchors; null is treated as false.
        block_values: The approximate number of vector components and result values per query
            block. Each block is broadcast to every executor; the value does not affect the output.

    Returns:
        ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
        ``negative_score``.
    """
    if min(n_positives, n_negatives, scale) < 1 or not 0 <= window[0] <= window[1] <= 1:
        raise ValueError(
            "counts and scale are positive, and the window ascends within 0..1"
        )
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    with workspace(spark, "hard-negatives") as ws:
        points = ws.table(_prepare_points(df, is_anchor, scale))
        agg_exprs = count("*"), count_if("is_anchor"), F.max(F.size("vector"))
        n_points, n_anchors, width = points.agg(*agg_exprs).first()
        if not n_anchors:
            return create_empty_df(spark, TRIPLES_SCHEMA)
        partitioned = points.repartition(
            max(n_cores, math.ceil(n_points * width / _VALUES_PER_TREE)), "vec_id"
        )
        trees = ws.table(
            map_batches(partitioned, _plant, "tree binary", width), packed=True
        )
        trees = trees.coalesce(_TASKS_PER_CORE * n_cores)

        n_blocks = math.ceil(
            n_anchors * n_positives * (width + 2 * n_negatives) / block_values
        )
        for block in range(n_blocks):
            in_block = pmod(xxhash64("vec_id"), lit(n_blocks)) == block
            anchors = (
                points.filter(col("is_anchor") & in_block).toArrow().sort_by("vec_id")
            )
            full_range = np.full(len(anchors), NO_SCORE + 1), np.full(
                len(anchors), ~NO_SCORE
            )
            anchors = QueryBatch(
                *_to_arrays(anchors, width), *full_range, same_label=True
            )
            positives = _search_top_k(trees, anchors, n_positives).select(
                "anchor_id", "id", "score"
            )
            anchor_ids, *positives = (
                column.to_numpy() for column in positives.toArrow().columns
            )
            negative_queries = _build_negative_queries(
                anchors, anchor_ids, positives[1], window
            )
            negatives = _search_top_k(trees, negative_queries, n_negatives, positives)
            triples = negatives.withColumnsRenamed(
                {"id": "negative_id", "score": "negative_score"}
            )
            triples.write.mode("append").parquet(f"{ws.folder}/triples")
        return checkpoint(
            spark.read.schema(TRIPLES_SCHEMA).parquet(f"{ws.folder}/triples")
        )


def _prepare_points(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null, NaN or infinite component propagates to the bound, so the filter drops its row.
    sq_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    points = df.filter(sq_norm_bound < 2.0**63).select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    return deduplicate_by_key(
        points.dropna(subset=["vec_id", "label"]), "vec_id", points.columns[1:]
    )


def _to_arrays(points: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """Return the ids, the labels and a zero-padded matrix of vectors as NumPy arrays."""
    vector_column = points["vector"].combine_chunks()
    vectors = np.zeros((len(points), width), np.int64)
    vectors[np.arange(width) < vector_column.value_lengths().to_numpy()[:, None]] = (
        vector_column.flatten()
    )
    return points["vec_id"].to_numpy(), points["label"].to_numpy(), vectors


def _plant(batches: arrays.Batches, width: int) -> Iterator[list]:
    if batches := list(batches):
        points = pa.Table.from_batches(batches).sort_by("vec_id")
        yield [[pickle.dumps(CoverTree.of(*_to_arrays(points, width)))]]


def _build_negative_queries(
    anchors: QueryBatch,
    anchor_ids: np.ndarray,
    positive_scores: np.ndarray,
    window: tuple[float, float],
) -> QueryBatch:
    """Build one query for negatives per positive, from its anchor id and score."""
    min_ratio, max_ratio = (Fraction(str(ratio)) for ratio in window)
    lows = np.array(
        [math.ceil(min_ratio * score) for score in positive_scores.tolist()], np.int64
    )
    highs = np.array(
        [math.floor(max_ratio * score) for score in positive_scores.tolist()], np.int64
    )
    anchor_idx = np.searchsorted(anchors.ids, anchor_ids)
    return QueryBatch(
        *(column[anchor_idx] for column in anchors[:3]), lows, highs, same_label=False
    )


def _search_top_k(
    trees: DataFrame,
    queries: QueryBatch,
    size: int,
    positives: list[np.ndarray] | None = None,
) -> DataFrame:
    """Return each query's top ``size`` rows across all trees, with its positive's id and score."""
    keys = [queries.ids, *(positives or [np.zeros_like(queries.ids)] * 2)]
    broadcast_queries = trees.sparkSession.sparkContext.broadcast((queries, keys))
    candidates = map_batches(
        trees, _search_trees, _SEARCH_RESULTS_SCHEMA, broadcast_queries, size
    )
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(
        desc("score"), "id"
    )
    return candidates.withColumn("rank", row_number().over(by_score)).filter(
        col("rank") <= size
    )


def _search_trees(
    batches: arrays.Batches, shared: Broadcast, size: int
) -> Iterator[list]:
    queries, keys = shared.value
    top_k = TopKResults(len(queries.ids), size)
    for batch in batches:
        for tree in batch["tree"]:
            pickle.loads(tree.as_py()).search(queries, top_k)
    result_idx = np.nonzero(top_k.scores != NO_SCORE)
    yield [
        *(key[result_idx[0]] for key in keys),
        top_k.ids[result_idx],
        top_k.scores[result_idx],
    ]
