from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from coppice.llm import cover_tree
from coppice.llm.cover_tree import NO_SCORE, TopKResults, CoverTree, QueryBatch
from coppice.llm.hard_negatives import mine_hard_negatives
from tests.llm.corpora import make_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def _generate_clustered_vectors(rng, n: int, dim: int) -> np.ndarray:
    """Generate clustered vectors with widely varying norms; about a third are identical and a few are zero."""
    vectors = (
        rng.normal(size=(30, dim))[rng.integers(30, size=n)]
        + rng.normal(size=(n, dim)) / 20
    )
    vectors[rng.random(n) < 1 / 3] = vectors[0]
    return vectors * (rng.random((n, 1)) > 0.01)


@pytest.mark.parametrize(
    "scale", [4, 256, 2**28], ids=["many ties", "usual", "beyond doubles"]
)
def test_tree_search_matches_full_scan_with_fewer_dot_products(monkeypatch, scale):
    monkeypatch.setattr(cover_tree, "_MAX_LEAF_POINTS", 8)
    monkeypatch.setattr(cover_tree, "_MIN_CHILD_POINTS", 2)
    rng, n = np.random.default_rng(7), 3_000
    ids = rng.permutation(n)
    labels = rng.integers(3, size=n)
    vectors = np.floor(_generate_clustered_vectors(rng, n, 5) * scale).astype(np.int64)
    tree = CoverTree.of(ids, labels, vectors)
    scores = vectors[:200] @ vectors.T
    min_scores, max_scores = np.sort(rng.permuted(scores, axis=1)[:, :2], axis=1).T
    top_k = TopKResults(200, 10)
    assert (
        tree.search(
            QueryBatch(
                ids[:200], labels[:200], vectors[:200], min_scores, max_scores, False
            ),
            top_k,
        )
        < scores.size / 2
    )
    for i, query_scores in enumerate(scores):
        eligible = (
            (query_scores >= min_scores[i])
            & (query_scores <= max_scores[i])
            & (labels != labels[i])
        )
        has_result = top_k.scores[i] != NO_SCORE
        assert (
            list(zip(-top_k.scores[i, has_result], top_k.ids[i, has_result]))
            == sorted(zip(-query_scores[eligible], ids[eligible]))[:10]
        )


def test_cover_satisfies_covering_and_separation_invariants():
    points = np.random.default_rng(8).normal(size=(2_000, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cells = cover_tree._build_cover(points, 0.3)
    centres = points[[cell[0] for cell in cells]]
    assert cells[0][0] == 0 and sorted(np.concatenate(cells)) == list(range(2_000))
    assert all(
        np.linalg.norm(points[cell] - points[cell[0]], axis=1).max() <= 0.3
        for cell in cells
    )
    assert np.sort(np.linalg.norm(centres[:, None] - centres, axis=2))[:, 1].min() > 0.3


def brute_force_triplets(rows: list[tuple], anchors: int) -> list[tuple]:
    points = {
        id_: ([math.floor(256 * x) for x in vector], label)
        for id_, vector, label in rows
    }
    triplets = []
    for anchor, (anchor_vector, label) in (
        (id_, point) for id_, point in points.items() if id_ % anchors == 0
    ):
        scores = {
            id_: sum(map(int.__mul__, anchor_vector, other))
            for id_, (other, _) in points.items()
            if id_ != anchor
        }
        ranked_ids = sorted(scores, key=lambda id_: (-scores[id_], id_))
        for positive in [id_ for id_ in ranked_ids if points[id_][1] == label][:5]:
            pos_score = scores[positive]
            negatives = [
                id_
                for id_ in ranked_ids
                if points[id_][1] != label
                and 30 * pos_score <= 100 * scores[id_] <= 90 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, id_, pos_score, scores[id_])
                for rank, id_ in enumerate(negatives[:10], 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize("block_values", [4_000_000, 3_000])
def test_triplets_match_brute_force_with_edge_case_rows(
    spark, as_on_a_cluster, block_values
):
    rng = np.random.default_rng(9)
    rows = list(
        zip(
            range(-100, 2_900),
            _generate_clustered_vectors(rng, 3_000, 4).tolist(),
            rng.choice([1, 1, 2, 3], 3_000).tolist(),
        )
    )
    rows += [
        (3_000, [0.0] * 4, 1),
        (3_050, [], 2),
        (3_100, [1.5], 2),
        (3_150, [1.0] * 4, 77),
    ]
    rows += [(3_200, [2.0] * 5, 5), (3_250, [-2.0] * 5, 5), (3_251, [1.0] * 5, 5)]
    invalid_rows = [(4_000, None, 1), (4_050, [1.0], None), (None, [1.0], 1), rows[0]]
    invalid_rows += [
        (4_100 + 50 * i, [1.0, x], 1)
        for i, x in enumerate([None, math.nan, -math.inf, 1e30])
    ]
    embeddings_df = make_df(spark, rows + invalid_rows, EMBEDDINGS_SCHEMA).withColumns(
        dict.fromkeys(["vector", "rank"], lit("own"))
    )
    triplets_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 50 == 0, block_values=block_values
    )
    assert sorted(triplets_df.collect()) == brute_force_triplets(rows, anchors=50)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(1, [], 1), (2, [], 2)]])
def test_too_few_rows_return_no_triplets(spark, rows):
    assert (
        mine_hard_negatives(
            make_df(spark, rows, EMBEDDINGS_SCHEMA), lit(True), block_values=60
        ).collect()
        == []
    )
