from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from coppice import FOREST, DatasetSpec
from coppice.models import store, trees
from coppice.models.binning import fit_bins
from coppice.models.boosting import fit_gradient_boosting
from coppice.models.candidates import fit_candidates
from coppice.models.scoring import with_prediction
from coppice.models.training_set import training_set
from coppice.operators.sampling import class_sizes
from coppice.queries.common import CURATED
from coppice.sources.frames import read_table
from tests.brute_force import predict_record
from tests.builders import (
    FAST_CANDIDATES,
    make_table_df,
    make_learnable_plot_rows,
    make_plot_row,
)
from tests.comparison import assert_same_rows, rows_of


def _serialize_model(model, spec=FOREST) -> dict:
    return model.to_arrow(spec, "name", 1).to_pylist()[0]


def test_original_and_reloaded_models_match_reference_predictions(spark, odd_dir):
    curated_df = read_table(spark, odd_dir, CURATED)
    plots = rows_of(curated_df)
    for model in fit_candidates(curated_df, FOREST, FAST_CANDIDATES).models.values():
        saved_df = store.to_dataframe(
            spark, store.ModelVersion("name", 1, model), FOREST
        )
        expected = [
            {"id": row["id"]} | predict_record(rows_of(saved_df)[0], row)
            for row in plots[:1]
        ]
        expected += [
            {"id": row["id"]} | predict_record(_serialize_model(model), row)
            for row in plots[1:]
        ]
        for model_under_test in (
            model,
            store.load_version(saved_df, FOREST, "name", 1).model,
        ):
            assert_same_rows(
                rows_of(with_prediction(curated_df, model_under_test, FOREST)), expected
            )


def test_holdout_rows_do_not_leak_into_training(spark):
    plots = make_learnable_plot_rows(200)
    baseline_fit = fit_candidates(
        make_table_df(spark, CURATED, plots), FOREST, FAST_CANDIDATES
    )
    holdout_ids = {
        row.id for row in baseline_fit.rows.filter("split = 'test'").collect()
    }
    perturbed_plots = [
        (
            row | {"elevation": 1e9, "soil_type": "new"}
            if row["id"] in holdout_ids
            else row
        )
        for row in plots
    ]
    perturbed_fit = fit_candidates(
        make_table_df(spark, CURATED, perturbed_plots[::-1]), FOREST, FAST_CANDIDATES
    )
    for name in FAST_CANDIDATES:
        assert _serialize_model(baseline_fit.models[name]) == _serialize_model(
            perturbed_fit.models[name]
        )


def test_bin_edges_match_global_quantiles(spark, as_on_a_cluster):
    plots = [
        make_plot_row(i, elevation=float(i * i), slope=float(i % 3 == 0) + (i == 7) * 5)
        for i in range(400)
    ]
    df = make_table_df(spark, CURATED, plots)
    with training_set(df, FOREST, class_sizes(df, FOREST.label)) as train:
        edges = fit_bins(train, 4).edges
        preprocessor = train.preprocessor
    elevation, aspect, slope = (
        edges[i] * preprocessor.scales[i] + preprocessor.means[i] for i in range(3)
    )
    assert elevation == pytest.approx(
        [(i * i + (i - 1) ** 2) / 2 for i in (100, 200, 300)]
    )
    assert (list(aspect), list(slope)) == ([], pytest.approx([0.5, 3]))


def _brute_force_newton_tree(x, gradient, hessian, node_mask, depth) -> np.ndarray:
    """Return each row's leaf value from a greedy tree fit by exhaustive split search. Ties go to the first split."""

    def leaf_score(mask):
        return math.fsum(gradient[mask]) ** 2 / (math.fsum(hessian[mask]) + 1)

    split_masks = [
        node_mask & (column > threshold)
        for column in x.T
        for threshold in np.unique(column[node_mask])[:-1]
    ]
    if depth == 0 or not split_masks:
        return node_mask * -gradient[node_mask].sum() / (hessian[node_mask].sum() + 1)
    right_mask = max(
        split_masks, key=lambda mask: leaf_score(mask) + leaf_score(node_mask & ~mask)
    )
    return sum(
        _brute_force_newton_tree(x, gradient, hessian, mask, depth - 1)
        for mask in (right_mask, node_mask & ~right_mask)
    )


@pytest.mark.parametrize(("depth", "n_iterations"), [(3, 20), (1, 4)])
def test_boosting_matches_brute_force_newton_trees(spark, depth, n_iterations):
    rng = np.random.default_rng(2)
    x, soils = rng.integers(0, 30, (400, 2)).astype(float), rng.choice(
        ["a", "b", "c"], 400
    )
    labels = np.where(
        rng.random(400) < 0.3,
        rng.integers(1, 4, 400),
        1 + (x[:, 0] > 12) + (soils == "b"),
    )
    plots = [
        make_plot_row(
            i,
            elevation=x[i, 0],
            slope=x[i, 1],
            soil_type=str(soils[i]),
            cover_type=int(labels[i]),
        )
        for i in range(400)
    ]
    df = make_table_df(spark, CURATED, plots)
    with training_set(df, FOREST, class_sizes(df, FOREST.label)) as train:
        model = fit_gradient_boosting(train, n_iterations, depth)

    x, one_hot_labels = (
        np.column_stack([x, soils[:, None] == ["a", "b", "c"]]),
        labels == np.c_[[1, 2, 3]],
    )
    scores = np.log(one_hot_labels.mean(axis=1, keepdims=True)) + np.zeros(
        one_hot_labels.shape
    )
    for _ in range(n_iterations):
        probabilities = np.exp(scores) / np.exp(scores).sum(axis=0)
        tree_outputs = [
            _brute_force_newton_tree(x, p - y, p * (1 - p), np.ones(400, bool), depth)
            for p, y in zip(probabilities, one_hot_labels)
        ]
        scores += 0.1 * 2 / 3 * np.array(tree_outputs)
    actual = model.probabilities(
        [pa.array([row[name] for row in plots]) for name in FOREST.features]
    )
    assert actual == pytest.approx(
        np.exp(scores) / np.exp(scores).sum(axis=0), abs=1e-5
    )


def _weighted_gini(labels, weights, mask) -> float:
    counts = np.bincount(labels[mask], weights[mask])
    return counts.sum() - (counts**2).sum() / counts.sum()


def test_fit_candidates_handles_single_class_and_single_row(spark):
    fitted = fit_candidates(
        make_table_df(spark, CURATED, [make_plot_row(1), make_plot_row(2)]),
        FOREST,
        FAST_CANDIDATES,
    )
    assert [metrics["accuracy"] for metrics in fitted.holdout_metrics().values()] == [
        1,
        1,
        1,
    ]
    assert (
        fit_candidates(make_table_df(spark, CURATED, [make_plot_row(1)]), FOREST)
        is None
    )


def test_fit_candidates_supports_custom_schema(spark, small_dir):
    spec = DatasetSpec(
        "vectors", "topic", tuple(f"x{i}" for i in range(64)), (), "label"
    )
    vectors_df = spark.read.parquet(f"{small_dir}/embeddings.parquet").select(
        col("vec_id").alias("id"),
        *(col("embedding")[i].alias(name) for i, name in enumerate(spec.measures)),
        (col("embedding")[3] > col("embedding")[40]).cast("int").alias("label"),
    )
    fitted = fit_candidates(vectors_df, spec, FAST_CANDIDATES)
    majority_baseline = max(fitted.class_sizes.values()) / sum(
        fitted.class_sizes.values()
    )
    assert (
        max(metrics["accuracy"] for metrics in fitted.holdout_metrics().values())
        > majority_baseline + 0.2
    )
