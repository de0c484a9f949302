"""Tests for storing and scoring sharded tree ensembles."""

from __future__ import annotations

from dataclasses import replace

import pytest

from coppice import FOREST
from coppice.models import shards, store
from coppice.models.scoring import with_prediction
from coppice.queries import scoring
from coppice.queries.common import RAW, STORED_MODELS
from coppice.sources.frames import read_table
from coppice.sources.lake import Lake
from coppice.streaming.replay import replay
from tests.brute_force import predict_record
from tests.builders import make_request
from tests.comparison import assert_same_rows, rows_of

BOOSTED_MODEL_NAME = FOREST.model_name("gradient_boosting")


def _build_sharded_lake(spark, models_df, max_nodes: int) -> Lake:
    lake = Lake.scratch(spark)
    with lake.transaction() as tx:
        store.save_sharded_models(tx, models_df, FOREST, max_nodes)
    return lake


def test_sharded_predictions_exactly_match_unsharded_for_any_shard_size(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(shards, "_MAX_BLOCK_ROWS", 40)
    models_df, raw_df = (
        read_table(spark, odd_dir, table) for table in (STORED_MODELS, RAW)
    )
    unsharded_model = store.load_version(models_df, FOREST, BOOSTED_MODEL_NAME, 2).model
    columns = [
        "id",
        "soil_type",
        "ingested_at",
        "prediction",
        "prediction_label",
        "confidence",
    ]
    expected = sorted(
        with_prediction(raw_df, unsharded_model, FOREST).select(*columns).collect()
    )
    # Each lake is built from the previous one, so this also covers resharding.
    for max_nodes in (10**6, 20, 1):
        lake = _build_sharded_lake(spark, models_df, max_nodes)
        models_df = lake.read(STORED_MODELS)
        model = store.load_version(models_df, FOREST, BOOSTED_MODEL_NAME, 2).model
        assert (
            models_df.count() == 4
            and not model.trees
            and model.shards.folder.startswith(lake.root)
        )
        sizes_by_shard = [
            row.sizes
            for row in shards.read(spark, model.shards.folder)
            .orderBy("first_tree")
            .collect()
        ]
        assert sum(sizes_by_shard, []) == [
            len(tree.feature) for tree in unsharded_model.trees
        ]
        assert all(
            sum(tree_sizes) <= max_nodes or len(tree_sizes) == 1
            for tree_sizes in sizes_by_shard
        )
        assert (
            sorted(with_prediction(raw_df, model, FOREST).select(*columns).collect())
            == expected
        )
    assert with_prediction(raw_df.filter("id IS NULL"), model, FOREST).collect() == []

    incomplete_model = replace(model, shards=model.shards._replace(n_trees=5))
    with pytest.raises(Exception, match="4 trees instead of 5"):
        with_prediction(raw_df, incomplete_model, FOREST).collect()


@pytest.mark.parametrize(("folder", "every"), [("odd_dir", 1), ("small_dir", 40)])
def test_scores_raw_layer_with_latest_ensembles(spark, request, folder, every):
    data_dir = request.getfixturevalue(folder)
    scored_rows = rows_of(scoring.score_oversized_ensembles(spark, data_dir))
    records = rows_of(read_table(spark, data_dir, RAW).dropna(subset=FOREST.measures))
    models = rows_of(
        read_table(spark, data_dir, STORED_MODELS).filter(
            "size(trees) > 0 AND model_version = 2"
        )
    )
    assert len(scored_rows) == len(records) * len(models) > 0
    expected = [
        {"id": record["id"], "n_trees": len(model["trees"])}
        | {key: model[key] for key in ("model_name", "model_version")}
        | {
            key: value
            for key, value in predict_record(model, record).items()
            if key != "prediction_label"
        }
        for model in models
        for record in records
        if record["id"] % every == 0
    ]
    assert_same_rows([row for row in scored_rows if row["id"] % every == 0], expected)


def test_returns_no_rows_without_ensembles(spark, empty_dir):
    assert scoring.score_oversized_ensembles(spark, empty_dir).isEmpty()
