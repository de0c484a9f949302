"""Tests for exporting models as standard Spark ML pipelines."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from coppice import FOREST
from coppice.models import stages, store
from coppice.models.export import to_pipeline_model, export_pipeline
from coppice.models.model import LINEAR_SVM, MODEL_TYPES
from coppice.models.scoring import with_prediction
from coppice.operators.sampling import class_sizes
from coppice.queries.common import RAW, SCORED, STORED_MODELS
from coppice.sources.frames import read_table
from coppice.streaming import sink
from coppice.streaming.replay import replay
from tests.brute_force import predict_record
from tests.builders import make_table_df, make_plot_row
from tests.comparison import assert_same_rows, rows_of

PREDICTION_COLUMNS = ["id", "prediction", "prediction_label", "confidence"]


def _load_stored_model(spark, data_dir: str, model_type: str):
    stored_df = read_table(spark, data_dir, STORED_MODELS).filter(
        f"model_type = '{model_type}' AND model_version = 2"
    )
    return (
        rows_of(stored_df)[0],
        store.load_version(stored_df, FOREST, FOREST.model_name(model_type), 2).model,
    )


@pytest.mark.parametrize("model_type", MODEL_TYPES)
def test_exported_pipeline_scores_batch_and_stream_with_builtin_stages(
    spark, odd_dir, lake, tmp_path, model_type
):
    model_row, model = _load_stored_model(spark, odd_dir, model_type)
    export_pipeline(spark, model, FOREST, str(tmp_path / "model"))
    class_names = [
        json.loads(path.read_text())["class"]
        for path in (tmp_path / "model").rglob("metadata/part-*")
    ]
    assert class_names and all(
        name.startswith("org.apache.spark.ml.") for name in class_names
    )

    pipeline = PipelineModel.load(str(tmp_path / "model"))
    raw_df = read_table(spark, odd_dir, RAW)
    expected = [
        {"id": plot["id"]} | predict_record(model_row, plot) for plot in rows_of(raw_df)
    ]
    scored_df = pipeline.transform(raw_df)
    assert scored_df.columns == [
        *raw_df.columns,
        *PREDICTION_COLUMNS[1:],
        "probabilities",
    ]
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(rows_of(scored_df), expected)
    replay(
        [raw_df],
        lambda stream: sink.append_stream_to_table(
            lake, SCORED, pipeline.transform(stream)
        ),
    )
    assert_same_rows(rows_of(lake.read(SCORED)), expected)


def test_pipeline_escapes_class_names_and_supports_model_without_probabilities(
    spark, odd_dir
):
    model_row, model = _load_stored_model(spark, odd_dir, "logistic_regression")
    spec = replace(FOREST, class_names=dict.fromkeys(model.classes, "it's a \\ 🌲"))
    pipeline = to_pipeline_model(spark, replace(model, model_type=LINEAR_SVM), spec)
    scored_df = pipeline.transform(
        make_table_df(spark, RAW, [make_plot_row(1)])
    ).select(*PREDICTION_COLUMNS, "probabilities")
    assert scored_df.collect() == [
        (
            1,
            predict_record(model_row, make_plot_row(1))["prediction"],
            "it's a \\ 🌲",
            None,
            None,
        )
    ]


def test_probabilities_are_uniform_when_all_scores_are_zero(spark, odd_dir):
    _, model = _load_stored_model(spark, odd_dir, "logistic_regression")
    pipeline = stages.build_pipeline(
        spark, model, FOREST, [stages.build_score_stage(["0D"] * 3, softmax=False)]
    )
    row = pipeline.transform(make_table_df(spark, RAW, [make_plot_row(1)])).first()
    assert (row.prediction, row.probabilities) == (1, dict.fromkeys([1, 2, 7], 1 / 3))
