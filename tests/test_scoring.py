"""Tests comparing the scoring queries with a row-by-row reference implementation."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cache

import pyarrow.parquet as pq
import pytest

from coppice import FOREST, tables
from coppice.models import scoring as model_scoring
from coppice.models import store
from coppice.plans import serve
from coppice.queries import scoring, streams
from coppice.queries.common import CURATED, REQUESTS, STORED_MODELS, shallow_clone_lake
from coppice.sources.frames import conform_to_schema, read_table
from tests.brute_force import predict_record, is_valid
from tests.builders import make_table_df, make_record, make_request
from tests.comparison import assert_same_rows, rows_of

LINEAR, FOREST_MODEL, BOOSTED = (
    FOREST.model_name(t)
    for t in ("logistic_regression", "random_forest", "gradient_boosting")
)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@cache
def _read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _read_model(data_dir: str, name: str, version: int = 2) -> dict:
    models = _read_rows(data_dir, "stored_models")
    return next(
        m for m in models if (m["model_name"], m["model_version"]) == (name, version)
    )


def _read_requests_by_id(data_dir: str) -> dict[int, dict]:
    return {row["request_id"]: row for row in _read_rows(data_dir, "score_requests")}


def test_single_requests_match_reference(spark, data_dir):
    expected = []
    for request_id, request in _read_requests_by_id(data_dir).items():
        if request["endpoint"] == "single":
            records = request["records"] or []
            valid = len(records) == 1 and is_valid(records[0])
            result = predict_record(
                _read_model(data_dir, BOOSTED),
                records[0] if valid else make_record(slope=None),
            )
            status = {
                "status": "ok" if valid else "invalid",
                "model_used": BOOSTED if valid else None,
            }
            expected.append({"request_id": request_id, **status, **result})
    assert_same_rows(
        rows_of(scoring.predict_single_requests(spark, data_dir)), expected
    )


def test_batch_requests_match_reference(spark, data_dir):
    expected = [
        {"request_id": request_id, "record_index": index, "model_used": FOREST_MODEL}
        | {
            k: v
            for k, v in predict_record(
                _read_model(data_dir, FOREST_MODEL), record
            ).items()
            if k != "confidence"
        }
        for request_id, request in _read_requests_by_id(data_dir).items()
        if request["endpoint"] == "batch"
        and all(map(is_valid, request["records"] or []))
        for index, record in enumerate(request["records"] or [])
    ]
    assert_same_rows(rows_of(scoring.predict_batch_requests(spark, data_dir)), expected)


def test_streamed_requests_match_reference(spark, data_dir):
    expected = [
        {"request_id": request_id, "record_index": index, "model_used": LINEAR}
        | predict_record(_read_model(data_dir, LINEAR), record)
        for request_id, request in _read_requests_by_id(data_dir).items()
        for index, record in enumerate(request["records"] or [])
        if is_valid(record)
    ]
    assert_same_rows(rows_of(streams.stream_score_requests(spark, data_dir)), expected)


def test_raw_table_predictions_match_reference(spark, data_dir):
    model = _read_model(data_dir, BOOSTED)
    expected = [
        {
            "id": row["id"],
            "batch": row["batch"],
            "model_used": BOOSTED,
            "model_version": 2,
        }
        | predict_record(model, row)
        for row in _read_rows(data_dir, "forest_raw")
    ]
    assert_same_rows(rows_of(scoring.score_raw_table(spark, data_dir)), expected)


@pytest.mark.parametrize("group_bytes", [store.MAX_GROUP_BYTES, 1])
def test_replayed_requests_are_scored_with_reported_model(
    spark, odd_dir, monkeypatch, group_bytes
):
    monkeypatch.setattr(store.load_in_groups, "__defaults__", (group_bytes,))
    rows = rows_of(scoring.score_with_loaded_models(spark, odd_dir))
    expected = []
    for row in rows:
        record = _read_requests_by_id(odd_dir)[row["request_id"]]["records"][
            row["record_index"]
        ]
        model = row["load_id"] and _read_model(
            odd_dir, row["model_used"], row["model_version"]
        )
        expected.append(
            row | predict_record(model, record if model else make_record(slope=None))
        )
    assert len({(row["model_used"], row["model_version"]) for row in rows}) > 3
    assert_same_rows(rows, expected)


def _compute_expected_metrics(data_dir: str, model: dict) -> dict:
    curated_rows = _read_rows(data_dir, "forest_curated")
    results = [predict_record(model, row) for row in curated_rows]
    pairs = [
        (row["cover_type"], result["prediction"])
        for row, result in zip(curated_rows, results)
    ]
    labels, predictions = ([pair[i] for pair in pairs] for i in (0, 1))
    f1_by_class = {
        c: 2 * pairs.count((c, c)) / (labels.count(c) + predictions.count(c))
        for c in set(labels)
    }
    return {
        "model_name": model["model_name"],
        "model_version": model["model_version"],
        "n_rows": len(curated_rows),
        "accuracy": sum(a == b for a, b in pairs) / len(curated_rows),
        "f1_score": sum(map(f1_by_class.get, labels)) / len(curated_rows),
        "mean_confidence": sum(result["confidence"] for result in results)
        / len(curated_rows),
    }


def test_model_metrics_on_curated_data_match_reference(spark, data_dir):
    metrics = [
        _compute_expected_metrics(data_dir, model)
        for model in _read_rows(data_dir, "stored_models")
    ]
    accuracy_by_run = {
        row["run_id"]: dict(row["metrics"] or {}).get("accuracy")
        for row in _read_rows(data_dir, "training_runs")
    }
    production_accuracy = {
        (row["model_name"], row["model_version"]): accuracy_by_run.get(row["run_id"])
        for row in _read_rows(data_dir, "model_versions")
        if row["stage"] == "Production"
    }
    expected = [
        row
        | {
            "logged_accuracy": (
                production_accuracy[key]
                if production_accuracy[key] == production_accuracy[key]
                else None
            )
        }
        for row in metrics
        if (key := (row["model_name"], row["model_version"])) in production_accuracy
    ]
    assert_same_rows(
        rows_of(scoring.rescore_production_models(spark, data_dir)), expected
    )

    exact_accuracy = [
        {k: row[k] for k in list(row)[:4]} | {"n_sampled": row["n_rows"]}
        for row in metrics
    ]
    assert_same_rows(
        rows_of(scoring.sampled_accuracy_estimate(spark, data_dir)), exact_accuracy
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.predict_single_requests,
        scoring.predict_batch_requests,
        scoring.score_raw_table,
        scoring.rescore_production_models,
        scoring.sampled_accuracy_estimate,
        streams.stream_score_requests,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_valid_requests_report_no_model_when_none_is_loaded(spark, lake):
    requests = [
        make_request(1, [make_record()], "single"),
        make_request(2, [], "single"),
        make_request(3, [make_record()]),
    ]
    requests = make_table_df(
        spark,
        REQUESTS,
        [*requests, make_request(4, None), make_request(5, [make_record(), None])],
    )
    for _ in range(2):
        serve.serve_single_requests(
            lake, requests, serve.load_model(lake, FOREST), FOREST
        )
        serve.serve_batch_requests(lake, requests, None, FOREST)
    statuses_df = lake.read(tables.SINGLE_RESPONSES).select(
        "request_id", "status", "prediction"
    )
    assert sorted(statuses_df.collect()) == [
        (1, "no_model", None),
        (2, "invalid", None),
    ]
    rejected = sorted(lake.read(tables.REJECTED_REQUESTS).collect())
    assert rejected == [(3, "no_model"), (4, "no_records"), (5, "invalid_record")]


def test_loads_model_by_version_stage_or_recency(spark, odd_dir):
    lake = shallow_clone_lake(spark, odd_dir, tables.MODEL_VERSIONS, STORED_MODELS)
    assert serve.load_model(lake, FOREST)[:2] == (BOOSTED, 2)
    assert (
        serve.load_model(lake, FOREST, LINEAR, version=1, stage="Archived").version == 1
    )
    assert serve.load_model(lake, FOREST, LINEAR, stage="Archived") is None
    assert serve.load_model(lake, FOREST, LINEAR, stage=None) is None


def test_scoring_avoids_shuffle_and_linear_model_avoids_python_udf(spark, odd_dir):
    models_df = read_table(spark, odd_dir, STORED_MODELS)
    raw_df = read_table(spark, odd_dir, tables.raw(FOREST)).drop(*FOREST.categories)
    for name in (LINEAR, BOOSTED):
        scored_df = model_scoring.with_prediction(
            raw_df, store.load_version(models_df, FOREST, name, 2).model, FOREST
        )
        non_null_df = scored_df.filter("prediction IS NOT NULL")
        for df in (scored_df, non_null_df):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in plan and plan.count("EvalPython") == (
                name == BOOSTED
            )
        assert non_null_df.count() > 0


def test_streaming_scorer_switches_to_promoted_version(spark, small_dir):
    promoted_at = datetime(2026, 3, 16, tzinfo=UTC)
    versions = [
        m["model_version"]
        for m in _read_rows(small_dir, "stored_models")
        if m["model_name"] == BOOSTED
    ]
    expected = []
    for request_id, request in _read_requests_by_id(small_dir).items():
        version = (
            min if request["received_at"].replace(tzinfo=UTC) < promoted_at else max
        )(versions)
        expected += [
            {
                "request_id": request_id,
                "record_index": index,
                "model_used": BOOSTED,
                "model_version": version,
            }
            | predict_record(_read_model(small_dir, BOOSTED, version), record)
            for index, record in enumerate(request["records"] or [])
            if is_valid(record)
        ]
    assert len({row["model_version"] for row in expected}) == 2
    assert_same_rows(
        rows_of(streams.stream_score_across_promotion(spark, small_dir)), expected
    )


def test_stream_returns_no_rows_without_stored_model(spark, empty_dir):
    assert streams.stream_score_across_promotion(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("name", [LINEAR, BOOSTED])
def test_scoring_ignores_column_name_case(spark, small_dir, name):
    model = store.load_version(
        read_table(spark, small_dir, STORED_MODELS), FOREST, name, 2
    ).model
    curated_df = read_table(spark, small_dir, CURATED)
    title_case_df = curated_df.toDF(*(column.title() for column in curated_df.columns))
    scored_dfs = [
        conform_to_schema(
            model_scoring.with_prediction(df, model, FOREST),
            "id bigint, confidence double",
        )
        for df in (curated_df, title_case_df)
    ]
    assert_same_rows(*map(rows_of, scored_dfs))
