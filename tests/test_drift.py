"""Tests for schema drift and distribution drift in the feed. The malformed response bodies are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from coppice import FOREST, tables
from coppice.operators import drift, feed
from coppice.queries.common import CURATED, RAW
from tests.builders import make_table_df, make_plot_row, make_response

JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def test_schema_profile_matches_strict_parser_and_response_classification(spark):
    rng = random.Random(8)
    bodies = [
        '{"batch_number":12,"data":[[1,"a"],[null,0.5,2e1,[1],{"a":true}]]}',
        '{"x":1,"x":"last","\\u0058":null,"":{},"a.b":false,"data":[[1e999,'
        + "9" * 60
        + ']],"batch_number":" 3"}',
        '{"batch_number":3,"data":[[' + "0," * 14 + "true]]}",
        '{"batch_number":3.0,"data":[[1]]}',
        '{"batch_number":3,"data":[[1],null]}',
        '{"batch_number":3,"data":["[1]"]}',
        '{"a":1} x',
        "{},{}",
        "{}]",
        '"{}"',
    ]
    for _ in range(2000):
        body = list(rng.choice(bodies[:3]))
        position = rng.randrange(len(body) + 1)
        body[position : position + rng.randrange(3)] = rng.choice(
            ["", *'[]{},:"\\ 0-.eé\n', "null"]
        )
        bodies.append("".join(body))
    rows = [make_response(i, body, group=i) for i, body in enumerate([*bodies, None])]
    responses_df = make_table_df(
        spark,
        tables.FEED_RESPONSES,
        [*rows, rows[0], make_response(-1, bodies[0], status=500)],
    )

    expected = Counter()
    for response in (
        feed.classify_responses(responses_df)
        .filter("status NOT IN ('failed', 'invalid_json', 'not_object')")
        .collect()
    ):
        document = json.loads(bodies[response.response_id])
        observed_fields = [
            ("key", key, value, key in ("batch_number", "data"))
            for key, value in document.items()
        ]
        if response.status == "ok":
            observed_fields += [
                ("cell", str(i), cell, i < 13)
                for row in document["data"]
                for i, cell in enumerate(row)
            ]
        for location, field, value, is_declared in observed_fields:
            expected[
                response.group_number,
                location,
                field,
                JSON_TYPE_NAMES.get(type(value), "number"),
                is_declared,
            ] += 1
    assert {
        row[:5]: row.n_values
        for row in drift.profile_feed_schema(responses_df, FOREST).collect()
    } == expected


def test_drift_distances_match_hand_computed_values(spark):
    baseline_rows = [
        make_plot_row(i, elevation=float(i), soil_type=soil)
        for i, soil in enumerate("aabc", start=1)
    ]
    incoming_values = [(0.5, "a"), (2.0, "a"), (2.5, "z"), (float("nan"), None)]
    raw = [
        make_plot_row(i, 1, elevation=x, soil_type=soil, slope=None)
        for i, (x, soil) in enumerate(incoming_values)
    ]
    raw = make_table_df(
        spark, RAW, [*raw, make_plot_row(9, 2, elevation=4.0, soil_type="A")]
    )
    actual = {
        row[:2]: row[2:]
        for row in drift.compute_batch_drift(
            raw, make_table_df(spark, CURATED, baseline_rows), FOREST
        ).collect()
    }
    assert len(actual) == 2 * 13
    assert actual[1, "elevation"] == (3, 1 - 2 / 4, 1)
    assert actual[2, "elevation"] == (1, 3 / 4, 0)
    assert actual[1, "soil_type"] == (
        3,
        pytest.approx((1 / 6 + 1 / 4 + 1 / 4 + 1 / 3) / 2),
        1,
    )
    assert (actual[2, "soil_type"], actual[1, "slope"], actual[1, "cover_type"]) == (
        (1, 1, 1),
        (0, None, 0),
        (4, 0, 0),
    )

    without_baseline = drift.compute_batch_drift(
        raw, make_table_df(spark, CURATED, []), FOREST
    ).collect()
    assert len(without_baseline) == 26 and all(
        row.distance is None and row.n_unseen == row.n_values
        for row in without_baseline
    )
