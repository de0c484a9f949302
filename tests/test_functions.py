"""Tests for column expressions. The malformed response bodies and cell values are synthetic."""

from __future__ import annotations

import json
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from coppice import FOREST, DatasetSpec, tables
from coppice.functions import numbers, text
from coppice.operators import feed
from coppice.sources.frames import create_local_df
from tests.builders import make_table_df, make_response, settings
from tests.comparison import rows_of


def _apply_column_function(spark, column_fn, values, sql_type):
    df = create_local_df(
        spark, ({"value": value} for value in values), f"value {sql_type}"
    )
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def _triage_in_spark(spark, bodies):
    responses_df = make_table_df(
        spark,
        tables.FEED_RESPONSES,
        [make_response(i, b) for i, b in enumerate(bodies)],
    )
    return [
        (row["status"], row["batch"])
        for row in rows_of(feed.classify_responses(responses_df).orderBy("response_id"))
    ]


def test_parse_decimal_accepts_only_finite_ascii_decimals(spark):
    valid = {
        " 12 ": 12.0,
        "1e3": 1000.0,
        "-5.0": -5.0,
        "+.5": 0.5,
        "6.": 6.0,
        "1E-2": 0.01,
    }
    invalid = [
        "",
        " ",
        "abc",
        "0x10",
        "0x1p3",
        "1,5",
        "1d",
        "1f",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
    ]
    invalid += [
        "1_0",
        "1 2",
        "\t1",
        "1\n",
        "١",
        ".",
        "e5",
        "1e",
        "--1",
        "9" * 5000 + "x",
        None,
    ]
    parsed = _apply_column_function(
        spark, numbers.parse_decimal, [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_integers_round_half_away_from_zero(spark):
    cases = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        2147483647.4: 2**31 - 1,
        2147483647.5: None,
    }
    cases |= {-2147483648.4: -(2**31), -2147483648.5: None, 1e300: None}
    assert _apply_column_function(
        spark, numbers.round_to_int32, cases, "double"
    ) == list(cases.values())


def test_four_decimals_rounds_exact_binary_value(spark):
    midpoints = [sign * (2 * k + 1) / 20000 for k in range(10000) for sign in (1, -1)]
    values = [*midpoints, 0.0, 1.0, 1e-9, 12345.678951, float("inf")]
    assert _apply_column_function(spark, text.four_decimals, values, "double") == [
        f"{v:.4f}" for v in values
    ]


def test_compact_utc_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 5, 999999, UTC)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert _apply_column_function(
            spark, text.compact_utc, [dst_gap_timestamp], "timestamp"
        ) == ["20260308023005"]


def test_class_name_defaults_to_unknown(spark):
    names = _apply_column_function(
        spark, lambda c: text.class_name(c, FOREST), [1, 7, 0, 8, None], "int"
    )
    assert names == ["Spruce/Fir", "Krummholz", "Unknown", "Unknown", "Unknown"]


def test_dataset_spec_rejects_inconsistent_columns():
    with pytest.raises(ValueError, match="distinct"):
        DatasetSpec("d", "m", ("x",), ("x",), "y")
    with pytest.raises(ValueError, match="not among"):
        DatasetSpec("d", "m", ("x",), (), "y", integer_measures=("z",))


def test_classify_responses_assigns_expected_status(spark):
    data_field = '"data":[[1]]'
    bodies_by_status = {
        "invalid_json": [
            None,
            "",
            " ",
            "<html>",
            "{'data':[]}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":1,}',
        ]
        + [
            "{}{}",
            "{},{}",
            "{} x",
            '{}],"x":[{}',
            '{"a":"\n"}',
            '{"data":[[1]',
            '{"data":"x"} x',
        ]
        + [
            f'{{"batch_number":1,{data_field}}},{{}}],"x":[0',
            '1,2],"x":[0',
            '{"a":[01.5]}',
            '{"a":[1.]}',
        ],
        "not_object": [
            "[1,2]",
            "null",
            "7",
            '"warming up"',
            '""',
            "true",
            f"[{{{data_field}}}]",
        ],
        "bad_data": [
            f'{{"data":{d}}}'
            for d in ['"x"', '""', '"[[1]]"', "0", "false", "{}", "[1]"]
        ]
        + ['{"data":[null]}', '{"data":[[1],2]}', '{"data":[""]}', '{"data":[{}]}'],
        "empty": [
            "{}",
            ' \n{"data":null}\t',
            '{"batch_number":"x","data":[]}',
            '{"Data":[[1]]}',
        ],
        "bad_batch": [f"{{{data_field}}}", f'{{"Batch_Number":1,{data_field}}}']
        + [
            f'{{"batch_number":{n},{data_field}}}'
            for n in ["3.0", "3.9", "1e2", "true", "null", '"x"']
        ]
        + [
            f'{{"batch_number":{n},{data_field}}}'
            for n in ["[3]", '"3.0"', '""', "2147483648", '"\\t3"']
        ],
        "ok": [
            f'{{"batch_number":{n},{data_field}}}'
            for n in ["7", '"7"', '" 07 "', '"+7"', f'"{7:040}"']
        ]
        + [
            '{"data":[[]],"x":{"data":1},"batch_number":7}',
            f'{{"batch_number":1,"batch_number":7,{data_field}}}',
        ],
    }
    bodies = [body for examples in bodies_by_status.values() for body in examples]
    expected = [
        (status, 7 if status == "ok" else None)
        for status, examples in bodies_by_status.items()
        for _ in examples
    ]
    assert dict(zip(bodies, _triage_in_spark(spark, bodies))) == dict(
        zip(bodies, expected)
    )


def _triage_in_python(body: str) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "invalid_json", None
    if not isinstance(document, dict):
        return "not_object", None
    data = document.get("data")
    batch_number = document.get("batch_number")
    if data is not None and not (
        isinstance(data, list) and all(isinstance(r, list) for r in data)
    ):
        return "bad_data", None
    if not data:
        return "empty", None
    is_integer = type(batch_number) is int or (
        isinstance(batch_number, str) and re.fullmatch(" *[+-]?[0-9]+ *", batch_number)
    )
    return (
        ("ok", int(batch_number))
        if is_integer and -(2**31) <= int(batch_number) < 2**31
        else ("bad_batch", None)
    )


def test_classification_of_fuzzed_bodies_matches_strict_parser(spark):
    rng, bodies = random.Random(3), []
    for _ in range(4000):
        body = list(
            rng.choice(
                [
                    '{"batch_number":12,"data":[[1,"a"],[null,0.5,2e1]]}',
                    '{"data":[[]],"batch_number":"3"}',
                ]
            )
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(body) + 1)
            body[position : position + rng.randrange(3)] = rng.choice(
                ["", *'[]{},:"\\ 0-.eé\n', "null"]
            )
        bodies.append("".join(body))
    mismatches = [
        (b, actual)
        for b, actual in zip(bodies, _triage_in_spark(spark, bodies))
        if actual != _triage_in_python(b)
    ]
    assert mismatches == []
