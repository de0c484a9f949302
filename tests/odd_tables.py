"""Small synthetic versions of all tables, covering ties, skewed keys, missing values, duplicates and malformed text."""

from __future__ import annotations

import random

from coppice import FOREST, tables
from coppice.queries.common import CURATED, PREDICTIONS, RAW, REQUESTS, STORED_MODELS
from tests.builders import (
    timestamp_at,
    make_cells,
    make_envelope,
    make_plot_row,
    make_record,
    make_request,
    make_response,
    run,
)

NAN, INF = float("nan"), float("inf")
TEXTS = [
    "North",
    "north",
    "North ",
    "",
    'a,"b"',
    "x\r\ny",
    "é",
    "é",
    "\\N",
    "🌲" * 64,
    "￮",
]
NUMBERS = [
    7,
    -2.5,
    2.5,
    "0.49999999999999994",
    " 1e2 ",
    "+.5",
    "6.",
    "1d",
    "NaN",
    "",
    None,
    True,
]
NUMBERS += [
    "2147483647.4",
    "2147483647.5",
    "-2147483648.5",
    "1e999",
    "\t1",
    "1\n",
    "٣",
    [1],
]
BROKEN_BODIES = [None, "", "<html>", "{}", '{"data":[]}', '{"data":[[1]]} x']
SKIPPED_BODIES = [
    "[]",
    "null",
    '""',
    '{"data":"[[1]]"}',
    '{"data":[null]}',
    '{"data":[[1]]}',
]
# The first two (prefix, model type) pairs collide on the same model name.
MODELS = [
    ("a_b", "c"),
    ("a", "b_c"),
    ("Ünïcode", "random_forest"),
    ("my_FOREST_COVER", "c"),
]
MODELS += [
    (FOREST.model_prefix, t)
    for t in ("logistic_regression", "random_forest", "gradient_boosting")
]
STAGES = ["None", "None", "Staging", "Production", "Archived", "production"]


def build_edge_case_tables() -> dict[tables.Table, list[dict]]:
    rng = random.Random(1)
    runs = _make_runs(rng)
    versions = _make_model_versions(rng, runs)
    vectors = [
        [1.0, 5.0, NAN],
        [2.0, 5.0],
        None,
        [],
        [None, 5.0, INF, 3.0],
        [4.0, 5.0, 1.0],
    ]
    return {
        RAW: _make_raw_rows(rng),
        CURATED: _make_curated_rows(rng),
        tables.FEED_RESPONSES: _make_responses(rng),
        tables.TRAINING_RUNS: runs,
        tables.MODEL_VERSIONS: versions,
        PREDICTIONS: _make_predictions(rng, runs),
        STORED_MODELS: _make_stored_models(rng),
        REQUESTS: _make_requests(rng),
        tables.MODEL_LOADS: _make_model_loads(rng, versions),
        tables.EMBEDDINGS: [
            {"vec_id": i, "embedding": v} for i, v in enumerate(vectors)
        ],
    }


def _make_values(rng: random.Random) -> dict:
    return {
        "elevation": rng.choice([-9999.0, 2600.0, 2600.5, 3100.0]),
        "aspect": 1e6 + rng.random(),
        "slope": 0.1,
        "wilderness_area": rng.choice(TEXTS),
        "soil_type": rng.choice(TEXTS[:4]),
        "cover_type": rng.choice([1, 1, 1, 2, 2, 7, 9, -1]),
    }


def _make_raw_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(150):
        batch = rng.choice([1, 1, 1, 0, -3, 4, 5, 2**40])
        values = _make_values(rng)
        for name in rng.sample(FOREST.values, rng.choice([0, 0, 0, 1, 2])):
            values[name] = None
        if batch == 5:
            values["elevation"] = NAN
        rows.append(
            make_plot_row(
                i - 20, batch, rng.choice([10, 10, 30]) if batch != 4 else 20, **values
            )
        )
    return rows + [make_plot_row(900, 6, 30, wilderness_area="unseen")]


def _make_curated_rows(rng: random.Random) -> list[dict]:
    batches = [(1, 20), (1, 25), (4, 20), (5, 5), (8, 31), (-7, 31), (9, 0)]
    rows = [
        make_plot_row(i * 3 + 200, *rng.choice(batches), **_make_values(rng))
        for i in range(90)
    ]
    return rows + [make_plot_row(900, 6, 30, cover_type=3), make_plot_row(3, 1, 20)]


def _make_responses(rng: random.Random) -> list[dict]:
    def make_random_row() -> list:
        overrides = {
            name: rng.choice(NUMBERS) for name in rng.sample(FOREST.numerics, 2)
        }
        overrides = overrides if rng.random() < 0.6 else {}
        values = make_cells(
            soil_type=rng.choice([*TEXTS, None, 7702, "🌲" * 65]), **overrides
        )
        return (values + ["extra"])[: rng.choice([13] * 8 + [0, 12, 14])]

    batch_numbers = [
        1,
        2,
        "3",
        " 03 ",
        "+7",
        -4,
        0,
        11,
        12,
        65535,
        65537,
        2**31 - 1,
        -(2**31),
        2**31,
        3.0,
    ]
    rows = []
    for i in range(120):
        draw = rng.random()
        body = make_envelope(
            rng.choice(batch_numbers + [100 + i] * 8),
            *(make_random_row() for _ in range(5)),
        )
        if draw < 0.2:
            body = rng.choice(
                SKIPPED_BODIES if draw < 0.12 or i < 40 else BROKEN_BODIES
            )
        rows.append(
            make_response(
                rng.randrange(10**6) * 1000 + i,
                body,
                group=rng.choice([6, 6, 1, 2, 3, -1]),
                status=rng.choice([200] * 8 + [399, 400, None]),
                poll_id=i // 12,
                attempt=rng.choice([0, 1, 1, 2, 3, 4]),
                received_at=timestamp_at(i // 3 + 0.000001),
            )
        )
    invalid_row_response = make_response(
        5, make_envelope(99, make_cells() + [1]), group=8, received_at=timestamp_at(0)
    )
    late_response = make_response(
        6, make_envelope(99, make_cells()), group=9, received_at=timestamp_at(100)
    )
    return [
        *rows,
        *rng.sample(rows, 15),
        invalid_row_response,
        late_response,
        make_response(7, None, 10, None),
    ]


def _make_runs(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(140):
        prefix, model_type = rng.choice(MODELS)
        accuracy = rng.choice(
            [0.5, 0.90625, 0.90635, 0.00005, 1.0, None, NAN, rng.random()]
        )
        metrics = {
            "accuracy": accuracy,
            "recall": rng.choice([0.5, 0.7, NAN]),
            "Accuracy": 2.0,
        }
        rows.append(
            run(
                f"run{rng.randrange(100)}-{i}",
                rng.randrange(9),
                model_type,
                None,
                model_prefix=prefix,
                candidate_order=rng.randrange(2),
                started_at=timestamp_at(rng.randrange(40)),
                status=rng.choice(["FINISHED"] * 4 + ["RUNNING", "FAILED"]),
                params=rng.choice([None, {}, {"test_samples": "x", "n_classes": None}]),
                metrics=rng.choice([metrics] * 5 + [None, {}]),
            )
        )
    return rows + [run("failed", 1, "c", 0.9, model_prefix="idle", status="FAILED")]


def _make_model_versions(rng: random.Random, runs: list[dict]) -> list[dict]:
    version_numbers = rng.sample(range(3, 400), len(runs))
    rows = [
        {
            "model_name": f"{source_run['model_prefix']}_{source_run['model_type']}",
            "model_version": version,
            "run_id": rng.choice(
                [source_run["run_id"]] * 6 + [None, "unknown", runs[0]["run_id"]]
            ),
            "stage": rng.choice(
                STAGES[:3] if source_run["model_prefix"] == "forest_cover" else STAGES
            ),
            "created_at": timestamp_at(rng.randrange(40)),
        }
        for source_run, version in zip(runs[:120], version_numbers)
    ]
    for prefix, model_type in MODELS[-3:]:
        for version in (1, 2):
            row = {"model_name": f"{prefix}_{model_type}", "model_version": version}
            rows.append(
                row
                | {
                    "run_id": runs[version]["run_id"],
                    "stage": "Production",
                    "created_at": timestamp_at(0),
                }
            )
    return rows


def _make_predictions(rng: random.Random, runs: list[dict]) -> list[dict]:
    run_ids = [row["run_id"] for row in runs if row["status"] == "RUNNING"] + [
        runs[0]["run_id"],
        "unknown",
    ]
    return [
        {
            "run_id": rng.choice([run_ids[0]] * 10 + run_ids),
            "record_id": rng.randrange(20),
            "cover_type": rng.choice([1, 1, 2, 9, None]),
            "prediction": rng.choice([1, 1, 2, 0, None]),
        }
        for _ in range(200)
    ]


def _make_stored_models(rng: random.Random) -> list[dict]:
    def make_tree(depth: int, n_classes: int) -> list[dict]:
        nodes = [None]

        def build_subtree(index: int, remaining_depth: int) -> None:
            if remaining_depth == 0 or (index and rng.random() < 0.15):
                nodes[index] = {
                    "leaf": [rng.choice([0.25, 0.5, 1.0]) for _ in range(n_classes)]
                }
                return
            right_index = len(nodes)
            nodes.extend([None, None])
            nodes[index] = {
                "feature": rng.choice([0, 0, 6, *range(10, 15)]),
                "threshold": rng.choice([0.0, 0.0, 0.5, 1.0, -0.5]),
                "left_node": right_index + 1,
                "right_node": right_index,
            }
            build_subtree(right_index, remaining_depth - 1)
            build_subtree(right_index + 1, remaining_depth - 1)

        build_subtree(0, depth)
        return nodes

    rows = []
    for prefix, model_type in MODELS[-3:]:
        for version, classes in [(1, [2, 9]), (2, [1, 2, 7])]:
            is_linear = model_type == "logistic_regression"
            rows.append(
                {
                    "model_name": f"{prefix}_{model_type}",
                    "model_version": version,
                    "model_type": model_type,
                    "classes": classes,
                    "means": [2600.0, 1e6, *[0.0] * 8],
                    "scales": [500.0, 1e6, *[1000.0] * 8],
                    "wilderness_areas": ["", "North", 'a,"b"'],
                    "soil_types": ["north", "S1"],
                    "intercepts": [0.0] * len(classes),
                    "weights": [
                        [rng.gauss() for _ in range(15)] for _ in classes if is_linear
                    ],
                    "trees": [
                        make_tree(depth, len(classes))
                        for depth in (0, 1, 3, 6)
                        if not is_linear
                    ],
                }
            )
    return rows


def _make_requests(rng: random.Random) -> list[dict]:
    def random_record() -> dict | None:
        if rng.random() < 0.8:
            text = rng.choice([*TEXTS, None])
            return make_record(
                elevation=rng.choice([-5, 2600, 3100.5]),
                wilderness_area=text,
                soil_type=text,
            )
        edge_values = [None, NAN, -INF, 12.5, -1, 256, 255, 0, 1e300, -0.5]
        columns = rng.sample(["slope", "hillshade_9am", "hillshade_3pm"], 2)
        return rng.choice(
            [None, make_record(**{name: rng.choice(edge_values) for name in columns})]
        )

    rows = [
        make_request(
            i,
            rng.choice(
                [
                    None,
                    [],
                    [random_record()],
                    [random_record()],
                    [random_record()],
                    [random_record(), random_record(), random_record()],
                ]
            ),
            rng.choice(["single", "batch"]),
            server_id=rng.choice([1, 1, 2, 3]),
            received_at=timestamp_at(rng.randrange(30)),
        )
        for i in range(120)
    ]
    return rows + rng.sample(rows, 15)


def _make_model_loads(rng: random.Random, versions: list[dict]) -> list[dict]:
    model_names = [row["model_name"] for row in versions[-6:]] * 3 + [
        "a_b_c",
        " a_b_c",
        "nobody",
    ]
    return [
        {
            "load_id": rng.randrange(1000) * 100 + i,
            "server_id": rng.choice([1, 1, 2]),
            "requested_at": timestamp_at(rng.randrange(5, 30)),
            "model_name": rng.choice(model_names),
            "version_text": rng.choice(
                [None, None, "", "1", "002", "0", "+1", "1\n", "9" * 30]
            ),
            "stage": rng.choice(
                [None, None, "", "PRODUCTION", "staging", "none", "gone"]
            ),
        }
        for i in range(80)
    ]
