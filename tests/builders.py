"""Builders for small test tables. All plots, responses and runs are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coppice import FOREST, tables
from coppice.models.candidates import CANDIDATES
from coppice.sources.frames import get_arrow_schema, create_local_df

START_TIME = datetime(2026, 3, 1, tzinfo=UTC)
DEFAULT_CELLS = [2600, 50, 3, 260, 0, 500, 220, 230, 150, 6000, "North", "S1", 2]

FAST_CANDIDATES = {
    "logistic_regression": partial(
        CANDIDATES["logistic_regression"], max_iterations=10
    ),
    "random_forest": partial(CANDIDATES["random_forest"], n_trees=4, max_depth=3),
    "gradient_boosting": partial(CANDIDATES["gradient_boosting"], n_iterations=3),
}
FAST_BASELINE = {"logistic_regression": FAST_CANDIDATES["logistic_regression"]}


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_cells(**overrides) -> list:
    return [
        overrides.get(name, value) for name, value in zip(FOREST.values, DEFAULT_CELLS)
    ]


def make_plot_row(id_: int, batch: int = 1, time: float = 0, **overrides) -> dict:
    """Build a row for the raw or curated table."""
    values = dict(zip(FOREST.values, make_cells(**overrides)))
    return {
        "id": id_,
        "batch": batch,
        "ingested_at": timestamp_at(time),
        "processed_at": timestamp_at(time),
        **values,
    }


def make_learnable_values(rng: random.Random) -> dict:
    """Generate features and a label: class 5 for soil ``S3``, otherwise 1 at low elevation and 2 at high."""
    elevation = rng.uniform(2000, 3000)
    soil = rng.choice(["S1", "S2", "S3", ""])
    label = 5 if soil == "S3" else 1 if elevation < 2500 else 2
    return {
        "elevation": elevation,
        "aspect": rng.random(),
        "soil_type": soil,
        "cover_type": label,
    }


def make_learnable_plot_rows(n: int, n_batches: int = 1) -> list[dict]:
    rng = random.Random(n)
    return [
        make_plot_row(i, 1 + i % n_batches, **make_learnable_values(rng))
        for i in range(n)
    ]


def make_envelope(batch, *rows: list) -> str:
    return json.dumps({"batch_number": batch, "data": list(rows)})


def make_learnable_envelope(batch: int, n: int = 40) -> str:
    rng = random.Random(batch)
    return make_envelope(
        batch, *(make_cells(**make_learnable_values(rng)) for _ in range(n))
    )


def make_response(
    id_: int, body: str | None, group: int = 6, status: int | None = 200, **overrides
) -> dict:
    row = {"response_id": id_, "poll_id": id_, "group_number": group, "attempt": 1}
    return (
        row
        | {"received_at": timestamp_at(id_), "http_status": status, "body": body}
        | overrides
    )


def run(
    id_: str, cycle: int, model_type: str, accuracy: float | None, **overrides
) -> dict:
    order = list(CANDIDATES).index(model_type) if model_type in CANDIDATES else 0
    return {
        "run_id": id_,
        "model_prefix": FOREST.model_prefix,
        "cycle_id": cycle,
        "candidate_order": order,
        "model_type": model_type,
        "started_at": timestamp_at(cycle * 10 + order),
        "status": "FINISHED",
        "params": {},
        "metrics": {"accuracy": accuracy},
    } | overrides


def make_record(**overrides) -> dict:
    return dict(zip(FOREST.features, make_cells(**overrides)))


def make_request(
    id_: int, records: list | None, endpoint: str = "batch", **overrides
) -> dict:
    row = {
        "request_id": id_,
        "server_id": 1,
        "received_at": timestamp_at(id_),
        "endpoint": endpoint,
    }
    return row | {"records": records} | overrides


def make_table_df(
    spark: SparkSession, table: tables.Table, rows: list[dict]
) -> DataFrame:
    return create_local_df(spark, rows, table.schema)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[tables.Table, list[dict]]
) -> str:
    for table, rows in rows_by_table.items():
        rows = pa.Table.from_pylist(rows, get_arrow_schema(table.schema))
        optional_cols = [
            "decision_tag",
            "row_pos",
            "packed_trees",
            "n_packed_nodes",
            "pipeline",
            "shards",
            "vocabulary",
        ]
        optional_cols += ["response_id"] * ("row_pos" in rows.column_names)
        rows = rows.drop_columns(
            [name for name in optional_cols if name in rows.column_names]
        )
        pq.write_table(rows, data_dir / f"{table.name}.parquet")
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
