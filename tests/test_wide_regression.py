"""Tests for wide logistic regression, which keeps its categorical vocabulary in a table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from coppice import DatasetSpec
from coppice.models import vocabulary
from coppice.models.scoring import with_prediction
from coppice.operators.features import feature_cross
from coppice.sources.frames import create_local_df, read_table

SPEC = DatasetSpec("shop", "shop", ("x",), ("kind", "user", "item"), "y")
SCHEMA = "id bigint, x double, kind string, user string, item string, y int"


def _generate_visits(n: int) -> pd.DataFrame:
    """Generate synthetic rows with one low- and two high-cardinality columns, a hot user key and null items."""
    rng = np.random.default_rng(5)
    users = rng.integers(0, 60, n) * (rng.random(n) > 0.35)
    items = rng.integers(0, 40, n)
    x = rng.normal(size=n)
    labels = (
        np.where(rng.random(n) < 0.3, rng.integers(0, 3, n), (users + (x > 0)) % 3) * 2
        + 1
    )
    id_columns = {
        "user": [f"u{u}" for u in users],
        "item": [f"i{i}" if i else None for i in items],
    }
    return pd.DataFrame(
        {
            "id": range(n),
            "x": x,
            "kind": rng.choice(["", "a", "b"], n),
            **id_columns,
            "y": labels,
        }
    )


def _fit_dense_newton(x: np.ndarray, y_one_hot: np.ndarray, c: float) -> np.ndarray:
    """Fit reference weights by Newton's method on dense one-hot features; the first column is the intercept."""
    weights = np.zeros((y_one_hot.shape[1], x.shape[1]))
    penalty = np.tile(np.arange(x.shape[1]) > 0, (len(weights), 1)) / c
    for _ in range(25):
        probs = np.exp(
            x @ weights.T - np.logaddexp.reduce(x @ weights.T, axis=1, keepdims=True)
        )
        softmax_jacobian = probs[:, :, None] * (
            np.eye(len(weights)) - probs[:, None, :]
        )
        hessian = np.block(
            [
                [x.T * weight @ x for weight in row]
                for row in softmax_jacobian.transpose(1, 2, 0)
            ]
        )
        gradient = (probs - y_one_hot).T @ x + weights * penalty
        weights -= np.linalg.solve(
            hessian + np.diag(penalty.ravel() + 1e-9), gradient.ravel()
        ).reshape(weights.shape)
    return weights


def test_numeric_feature_crosses_are_equal_iff_inputs_are_equal(spark):
    pairs = [
        (1.0, 23.0),
        (12.0, 3.0),
        (0.0, 0.1),
        (-0.0, 0.1),
        (0.0, np.nextafter(0.1, 1)),
        (None, 1.0),
    ]
    df = create_local_df(
        spark, ({"a": a, "b": b} for a, b in pairs), "a double, b double"
    )
    crosses = [cross for (cross,) in df.select(feature_cross("a", "b")).collect()]
    assert crosses[2] == crosses[3] and len(set(crosses)) == 5 and crosses[-1] is None
