"""Pure-Python reference implementation that scores one record using a ``stored_models`` row."""

from __future__ import annotations

import math

from coppice import FOREST


def is_valid(record: dict | None) -> bool:
    if record is None or not all(
        record[m] is not None and math.isfinite(record[m]) for m in FOREST.measures
    ):
        return False
    return all(record[name] in range(256) for name in FOREST.integer_measures)


def predict_record(model: dict, record: dict) -> dict:
    values = [record[name] for name in FOREST.measures]
    if any(value is None or math.isnan(value) for value in values):
        return dict.fromkeys(["prediction", "prediction_label", "confidence"])
    features = [
        (x - mean) / scale
        for x, mean, scale in zip(values, model["means"], model["scales"])
    ]
    features += [
        float(record["wilderness_area"] == area) for area in model["wilderness_areas"]
    ]
    features += [float(record["soil_type"] == soil) for soil in model["soil_types"]]

    scores = list(model["intercepts"])
    for class_idx, weights in enumerate(model["weights"]):
        scores[class_idx] += sum(
            weight * feature for weight, feature in zip(weights, features)
        )
    for tree in model["trees"]:
        node = tree[0]
        while node["leaf"] is None:
            go_left = features[node["feature"]] <= node["threshold"]
            node = tree[node["left_node"] if go_left else node["right_node"]]
        scores = [score + leaf_value for score, leaf_value in zip(scores, node["leaf"])]
    if model["model_type"] != "random_forest":
        scores = [math.exp(score - max(scores)) for score in scores]

    prediction = model["classes"][scores.index(max(scores))]
    return {
        "prediction": prediction,
        "prediction_label": FOREST.class_names.get(prediction, "Unknown"),
        "confidence": max(scores) / sum(scores),
    }
