"""Numeric representation of a fitted classifier and its preprocessing.

All three model types share one representation, saved as one row of the ``stored_models`` table:

* The feature vector is the standardised measures followed by the one-hot encoded categories.
* A class's score is its intercept, plus the dot product of its weights and the features, plus its
  leaf value from every tree.
* Probabilities are the scores divided by their sum for a random forest, and their softmax
  otherwise. A support vector machine only produces scores.

Artifacts that do not fit in a row are stored in a directory that the row references: the ``shards``
of a large ensemble, the ``vocabulary`` of a regression on high-cardinality categories, or the MLlib
``pipeline`` of a classifier that this representation cannot express.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice import tables
from coppice.models.trees import Ensemble, Tree
from coppice.sources.frames import get_arrow_schema
from coppice.spec import DatasetSpec

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
LINEAR_SVM = "linear_svm"
PIPELINE = "pipeline"
MODEL_TYPES = (LOGISTIC_REGRESSION, RANDOM_FOREST, GRADIENT_BOOSTING)

_VALUES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class Preprocessor:
    """The mean and scale of each measure, and the vocabulary of each categorical column."""

    means: Sequence[float]
    scales: Sequence[float]
    vocabularies: Sequence[Sequence[str]]

    @property
    def offsets(self) -> list[int]:
        """The first feature index of each categorical column, followed by the feature count."""
        return list(accumulate(map(len, self.vocabularies), initial=len(self.means)))

    @property
    def width(self) -> int:
        return self.offsets[-1]

    def feature_names(self, spec: DatasetSpec) -> list[str]:
        column_vocabs = zip(spec.categories, self.vocabularies)
        return [
            *spec.measures,
            *(f"{name}={value}" for name, vocab in column_vocabs for value in vocab),
        ]

    def encode(self, columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        """Return the z-scores and active one-hot feature indices, each shaped (columns, rows).

        The index is -1 for a null or unseen category.
        """
        n_measures = len(self.means)
        n_rows = len(columns[0])
        scaled = np.empty((n_measures, n_rows))
        for i, (mean, scale) in enumerate(zip(self.means, self.scales)):
            scaled[i] = (columns[i].to_numpy(zero_copy_only=False) - mean) / scale
        one_hot_indices = np.empty((len(self.vocabularies), n_rows), np.int32)
        for i, (vocab, offset) in enumerate(zip(self.vocabularies, self.offsets)):
            values = columns[n_measures + i]
            vocab_indices = pc.index_in(values, value_set=pa.array(vocab, values.type))
            one_hot_indices[i] = pc.fill_null(
                pc.add(vocab_indices, offset), -1
            ).to_numpy()
        return scaled, one_hot_indices


class ShardMetadata(NamedTuple):
    """The location and size of a sharded ensemble. See ``coppice.models.shards``."""

    folder: str
    n_trees: int
    n_nodes: int


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted classifier. ``weights`` is shaped (classes, features), or None for tree models."""

    model_type: str
    classes: Sequence[int]
    preprocessor: Preprocessor
    intercepts: np.ndarray
    weights: np.ndarray | None = None
    trees: Ensemble = field(default_factory=Ensemble)
    pipeline: str | None = None
    shards: ShardMetadata | None = None
    vocabulary: str | None = None

    @property
    def is_in_memory(self) -> bool:
        """Whether the model can score without external artifacts, and so can be broadcast."""
        return not (self.pipeline or self.shards or self.vocabulary)

    @property
    def has_probabilities(self) -> bool:
        """Whether ``probabilities`` returns real probabilities or only ranks the classes."""
        return self.model_type != LINEAR_SVM

    @property
    def n_bytes(self) -> int:
        vocab_bytes = sum(
            len(value) + 8
            for vocab in self.preprocessor.vocabularies
            for value in vocab
        )
        return (
            vocab_bytes
            + self.trees.n_bytes
            + (0 if self.weights is None else self.weights.nbytes)
        )

    def probabilities(
        self, columns: Sequence[pa.Array], tree_shards: Iterable[Ensemble] | None = None
    ) -> np.ndarray:
        """Compute class probabilities, shaped (classes, rows), from measure and category columns.

        All operations are element-wise, so a row's result does not depend on the rest of the batch.

        Args:
            tree_shards: The trees of a sharded model, in order. Consumed one shard at a time.
        """
        if tree_shards is None and not self.is_in_memory:
            raise ValueError(
                "part of this model lies in a folder: score it with with_prediction"
            )
        scaled, one_hot_indices = self.preprocessor.encode(columns)
        scores = np.repeat(self.intercepts[:, None], scaled.shape[1], axis=1)
        if self.weights is not None:
            for feature_index, values in enumerate(scaled):
                scores += self.weights[:, feature_index, None] * values
            for indices in one_hot_indices:
                scores += np.where(indices >= 0, self.weights[:, indices], 0.0)
        for trees in filter(None, [self.trees] if tree_shards is None else tree_shards):
            _add_leaf_scores(trees, scaled, one_hot_indices, scores)
        if self.model_type != RANDOM_FOREST:
            scores = np.exp(scores - scores.max(axis=0))
        return scores / sum(scores)

    def to_arrow(self, spec: DatasetSpec, name: str, version: int) -> pa.Table:
        """Serialize the model to a row of ``stored_models``."""
        schema = get_arrow_schema(tables.stored_models(spec).schema)
        column_vocabs = zip(
            map(tables.vocabulary_column, spec.categories),
            self.preprocessor.vocabularies,
        )
        record = {
            "model_name": name,
            "model_version": version,
            "model_type": self.model_type,
            "classes": list(self.classes),
            "means": list(self.preprocessor.means),
            "scales": list(self.preprocessor.scales),
            **{column: list(vocab) for column, vocab in column_vocabs},
            "intercepts": self.intercepts.tolist(),
            "weights": [] if self.weights is None else self.weights.tolist(),
            "packed_trees": self.trees.packed if self.trees.is_large else None,
            "n_packed_nodes": self.trees.n_nodes if self.trees.is_large else None,
            "pipeline": self.pipeline,
            "shards": self.shards and self.shards._asdict(),
            "vocabulary": self.vocabulary,
        }
        columns = {
            key: pa.array([value], schema.field(key).type)
            for key, value in record.items()
        }
        unpacked_trees = () if self.trees.is_large else self.trees
        trees = pa.ListArray.from_arrays(
            [0, len(unpacked_trees)], self._trees_to_arrow(unpacked_trees)
        )
        return pa.table(columns | {"trees": trees}).select(schema.names).cast(schema)

    def _trees_to_arrow(self, trees: Sequence[Tree]) -> pa.Array:
        nodes = Tree.concatenate(trees, len(self.classes))
        leaves = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(nodes.is_leaf)]).astype(np.int32)
            * len(self.classes),
            nodes.leaf[nodes.is_leaf].ravel(),
            mask=pa.array(~nodes.is_leaf),
        )
        split_fields = [nodes.feature, nodes.threshold, nodes.left, nodes.right]
        return pa.ListArray.from_arrays(
            list(accumulate((len(tree.feature) for tree in trees), initial=0)),
            pa.StructArray.from_arrays(
                [
                    *(pa.array(values, mask=nodes.is_leaf) for values in split_fields),
                    leaves,
                ],
                ["feature", "threshold", "left_node", "right_node", "leaf"],
            ),
        )

    @classmethod
    def from_arrow(cls, row: pa.Table, spec: DatasetSpec) -> Model:
        """Deserialize a model from a one-row slice of ``stored_models``."""
        record = row.drop_columns("trees").to_pylist()[0]
        vocabularies = [
            record[tables.vocabulary_column(name)] for name in spec.categories
        ]
        weights = np.array(record["weights"], float)
        unpacked_trees = trees_from_arrow(
            row["trees"][0].values, len(record["classes"])
        )
        return cls(
            record["model_type"],
            record["classes"],
            Preprocessor(record["means"], record["scales"], vocabularies),
            np.array(record["intercepts"], float),
            weights if weights.size else None,
            (
                Ensemble.unpack(record["packed_trees"])
                if record["packed_trees"]
                else unpacked_trees
            ),
            record["pipeline"],
            record["shards"] and ShardMetadata(**record["shards"]),
            record["vocabulary"],
        )


def _add_leaf_scores(
    trees: Ensemble, scaled: np.ndarray, one_hot_indices: np.ndarray, scores: np.ndarray
) -> None:
    used_indices = trees.used_features
    measure_indices = used_indices[used_indices < len(scaled)]
    indicator_indices = used_indices[used_indices >= len(scaled)]
    rows_per_block = max(256, _VALUES_PER_BLOCK // max(len(used_indices), 1))
    for start in range(0, scaled.shape[1], rows_per_block):
        block = slice(start, start + rows_per_block)
        one_hot = (
            one_hot_indices[None, :, block] == indicator_indices[:, None, None]
        ).any(axis=1)
        trees.add_leaves(
            np.vstack([scaled[measure_indices, block], one_hot]), scores[:, block]
        )


def trees_from_arrow(trees: pa.ListArray, n_classes: int) -> Ensemble:
    """Deserialize an ensemble from the node lists in ``stored_models``."""
    nodes = trees.flatten()

    def field_to_numpy(name: str) -> np.ndarray:
        return pc.fill_null(pc.struct_field(nodes, name), 0).to_numpy()

    leaves = pc.struct_field(nodes, "leaf")
    is_leaf = leaves.is_valid().to_numpy(zero_copy_only=False)
    leaf_values = np.zeros((len(nodes), n_classes))
    leaf_values[is_leaf] = leaves.flatten().to_numpy().reshape(-1, n_classes)
    split_fields = map(
        field_to_numpy, ["feature", "threshold", "left_node", "right_node"]
    )
    return Tree(*split_fields, is_leaf, leaf_values).split(
        trees.value_lengths().to_numpy()
    )
