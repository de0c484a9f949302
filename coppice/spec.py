"""The dataset specification from which all schemas, validation rules and features are derived."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class DatasetSpec:
    """Columns and validation rules of a classification dataset.

    A feed row contains the measures (numeric features), then the categories (categorical
    features), then the integer label.

    Attributes:
        name: Prefix of the table names ``<name>_raw`` and ``<name>_curated``.
        model_prefix: The model family; models are registered as ``<model_prefix>_<model_type>``.
        integer_measures: Measures stored as 32-bit integers; requests must supply whole numbers.
        request_ranges: Inclusive bounds that a scoring request must satisfy.
    """

    name: str
    model_prefix: str
    measures: tuple[str, ...]
    categories: tuple[str, ...]
    label: str
    integer_measures: tuple[str, ...] = ()
    request_ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    class_names: Mapping[int, str] = field(default_factory=dict)
    max_category_length: int = 64

    def __post_init__(self) -> None:
        if not self.measures:
            raise ValueError("a dataset needs at least one measure")
        if len(set(self.values)) != len(self.values):
            raise ValueError("measures, categories and label must have distinct names")
        unknown_measures = {*self.integer_measures, *self.request_ranges} - set(
            self.measures
        )
        if unknown_measures:
            raise ValueError(f"not among the measures: {sorted(unknown_measures)}")

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.measures, *self.categories)

    @property
    def values(self) -> tuple[str, ...]:
        """All data column names, in feed order."""
        return (*self.features, self.label)

    @property
    def numerics(self) -> tuple[str, ...]:
        return (*self.measures, self.label)

    @property
    def integers(self) -> tuple[str, ...]:
        return (*self.integer_measures, self.label)

    def model_name(self, model_type: str) -> str:
        return f"{self.model_prefix}_{model_type}"


_HILLSHADES = ("hillshade_9am", "hillshade_noon", "hillshade_3pm")

# Forest cover dataset: columns in feed order, the hillshade index range and the seven cover types.
FOREST = DatasetSpec(
    name="forest",
    model_prefix="forest_cover",
    measures=(
        "elevation",
        "aspect",
        "slope",
        "horizontal_distance_to_hydrology",
        "vertical_distance_to_hydrology",
        "horizontal_distance_to_roadways",
        *_HILLSHADES,
        "horizontal_distance_to_fire_points",
    ),
    categories=("wilderness_area", "soil_type"),
    label="cover_type",
    integer_measures=_HILLSHADES,
    request_ranges=dict.fromkeys(_HILLSHADES, (0, 255)),
    class_names={
        1: "Spruce/Fir",
        2: "Lodgepole Pine",
        3: "Ponderosa Pine",
        4: "Cottonwood/Willow",
        5: "Aspen",
        6: "Douglas-fir",
        7: "Krummholz",
    },
)
