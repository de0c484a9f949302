"""Feed ingestion, curation, model training, promotion and scoring on Spark."""

from coppice.spec import FOREST, DatasetSpec

__all__ = ["FOREST", "DatasetSpec"]
