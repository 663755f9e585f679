"""A trained segmentation model for assigning users to segments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastemap.operators.centers import Centers, CenterTable, load_valid_centers
from tastemap.operators.demographics import (
    OCCUPATION_SCHEMA,
    OccupationIndex,
    has_text_occupations,
)
from tastemap.operators.features import build_features
from tastemap.operators.scaling import SCALER_SCHEMA, Scaler, assemble
from tastemap.sources.tables import RatingData
from tastemap.storage.folders import TableFolder


@dataclass(frozen=True)
class SegmentModel:
    """Occupation index (None if occupations were codes), feature scaler and cluster centers."""

    occupations: OccupationIndex | None
    scaler: Scaler
    centers: Centers | CenterTable

    def save(self, folder: TableFolder, name: str = "model") -> None:
        """Write the model components as Parquet tables under ``name``, then mark the model complete."""
        spark = folder.spark
        tables = {
            "scaler": self.scaler.to_table(spark),
            "centers": self.centers.to_table(spark),
        }
        if self.occupations is not None:
            tables["occupations"] = self.occupations.labels
        folder.retire(name)
        folder.subfolder(name).write_all(tables)
        folder.mark_finished(name)

    @classmethod
    def load(cls, folder: TableFolder, name: str = "model") -> SegmentModel:
        if not folder.has(name):
            raise FileNotFoundError(f"No complete model in {folder.path(name)}")
        model_folder = folder.subfolder(name)
        scaler = Scaler.from_table(model_folder.read("scaler", SCALER_SCHEMA))
        centers = load_valid_centers(model_folder.read("centers"), len(scaler.names))
        if not model_folder.has("occupations"):
            return cls(None, scaler, centers)
        return cls(
            OccupationIndex.from_table(
                model_folder.read("occupations", OCCUPATION_SCHEMA)
            ),
            scaler,
            centers,
        )

    def standardize(self, features: DataFrame) -> DataFrame:
        """Drop rows with missing features and add vectors standardized with the model's scaler."""
        return self.scaler.transform(assemble(features, self.scaler.names))

    def assign(self, features: DataFrame) -> DataFrame:
        """Standardize the features and add the ``cluster`` and ``sq_distance`` columns."""
        return self.centers.assign(self.standardize(features))

    def features(
        self, data: RatingData, extra_columns: Sequence[str] = (), how: str = "inner"
    ) -> DataFrame:
        """Run ``build_features`` with the model's occupation index."""
        if has_text_occupations(data.users) != (self.occupations is not None):
            raise ValueError(
                "The model and the data disagree on whether occupations are text or codes"
            )
        return build_features(data, self.occupations, extra_columns, how)

    def score(self, data: RatingData) -> DataFrame:
        """Build user features and assign clusters without refitting the model."""
        return self.assign(self.features(data))
