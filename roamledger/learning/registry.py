"""Registry that stores trained models and their evaluation metrics in the warehouse."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from roamledger.plans.warehouse import Warehouse
from roamledger.storage.files import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A model's scored rows and evaluation metrics."""

    rows: DataFrame
    quality: Mapping[str, float | None]


class ModelRegistry:
    """Append-only store of a model's versions. The most recently published version is current."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._name = name
        self._path = warehouse.path("learning", name)
        self._reports = Folder(warehouse.spark, f"{self._path}/reports")
        self._candidate: str | None = None

    def store(self, model: PipelineModel) -> PipelineModel:
        """Save a model and return the reloaded copy, so evaluation uses the persisted artifact."""
        self._candidate = f"model-{uuid4().hex}"
        model.save(f"{self._path}/{self._candidate}")
        return PipelineModel.load(f"{self._path}/{self._candidate}")

    def publish(
        self, scored_df: DataFrame, metrics: Mapping[str, float | None]
    ) -> TrainingResult:
        """Record this training run's metrics, making it the current version."""
        log.info("quality of %s: %s", self._name, metrics)
        report = json.dumps(
            {"model": self._candidate, "quality": dict(metrics)}, indent=1
        )
        self._reports.create(
            f"{len(self._reports.names()) + 1:08d}.json", report.encode()
        )
        return TrainingResult(scored_df, metrics)

    def report(self) -> dict:
        """Return the directory name and evaluation metrics of the current model version."""
        report_files = self._reports.names()
        if not report_files:
            raise FileNotFoundError(f"{self._name} has not been trained")
        return json.loads(self._reports.read_text(report_files[-1]))

    def load(self) -> PipelineModel:
        """Load the current model version."""
        return PipelineModel.load(f"{self._path}/{self.report()['model']}")
