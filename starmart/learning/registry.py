"""Registry of saved models, their hyperparameters and metrics, and the best-model marker file."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from starmart.errors import MissingOutputError
from starmart.learning.metrics import COUNTS, METRICS
from starmart.learning.models import Model
from starmart.schema import ddl
from starmart.storage.commits import published_folder, publishing
from starmart.storage.files import Location

METRIC_COLUMNS = {
    "model_name": "string",
    **dict.fromkeys(COUNTS, "bigint"),
    **dict.fromkeys(METRICS, "double"),
}

SELECTION_FOLDER = "selection"
MARKER_FILE = "best_model.txt"
METRICS_FILE = "metrics.json"
SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class ModelRegistry:
    """File-based model registry. Saving never affects a job loading the previous version."""

    folder: Location

    def save(self, name: str, model: Model) -> None:
        with publishing(self.folder / name) as target:
            model.to_pipeline().write().save(target.uri)

    def load(self, name: str) -> Model:
        model_dir = published_folder(self.folder / name)
        if model_dir is None or not model_dir.exists():
            raise MissingOutputError(
                f"no model '{name}' in {self.folder.uri}; train it first"
            )
        return Model.from_pipeline(PipelineModel.load(model_dir.uri))

    def save_settings(self, name: str, settings: Mapping) -> None:
        """Save tuned hyperparameters for this model's next training run."""
        with publishing(self.folder / "tuning" / name) as target:
            (target / SETTINGS_FILE).write_text(json.dumps(settings))

    def settings(self, name: str) -> dict:
        settings_dir = published_folder(self.folder / "tuning" / name)
        return (
            json.loads((settings_dir / SETTINGS_FILE).read_text())
            if settings_dir
            else {}
        )

    def publish_selection(
        self, best_model_name: str, metrics: Sequence[Mapping]
    ) -> None:
        """Atomically publish the best-model marker and all models' metrics."""
        with publishing(self.folder / SELECTION_FOLDER) as target:
            (target / MARKER_FILE).write_text(best_model_name)
            (target / METRICS_FILE).write_text(json.dumps(list(metrics), indent=2))

    def best_name(self) -> str:
        return self._selection_file(MARKER_FILE).read_text().strip()

    def metrics(self) -> DataFrame:
        """Return one row of test metrics per model from the latest training job."""
        reader = self.folder.spark.read.schema(ddl(METRIC_COLUMNS))
        return reader.json(
            self._selection_file(METRICS_FILE).uri, multiLine=True, mode="FAILFAST"
        )

    def _selection_file(self, name: str) -> Location:
        selection_dir = published_folder(self.folder / SELECTION_FOLDER)
        if selection_dir is None or not (selection_dir / name).exists():
            raise MissingOutputError(
                f"no {name} in {self.folder.uri}; run the training job first"
            )
        return selection_dir / name
