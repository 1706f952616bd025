"""Storage for saved models and the artifacts needed for scoring and charts."""

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.workers import map_concurrently, run_concurrently
from wagelens.models.trees import MODEL_NAMES, SalaryModel
from wagelens.sources import storage
from wagelens.sources.outputs import resolve_input_path
from wagelens.sources.text_files import read_csv, write_csv

_IMPORTANCE_SCHEMA = "feature string, importance double"
_LOCATION_SCHEMA = "location_key string, postings bigint"


class ModelStore:
    """Reads and writes a plain model folder, or the current output of a training job."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = resolve_input_path(spark, location)

    def save(self, model: SalaryModel) -> None:
        """Save a model as one MLlib pipeline, and its feature importances as CSV in descending order."""

        def save_importances() -> None:
            importances = model.importances().orderBy(F.desc("importance"), "feature")
            write_csv(importances, self._path(model.name, "importances"))

        run_concurrently(
            self._spark,
            lambda: model.pipeline.save(self.pipeline_path(model.name)),
            save_importances,
        )

    def save_frequent_locations(self, location_counts: DataFrame) -> None:
        """Save the frequent locations from training so that new postings are labelled consistently."""
        location_counts.write.parquet(self._path("frequent_locations"))

    def models(self, names: Sequence[str] = MODEL_NAMES) -> list[SalaryModel]:
        """Load the named models, skipping any that have not been saved."""
        saved_names = [
            name
            for name in names
            if storage.exists(self._spark, self.pipeline_path(name))
        ]

        def load_model(name: str) -> SalaryModel:
            return SalaryModel(
                name,
                PipelineModel.read()
                .session(self._spark)
                .load(self.pipeline_path(name)),
            )

        return map_concurrently(self._spark, load_model, saved_names)

    def pipeline_path(self, name: str) -> str:
        """Return the path for ``PipelineModel.load``. The folder is self-contained and can be shared on its own."""
        return self._path(name, "pipeline")

    def importances(self) -> DataFrame:
        """Union the saved importance tables into ``model``, ``feature`` and ``importance`` rows."""
        tables = (
            read_csv(
                self._spark, self._path(name, "importances"), _IMPORTANCE_SCHEMA
            ).select(F.lit(name).alias("model"), "*")
            for name in MODEL_NAMES
        )
        return reduce(DataFrame.unionByName, tables)

    def frequent_locations(self) -> DataFrame:
        """Read the table saved by ``save_frequent_locations``."""
        return self._spark.read.schema(_LOCATION_SCHEMA).parquet(
            self._path("frequent_locations")
        )

    def _path(self, *parts: str) -> str:
        return posixpath.join(self._folder, *parts)
