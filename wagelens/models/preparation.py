"""Feature preparation as an MLlib pipeline stage, so that it is saved and loaded with the regressor."""

import posixpath
from dataclasses import asdict, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize_as_table
from wagelens.distributed.workers import run_concurrently
from wagelens.models.features import (
    LABEL,
    Encoder,
    ScalerStats,
    learn_scales,
    slot_table,
)

_FEATURE_INDEX_SCHEMA = "slot int, feature string"
_ROW_ID = "_row_id"


class FeaturePreparation(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a feature encoder on cleaned postings, scanning the input several times.

    Imputation, scaling and categories are fitted on labelled rows; the skill vocabulary uses all rows.
    """

    def _fit(self, dataset: DataFrame) -> "FeaturePreparationModel":
        labelled = dataset.filter(F.col(LABEL).isNotNull())
        unscaled_encoder, scalers = run_concurrently(
            dataset.sparkSession,
            lambda: Encoder.of({}, slot_table(labelled, dataset)),
            lambda: learn_scales(labelled),
        )
        return FeaturePreparationModel(replace(unscaled_encoder, scales=scalers))


class FeaturePreparationModel(Model, MLReadable, MLWritable):
    """Adds ``features`` and an ``unknown_skills`` count to cleaned postings, preserving all rows.

    The feature index is saved as Parquet in the model directory and loaded back as a DataFrame.
    """

    keyCols = Param(
        Params._dummy(),
        "keyCols",
        "columns that identify a row; without them the rows are first stored with an id of their own",
        TypeConverters.toListString,
    )

    def __init__(self, encoder: Encoder | None = None) -> None:
        super().__init__()
        self.encoder = encoder
        self._setDefault(keyCols=[])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if key_columns := self.getOrDefault(self.keyCols):
            return self.encoder.encode(dataset, key_columns)
        with_row_ids = materialize_as_table(
            dataset.withColumn(_ROW_ID, F.monotonically_increasing_id())
        )
        return self.encoder.encode(with_row_ids, [_ROW_ID]).drop(_ROW_ID)

    def write(self) -> MLWriter:
        return _PreparationWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PreparationReader()


class _PreparationWriter(MLWriter):
    def __init__(self, model: FeaturePreparationModel) -> None:
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        encoder = self._model.encoder
        metadata = {
            "size": encoder.size,
            "scales": {name: asdict(scaler) for name, scaler in encoder.scales.items()},
        }
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession, metadata)
        encoder.slots.write.parquet(posixpath.join(path, "slots"))


class _PreparationReader(MLReader):
    def load(self, path: str) -> FeaturePreparationModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        scalers = {
            name: ScalerStats(**stats) for name, stats in metadata["scales"].items()
        }
        feature_index = self.sparkSession.read.schema(_FEATURE_INDEX_SCHEMA).parquet(
            posixpath.join(path, "slots")
        )
        model = FeaturePreparationModel(
            Encoder(scalers, feature_index, metadata["size"])
        )._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
