"""Save and load models.

A model directory contains the model's parameters, an optional input scaler, and a ``card`` subdirectory
with metadata: model kind, feature list and window length. The metadata is written last.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Row, SparkSession

from kinetrace.models.sequence import (
    WEIGHT_SCHEMA,
    BoostedWindowModel,
    RecurrentModel,
    SequenceModel,
)
from kinetrace.models.trees import TreeModel
from kinetrace.operators.scaling import Scaler
from kinetrace.sources.storage import exists, is_write_complete
from kinetrace.sources.tables import create_small_df, write_parquet

Model = SequenceModel | TreeModel

_METADATA_SCHEMA = "kind string, features array<string>, window_length int, n_classes int, scaled boolean"


def save_model(
    spark: SparkSession, model: Model, path: str, scaler: Scaler | None = None
) -> None:
    """Write all artifacts needed for scoring to the directory ``path``."""
    if isinstance(model, RecurrentModel):
        write_parquet(model.weight_table(spark), f"{path}/weights")
        metadata = ("recurrent", list(model.features), model.length, 2)
    else:
        model.ensemble.write().overwrite().save(f"{path}/ensemble")
        is_windowed = isinstance(model, BoostedWindowModel)
        kind, length, n_classes = (
            ("window_trees", model.length, 2)
            if is_windowed
            else ("trees", 1, model.n_classes)
        )
        metadata = (kind, list(model.features), length, n_classes)
    if scaler:
        scaler.save(spark, f"{path}/scaler")
    create_small_df(
        spark, [(*metadata, scaler is not None)], _METADATA_SCHEMA
    ).write.json(f"{path}/card", mode="overwrite")


def _read_metadata(spark: SparkSession, path: str) -> Row:
    if not is_write_complete(spark, f"{path}/card"):
        raise FileNotFoundError(f"no saved model at {path}")
    return spark.read.json(f"{path}/card", _METADATA_SCHEMA).first()


def load_model(spark: SparkSession, path: str, *, allow_blank: bool = False) -> Model:
    """Load a saved model, or build the turn detector from a ``.parquet`` table of externally trained weights.

    A ``.parquet`` table without weights is rejected unless ``allow_blank`` is set, which gives an all-zero model.
    """
    weights_reader = spark.read.schema(WEIGHT_SCHEMA)
    if path.endswith(".parquet") and exists(spark, path):
        return RecurrentModel.from_weight_table(
            weights_reader.parquet(path), allow_blank=allow_blank
        )
    metadata = _read_metadata(spark, path)
    features = tuple(metadata.features)
    if metadata.kind == "trees":
        return TreeModel(
            PipelineModel.load(f"{path}/ensemble"), features, metadata.n_classes
        )
    if metadata.kind == "window_trees":
        return BoostedWindowModel(
            features,
            metadata.window_length,
            GBTClassificationModel.load(f"{path}/ensemble"),
        )
    if metadata.kind == "recurrent":
        return RecurrentModel.from_weight_table(
            weights_reader.parquet(f"{path}/weights"), features, metadata.window_length
        )
    raise ValueError(
        f"the model at {path} is of the unknown kind {metadata.kind!r}; train it again"
    )


def load_sequence_model(spark: SparkSession, path: str) -> SequenceModel:
    """Load a model with ``load_model`` and check that it scores windows."""
    model = load_model(spark, path)
    if not isinstance(model, SequenceModel):
        raise ValueError(f"the model at {path} scores single rows, not windows")
    return model


def load_model_scaler(spark: SparkSession, path: str) -> Scaler | None:
    """Load the scaler to apply to new data before scoring, or return ``None`` if the model has none."""
    if path.endswith(".parquet") or not _read_metadata(spark, path).scaled:
        return None
    return Scaler.load(spark, f"{path}/scaler")
