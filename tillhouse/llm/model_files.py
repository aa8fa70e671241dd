"""Save and load trained models so they can be reused across runs.

A model is a dataclass. Its arrays and scalars are stored in a single NumPy archive, and each
DataFrame or nested model in its own subfolder. Nothing is pickled, so loading a model cannot
execute arbitrary code.
"""

import io
from collections.abc import Callable
from dataclasses import fields, is_dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillhouse import folders

Model = TypeVar("Model")

_ARRAYS_FILENAME = "arrays.npz"


def save_model(spark: SparkSession, model: object, folder: str) -> None:
    """Save the model to `folder` atomically."""
    arrays, buffer = {}, io.BytesIO()
    with folders.publishing(spark, folder) as staging:
        for name, value in (
            (field.name, getattr(model, field.name)) for field in fields(model)
        ):
            if isinstance(value, DataFrame):
                value.write.parquet(f"{staging}/{name}")
            elif is_dataclass(value):
                save_model(spark, value, f"{staging}/{name}")
            else:
                arrays[name] = value
        np.savez_compressed(buffer, **arrays)
        folders.write_bytes(spark, f"{staging}/{_ARRAYS_FILENAME}", buffer.getvalue())


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    arrays = np.load(
        io.BytesIO(folders.read_bytes(spark, f"{folder}/{_ARRAYS_FILENAME}"))
    )

    def load_field(name: str, field_type: type) -> object:
        if field_type is DataFrame:
            return spark.read.parquet(f"{folder}/{name}")
        if is_dataclass(field_type):
            return load_model(spark, field_type, f"{folder}/{name}")
        return arrays[name] if field_type is np.ndarray else arrays[name].tolist()

    return model_class(
        *(load_field(field.name, field.type) for field in fields(model_class))
    )


def load_or_train_model(
    spark: SparkSession,
    model_class: type[Model],
    folder: str | None,
    train_fn: Callable[[], Model],
) -> Model:
    """Load the model from `folder` if it exists; otherwise train it, saving it if `folder` is set."""
    if folder and folders.exists(spark, folder):
        return load_model(spark, model_class, folder)
    model = train_fn()
    if folder:
        save_model(spark, model, folder)
    return model
