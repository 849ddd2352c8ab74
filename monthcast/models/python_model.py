"""Scoring with a user-supplied Python model."""

import io
import pickle
from collections.abc import Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.models.scoring import PREDICTION
from monthcast.storage import Location

# Attributes in which LightGBM, scikit-learn and XGBoost store a fitted model's feature names.
_FEATURE_NAME_ATTRIBUTES = ("feature_name_", "feature_names_in_", "feature_names")


class PythonModel:
    """Wrapper for any picklable model that has feature names and a ``predict(batch)`` method.

    Executors call it on Arrow batches. Each batch is a pandas DataFrame containing only the model's features, in the
    model's order, cast to floats with NaN for null.
    """

    def __init__(self, predictor: Any, feature_names: Sequence[str] | None = None):
        candidates = (
            feature_names,
            *(
                getattr(predictor, attribute, None)
                for attribute in _FEATURE_NAME_ATTRIBUTES
            ),
        )
        names = next(
            (candidate for candidate in candidates if candidate is not None), None
        )
        if names is None:
            raise TypeError(
                f"Pass feature_names, or a model that has one of {', '.join(_FEATURE_NAME_ATTRIBUTES)}"
            )
        self.predictor = predictor
        self.feature_names = tuple(map(str, names))

    @classmethod
    def load(cls, file: Location) -> "PythonModel":
        """Load a model saved with joblib or pickle. Unpickling can execute code, so only load trusted files."""
        try:
            from joblib import load
        except ImportError:
            load = pickle.load
        return cls(load(io.BytesIO(file.read_bytes())))

    def transform(self, features_df: DataFrame) -> DataFrame:
        predictor = self.predictor

        @F.pandas_udf("double")
        def predict(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(np.ravel(predictor.predict(batch)), dtype="float64")

        feature_struct = F.struct(
            *(F.col(name).cast("double").alias(name) for name in self.feature_names)
        )
        return features_df.withColumn(PREDICTION, predict(feature_struct))
