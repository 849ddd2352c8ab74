"""The model interface, and checks that a model is compatible with a feature table and a job."""

from collections.abc import Collection, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

PREDICTION = "prediction"

# Label columns for change models and level models, respectively.
CHANGE, LEVEL = "Y_DIFF", "Y"
# External level models are assumed to predict twice the month's users, unless the caller passes a scale.
LEVEL_SCALE = 0.5


class MissingFeatureError(ValueError):
    """Raised when a model requires a feature that is missing from the table."""


class ModelKindError(ValueError):
    """Raised when a model's target does not match the requested label or scale."""


class Model(Protocol):
    """Interface for scoring on Spark, implemented by ``TreeModel``, ``TrainedModel`` and ``PythonModel``."""

    @property
    def feature_names(self) -> Sequence[str]:
        """The names of the model's input columns."""

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Add a ``PREDICTION`` column to ``features_df``. Null features are treated as missing values."""


def require_features(model: Model, available_columns: Collection[str]) -> None:
    """Raise if any of the model's features is missing. Unlike Spark's column resolution, this is case-sensitive."""
    missing_features = [
        name for name in model.feature_names if name not in available_columns
    ]
    if missing_features:
        raise MissingFeatureError(
            f"The model needs features that the table lacks: {', '.join(missing_features)}"
        )


def require_label(model: Model, label: str) -> None:
    """Raise if the model declares a training label other than ``label``."""
    if getattr(model, "label", label) != label:
        raise ModelKindError(
            f"This job needs a model of {label}, but the model predicts {model.label}"
        )


def resolve_level_scale(model: Model, scale: float | None = None) -> float:
    """Return the factor that converts a level model's prediction to users. It must be 1 for models trained on users."""
    require_label(model, LEVEL)
    if not hasattr(model, "label"):
        return LEVEL_SCALE if scale is None else scale
    if scale not in (None, 1):
        raise ModelKindError(
            f"The model predicts the users themselves, so a scale of {scale} would misread it"
        )
    return 1.0


def score(features_df: DataFrame, model: Model) -> DataFrame:
    """Add the model's ``PREDICTION`` to every row."""
    require_features(model, features_df.columns)
    return model.transform(features_df)
