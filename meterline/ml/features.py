"""Model features: day-part index, one-hot day part and the assembled feature vector.

The pipeline is fitted once (on training rows) and then reused unchanged on test rows, what-if
scenarios and new months, so the day-part slots never move between fitting and scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numeric feature slots 0-10, in vector order.
NUMERIC_FEATURES = (
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "is_weekend",
    "passenger_count",
    "trip_distance",
    "calculated_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
CATEGORICAL = "hour_category"
INDEX_COL = f"{CATEGORICAL}_index"
ENCODED_COL = f"{CATEGORICAL}_encoded"
FEATURES_COL = "features"

DURATION_LABEL = "trip_duration_minutes"
LONG_TRIP_LABEL = "is_long_trip"


def feature_pipeline() -> Pipeline:
    """Unfitted stages: frequency-ordered index (ties alphabetical, unseen labels kept as the next
    index), one-hot encoding whose dropped last slot is the unseen label, and the assembler that
    drops rows holding NULL or NaN."""
    indexer = StringIndexer(inputCol=CATEGORICAL, outputCol=INDEX_COL, handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[INDEX_COL], outputCols=[ENCODED_COL], dropLast=True)
    assembler = VectorAssembler(inputCols=[*NUMERIC_FEATURES, ENCODED_COL], outputCol=FEATURES_COL,
                                handleInvalid="skip")
    return Pipeline(stages=[indexer, encoder, assembler])


def fit_features(train: DataFrame) -> PipelineModel:
    """Fit the feature pipeline on training rows (one pass to count day-part frequencies)."""
    return feature_pipeline().fit(train)


def day_parts(model: PipelineModel) -> list[str]:
    """Fitted day-part labels in index order (a handful of strings)."""
    return list(model.stages[0].labels)


def feature_names(model: PipelineModel) -> list[str]:
    """Name of every slot of the feature vector."""
    return [*NUMERIC_FEATURES, *[f"{CATEGORICAL}_{label}" for label in day_parts(model)]]


def feature_table(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Featured rows with the vector as ``array<double>`` and both labels carried."""
    featured = model.transform(prepared)
    return featured.select(
        CATEGORICAL,
        INDEX_COL,
        vector_to_array(F.col(FEATURES_COL)).alias(FEATURES_COL),
        DURATION_LABEL,
        LONG_TRIP_LABEL,
    )


def index_categories(df: DataFrame, cols: list[str] | tuple[str, ...] = (CATEGORICAL,)) -> DataFrame:
    """Add ``<col>_index`` for each column: 0 for the most frequent label, ties alphabetical, labels
    unseen when fitting get the next index. Fitted on ``df`` itself (one counting pass)."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep",
                              stringOrderType="frequencyDesc") for c in cols]
    return Pipeline(stages=indexers).fit(df).transform(df)


def encode_categories(indexed: DataFrame, cols: list[str] | tuple[str, ...] = (CATEGORICAL,)) -> DataFrame:
    """Add the one-hot vector ``<col>_encoded`` for each indexed column; the unseen-label slot is
    dropped, so an unseen label encodes as all zeros."""
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in cols], outputCols=[f"{c}_encoded" for c in cols],
                            dropLast=True)
    return encoder.fit(indexed).transform(indexed)


def assemble_features(df: DataFrame, cols: list[str] | tuple[str, ...] = (*NUMERIC_FEATURES, ENCODED_COL)) -> DataFrame:
    """Join numeric columns and vectors into ``features``; rows holding NULL or NaN are dropped."""
    return VectorAssembler(inputCols=list(cols), outputCol=FEATURES_COL, handleInvalid="skip").transform(df)
