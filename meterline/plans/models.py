"""Trip-duration modelling jobs.

All jobs share one recipe: prepare raw trips, split them reproducibly (hash of each row), fit the
feature pipeline on the training side only, and reuse that fitted pipeline for test rows,
scenarios and new months. The featured training and test sides are persisted once and reused by
every model; metric tables are a few rows each.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import operators as ops
from meterline.functions.calendar import hour_category, weekend_flag
from meterline.functions.geo import haversine_miles
from meterline.ml import models as mdl
from meterline.ml import confidence, ranges
from meterline.ml.features import (
    CATEGORICAL,
    DURATION_LABEL,
    FEATURES_COL,
    LONG_TRIP_LABEL,
    NUMERIC_FEATURES,
    feature_names,
    feature_table as featured_rows,
    fit_features,
)
from meterline.ml.split import SPLIT_COL, assign_split, split_sizes, train_test
from meterline.plans.trips import load_raw_trips, prepared_trips, report_cleaning
from meterline.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from meterline.session import use_utc
from meterline.sources import read_table

log = logging.getLogger("meterline")

SCENARIOS = "trip_scenarios"
TYPED_TRIPS = "yellow_trips"
TRAIN_SHARE = 0.7
SEED = 42
# Month given to what-if scenarios, which carry no date.
SCENARIO_MONTH = 3

_MODEL_COLUMNS = [*NUMERIC_FEATURES, CATEGORICAL, DURATION_LABEL, LONG_TRIP_LABEL]


@dataclass
class FeaturedSplit:
    """A prepared, split and featured data set shared by every model of one study."""

    pipeline: PipelineModel
    train: DataFrame
    test: DataFrame
    sizes: dict[str, int] = field(default_factory=dict)

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


#: Featured trips per partition, and the partitions that even a small table gets.
ROWS_PER_PARTITION, LEAST_PARTITIONS = 250_000, 8


def split_prepared(prepared: DataFrame, train: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    """Assign each prepared trip to 'train' or 'test' from a hash of its 19 recorded fields."""
    return assign_split(prepared, train, seed, key=list(TRIP_COLUMNS))


def featured_split(prepared: DataFrame, train: float = TRAIN_SHARE, seed: int = SEED,
                   partitions: int | None = None) -> FeaturedSplit:
    """Split, fit the features on the training side, and persist both featured sides.

    The split model columns are persisted once, so the raw trips are read and parsed in one pass
    instead of once for the indexer fit and once per side. Tree ensembles sample by partition, so
    another layout would grow other trees: the number of partitions follows from the number of rows
    alone (see :data:`ROWS_PER_PARTITION`), or is ``partitions``, never from files, cores or settings.
    """
    columns = list(dict.fromkeys([*TRIP_COLUMNS, *_MODEL_COLUMNS]))
    split = split_prepared(prepared.select(*columns), train, seed).select(*_MODEL_COLUMNS, SPLIT_COL)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = partitions or max(LEAST_PARTITIONS, math.ceil(split.count() / ROWS_PER_PARTITION))
        pipeline = fit_features(train_test(split)[0])
        keep = [FEATURES_COL, DURATION_LABEL, LONG_TRIP_LABEL]
        ftrain, ftest = (
            pipeline.transform(rows.repartition(parts, *_MODEL_COLUMNS).sortWithinPartitions(*_MODEL_COLUMNS))
            .select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
            for rows in train_test(split)
        )
        sizes = {"train": ftrain.count(), "test": ftest.count()}
    finally:
        split.unpersist()
    log.info("featured split: %(train)d training rows, %(test)d test rows", sizes)
    return FeaturedSplit(pipeline, ftrain, ftest, sizes)


def study_split(spark: SparkSession, tables_dir: str) -> FeaturedSplit:
    return featured_split(prepared_trips(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared trip featured with a pipeline fitted on all of them."""
    prepared = prepared_trips(spark, tables_dir)
    return featured_rows(fit_features(prepared), prepared)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared trips with their 'train' / 'test' side; logs both sizes."""
    split = split_prepared(prepared_trips(spark, tables_dir))
    split_sizes(split)
    return split.select(
        SPLIT_COL,
        "pickup_datetime",
        "dropoff_datetime",
        DURATION_LABEL,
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
        CATEGORICAL,
        "trip_category",
        LONG_TRIP_LABEL,
    )


def _single_model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spec = next(s for s in mdl.model_specs() if s.name == name)
    data = study_split(spark, tables_dir)
    try:
        _, row = mdl.fit_and_score(spec, data.train, data.test)
    finally:
        data.release()
    schema = mdl.REGRESSION_ROW if spec.task == "regression" else mdl.CLASSIFICATION_ROW
    return mdl.metrics_frame(spark, [row], schema)


def linear_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares duration model scored on held-out trips."""
    return _single_model(spark, tables_dir, "Linear_Regression")


def forest_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest duration model (50 trees, depth 10) scored on held-out trips."""
    return _single_model(spark, tables_dir, "Random_Forest")


def boosted_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree duration model (50 rounds, depth 8, step 0.1) scored on held-out trips."""
    return _single_model(spark, tables_dir, "Gradient_Boosted_Trees")


def logistic_long_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic long-trip classifier scored on held-out trips."""
    return _single_model(spark, tables_dir, "Logistic_Regression")


def forest_long_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest long-trip classifier scored on held-out trips."""
    return _single_model(spark, tables_dir, "Random_Forest_Clf")


def boosted_long_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree long-trip classifier scored on held-out trips."""
    return _single_model(spark, tables_dir, "Gradient_Boosted_Trees_Clf")


def duration_model_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the duration forest's size by cross-validation on training trips; score it once on held-out ones."""
    data = study_split(spark, tables_dir)
    try:
        rows = mdl.tune_forest(data.train, data.test)
    finally:
        data.release()
    return mdl.metrics_frame(spark, rows, mdl.TUNING_ROW)


def compare_models(spark: SparkSession, data: FeaturedSplit) -> tuple[DataFrame, dict]:
    """Fit and score all six models on one featured split; mark the best of each task."""
    specs = mdl.model_specs()
    fitted = mdl.fit_models(specs, data.train)
    rows = [mdl.score(spec, fitted[spec.name], data.test) for spec in specs]
    return mdl.metrics_frame(spark, mdl.mark_best(rows), mdl.COMPARISON_ROW), fitted


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six models trained and scored on one shared split, best per task marked."""
    data = study_split(spark, tables_dir)
    try:
        table, _ = compare_models(spark, data)
    finally:
        data.release()
    return table


def model_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the six models' scores could differ by chance, and how surely the best one is best."""
    data = study_split(spark, tables_dir)
    try:
        specs = mdl.model_specs()
        fitted = mdl.fit_models(specs, data.train)
        rows = confidence.model_confidence(data.test, {s.name: (s.task, fitted[s.name]) for s in specs}, seed=SEED)
    finally:
        data.release()
    return mdl.metrics_frame(spark, rows, mdl.CONFIDENCE_ROW)


def fit_duration_forest(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, object, list[str]]:
    """The fitted feature pipeline and duration forest of the standard study, and slot names."""
    data = study_split(spark, tables_dir)
    try:
        forest = mdl.forest_duration().fit(data.train)
    finally:
        data.release()
    return data.pipeline, forest, feature_names(data.pipeline)


def duration_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out trips with the duration forest's prediction and a range that holds nine of ten true durations.

    The forest is fitted on 70% of the training trips and the ranges are set on the others.
    """
    train, test = train_test(split_prepared(prepared_trips(spark, tables_dir)))
    data = featured_split(train.drop(SPLIT_COL), seed=SEED + 1)
    try:
        forest = mdl.forest_duration().fit(data.train)
        error = ranges.relative_error(forest.transform(data.test))
    finally:
        data.release()
    kept = ("pickup_datetime", "dropoff_datetime", "trip_distance", DURATION_LABEL)
    return ranges.with_ranges(mdl.predicted_minutes(forest, data.pipeline.transform(test), *kept), error)


def forest_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of every feature slot of the duration forest, with its rank."""
    _, forest, names = fit_duration_forest(spark, tables_dir)
    return mdl.feature_importances(spark, forest, names)


def scenario_features(scenarios: DataFrame, month: int = SCENARIO_MONTH) -> DataFrame:
    """Derive the model inputs of what-if trips; scenarios missing any of the eight inputs are left out."""
    inputs = ["pickup_hour", "pickup_day_of_week", "passenger_count", "trip_distance",
              "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    complete = scenarios.dropna(subset=inputs)
    return complete.withColumns(
        {
            "pickup_month": F.lit(month),
            "is_weekend": weekend_flag("pickup_day_of_week"),
            CATEGORICAL: hour_category("pickup_hour"),
            "calculated_distance": haversine_miles("pickup_latitude", "pickup_longitude",
                                                   "dropoff_latitude", "dropoff_longitude"),
        }
    )


def score_scenarios(scenarios: DataFrame, pipeline: PipelineModel, model, month: int = SCENARIO_MONTH) -> DataFrame:
    """Predicted minutes per scenario with an already fitted pipeline and duration model."""
    featured = pipeline.transform(scenario_features(scenarios, month))
    return mdl.predicted_minutes(model, featured, "scenario_id")


def scenario_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted minutes for every what-if trip with the fitted pipeline and duration forest."""
    pipeline, forest, _ = fit_duration_forest(spark, tables_dir)
    return score_scenarios(read_table(spark, tables_dir, SCENARIOS), pipeline, forest)


def score_typed_trips(trips: DataFrame, pipeline: PipelineModel, model) -> DataFrame:
    """Predict minutes for every plausible typed trip with fitted models, without refitting."""
    prepared = ops.prepare_trips(trips, typed=True)
    featured = pipeline.transform(prepared)
    scored = mdl.predicted_minutes(model, featured, "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                   "trip_distance", DURATION_LABEL)
    return scored.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
                         F.col(DURATION_LABEL).alias("actual_minutes"), "predicted_minutes")


def batch_duration_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on raw trip records, then predict the minutes of every plausible typed trip of another month."""
    pipeline, forest, _ = fit_duration_forest(spark, tables_dir)
    return score_typed_trips(read_table(spark, tables_dir, TYPED_TRIPS, schema=TRIP_SCHEMA), pipeline, forest)


def duration_model_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole modelling study: clean, profile, featurize, split, train six models, compare them
    and score the what-if scenarios with the duration forest.

    Returns the comparison table with the cleaning counts, the training size and the number of
    scored scenarios alongside; the duration summary and class distribution are logged.
    """
    use_utc(spark)
    raw = load_raw_trips(spark, tables_dir)
    counts = report_cleaning(ops.cleaning_audit(raw))
    prepared = ops.prepare_trips(raw)
    for name, profile in (
        ("duration summary", ops.duration_summary(prepared)),
        ("category distribution", ops.category_distribution(prepared)),
    ):
        log.info("%s: %s", name, [r.asDict() for r in profile.collect()])
    data = featured_split(prepared)
    try:
        table, fitted = compare_models(spark, data)
    finally:
        data.release()
    scenarios = score_scenarios(read_table(spark, tables_dir, SCENARIOS), data.pipeline, fitted["Random_Forest"])
    scored_scenarios = scenarios.count()
    return table.select(
        "*",
        F.lit(counts["rows_loaded"]).cast("long").alias("rows_loaded"),
        F.lit(counts["rows_kept"]).cast("long").alias("rows_kept"),
        F.lit(data.sizes["train"]).cast("long").alias("train_rows"),
        F.lit(scored_scenarios).cast("long").alias("scenarios_scored"),
    )


def save_duration_model(pipeline: PipelineModel, forest, path: str) -> str:
    """Store the fitted feature pipeline and duration forest under ``path`` (a new folder), so
    later scoring runs load them instead of refitting."""
    pipeline.write().save(f"{path}/features")
    forest.write().save(f"{path}/forest")
    return path


def load_duration_model(path: str) -> tuple[PipelineModel, object]:
    """The feature pipeline and duration forest stored by :func:`save_duration_model`."""
    return PipelineModel.load(f"{path}/features"), RandomForestRegressionModel.load(f"{path}/forest")
