"""The six trip-duration models and their evaluation.

Three regressions predict ``trip_duration_minutes`` and three classifiers flag ``is_long_trip``.
Each is fitted on the training side of one featured split and scored on the test side. Spark ML
trains them distributed: least squares and logistic regression aggregate per-partition
statistics, and the tree ensembles aggregate split histograms per node, so training time follows
the row count without moving rows to one task.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from meterline.ml.features import DURATION_LABEL, FEATURES_COL, LONG_TRIP_LABEL
from meterline.ml.metrics import classification_metrics, positive_score, regression_metrics, roc_auc

SEED = 42


@dataclass(frozen=True)
class TreeSize:
    """Ensemble size: number of trees (or boosting rounds) and maximum depth."""

    trees: int
    depth: int


FOREST = TreeSize(trees=50, depth=10)
BOOSTING = TreeSize(trees=50, depth=8)
FOREST_CANDIDATES = [TreeSize(trees, depth) for trees in (20, 50) for depth in (5, 10)]
BOOSTING_STEP = 0.1
#: Models fitted at the same time on one training set.
FITS_AT_ONCE = 2


def linear_duration(**params) -> LinearRegression:
    """Ordinary least squares with an intercept and no regularization."""
    return LinearRegression(featuresCol=FEATURES_COL, labelCol=DURATION_LABEL, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, **params)


def forest_duration(size: TreeSize = FOREST, seed: int = SEED, **params) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=FEATURES_COL, labelCol=DURATION_LABEL, numTrees=size.trees,
                                 maxDepth=size.depth, seed=seed, **params)


def boosted_duration(size: TreeSize = BOOSTING, seed: int = SEED, step: float = BOOSTING_STEP) -> GBTRegressor:
    return GBTRegressor(featuresCol=FEATURES_COL, labelCol=DURATION_LABEL, maxIter=size.trees, maxDepth=size.depth,
                        stepSize=step, lossType="squared", seed=seed)


def logistic_long_trip(**params) -> LogisticRegression:
    """Logistic regression with an intercept, no regularization and threshold 0.5."""
    return LogisticRegression(featuresCol=FEATURES_COL, labelCol=LONG_TRIP_LABEL, regParam=0.0, elasticNetParam=0.0,
                              threshold=0.5, **params)


def forest_long_trip(size: TreeSize = FOREST, seed: int = SEED, **params) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=LONG_TRIP_LABEL, numTrees=size.trees,
                                  maxDepth=size.depth, seed=seed, **params)


def boosted_long_trip(size: TreeSize = BOOSTING, seed: int = SEED, step: float = BOOSTING_STEP) -> GBTClassifier:
    return GBTClassifier(featuresCol=FEATURES_COL, labelCol=LONG_TRIP_LABEL, maxIter=size.trees, maxDepth=size.depth,
                         stepSize=step, seed=seed)


@dataclass(frozen=True)
class ModelSpec:
    name: str
    task: str  # 'regression' or 'classification'
    build: Callable[[], object]


def model_specs(forest: TreeSize = FOREST, boosting: TreeSize = BOOSTING, seed: int = SEED) -> list[ModelSpec]:
    """The six models under their report names.

    The forests remember which node of every tree a row has reached, instead of walking down from the root
    at each level. The trees are the same.
    """
    return [
        ModelSpec("Linear_Regression", "regression", linear_duration),
        ModelSpec("Random_Forest", "regression", lambda: forest_duration(forest, seed, cacheNodeIds=True)),
        ModelSpec("Gradient_Boosted_Trees", "regression", lambda: boosted_duration(boosting, seed)),
        ModelSpec("Logistic_Regression", "classification", logistic_long_trip),
        ModelSpec("Random_Forest_Clf", "classification", lambda: forest_long_trip(forest, seed, cacheNodeIds=True)),
        ModelSpec("Gradient_Boosted_Trees_Clf", "classification", lambda: boosted_long_trip(boosting, seed)),
    ]


REGRESSION_ROW = StructType(
    [
        StructField("model", StringType(), False),
        StructField("test_rows", LongType(), True),
        StructField("rmse", DoubleType(), True),
        StructField("mae", DoubleType(), True),
        StructField("r2", DoubleType(), True),
    ]
)

CLASSIFICATION_ROW = StructType(
    [
        StructField("model", StringType(), False),
        StructField("test_rows", LongType(), True),
        StructField("accuracy", DoubleType(), True),
        StructField("weighted_precision", DoubleType(), True),
        StructField("weighted_recall", DoubleType(), True),
        StructField("weighted_f1", DoubleType(), True),
        StructField("auc", DoubleType(), True),
    ]
)

TUNING_ROW = StructType(
    [
        StructField("trees", IntegerType(), False),
        StructField("depth", IntegerType(), False),
        StructField("cv_rmse", DoubleType(), True),
        StructField("is_best", BooleanType(), True),
        StructField("test_rows", LongType(), True),
        StructField("test_rmse", DoubleType(), True),
        StructField("test_r2", DoubleType(), True),
    ]
)

CONFIDENCE_ROW = StructType(
    [
        *(StructField(name, StringType(), False) for name in ("model", "task", "metric")),
        *(StructField(name, DoubleType(), True) for name in ("value", "low", "high", "best_share")),
    ]
)

COMPARISON_ROW = StructType(
    [
        StructField("model", StringType(), False),
        StructField("task", StringType(), False),
        StructField("test_rows", LongType(), True),
        StructField("rmse", DoubleType(), True),
        StructField("mae", DoubleType(), True),
        StructField("r2", DoubleType(), True),
        StructField("accuracy", DoubleType(), True),
        StructField("weighted_precision", DoubleType(), True),
        StructField("weighted_recall", DoubleType(), True),
        StructField("weighted_f1", DoubleType(), True),
        StructField("auc", DoubleType(), True),
        StructField("is_best", BooleanType(), True),
    ]
)


def score_regression(model, test: DataFrame) -> dict:
    """Regression metrics of a fitted model on test rows (one aggregate pass)."""
    row = regression_metrics(model.transform(test), DURATION_LABEL).first()
    return {"test_rows": row["rows"], "rmse": row["rmse"], "mae": row["mae"], "r2": row["r2"]}


def score_classification(model, test: DataFrame, bins: int = 0) -> dict:
    """Classification metrics and ROC area of a fitted model on test rows.

    ``bins=0`` gives the exact area; a positive number bins the scores like the usual evaluators.
    """
    scored = model.transform(test).withColumn("_score", positive_score("probability")).cache()
    try:
        row = classification_metrics(scored, LONG_TRIP_LABEL).first()
        auc = roc_auc(scored, "_score", LONG_TRIP_LABEL, bins=bins).first()["auc"]
    finally:
        scored.unpersist()
    return {
        "test_rows": row["rows"],
        "accuracy": row["accuracy"],
        "weighted_precision": row["weighted_precision"],
        "weighted_recall": row["weighted_recall"],
        "weighted_f1": row["weighted_f1"],
        "auc": auc,
    }


def score(spec: ModelSpec, model, test: DataFrame) -> dict:
    metrics = score_regression(model, test) if spec.task == "regression" else score_classification(model, test)
    return {"model": spec.name, "task": spec.task, **metrics}


def fit_and_score(spec: ModelSpec, train: DataFrame, test: DataFrame) -> tuple[object, dict]:
    model = spec.build().fit(train)
    return model, score(spec, model, test)


def fit_models(specs: list[ModelSpec], train: DataFrame, at_once: int = FITS_AT_ONCE) -> dict[str, object]:
    """Fit every model on the same training rows, ``at_once`` at a time; the fitted models by name.

    Boosting runs hundreds of short jobs one after another, which leave cores idle between them. Tasks of
    another model fill these gaps. Each fit keeps its own copy of the rows, so more at once need more memory.
    """
    fit = inheritable_thread_target(train.sparkSession)(lambda spec: spec.build().fit(train))
    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip([spec.name for spec in specs], pool.map(fit, specs)))


def tune_forest(train: DataFrame, test: DataFrame, sizes: list[TreeSize] = FOREST_CANDIDATES, folds: int = 3,
                seed: int = SEED) -> list[dict]:
    """Cross-validate duration forests of several sizes on the training rows, and score the best on the test rows.

    All sizes share the folds. The lowest mean RMSE wins, ties going to fewer trees, then to less depth; the
    winner is fitted again on all training rows. One row per size, test metrics on the winner's alone.
    """
    sizes = sorted(sizes, key=lambda size: (size.trees, size.depth))
    forest = forest_duration(seed=seed)
    grid = [{forest.numTrees: size.trees, forest.maxDepth: size.depth} for size in sizes]
    rmse = RegressionEvaluator(labelCol=DURATION_LABEL, metricName="rmse")
    search = CrossValidator(estimator=forest, estimatorParamMaps=grid, evaluator=rmse, numFolds=folds, seed=seed,
                            parallelism=len(grid))
    tuned = search.fit(train)
    best = min(range(len(sizes)), key=lambda i: tuned.avgMetrics[i])
    scores = score_regression(tuned.bestModel, test)
    rows = [{"trees": size.trees, "depth": size.depth, "cv_rmse": float(value), "is_best": i == best}
            for i, (size, value) in enumerate(zip(sizes, tuned.avgMetrics))]
    rows[best].update(test_rows=scores["test_rows"], test_rmse=scores["rmse"], test_r2=scores["r2"])
    return rows


def metrics_frame(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """A small metrics table (one row per model) as a DataFrame."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def mark_best(rows: list[dict]) -> list[dict]:
    """Mark the lowest-RMSE regression and the highest-F1 classifier; ties go to the first name."""
    marked = [dict(r, is_best=False) for r in rows]
    for task, key, sign in (("regression", "rmse", 1.0), ("classification", "weighted_f1", -1.0)):
        candidates = [r for r in marked if r["task"] == task and r.get(key) is not None]
        if candidates:
            best = min(candidates, key=lambda r: (sign * r[key], r["model"]))
            best["is_best"] = True
    return marked


def feature_importances(spark: SparkSession, forest_model, names: list[str]) -> DataFrame:
    """Slot, name, normalized impurity importance and rank (1 = largest, ties by slot)."""
    values = forest_model.featureImportances.toArray().tolist()
    rows = [(i, names[i], float(v)) for i, v in enumerate(values)]
    order = sorted(range(len(rows)), key=lambda i: (-rows[i][2], i))
    rank = {slot: r + 1 for r, slot in enumerate(order)}
    schema = "slot int, name string, importance double, rank int"
    return spark.createDataFrame([(s, n, v, rank[s]) for s, n, v in rows], schema).orderBy("slot")


def predicted_minutes(model, featured: DataFrame, *keep: str) -> DataFrame:
    """Predictions of a duration model as ``predicted_minutes`` beside the kept columns."""
    return model.transform(featured).select(*keep, F.col("prediction").alias("predicted_minutes"))
