"""What all model jobs share: parameter spaces, MLlib fits, holdouts and run folders.

Holdout rows are split off first (seeded hash split, stratified for classifiers), and
tuning never sees them.
"""

from __future__ import annotations

import json
import random
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import splits
from ..session import checkpoint_dir

SEED = 42
MAX_DEPTH = 30  # MLlib's deepest tree; stands for "no depth limit"


DRAWS = 20
FOREST_SPACE = {"numTrees": [400, 600, 800, 1000], "maxDepth": [10, 14, 18, MAX_DEPTH],
                "minInstancesPerNode": [2, 5, 10, 20], "featureSubsetStrategy": ["0.3", "0.5", "0.7", "0.9"]}


def boosting_space(rounds: int, leaves: tuple[int, ...] = (20, 40, 60, 100)) -> dict[str, list]:
    """Boosted trees of ``rounds`` rounds at different rates and tree sizes; ``leaves``: least rows in one."""
    return {"maxIter": [rounds], "stepSize": [0.02, 0.03, 0.05, 0.08], "maxDepth": [5, 6, 7, 8],
            "minInstancesPerNode": list(leaves), "featureSubsetStrategy": ["0.7", "0.8", "0.9", "1.0"]}


def sample_params(space: dict[str, list], draws: int, seed: int) -> list[dict]:
    """``draws`` independent draws (with replacement) from a discrete space."""
    rng = random.Random(seed)
    return [{k: rng.choice(v) for k, v in space.items()} for _ in range(draws)]


def make_estimator(kind: str, task: str, params: dict, label: str, weight: str | None,
                   seed: int = SEED):
    common = {"featuresCol": "features", "labelCol": label, "seed": seed}
    if weight:
        common["weightCol"] = weight
    cls = {("rf", "regression"): RandomForestRegressor, ("rf", "classification"): RandomForestClassifier,
           ("gbt", "regression"): GBTRegressor, ("gbt", "classification"): GBTClassifier}[(kind, task)]
    return cls(**common, **params)


def prediction_column(df: DataFrame, task: str) -> DataFrame:
    if task == "classification":
        return df.withColumn("prediction", vector_to_array("probability")[1])
    return df


def run_dir(df: DataFrame, name: str) -> str:
    """A fresh folder for one run's artefacts under the shared checkpoint directory."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def is_complete(spark, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def write_run_report(spark, out_dir: str, model: PipelineModel | None, report: dict) -> str:
    """Save the model and a JSON report (params, search history, metrics) under ``out_dir``."""
    if model is not None:
        model.write().overwrite().save(f"{out_dir}/model")
    text = json.dumps(report, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "report string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/report")
    return out_dir


def fit_pipeline(train: DataFrame, cols: list[str], kind: str, task: str, params: dict, label: str,
                 weight: str | None, seed: int = SEED) -> PipelineModel:
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    est = make_estimator(kind, task, params, label, weight, seed)
    return Pipeline(stages=[assembler, est]).fit(train)


def prepare(df: DataFrame, cols: list[str], fill: float | None = 0.0) -> DataFrame:
    casted = df.withColumns({c: F.col(c).cast("double") for c in cols})
    return casted.fillna(fill, cols) if fill is not None else casted


def holdout(df: DataFrame, key_col: str, strata: list[str] | None = None) -> DataFrame:
    return splits.holdout_split(df, key_col, strata)
