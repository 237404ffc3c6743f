"""Training tables, a repeatable split, and regression models with ``pyspark.ml``.

Training and scoring are distributed by ``pyspark.ml``: split statistics are
aggregated on the executors and only the trees come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.layouts import FEATURE_ORDER

PAIR_KEY = ["obs_file", "obs_line", "aqi_file", "aqi_line"]


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest regression settings (all features continuous, unscaled)."""

    num_trees: int = 30
    max_depth: int = 10
    max_bins: int = 32
    impurity: str = "variance"
    feature_subset: str = "onethird"
    seed: int = 42


def feature_table(pairs: DataFrame, features: Sequence[str] = FEATURE_ORDER, keep: Sequence[str] = ()) -> DataFrame:
    """Label ``aqi`` and the features as doubles in model order, keeping the pair key, ts and ``keep``."""
    return pairs.select(
        *PAIR_KEY, "ts", *keep, F.col("aqi").cast("double").alias("label"),
        *[F.col(f).cast("double").alias(f) for f in features],
    )


def split_bucket(ts: str = "ts") -> F.Column:
    """0-99 from the first 8 hex digits of MD5 of ``yyyy-MM-dd HH:mm:ss``, read unsigned.

    Rows sharing a time stamp share a bucket, so they land on one side of the split.
    """
    digest = F.md5(F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def with_split(features: DataFrame, train_percent: int = 70, ts: str = "ts") -> DataFrame:
    return features.withColumn("bucket", split_bucket(ts)).withColumn("is_train", F.col("bucket") < train_percent)


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def forest_pipeline(features: Sequence[str], settings: ForestSettings = ForestSettings()) -> Pipeline:
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=settings.num_trees, maxDepth=settings.max_depth,
        maxBins=settings.max_bins, impurity=settings.impurity,
        featureSubsetStrategy=settings.feature_subset, seed=settings.seed,
    )
    return Pipeline(stages=[_assembler(features), forest])


def linear_pipeline(features: Sequence[str]) -> Pipeline:
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, standardization=True, solver="normal")
    return Pipeline(stages=[_assembler(features), lr])


def boosted_pipeline(features: Sequence[str], rounds: int = 50, max_depth: int = 5, seed: int = 42) -> Pipeline:
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[_assembler(features), gbt])


def squared_error_mean(scored: DataFrame, prediction: str = "prediction") -> F.Column:
    return F.avg(F.pow(F.col("label") - F.col(prediction), 2))


def training_stats(train: DataFrame) -> tuple[int, float | None]:
    """Row count and mean label of the training rows (one aggregate, two numbers)."""
    row = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
    return int(row["n"]), row["mean"]


def test_errors(model: PipelineModel, test: DataFrame, train_mean: float | None) -> DataFrame:
    """One row: ``test_rows, test_mse, baseline_mse`` (baseline predicts ``train_mean``)."""
    scored = model.transform(test).select("label", "prediction")
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        squared_error_mean(scored).alias("test_mse"),
        F.avg(F.pow(F.col("label") - F.lit(train_mean).cast("double"), 2)).alias("baseline_mse"),
    )


def evaluate(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: ``train_rows, test_rows, test_mse, baseline_mse`` (baseline: mean training label)."""
    n_train, train_mean = training_stats(train)
    return test_errors(model, test, train_mean).select(
        F.lit(n_train).cast("long").alias("train_rows"), "test_rows", "test_mse", "baseline_mse",
    )


def importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """Each feature's share of the forest's total impurity decrease."""
    vec = model.stages[-1].featureImportances
    return [(f, float(vec[i])) for i, f in enumerate(features)]
