"""Predict build duration and attempt failure probability from the audit history.

Both models are additive in three features: process, mode and hour of day. Examples with the same
features are pre-aggregated into weighted rows, so the cost of fitting doesn't grow with the
history. Coefficients are L2-regularized, and unseen categories contribute nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.functions.clock import seconds_between
from mailweave.workspace import materialize

FEATURE_NAMES = ["process", "mode", "hour"]
# L2 regularization strength, expressed as an equivalent number of training examples.
SHRINKAGE = 1.0


def predict_build_seconds(audit_log: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit log-transformed durations of builds before `cutoff_date` and predict the rest."""
    step = F.struct("source_id", "log_table", "start_date", "end_date")
    builds = (
        audit_log.filter(F.col("status") == "complete")
        .groupBy("attempt_id")
        .agg(F.min_by(step, "log_id").alias("row"))
        .select("attempt_id", "row.*")
    )
    seconds = seconds_between(F.col("start_date"), F.col("end_date")).cast("double")
    examples = builds.withColumns(
        {"actual_seconds": seconds, **_build_features("log_table", "start_date")}
    ).filter(F.col("actual_seconds") > 0)

    is_training = F.to_date("start_date") < cutoff_date
    training = materialize(
        examples.filter(is_training)
        .groupBy(*FEATURE_NAMES)
        .agg(
            F.avg(F.log("actual_seconds")).alias("label"), F.count("*").alias("weight")
        )
    )
    total_weight, min_label, max_label = training.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    holdout = examples.filter(~is_training & F.lit(total_weight is not None))
    if min_label == max_label:
        predictions = holdout.withColumn("prediction", F.lit(min_label).cast("double"))
    else:
        predictions = _fit(LinearRegression(), training, total_weight).transform(
            holdout
        )
    return predictions.select(
        "attempt_id",
        "source_id",
        "actual_seconds",
        F.exp("prediction").alias("predicted_seconds"),
    )


def predict_failures(attempts: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on attempts before `cutoff_date` and predict the failure probability of the rest."""
    examples = attempts.filter(F.col("outcome") != "unfinished").select(
        "attempt_id",
        "source_id",
        (F.col("outcome") == "failed").alias("failed"),
        (F.to_date("began_at") < cutoff_date).alias("is_training"),
        *(
            value.alias(name)
            for name, value in _build_features("run_mode", "began_at").items()
        ),
    )
    training = materialize(
        examples.filter("is_training")
        .groupBy(*FEATURE_NAMES, F.col("failed").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    total_weight, min_label, max_label = training.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    holdout = examples.filter(~F.col("is_training"))
    if min_label == max_label:
        predictions = holdout.filter(F.lit(False)).withColumn("risk", F.lit(0.0))
    else:
        model = _fit(LogisticRegression(tol=1e-4), training, total_weight)
        predictions = model.transform(holdout).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return predictions.select("attempt_id", "source_id", "failed", "risk")


def _build_features(mode_col: str, start_time_col: str) -> dict[str, Column]:
    values = (F.col("source_id"), F.col(mode_col), F.hour(start_time_col))
    # Prefix each value with the feature name because the encoder rejects an empty category.
    return {
        name: F.concat_ws("=", F.lit(name), value)
        for name, value in zip(FEATURE_NAMES, values)
    }


def _fit(estimator: Estimator, training: DataFrame, total_weight: int) -> PipelineModel:
    index_cols = [f"{name}_index" for name in FEATURE_NAMES]
    vector_cols = [f"{name}_vector" for name in FEATURE_NAMES]
    estimator.setParams(
        weightCol="weight", regParam=SHRINKAGE / total_weight, standardization=False
    )
    stages = [
        StringIndexer(
            inputCols=FEATURE_NAMES,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=vector_cols, outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(training)
