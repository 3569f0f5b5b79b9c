"""Predict customer inactivity with logistic regression on recent behaviour."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log1p

from txlake.plans.science.features import INACTIVITY_DAYS
from txlake.sources.files import touch
from txlake.sources.parquet import (
    resolve_current_folder,
    new_staging_folder,
    replace_folder,
    promote_staging_folder,
)
from txlake.workspace import cached, materialize

log = logging.getLogger(__name__)

BEHAVIOUR_FEATURES = (
    "recency_days",
    "transactions_30d",
    "transactions_90d",
    "products_90d",
)


def _add_model_inputs(df: DataFrame) -> DataFrame:
    """Add the feature vector: recency in months, and counts log-transformed so outliers don't dominate the fit."""
    inputs = array(
        col("recency_days") / 30, *(log1p(column) for column in BEHAVIOUR_FEATURES[1:])
    )
    return df.withColumn("features", array_to_vector(inputs))


def train(dataset: DataFrame, model_path: str) -> None:
    """Fit and save the model. Identical examples are aggregated into weighted rows to keep iterations cheap.

    The previous model stays available until the new one is fully saved. A path with unrelated content is rejected.
    """
    spark = dataset.sparkSession
    staging_path = new_staging_folder(spark, model_path)
    with cached(
        _add_model_inputs(dataset.groupBy(*BEHAVIOUR_FEATURES, "went_quiet").count())
    ) as training_df:
        if training_df.isEmpty():
            raise ValueError("No customer has a cut-off early enough to learn from")
        estimator = LogisticRegression(
            labelCol="went_quiet",
            weightCol="count",
            regParam=0.01,
            maxIter=50,
            tol=1e-5,
        )
        estimator.fit(training_df).save(staging_path)
    touch(spark, f"{staging_path}/_SUCCESS")
    promote_staging_folder(spark, staging_path, model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add the ``probability`` of inactivity predicted by a saved model."""
    model = LogisticRegressionModel.load(
        resolve_current_folder(df.sparkSession, model_path)
    )
    scored_df = model.transform(_add_model_inputs(df))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the row count, inactivity rate, mean squared error and area under the ROC curve."""
    label = col("went_quiet")
    metrics = scored_df.agg(
        count("*").cast("double").alias("rows"),
        avg(label).alias("quiet_share"),
        avg((col("probability") - label) ** 2).alias("mean_squared_error"),
    ).first()
    auc = None
    if metrics["quiet_share"] not in (None, 0, 1):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="went_quiet", weightCol="count"
        )
        auc = evaluator.evaluate(scored_df.groupBy("probability", label).count())
    return {**metrics.asDict(), "area_under_roc": auc}


def train_and_score(
    dataset: DataFrame, scoring_cutoff: date, output_dir: str
) -> DataFrame:
    """Train on cut-offs whose labels were known by ``scoring_cutoff``, then score that cut-off's customers, if any."""
    dataset = materialize(dataset, "model-dataset")
    cutoff = col("cutoff_date")
    if dataset.where(cutoff == lit(scoring_cutoff)).isEmpty():
        empty_df = dataset.limit(0).select(
            "customer_id", "went_quiet", lit(None).cast("double").alias("probability")
        )
        return replace_folder(empty_df, f"{output_dir}/scores")
    train(
        dataset.where(cutoff <= lit(scoring_cutoff - timedelta(days=INACTIVITY_DAYS))),
        f"{output_dir}/model",
    )
    scored_df = score(
        dataset.where(cutoff == lit(scoring_cutoff)), f"{output_dir}/model"
    )
    scored_df = replace_folder(
        scored_df.select("customer_id", "went_quiet", "probability"),
        f"{output_dir}/scores",
    )
    metrics = evaluate(scored_df)
    log.info("Inactivity model at %s: %s", scoring_cutoff, metrics)
    metric_columns = (
        lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    replace_folder(
        dataset.sparkSession.range(1, numPartitions=1).select(*metric_columns),
        f"{output_dir}/evaluation",
    )
    return scored_df
