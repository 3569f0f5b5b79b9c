"""Customer segmentation using k-means on recency, frequency, spend and product variety."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    greatest,
    lit,
    log1p,
    size,
    sqrt,
    stddev_pop,
    when,
)

from txlake.operators.kmeans import fit_centres, nearest_centre, squared_distance
from txlake.sources.parquet import resolve_current_folder, replace_folder
from txlake.workspace import materialize

CLUSTERING_FEATURES = ("recency_days", "transactions", "spend", "products")
_NUM_FEATURES = len(CLUSTERING_FEATURES)


def _log_features() -> list[Column]:
    """Log-transform the features so that a few very large customers don't dominate the clustering."""
    return [
        log1p(greatest(col(feature).cast("double"), lit(0.0)))
        for feature in CLUSTERING_FEATURES
    ]


def _typed_literal(values: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(values)), data_type)


@dataclass(frozen=True)
class FeatureScaler:
    """The mean and population standard deviation (0 if constant) of each log-transformed feature."""

    means: list[float]
    spreads: list[float]

    @classmethod
    def fit(cls, features: DataFrame) -> FeatureScaler:
        log_features = _log_features()
        means = (coalesce(avg(x), lit(0.0)) for x in log_features)
        stddevs = (
            when(F.max(x) > F.min(x), stddev_pop(x)).otherwise(0.0)
            for x in log_features
        )
        return cls(*features.agg(array(*means), array(*stddevs)).first())

    def points(self, features: DataFrame) -> DataFrame:
        """Return each customer's standardised features (z-scores) as a ``point`` array."""
        feature_stats = zip(_log_features(), self.means, self.spreads)
        point = array(
            *(
                (x - mean) / stddev if stddev else lit(0.0)
                for x, mean, stddev in feature_stats
            )
        )
        return features.select("global_customer_id", point.alias("point"))


@dataclass(frozen=True)
class SegmentModel:
    """The scaler and cluster centres needed to assign customers to segments, saved as a single-row table."""

    scaling: FeatureScaler
    centres: list[list[float]]

    @classmethod
    def train(cls, features: DataFrame, num_clusters: int, seed: int) -> SegmentModel:
        """Fit the scaler and centres. Yields fewer than ``num_clusters`` if there are too few distinct points."""
        scaler = FeatureScaler.fit(features)
        return cls(
            scaler,
            next(
                iter(
                    fit_centres(scaler.points(features), [num_clusters], seed).values()
                ),
                [],
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        replace_folder(
            spark.range(1, numPartitions=1).select(
                lit(json.dumps(asdict(self))).alias("json")
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        params = json.loads(
            spark.read.schema("json string")
            .parquet(resolve_current_folder(spark, path))
            .first()["json"]
        )
        return cls(FeatureScaler(**params["scaling"]), params["centres"])

    def assign(self, features: DataFrame) -> DataFrame:
        """Return each customer's ``point`` and the ``cluster_id`` of its nearest centre."""
        nearest = nearest_centre(
            col("point"),
            _typed_literal(self.centres, "array<array<double>>"),
            _NUM_FEATURES,
        )
        return self.scaling.points(features).withColumn("cluster_id", nearest["id"])


def train_and_assign_segments(
    features: DataFrame, output_dir: str, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Train and save a model, then write each customer's cluster and distance from that cluster's mean."""
    spark = features.sparkSession
    features = materialize(features, "features")
    SegmentModel.train(features, num_clusters, seed).save(spark, f"{output_dir}/model")
    assigned_df = SegmentModel.load(spark, f"{output_dir}/model").assign(features)
    mean = array(*(avg(col("point")[i]) for i in range(_NUM_FEATURES)))
    cluster_means = broadcast(assigned_df.groupBy("cluster_id").agg(mean.alias("mean")))
    distance = sqrt(squared_distance(col("point"), col("mean"), _NUM_FEATURES)).alias(
        "distance"
    )
    distances_df = assigned_df.join(cluster_means, "cluster_id").select(
        *assigned_df.columns, distance
    )
    return replace_folder(distances_df, f"{output_dir}/assignments")


def compare_cluster_counts(
    features: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = 7
) -> DataFrame:
    """Return each cluster's centre, customer count and sum of squared distances for every candidate ``k``."""
    features = materialize(features, "features")
    points = FeatureScaler.fit(features).points(features)
    models = [
        centres
        for k, centres in fit_centres(points, k_values, seed).items()
        if k in k_values
    ]
    exploded_df = points.withColumn(
        "centres", explode(_typed_literal(models, "array<array<array<double>>>"))
    )
    assigned_df = exploded_df.select(
        "centres",
        nearest_centre(col("point"), col("centres"), _NUM_FEATURES).alias("nearest"),
    )
    return assigned_df.groupBy(
        size("centres").alias("k"),
        col("nearest.id").alias("cluster_id"),
        col("centres")[col("nearest.id")].alias("centre"),
    ).agg(count("*").alias("customers"), F.sum("nearest.cost").alias("cost"))
