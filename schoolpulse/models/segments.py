"""Segment schools by usage with k-means, as an alternative to the rule-based engagement tiers."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.session import run_concurrently, materialize

FEATURES = ("log_users", "log_hours", "idle_days")
MAX_IDLE_DAYS = 365
# Grid cell width, in standard deviations, used to bin schools before clustering.
GRID_STEP = 0.02
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)


def assign_usage_segments(mart: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each school's usage features and segment, numbered from 0 for the lowest usage.

    Features are standardized before computing distances. k-means runs on weighted grid cells,
    whose count depends on the feature ranges rather than the number of schools.
    """
    schools = materialize(
        mart.select(
            "school_id",
            F.log1p("users_ever_login").alias("log_users"),
            F.log1p("study_hours").alias("log_hours"),
            F.least("days_since_last_active", F.lit(MAX_IDLE_DAYS)).alias("idle_days"),
        )
    )
    stats = schools.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return schools.withColumn("segment", F.lit(0))
    scaled = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]

    cells = materialize(
        schools.groupBy(*(F.floor(feature / GRID_STEP) for feature in scaled))
        .agg(F.array(*map(F.avg, scaled)).alias("mean"), F.count("*").alias("weight"))
        .select(array_to_vector(F.col("mean")).alias("features"), "weight")
    )
    num_clusters = min(num_segments, cells.count())
    fit_tasks = (partial(_fit_kmeans, cells, num_clusters, seed) for seed in SEEDS)
    model = min(
        run_concurrently(mart.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )

    usage_scores = [
        users + hours - idle for users, hours, idle in model.clusterCenters()
    ]
    clusters_by_usage = sorted(range(len(usage_scores)), key=usage_scores.__getitem__)
    segment = (
        F.array_position(F.lit(clusters_by_usage), F.col("prediction")).cast("int") - 1
    )
    predictions = model.transform(
        schools.withColumn("features", array_to_vector(F.array(*scaled)))
    )
    return predictions.select(*schools.columns, segment.alias("segment"))


def _fit_kmeans(cells: DataFrame, centres: int, seed: int) -> KMeansModel:
    # Fitting fails if initialization samples fewer than k cells, so use one init step per cluster.
    kmeans = KMeans(k=centres, initSteps=centres, seed=seed, maxIter=60, tol=1e-3)
    return kmeans.setWeightCol("weight").fit(cells)


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the school count and feature means for each segment."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("segment").agg(F.count("*").alias("schools"), *means)
