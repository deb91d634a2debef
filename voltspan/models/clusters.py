"""Cluster vehicles by driving and charging patterns with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.times import date_of
from voltspan.models.features import with_features
from voltspan.operators.wear import HAS_PLAUSIBLE_SOCS
from voltspan.workspace import stage

USAGE_FEATURES = ("trips_per_day", "mean_trip_s", "mean_charge_s", "mean_plug_soc")


def compute_usage_features(sessions: DataFrame) -> DataFrame:
    """Compute ``USAGE_FEATURES`` for each vehicle that has both charging sessions and trips."""
    trip_filter = "FILTER (WHERE is_trip)"
    charge_filter = "FILTER (WHERE session_type = 'charge')"
    valid_sessions = sessions.where(f"length_s > 0 AND {HAS_PLAUSIBLE_SOCS}")
    driving_days = f"count(DISTINCT IF(is_trip, {date_of('start_ts')}, NULL))"
    return (
        derive(valid_sessions, is_trip="session_type = 'discharge'")
        .groupBy("vehicle_id")
        .agg(
            *aliased_columns(
                trips_per_day=f"try_divide(count_if(is_trip), {driving_days})",
                mean_trip_s=f"avg(length_s) {trip_filter}",
                mean_charge_s=f"avg(length_s) {charge_filter}",
                mean_plug_soc=f"avg(start_soc) {charge_filter}",
            )
        )
        .dropna()
    )


def cluster_vehicles_by_usage(
    sessions: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Return each vehicle's usage features and ``cluster_no`` from the lowest-cost of several seeded k-means runs."""
    usage_df = stage(compute_usage_features(sessions), "habits")
    if usage_df.select(*USAGE_FEATURES).distinct().limit(2).count() < 2:
        return derive(usage_df, cluster_no="0")
    features_df = with_features(usage_df, USAGE_FEATURES)
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled")
    scaled_df = scaler.fit(features_df).transform(features_df)
    k_means = KMeans(
        featuresCol="scaled",
        predictionCol="cluster_no",
        k=num_clusters,
        maxIter=100,
        tol=1e-3,
    )
    models = [k_means.setSeed(seed).fit(scaled_df) for seed in range(num_restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*usage_df.columns, "cluster_no")
