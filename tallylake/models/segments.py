"""K-means customer segmentation by size and tenure."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallylake.functions.sql import with_columns, named_columns, total
from tallylake.storage import stage_with_counts

FEATURES = ("arr_eur", "subscriptions", "tenure_days")
_MAX_DOUBLE = "1.7E308D"


def customer_segments(
    live_df: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Cluster one month's paying customers by ARR, subscription count and tenure in days.

    Features are log-transformed and standardised so that a few very large customers do not dominate the
    clustering. Segments are numbered in ascending order of ARR.
    """
    profiles = (
        live_df.filter("customer_id IS NOT NULL")
        .groupBy("entity", "customer_id")
        .agg(
            *named_columns(
                subscriptions="count(*)",
                arr_eur=total("arr_eur"),
                tenure_days=f"greatest(datediff(DATE '{as_of}', min(started_at)), 0)",
            )
        )
    )
    profiles, counts = stage_with_counts(profiles, customers="true")
    if not counts["customers"]:
        return with_columns(profiles, segment="0")

    log_features = ", ".join(
        f"log1p(least(greatest({feature}, 0D), {_MAX_DOUBLE}))" for feature in FEATURES
    )
    unscaled = profiles.withColumn(
        "logs", array_to_vector(expr(f"array({log_features})"))
    )
    scaled = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(unscaled)
        .transform(unscaled)
    )
    model = KMeans(k=num_segments, seed=1, tol=1e-2).fit(scaled)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    clusters_by_arr = sorted(range(len(centroids)), key=centroids.__getitem__)
    segment_expr = f"int(array_position(array({', '.join(map(str, clusters_by_arr))}), prediction) - 1)"
    return model.transform(scaled).select(
        *profiles.columns, *named_columns(segment=segment_expr)
    )
