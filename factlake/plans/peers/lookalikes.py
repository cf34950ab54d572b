"""Peer similarity based on size, asset turnover, profitability and leverage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.neighbours import nearest_neighbours
from factlake.runtime.scratch import materialize_with_metrics

# Features per company-year. Margin and solvency are clipped and scaled so that their weight is
# comparable to that of the log features.
PEER_FEATURES = {
    "scale": "log10(total_assets)",
    "turnover": "log10(revenue / total_assets)",
    "margin": "least(greatest(net_margin, -1), 1) * 5",
    "solvency": "least(greatest(total_equity / total_assets, -1), 1) * 5",
}


def financial_shapes(mart: DataFrame) -> DataFrame:
    """Compute the peer features for each company-year where all four are defined."""
    return mart.filter(
        "revenue > 0 AND total_assets > 0 AND net_income IS NOT NULL AND total_equity IS NOT NULL"
    ).selectExpr(
        "cik",
        "fiscal_year",
        *[f"{expr} AS {feature}" for feature, expr in PEER_FEATURES.items()],
    )


def find_nearest_peers(mart: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each company's nearest neighbours in feature space within each fiscal year."""
    neighbours = nearest_neighbours(
        financial_shapes(mart), "fiscal_year", "cik", list(PEER_FEATURES), num_peers
    )
    return neighbours.withColumnRenamed("neighbour", "peer_cik")


def cluster_company_years(
    mart: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster company-years with k-means and compute each row's distance to its centroid."""
    features, stats = materialize_with_metrics(
        financial_shapes(mart), rows=F.count("*")
    )
    if stats["rows"]:
        vectors = features.withColumn(
            "features", array_to_vector(F.array(*PEER_FEATURES))
        )
        # The block solver fails if there are fewer distinct points than clusters.
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.02, solver="row")
        clustered = kmeans.setPredictionCol("cluster").fit(vectors).transform(vectors)
    else:
        clustered = features.withColumn("cluster", F.lit(0))
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("members"),
        *[F.avg(feature).alias(f"mean_{feature}") for feature in PEER_FEATURES],
    )
    squared_distance = " + ".join(
        f"pow({feature} - mean_{feature}, 2)" for feature in PEER_FEATURES
    )
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        "cik",
        "fiscal_year",
        "cluster",
        "members",
        f"sqrt({squared_distance}) AS distance",
    )
