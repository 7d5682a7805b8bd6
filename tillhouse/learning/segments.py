"""Customer segmentation using k-means on each card's share of spend by department."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.functions.measures import line_amount
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sources.scratch import materialize

_SEEDS = range(5)


def segment_cards(lines: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each card's ``spend``, ``segment`` and squared ``distance`` to the segment centroid.

    Feature vectors are sparse, so invalid department codes add cost only for the affected rows.
    """
    profiles = _build_spend_profiles(lines)
    # K-means can produce an empty cluster; if it does, retry with a different seed.
    for seed in _SEEDS:
        assignments = materialize(_assign_clusters(profiles, num_segments, seed))
        if assignments.select("segment").distinct().count() in (0, num_segments):
            break
    return _with_distances(assignments)


def _build_spend_profiles(lines: DataFrame) -> DataFrame:
    """Build a sparse vector of each card's spend shares across departments with positive spend."""
    department_spend = materialize(
        lines.dropna(subset=["card_number", "department_code"])
        .groupBy("card_number", "department_code")
        .agg(F.sum(line_amount()).alias("spend"))
        .filter("spend > 0")
    )
    departments = department_spend.select("department_code").distinct()
    feature_indices = materialize(
        with_running_totals(departments, [], ["department_code"], axis=F.lit(1))
    )
    cards = (
        department_spend.join(feature_indices, "department_code")
        .groupBy("card_number")
        .agg(
            F.expr("sort_array(collect_list((axis, spend))) AS parts"),
            F.sum("spend").alias("spend"),
        )
    )
    shares = "transform(parts, part -> part.spend / spend) AS shares"
    profiles = cards.selectExpr("card_number", "spend", "parts.axis AS axes", shares)
    # Spark has no expression to construct a sparse vector, but it can parse one from JSON.
    vector_struct = F.expr(
        f"(0 AS type, {feature_indices.count() + 1} AS size, axes AS indices, shares AS values)"
    )
    vectors = F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))
    return materialize(profiles.withColumn("features", vectors[0]))


def _assign_clusters(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.drop("features").withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    return kmeans.fit(profiles).transform(profiles).drop("features")


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Compute each card's squared Euclidean distance to its centroid.

    This is the centroid's squared norm plus a correction over the card's nonzero dimensions.
    """
    card_cols = ["card_number", "spend", "segment"]
    shares = assignments.selectExpr(
        *card_cols, "inline(arrays_zip(axes, shares)) AS (axis, share)"
    )
    share_sums = shares.groupBy("segment", "axis").agg(F.sum("share").alias("sum"))
    with_counts = share_sums.join(assignments.groupBy("segment").count(), "segment")
    centroids = materialize(
        with_counts.selectExpr("segment", "axis", "sum / count AS mean")
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.expr("sum(mean * mean) AS length")
    )
    return (
        shares.join(centroids, ["segment", "axis"])
        .groupBy(*card_cols)
        .agg(F.expr("sum(share * (share - 2 * mean)) AS correction"))
        .join(F.broadcast(squared_norms), "segment")
        .selectExpr(*card_cols, "greatest(length + correction, 0) AS distance")
    )
