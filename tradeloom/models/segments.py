"""Market segmentation by k-means clustering on the mix of goods that partners buy."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from tradeloom.functions.money import safe_divide
from tradeloom.operators.baskets import export_baskets
from tradeloom.operators.exports import PARTNER_YEAR_KEYS
from tradeloom.operators.joins import join_lookup
from tradeloom.workspace import checkpoint

log = logging.getLogger(__name__)

_MAX_RESTARTS = 10


def partner_segments(trade: DataFrame, n_segments: int = 6, seed: int = 0) -> DataFrame:
    """Assign each partner-year a ``segment``, with the ``distance`` from its profile to the segment's centroid.

    A profile is each good's share of the year's purchases. All years are clustered together, so
    segment IDs are comparable across years and a partner's segment changes can be tracked.
    """
    basket_total = F.sum("total").over(Window.partitionBy(*PARTNER_YEAR_KEYS))
    shares = checkpoint(
        export_baskets(trade).withColumns(
            {"share": safe_divide(col("total"), basket_total), "total": basket_total}
        )
    )
    if shares.isEmpty():
        return shares.select(
            *PARTNER_YEAR_KEYS,
            "total",
            lit(0).alias("segment"),
            lit(0.0).alias("distance")
        )
    profiles = checkpoint(_build_profiles(shares))
    assignments = _fit_kmeans(profiles, n_segments, seed).transform(profiles)
    return _with_centroid_distances(
        checkpoint(
            assignments.select(*PARTNER_YEAR_KEYS, "total", "segment", "entries")
        )
    )


def _build_profiles(shares: DataFrame) -> DataFrame:
    """Collect each partner-year's shares into sorted ``entries`` and an equivalent sparse feature vector."""
    indexer = StringIndexer(
        inputCol="code", outputCol="index", stringOrderType="alphabetAsc"
    ).fit(shares)
    entries = sort_array(
        collect_list(struct(col("index").cast("int").alias("index"), "share"))
    )
    profiles = (
        indexer.transform(shares)
        .groupBy(*PARTNER_YEAR_KEYS, "total")
        .agg(entries.alias("entries"))
    )
    # A JSON round trip is the only way to build a sparse vector without a Python UDF.
    sparse_struct = struct(
        lit(0).alias("type"),
        lit(len(indexer.labelsArray[0])).alias("size"),
        col("entries.index").alias("indices"),
        col("entries.share").alias("values"),
    )
    parsed = from_json(
        to_json(struct(sparse_struct.alias("vector"))),
        StructType([StructField("vector", VectorUDT())]),
    )
    return profiles.withColumn("features", parsed["vector"])


def _fit_kmeans(profiles: DataFrame, n_segments: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence, restarting with a new seed in the rare case of an empty cluster."""
    kmeans = KMeans(
        k=n_segments,
        predictionCol="segment",
        initSteps=n_segments - 1,
        maxIter=300,
        tol=1e-9,
    )
    for attempt in range(_MAX_RESTARTS):
        model = kmeans.setSeed(seed + attempt).fit(profiles)
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        is_perfect_fit = model.summary.trainingCost < 1e-20
        if n_non_empty == n_segments or is_perfect_fit:
            return model
    log.warning(
        "only %d of %d segments are in use after %d starts",
        n_non_empty,
        n_segments,
        _MAX_RESTARTS,
    )
    return model


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute each profile's Euclidean distance to its segment's unweighted mean, using only its sparse entries."""
    entries = assignments.select(
        *PARTNER_YEAR_KEYS, "total", "segment", inline("entries")
    )
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("n_members"))
    mean_share = col("share_sum") / col("n_members")
    centroids = (
        entries.groupBy("segment", "index")
        .agg(F.sum("share").alias("share_sum"))
        .join(segment_sizes, "segment")
        .select(
            "segment",
            "index",
            mean_share.alias("centre"),
            F.sum(mean_share * mean_share)
            .over(Window.partitionBy("segment"))
            .alias("centre_square"),
        )
    )
    squared_distance = F.max("centre_square") + F.sum(
        col("share") * (col("share") - 2 * col("centre"))
    )
    return (
        join_lookup(entries, centroids, ["segment", "index"])
        .groupBy(*PARTNER_YEAR_KEYS, "total", "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )
