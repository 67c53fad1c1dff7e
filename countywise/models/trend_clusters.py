"""Cluster counties by the trend of their yearly rates."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from countywise.operators.ordered import OrderedGroups, group_sum, position
from countywise.sources.records import read_county_year_totals
from countywise.storage.scratch import materialize

YEARS = range(2016, 2024)
# K-means stops when an iteration reduces the squared error by less than this fraction.
_MIN_IMPROVEMENT = 0.002


def county_trend_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, years: Sequence[int] = YEARS
) -> DataFrame:
    """Cluster the counties that report in all ``years``, numbering by ascending mean growth.

    The features are a county's mean-centred yearly log rates, so its overall level has no effect.
    K-means is initialized from equal-sized growth quantiles. This is deterministic, and since no
    iteration increases the error, the result is never worse than the initial assignment.
    """
    features = materialize(
        _build_trend_features(read_county_year_totals(spark, data_dir), years)
    )
    assigned = _assign_ntile_clusters(features, clusters)
    stats = _summarize_clusters(assigned, len(years))
    while stats:
        reassigned = features.withColumn(
            "cluster", _nearest_centroid([row.centre for row in stats])
        )
        new_stats = _summarize_clusters(reassigned, len(years))
        if len(new_stats) < len(stats):
            break
        previous_error = sum(row.error for row in stats)
        assigned, stats = reassigned, new_stats
        if sum(row.error for row in stats) >= (1 - _MIN_IMPROVEMENT) * previous_error:
            break
    ids_by_growth = F.lit([row.cluster for row in stats]).cast("array<long>")
    cluster_no = (
        F.array_position(ids_by_growth, F.col("cluster"))
        .cast("int")
        .alias("cluster_no")
    )
    return assigned.select("fips_county", "growth", cluster_no)


def _build_trend_features(totals: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute ``growth`` and ``shape`` for counties with no missing year; set ``cluster`` to 0."""
    log_rate = F.log((F.col("cases") + 0.5) / F.col("population"))
    year_cols = [F.col(f"year_{year}") for year in years]
    pivoted = totals.groupBy("fips_county").agg(
        *[
            F.max(F.when(F.col("report_year") == year, log_rate)).alias(f"year_{year}")
            for year in years
        ]
    )
    complete = pivoted.dropna().withColumn("level", sum(year_cols) / len(year_cols))
    return complete.select(
        "fips_county",
        F.lit(0).alias("cluster"),
        F.exp(year_cols[-1] - year_cols[0]).alias("growth"),
        F.array(*[year_col - F.col("level") for year_col in year_cols]).alias("shape"),
    )


def _assign_ntile_clusters(features: DataFrame, k: int) -> DataFrame:
    """Assign ``k`` near-equal clusters by ascending growth, larger ones first, like ``ntile``."""
    ordered = OrderedGroups.of(features, ["cluster"], ["growth", "fips_county"])
    ranked = ordered.with_columns(
        position=position(), counties=group_sum(F.lit(1))
    ).rows
    base_size = F.floor(F.col("counties") / k)
    remainder = F.col("counties") % k
    ends = [index * base_size + F.least(F.lit(index), remainder) for index in range(k)]
    return ranked.withColumn(
        "cluster", sum((F.col("position") > end).cast("long") for end in ends)
    )


def _summarize_clusters(assigned: DataFrame, dimensions: int) -> list[Row]:
    """Collect each cluster's ``centre`` and squared ``error``, sorted by ascending mean growth."""
    coordinates = [F.col("shape")[index] for index in range(dimensions)]
    stats = assigned.groupBy("cluster").agg(
        F.avg("growth").alias("growth"),
        F.array(*map(F.avg, coordinates)).alias("centre"),
        (F.count("*") * sum(map(F.var_pop, coordinates))).alias("error"),
    )
    return sorted(stats.collect(), key=lambda row: (row.growth, row.cluster))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to ``shape``."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("shape", centroid, lambda x, y: F.pow(x - y, 2))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    # Round away floating-point noise from the summation order so that reruns are reproducible.
    distances = F.transform(F.lit(np.round(centroids, 9).tolist()), squared_distance)
    return F.array_position(distances, F.array_min(distances))
