"""Per-group cumulative sums in one shuffle, without sending a whole group to a single task."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countywise.operators.ordered import SAMPLE_PER_SLICE, sample_for_slice_boundaries
from countywise.operators.sizing import broadcast_if_small
from countywise.storage.scratch import materialize


def with_cumulative_sums(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weights: Mapping[str, Column],
    id_col: str,
) -> DataFrame:
    """Add the group total ``<weight>_total`` and the cumulative sum ``<weight>_up_to``.

    The cumulative sum is ordered by ``value_col`` and includes ties. Keys and weights must not be
    null, the value must be a finite double, and ``df`` should be cheap to recompute.

    Values are bucketed at sampled quantiles. A window runs within each bucket, and the totals of
    the lower buckets are added. Each boundary value gets its own bucket: a heavily skewed value is
    bound to be a boundary, and as its rows need only the bucket total, they can be salted by id.
    """
    bucketed = Bucketizer(
        splits=_compute_bucket_boundaries(df, value_col),
        inputCol=value_col,
        outputCol="_band",
    )
    bucketed = bucketed.transform(df).withColumn("_band", F.col("_band").cast("int"))
    totals = materialize(_compute_bucket_totals(bucketed, keys, weights))

    is_boundary = F.col("_band") % 2 == 1
    window = Window.partitionBy(
        "_band", *keys, F.when(is_boundary, F.col(id_col))
    ).orderBy(value_col)
    local_sums = {
        f"{name}_up_to": F.sum(weight).over(window) for name, weight in weights.items()
    }
    joined = bucketed.withColumns(local_sums).join(
        broadcast_if_small(totals), [*keys, "_band"]
    )

    def cumsum(name: str) -> Column:
        local_sum = F.when(is_boundary, F.col(f"_{name}_in_band")).otherwise(
            F.col(f"{name}_up_to")
        )
        return (F.col(f"_{name}_below") + local_sum).alias(f"{name}_up_to")

    return joined.select(
        *df.columns, *map(cumsum, weights), *[f"{n}_total" for n in weights]
    )


def _compute_bucket_boundaries(df: DataFrame, value_col: str) -> list[float]:
    """Compute ``Bucketizer`` splits such that every second bucket holds exactly one value."""
    boundaries = np.zeros(1)
    if (sample := sample_for_slice_boundaries(df.select(value_col))) is not None:
        sorted_values = np.sort(sample.toArrow()[value_col].to_numpy())
        boundaries = np.union1d(boundaries, sorted_values[::SAMPLE_PER_SLICE])
    upper_bounds = np.nextafter(boundaries, np.inf)
    has_gap = np.append(True, boundaries[1:] > upper_bounds[:-1])
    return [
        -np.inf,
        *np.column_stack([boundaries, upper_bounds])[has_gap].ravel().tolist(),
        np.inf,
    ]


def _compute_bucket_totals(
    bucketed: DataFrame, keys: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    # Window partitions stay small: one row per bucket, and at most about 2 * MAX_SLICES buckets.
    window = Window.partitionBy(*keys)
    totals = bucketed.groupBy(*keys, "_band").agg(
        *[F.sum(weight).alias(f"_{name}_in_band") for name, weight in weights.items()]
    )
    for name in weights:
        bucket_total = F.col(f"_{name}_in_band")
        preceding_total = (
            F.sum(bucket_total).over(window.orderBy("_band")) - bucket_total
        )
        totals = totals.withColumns(
            {
                f"_{name}_below": preceding_total,
                f"{name}_total": F.sum(bucket_total).over(window),
            }
        )
    return totals
