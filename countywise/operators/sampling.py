"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countywise.functions.draws import random_bits
from countywise.operators.ordered import OrderedGroups, position
from countywise.operators.sizing import broadcast_if_small
from countywise.storage.scratch import materialize

_BUCKET_BITS = 8


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows, treating null as a value.

    Adds ``stratum_rows`` (n) and the sampling ``weight``. Each row gets a pseudorandom number from
    its unique ``id_col`` and the lowest are selected, so the sample is independent of partitioning
    and row order. A histogram of the numbers identifies the bucket in which each stratum reaches
    its quota; only the rows up to that bucket are shuffled and ranked.
    """
    bucketed = df.withColumns(
        {
            "_stratum": F.struct(*strata),
            "_number": random_bits(F.col(id_col), "sample", seed),
        }
    ).withColumn("_bucket", F.shiftright("_number", 64 - _BUCKET_BITS))
    quotas = materialize(_compute_stratum_quotas(bucketed, one_in))
    candidates = materialize(
        bucketed.join(broadcast_if_small(quotas), "_stratum").filter(
            "_bucket <= _last_bucket"
        )
    )
    groups = OrderedGroups.of(candidates, strata, ["_number", id_col])
    sampled = groups.with_columns(_position=position()).rows.filter(
        "_position <= _quota"
    )
    weight = F.col("stratum_rows") / F.col("_quota")
    return sampled.select(*df.columns, "stratum_rows", weight.alias("weight"))


def _compute_stratum_quotas(bucketed: DataFrame, one_in: int) -> DataFrame:
    # A stratum has at most 2**_BUCKET_BITS rows in this window.
    window = Window.partitionBy("_stratum")
    histogram = bucketed.groupBy("_stratum", "_bucket").count()
    histogram = histogram.withColumns(
        {
            "stratum_rows": F.sum("count").over(window),
            "_below": F.sum("count").over(window.orderBy("_bucket")) - F.col("count"),
        }
    ).withColumn("_quota", F.ceil(F.col("stratum_rows") / one_in))
    return (
        histogram.filter("_below < _quota")
        .groupBy("_stratum", "stratum_rows", "_quota")
        .agg(F.max("_bucket").alias("_last_bucket"))
    )
