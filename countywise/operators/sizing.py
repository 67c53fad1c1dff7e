"""Size-based broadcast and partitioning decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 * 2**20
# Spark does not divide files into input splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is based on source files and very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast or rebalance the lookup side of a join whose other side may be skewed.

    Up to ``BROADCAST_LIMIT_BYTES``, it is broadcast. Above that, both sides are shuffled and AQE
    splits the skewed partitions. AQE does so only for join inputs that come directly from a
    shuffle, so the rebalance discards any existing partitioning of the lookup by the join key.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("rebalance")


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input that is expensive to parse but has too few splits to use all cores.

    An input that already has enough splits, or is too small to benefit, is not shuffled.
    """
    size = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size // _MIN_BYTES_PER_TASK, cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(size // _MIN_SPLIT_BYTES, 1)
        else df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
