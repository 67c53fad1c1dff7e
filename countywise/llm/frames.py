"""DataFrame utilities shared across operators."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from countywise.operators.sizing import broadcast_if_small, spread
from countywise.sources.inputs import table_path
from countywise.storage.scratch import materialize


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with enough partitions to use every core."""
    return spread(spark.read.parquet(table_path(data_dir, table_name)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def collect_batch(df: DataFrame) -> pa.RecordBatch:
    """Collect a DataFrame of bounded size to the driver as a single Arrow batch."""
    table = df.toArrow()
    return pa.record_batch(
        [col.combine_chunks() for col in table.columns], table.column_names
    )


def hash_sample(df: DataFrame, key: Column, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes, for any size or partitioning.

    Rows are prefiltered by hash, so the final sort sees only about twice ``sample_size`` rows.
    """
    fraction = min(1.0, (2 * sample_size + 64) / max(df.count(), 1))
    key_hash = F.pmod(F.xxhash64(key), F.lit(2**53))
    return df.filter(key_hash < fraction * 2**53).orderBy(key_hash).limit(sample_size)


def get_worker_cached(broadcast: Broadcast, factory: Callable):
    """Apply ``factory`` to a ``broadcast_value`` payload, caching the result per Python worker."""
    cache = broadcast.value
    if "prepared" not in cache:
        cache["prepared"] = factory(cache["value"])
    return cache["prepared"]


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size for use with ``get_worker_cached``."""
    return spark.sparkContext.broadcast({"value": value})


def search_in_blocks(
    queries: DataFrame,
    row_size: Column,
    block_size: int,
    search: Callable[[Broadcast], DataFrame],
) -> DataFrame:
    """Run ``search`` on each block of deduplicated ``queries`` and union the results.

    Each block is broadcast as one Arrow batch with a total ``row_size`` of up to roughly
    ``block_size``. This supports any number of queries at the cost of one pass per block.
    """
    queries = materialize(queries.distinct())
    n_blocks = max(
        1, math.ceil((queries.agg(F.sum(row_size)).first()[0] or 0) / block_size)
    )
    results = []
    for block_id in range(n_blocks):
        block = queries.filter(
            F.pmod(F.xxhash64(*queries.columns), F.lit(n_blocks)) == block_id
        )
        broadcast = broadcast_value(queries.sparkSession, collect_batch(block))
        results.append(materialize(search(broadcast)))
        broadcast.destroy()
    return reduce(DataFrame.union, results)


def input_order_key() -> Column:
    """Return a sort key that preserves write order for file scans and arrival order otherwise.

    Spark reads files in size order, so only the file names record the order of a sorted table.
    """
    file_name = F.input_file_name()
    return F.struct(
        F.length(file_name).alias("name_length"),
        file_name.alias("name"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add zero-based row numbers for a total ordering without shuffling to a single partition."""
    partition_col = unique_column_name(df, "part")
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    # This unpartitioned window only processes one row per shuffle partition.
    offset = F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")
    offsets_df = materialize(
        partitioned_df.groupBy(partition_col)
        .count()
        .select(partition_col, offset.alias(output_col))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(*order_by)) - 1
    )
    joined_df = partitioned_df.join(broadcast_if_small(offsets_df), partition_col)
    return joined_df.withColumn(output_col, F.col(output_col) + local_index).drop(
        partition_col
    )
