"""Binary search in an array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.operators.columns import with_column_no_pushdown


def with_bisect_right(
    df: DataFrame, output_col: str, array_col: str, value: Column, max_size: int
) -> DataFrame:
    """Add a column counting the elements of ``array_col`` that are at most ``value``.

    Arrays must be sorted ascending and no longer than ``max_size``; null is treated as empty. Each
    search step is a separate projection so that it uses codegen. A higher-order function would be
    interpreted and far slower.
    """
    count = F.col(output_col)
    result = df.withColumns({output_col: F.lit(0), "_sought": value})
    for step in [2**bit for bit in reversed(range(max_size.bit_length()))]:
        can_advance = F.get(array_col, count + (step - 1)) <= F.col("_sought")
        result = result.withColumn(
            output_col, F.when(can_advance, count + step).otherwise(count)
        )
    return with_column_no_pushdown(result.drop("_sought"), output_col, count)
