"""Exact column statistics in one scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.operators.columns import quoted


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null and distinct value counts.

    ``top_value_rows`` is the count of the most frequent value, and ``max_length`` is the length of
    the longest string. Columns are unpivoted into one field per data type, so no value is altered
    by a cast to string. Grouping by value first lets every task pre-aggregate skewed values.
    """
    types = list(dict.fromkeys(["string", *(data_type for _, data_type in df.dtypes)]))
    fields = [f"_value_{index}" for index in range(len(types))]

    def build_struct(index: int, name: str, column_type: str) -> Column:
        values = [
            (F.col(quoted(name)) if data_type == column_type else F.lit(None))
            .cast(data_type)
            .alias(field)
            for field, data_type in zip(fields, types)
        ]
        return F.struct(F.lit(index).alias("column_no"), *values)

    structs = [
        build_struct(i, name, data_type)
        for i, (name, data_type) in enumerate(df.dtypes)
    ]
    value_counts = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("column_no", *fields)
        .count()
        .select(
            "column_no",
            "count",
            F.greatest(
                F.lit(False), *[F.col(name).isNotNull() for name in fields]
            ).alias("filled"),
            F.length(fields[0]).alias("length"),
        )
    )
    # Add a placeholder row per column so that an empty table is still profiled.
    placeholders = df.sparkSession.range(len(structs), numPartitions=1).select(
        F.col("id").cast("int").alias("column_no"),
        F.lit(0).alias("count"),
        F.lit(False).alias("filled"),
    )
    non_null_count = F.when(F.col("filled"), F.col("count")).otherwise(0)
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(F.get(F.lit(df.columns), F.col("column_no")).alias("column_name"))
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.col("count") - non_null_count).alias("null_rows"),
            F.count_if("filled").alias("distinct_values"),
            F.max(non_null_count).alias("top_value_rows"),
            F.max("length").alias("max_length"),
        )
    )
