"""Deterministic synthetic data for load testing the streaming pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.draws import DEFAULT_SEED, uniform_integer

# Inclusive ranges for the generated values.
CODE_RANGE = (1000, 9999)
POP_RANGE = (1000, 1_000_000)
# A synthetic place name concatenates one part from each list.
_NAME_PARTS = (
    ["", "", "", "East ", "Lake ", "Mount ", "Old ", "Port "],
    [
        "Amber",
        "Birch",
        "Copper",
        "Dun",
        "Elder",
        "Flint",
        "Heron",
        "Moss",
        "Otter",
        "Wren",
    ],
    ["bury", "field", "ford", "haven", "hurst", "mouth", "ton", "wood"],
)


def generate_synthetic_counts(
    spark: SparkSession, num_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate rows of uniformly sampled counts that depend only on ``record_id`` and ``seed``."""

    def sample_integer(label: str, low: int, high: Column | int) -> Column:
        return uniform_integer(F.col("record_id"), label, seed, low, high)

    name_parts = [
        F.get(
            F.lit(choices),
            sample_integer(f"name_{index}", 0, len(choices) - 1).cast("int"),
        )
        for index, choices in enumerate(_NAME_PARTS)
    ]
    populations_df = (
        spark.range(num_rows)
        .toDF("record_id")
        .withColumn("pop", sample_integer("pop", *POP_RANGE))
    )
    return populations_df.select(
        "record_id",
        sample_integer("code", *CODE_RANGE).alias("fips_county"),
        F.concat(*name_parts).alias("county_name"),
        sample_integer("cases", 0, F.col("pop")).alias("cases_asd"),
        "pop",
    )
