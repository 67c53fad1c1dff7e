"""A fuzzy join that finds all string pairs within edit distance 2, without a cross join.

Each reference string is split into six segments. Two edits affect at most two of them, so for some
pair of segments the rest is unchanged in the query string: the prefix, the suffix, and the middle,
shifted by at most one character. Hashes of those three parts (signatures) are the join keys. The
number of signatures per string is independent of its length, and each covers two thirds of the
string, so a common suffix such as 'COUNTY' does not make unrelated strings candidates.
"""

import json
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.operators.sizing import get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 6


def find_fuzzy_matches(
    queries: DataFrame, reference: DataFrame, query_col: str, ref_col: str
) -> DataFrame:
    """Return the distinct string pairs within two edits, with their Levenshtein ``distance``."""
    probes = _generate_signatures(
        queries.select(query_col).dropna().distinct(), query_col, (-1, 0, 1)
    )
    index = _generate_signatures(
        reference.select(ref_col).dropna().distinct(), ref_col, (0,)
    )
    candidates = probes.join(index, "signature").select(query_col, ref_col).distinct()
    distance = F.levenshtein(query_col, ref_col, MAX_EDIT_DISTANCE)
    return candidates.withColumn("distance", distance).filter(F.col("distance") >= 0)


def _generate_signatures(
    df: DataFrame, text_col: str, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Generate a signature per string, pair of edited segments and length change of each edit."""
    patterns = [
        {
            "first": first,
            "second": second,
            "shift": first_delta,
            "growth": first_delta + second_delta,
        }
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for first_delta, second_delta in product(length_deltas, repeat=2)
    ]
    schema = "array<struct<first: int, second: int, shift: int, growth: int>>"
    text = F.col(text_col)
    first = F.col("first")
    second = F.col("second")
    ref_length = F.length(text) - F.col("growth")

    def extract_segments(start: Column, stop: Column, offset: Column) -> Column:
        begin = F.floor(start * ref_length / _NUM_SEGMENTS).cast("int")
        end = F.floor(stop * ref_length / _NUM_SEGMENTS).cast("int")
        return text.substr(begin + offset + 1, end - begin)

    signature = F.xxhash64(
        ref_length,
        first,
        second,
        extract_segments(F.lit(0), first, F.lit(0)),
        extract_segments(first + 1, second, F.col("shift")),
        extract_segments(second + 1, F.lit(_NUM_SEGMENTS), F.col("growth")),
    )
    # Repartition explicitly: AQE would size partitions by the strings, not their many signatures.
    repartitioned = df.repartition(get_shuffle_partitions(df))
    exploded = repartitioned.select(
        text_col, F.inline(F.from_json(F.lit(json.dumps(patterns)), schema))
    )
    return exploded.select(text_col, signature.alias("signature"))
