"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.operators.ordered import OrderedGroups, group_sum, position


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Compute each group's ``median`` of a non-null column, and its row count as ``members``.

    For an even count, the median is the mean of the two middle values. Spark's built-in ``median``
    holds a group's values in one task's memory; this ranks them slice by slice instead. ``id_col``
    breaks ties, so that a heavily repeated value can also be split across slices.
    """
    groups = OrderedGroups.of(
        df.select(*keys, value_col, id_col), keys, [value_col, id_col]
    )
    ranked = groups.with_columns(_position=position(), members=group_sum(F.lit(1))).rows
    middle_rows = ranked.filter(
        F.abs(2 * F.col("_position") - F.col("members") - 1) <= 1
    )
    return middle_rows.groupBy(*keys, "members").agg(F.avg(value_col).alias("median"))
