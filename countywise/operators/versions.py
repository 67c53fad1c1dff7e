"""Version histories (SCD Type 2) built from runs of equal values over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.operators import ordered


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    count_as: str,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_cols`` into one row per version.

    ``order_by`` must start with the time column. Each version has a 1-based ``version_no``,
    ``valid_from``, ``valid_to`` (the next version's start), and a row count named by ``count_as``.
    Comparisons are null-safe, and reverting to earlier values starts a new version.
    """
    state = F.struct(*tracked_cols)
    time = F.col(order_by[0]).alias("time")
    is_version_start = ~F.col("_before").eqNullSafe(state)
    is_version_end = ~F.col("_after.state").eqNullSafe(state)
    versioned = (
        ordered.OrderedGroups.of(
            df.select(*keys, *order_by, *tracked_cols), keys, order_by
        )
        .with_columns(
            _position=ordered.position(),
            _before=ordered.lag_value(state),
            _after=ordered.lead_value(F.struct(state.alias("state"), time)),
        )
        .with_columns(
            version_no=ordered.running_sum(is_version_start.cast("int")),
            _start=ordered.running_last(
                F.when(is_version_start, F.struct("_position", time))
            ),
        )
    )
    return versioned.rows.filter(is_version_end).select(
        *keys,
        F.col("version_no").cast("int"),
        *tracked_cols,
        F.col("_start.time").alias("valid_from"),
        F.col("_after.time").alias("valid_to"),
        (F.col("_position") - F.col("_start._position") + 1).alias(count_as),
    )
