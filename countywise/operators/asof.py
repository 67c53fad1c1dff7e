"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.operators.ordered import OrderedGroups, running_last
from countywise.operators.search import with_bisect_right
from countywise.operators.sizing import fits_broadcast

# Facts compress so well that file size alone does not bound their in-memory size.
MAX_BROADCAST_FACTS = 1_000_000


def asof_join(
    events: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    event_order: Sequence[str],
    fact_order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Join each event to the ``values`` of its key's latest fact at or before the event time.

    Each order lists that side's time column followed by its tie-breakers. Events with no matching
    fact or a null join key get nulls. The two sides must share no column names other than ``keys``,
    and both should be cheap to recompute. An event never matches more than one fact.
    """
    (event_time, *event_tiebreakers), (fact_time, *fact_tiebreakers) = (
        event_order,
        fact_order,
    )
    right = facts.dropna(subset=list(keys)).select(
        *keys,
        F.col(fact_time).alias("_time"),
        *fact_tiebreakers,
        F.struct(*values).alias("_fact"),
    )
    left = events.withColumn("_time", F.col(event_time))
    if fits_broadcast(facts) and (num_facts := right.count()) <= MAX_BROADCAST_FACTS:
        joined = _broadcast_asof_join(left, right, keys, fact_tiebreakers, num_facts)
    else:
        joined = _sort_merge_asof_join(
            left, right, keys, [*fact_tiebreakers, *event_tiebreakers]
        )
    return joined.select(*events.columns, "_latest.*")


def _broadcast_asof_join(
    events: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    num_facts: int,
) -> DataFrame:
    """Broadcast each key's sorted facts and binary search them, to avoid shuffling the events."""
    history = F.sort_array(F.collect_list(F.struct("_time", *tiebreakers, "_fact")))
    histories = facts.groupBy(*keys).agg(
        history["_time"].alias("_times"), history["_fact"].alias("_facts")
    )
    joined = events.join(F.broadcast(histories), list(keys), "left")
    indexed = with_bisect_right(joined, "_passed", "_times", F.col("_time"), num_facts)
    return indexed.withColumn("_latest", F.get("_facts", F.col("_passed") - 1))


def _sort_merge_asof_join(
    events: DataFrame, facts: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Union both sides, sort by time per key and forward-fill the facts, slicing skewed keys."""
    combined = events.withColumn("_is_event", F.lit(True)).unionByName(
        facts.withColumn("_is_event", F.lit(False)), allowMissingColumns=True
    )
    timeline = OrderedGroups.of(combined, keys, ["_time", "_is_event", *tiebreakers])
    return timeline.with_columns(_latest=running_last(F.col("_fact"))).rows.filter(
        "_is_event"
    )
