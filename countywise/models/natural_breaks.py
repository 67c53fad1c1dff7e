"""Natural breaks classification: map classes that minimize the within-class variance of rates."""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.operators.literals import create_literal_df
from countywise.sources.records import observed_rate, read_usable_reports
from countywise.storage.scratch import materialize

# Maximum relative gap between the classification's squared error and the optimum.
TOLERANCE = 0.05
_INITIAL_BINS = 2048
_BINS_TO_SPLIT = 16
_SUB_BINS_PER_SPLIT = 16
_MAX_REFINEMENTS = 16


def natural_break_categories(
    spark: SparkSession, data_dir: str, classes: int = 5
) -> DataFrame:
    """Compute data-driven map classes for area rates, as an alternative to the fixed categories."""
    rates = read_usable_reports(spark, data_dir).select(observed_rate())
    return natural_breaks(rates, classes)


def natural_breaks(rates: DataFrame, classes: int) -> DataFrame:
    """Split ``rate`` values in [0, 1] into ``classes`` ranges, or one per distinct value if fewer.

    Spark aggregates the rows into a few thousand narrow bins, which are then grouped optimally.
    The within-bin error bounds the possible gain from placing breaks inside a bin. The bins with
    the highest error are split and the rows re-aggregated until that bound guarantees a result
    within ``TOLERANCE`` of the optimum.
    """
    # The initial bins are narrowest near 0, where rates are dense.
    edges = np.linspace(0, 1, _INITIAL_BINS + 1) ** 2
    for refinement in range(_MAX_REFINEMENTS):
        if refinement == 1:
            rates = materialize(rates)
        bins = _summarize_bins(rates, edges)
        count, mean, low, high, sse = bins.T
        starts, between_sse = _best_grouping(count, mean, min(classes, len(bins)))
        within_sse = sse.sum()
        lower_bound = max(np.sqrt(between_sse) - np.sqrt(within_sse), 0) ** 2
        if between_sse + within_sse <= (1 + TOLERANCE) * lower_bound:
            return _describe(rates.sparkSession, np.split(bins, starts)[1:])
        to_split = np.argsort(sse)[-_BINS_TO_SPLIT:]
        edges = np.union1d(
            low, np.linspace(low[to_split], high[to_split], _SUB_BINS_PER_SPLIT + 1)
        )
    raise ArithmeticError("the rates lie too close together to be classed")


def _summarize_bins(rates: DataFrame, edges: np.ndarray) -> np.ndarray:
    """Return the count, mean, min, max and sum of squared errors (SSE) of each non-empty bin."""
    splits = [-np.inf, *edges.tolist(), np.inf]
    binned = Bucketizer(splits=splits, inputCol="rate", outputCol="bin").transform(
        rates
    )
    has_variance = F.min("rate") < F.max("rate")
    bins = binned.groupBy("bin").agg(
        F.count("*"),
        F.when(has_variance, F.avg("rate")).otherwise(F.min("rate")),
        F.min("rate"),
        F.max("rate"),
        F.when(has_variance, F.var_pop("rate") * F.count("*")).otherwise(0.0),
    )
    return np.array(sorted(bins.collect()), dtype=float).reshape(-1, 6)[:, 1:]


def _best_grouping(
    count: np.ndarray, mean: np.ndarray, classes: int
) -> tuple[list[int], float]:
    """Find each class's first bin and the SSE of the bin means, using dynamic programming."""
    num_bins = len(count)
    # cost[i, j] is the SSE of a single class covering bins [i, j).
    cost = np.full((num_bins + 1, num_bins + 1), np.inf)
    for start in range(num_bins):
        weight = count[start:]
        offset = mean[start:] - mean[start]
        sum_squares = np.cumsum(weight * offset**2)
        sums = np.cumsum(weight * offset)
        cost[start, start + 1 :] = np.maximum(
            sum_squares - sums**2 / np.cumsum(weight), 0
        )

    min_cost = np.where(np.arange(num_bins + 1) == 0, 0.0, np.inf)
    backpointers = []
    for _ in range(classes):
        totals = min_cost[:, None] + cost
        min_cost = totals.min(axis=0)
        backpointers.append(totals.argmin(axis=0))
    bounds = [num_bins]
    for best_starts in reversed(backpointers):
        bounds.insert(0, int(best_starts[bounds[0]]))
    return bounds[:-1], min_cost[num_bins]


def _describe(spark: SparkSession, classes: list[np.ndarray]) -> DataFrame:
    rows = []
    for class_no, bins in enumerate(classes, start=1):
        count, mean, low, high, _ = bins.T
        class_mean = np.clip(np.average(mean, weights=count), low[0], high[-1])
        rows.append((class_no, low[0], high[-1], class_mean, int(count.sum())))
    schema = "class_no int, min_rate double, max_rate double, mean_rate double, records bigint"
    return create_literal_df(spark, rows, schema)
