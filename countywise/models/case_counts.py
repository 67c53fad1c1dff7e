"""A Poisson model of case counts by state, year and area size."""

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import state_prefix
from countywise.models.newton import Evaluation, NoMaximumError, maximize
from countywise.sources.records import read_usable_reports
from countywise.storage.scratch import materialize

log = logging.getLogger(__name__)

BASE_YEAR = 2020
BASE_POP = 10_000
_SLOPES = ("year", "log_pop")


def case_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's baseline rate and the rate ratios for year and log population.

    The expected cases are ``pop * exp(state + year * (report_year - 2020) + log_pop * ln(pop /
    10000))``, fitted by maximum likelihood. State intercepts have a closed form given the two
    slopes, so only the slopes are optimized, with one aggregation per iteration. States without
    cases are excluded. If the slopes are not identifiable, every ``factor`` is null.
    """
    cells = materialize(
        read_usable_reports(spark, data_dir)
        .groupBy(
            state_prefix(F.col("fips_county")).alias("state"), "report_year", "pop"
        )
        .agg(F.count("*").alias("records"), F.sum("cases_asd").alias("cases"))
        .withColumn("year", F.col("report_year").cast("double") - BASE_YEAR)
        .withColumn("log_pop", F.log(F.col("pop") / BASE_POP))
    )
    try:
        slopes = maximize(
            lambda params: _evaluate(cells, params), np.zeros(len(_SLOPES))
        )
    except NoMaximumError as error:
        log.warning("the case count model has no fit: %s", error)
        unfitted = _coefficients(cells, np.zeros(len(_SLOPES)))
        return unfitted.withColumn("factor", F.lit(None).cast("double"))
    return _coefficients(cells, slopes)


def _exposure(slopes: np.ndarray) -> Column:
    """Return a cell's expected cases before applying the state factor."""
    effect = sum(F.col(name) * float(slope) for name, slope in zip(_SLOPES, slopes))
    return F.exp(effect) * F.col("pop") * F.col("records")


def _evaluate(cells: DataFrame, slopes: np.ndarray) -> Evaluation:
    """Evaluate the profile log-likelihood at ``slopes``, maximized over the state intercepts."""
    exposure = F.col("exposure")
    features = [F.col(name) for name in _SLOPES]

    def sum_features(weight: Column) -> Column:
        return F.array(*[F.sum(weight * feature) for feature in features])

    # Safe to collect: two-digit codes allow at most 100 states.
    state_rows = (
        cells.withColumn("exposure", _exposure(slopes))
        .groupBy("state")
        .agg(
            F.sum("cases").alias("cases"),
            sum_features(F.col("cases")),
            F.sum(exposure),
            sum_features(exposure),
            F.array(*[sum_features(exposure * feature) for feature in features]),
        )
        .filter("cases > 0")
        .collect()
    )
    if not state_rows:
        raise NoMaximumError("no state has cases")
    _, cases, observed, total, feature_sums, cross_products = map(
        np.array, zip(*sorted(state_rows))
    )
    means = feature_sums / total[:, None]
    second_moments = cross_products / total[:, None, None]
    uncentred = np.tensordot(cases, second_moments, 1)
    information = uncentred - (means.T * cases) @ means
    # This check also stops the optimization when a slope diverges.
    if (np.diag(information) <= 1e-12 * np.diag(uncentred) + 1e-14 * cases.sum()).any():
        raise NoMaximumError(
            "a feature does not vary among the expected cases of any state"
        )
    return Evaluation(
        observed.sum(axis=0) @ slopes - cases @ np.log(total),
        observed.sum(axis=0) - cases @ means,
        information,
    )


def _coefficients(cells: DataFrame, slopes: np.ndarray) -> DataFrame:
    states = (
        cells.groupBy(F.concat(F.lit("state_"), "state").alias("term"))
        .agg(
            (F.sum("cases") / F.sum(_exposure(slopes))).alias("factor"),
            F.sum("records").alias("records"),
        )
        .filter("factor > 0")
    )
    factors = F.map_from_arrays(
        F.lit(list(_SLOPES)), F.lit([math.exp(slope) for slope in slopes])
    )
    totals = states.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"))
    return states.unionByName(
        totals.select(F.explode(factors).alias("term", "factor"), "records")
    )
