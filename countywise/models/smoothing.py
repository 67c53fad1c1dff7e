"""Shrinkage of noisy small-area rates towards the county mean."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from countywise.operators.sizing import broadcast_if_small
from countywise.sources.records import (
    COUNTY_YEAR,
    REPORT_KEY,
    observed_rate,
    read_usable_reports,
)
from countywise.storage.scratch import materialize

# The relative error of the weights after a Newton step is about the square of their change.
_STEP_TOLERANCE = 1e-6
_MAX_STEPS = 100


def smoothed_area_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each area's rate towards its county mean, more strongly for smaller areas.

    The between-area variance per county and year uses the Paule and Mandel (1982) estimator.
    If sampling noise explains all differences, every area gets the county mean.
    """
    reports = materialize(read_usable_reports(spark, data_dir))
    reports = reports.withColumn("rate", observed_rate())
    fitted = reports.join(broadcast_if_small(_fit_counties(reports)), COUNTY_YEAR)
    rate = F.col("rate")
    mean = F.col("county_mean")
    variance = F.col("variance")
    weighted_avg = (variance * rate + _sampling_variance() * mean) * _weight()
    # Clamp between the observed rate and the county mean to guard against floating-point error.
    clamped = F.greatest(
        F.least(rate, mean), F.least(weighted_avg, F.greatest(rate, mean))
    )
    smoothed = F.when(variance > 0, clamped).otherwise(mean).alias("smoothed_rate")
    return fitted.select(*REPORT_KEY, "fips_county", mean, smoothed)


def _sampling_variance() -> Column:
    return F.col("pooled") / F.col("pop")


def _weight() -> Column:
    return F.try_divide(F.lit(1.0), F.col("variance") + _sampling_variance())


def _fit_counties(reports: DataFrame) -> DataFrame:
    """Estimate the between-area ``variance`` and ``county_mean`` for each county and year.

    Each Newton step updates all counties in one aggregation, so a county's areas never need to
    be gathered in a single task. Converged counties are excluded from later iterations.
    """
    pooled_rate = F.sum("cases_asd") / F.sum("pop")
    estimates = reports.groupBy(*COUNTY_YEAR).agg(
        pooled_rate.alias("pooled"),
        _initial_variance(pooled_rate).alias("variance"),
        pooled_rate.alias("county_mean"),
        ((F.count("*") > 1) & (pooled_rate > 0)).alias("moving"),
    )
    converged = []
    for _ in range(_MAX_STEPS):
        progress = Observation()
        estimates = materialize(
            estimates.observe(progress, F.count_if("moving").alias("moving"))
        )
        converged.append(estimates.filter("not moving"))
        if not progress.get["moving"]:
            return reduce(DataFrame.unionByName, converged)
        estimates = _newton_step(reports, estimates.filter("moving"))
    raise ArithmeticError(f"county variances did not converge in {_MAX_STEPS} steps")


def _initial_variance(pooled_rate: Column) -> Column:
    """Return the closed-form DerSimonian and Laird (1986) estimate of a county's variance."""
    pop = F.col("pop").cast("double")
    sum_squares = F.sum(F.col("cases_asd") * F.col("rate")) - pooled_rate * F.sum(
        "cases_asd"
    )
    excess = sum_squares - pooled_rate * (F.count("*") - 1)
    return F.greatest(
        F.try_divide(excess, F.sum(pop) - F.sum(pop * pop) / F.sum(pop)), F.lit(0.0)
    )


def _newton_step(reports: DataFrame, estimates: DataFrame) -> DataFrame:
    """Take one Newton step towards the variance at which the Q statistic equals n - 1.

    Q is the weighted sum of squared residuals. Its reciprocal is concave and nearly linear in the
    variance, so steps on 1 / Q land at or below the root and then converge quickly from below.
    """
    weight = F.col("weight")
    residual = F.col("rate") - F.col("county_mean")
    shift = F.sum(weight * residual) / F.sum(weight)
    q_stat = F.sum(weight * residual * residual) - shift * F.sum(weight * residual)
    # Per unit of variance, Q falls by `q_decrease` and the mean by `mean_decrease` / total weight.
    mean_decrease = F.sum(weight * weight * residual) - shift * F.sum(weight * weight)
    q_decrease = F.sum(weight * weight * residual * residual) - shift * (
        mean_decrease + F.sum(weight * weight * residual)
    )
    full_step = F.try_divide((q_stat / (F.count("*") - 1) - 1) * q_stat, q_decrease)
    updates = (
        reports.join(broadcast_if_small(estimates), COUNTY_YEAR)
        .withColumn("weight", _weight())
        .groupBy(*COUNTY_YEAR, "pooled", "variance", "county_mean")
        .agg(
            F.greatest(full_step, -F.col("variance")).alias("step"),
            shift.alias("shift"),
            (mean_decrease / F.sum(weight)).alias("drift"),
            F.max(weight).alias("top_weight"),
        )
    )
    return updates.selectExpr(
        *COUNTY_YEAR,
        "pooled",
        "variance + step as variance",
        # Clamp the mean: `drift` is unreliable after a large step, and an extreme mean would
        # cause precision loss in the next iteration.
        "greatest(0, least(county_mean + shift - step * drift, 1)) as county_mean",
        f"abs(step) * top_weight > {_STEP_TOLERANCE} as moving",
    )
