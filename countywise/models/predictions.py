"""Imputation of missing counts and category forecasts, both based on the area trends model.

Results are rounded because distributed floating-point sums depend on summation order.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.rates import (
    CATEGORY_BOUNDS,
    CATEGORY_LABELS,
    rate_category,
    round_exact,
)
from countywise.models.area_trends import AreaTrends
from countywise.session import run_concurrently
from countywise.sources import records
from countywise.storage.scratch import materialize

# Candidate relative forecast errors on the square-root scale. The backtest selects one.
_MODEL_ERRORS = (0.01, 0.02, 0.04, 0.06, 0.1, 0.2, 0.4)
_DEFAULT_MODEL_ERROR = 0.1
_PROBABILITIES = ("p_low", "p_middle", "p_high")
_PROBABILITY_SCALE = 1e6


def impute_missing_cases(
    spark: SparkSession, data_dir: str, hold_out_one_in: int = 10
) -> DataFrame:
    """Predict cases for reports with a missing count, and for held-out reports as validation.

    A report with known cases is held out if its ``store_id`` is divisible by ``hold_out_one_in``.
    The model is trained only on the remaining counts and never uses the published rates.
    """
    role = (
        F.when(F.col("cases_asd").isNull(), "missing")
        .when(~records.has_valid_counts(), "impossible")
        .when(F.col("store_id") % hold_out_one_in == 0, "held_out")
        .otherwise("training")
    )
    reports = materialize(
        records.read_current_reports(
            spark, data_dir, "store_id", *records.REPORT_VALUE_COLUMNS
        )
        .filter(records.has_county_code() & (F.col("pop") > 0))
        .select(
            *records.REPORT_KEY, *records.REPORT_VALUE_COLUMNS, role.alias("row_role")
        )
    )
    model = AreaTrends.fit(reports.filter("row_role = 'training'"))
    scored = model.with_expected_rate(
        reports.filter("row_role in ('missing', 'held_out')")
    )
    predicted = round_exact(F.col("expected_rate") * F.col("pop"), 3).alias(
        "predicted_cases"
    )
    return scored.select(*records.REPORT_KEY, "row_role", "pop", predicted)


def next_year_category_forecast(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Forecast each area's three map category probabilities in ``year`` from earlier years only.

    Uncertainty beyond sampling noise is calibrated by backtesting on the previous year.
    ``actual_category`` is included for evaluation and does not affect the forecast.
    """
    reports = materialize(records.read_usable_reports(spark, data_dir))
    backtest, forecast = run_concurrently(
        spark,
        [partial(_forecast, reports, target_year) for target_year in (year - 1, year)],
    )
    probabilities = _category_probabilities(F.lit(_best_model_error(backtest)))
    return forecast.select(
        "area_id",
        rate_category(F.col("last_cases") / F.col("last_pop")).alias("last_category"),
        *[
            probability.alias(name)
            for probability, name in zip(probabilities, _PROBABILITIES)
        ],
        "actual_category",
    )


def _forecast(reports: DataFrame, year: int) -> DataFrame:
    projected = AreaTrends.fit(reports, before_year=year).project(year)
    return projected.withColumn("actual_category", rate_category(F.col("outcome")))


def _category_probabilities(model_error: Column) -> list[Column]:
    """Return each category's probability, assuming a logistic distribution for sqrt(rate).

    On that scale, the sampling variance of a rate depends only on the population size.
    """
    mean = F.sqrt("expected_rate")
    sampling_variance = (1 / F.col("last_pop") + 1 / F.col("area_pop")) / 4
    scale = F.sqrt(3 * (sampling_variance + F.pow(model_error * mean, 2))) / math.pi
    odds_above = [F.exp((mean - math.sqrt(bound)) / scale) for bound in CATEGORY_BOUNDS]
    cdf = [
        F.rint(_PROBABILITY_SCALE / (1 + odds)) / _PROBABILITY_SCALE
        for odds in odds_above
    ]
    return [upper - lower for lower, upper in zip([0.0, *cdf], [*cdf, 1.0])]


def _best_model_error(backtest: DataFrame) -> float:
    """Select the candidate model error with the lowest Brier score on the backtest."""
    probabilities = _category_probabilities(F.col("model_error"))
    squared_error = sum(
        F.pow(probability - (F.col("actual_category") == label).cast("int"), 2)
        for probability, label in zip(probabilities, CATEGORY_LABELS)
    )
    scores = (
        backtest.dropna(subset="actual_category")
        .withColumn("model_error", F.explode(F.lit(list(_MODEL_ERRORS))))
        .groupBy("model_error")
        .agg(F.round(F.avg(squared_error), 9).alias("score"))
        .select("score", "model_error")
        .collect()
    )
    return min(scores).model_error if scores else _DEFAULT_MODEL_ERROR
