"""A hierarchical model of rates over time, with a baseline per area and a trend per county.

The model is fitted in closed form from area, county and national aggregates. Empirical Bayes
shrinks each estimate towards its parent level, more strongly when there is less data. Sparse
areas therefore borrow strength from their county, and unseen areas and counties still get a rate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.functions.codes import zero_pad
from countywise.storage.scratch import materialize

# Lower bound on the between-group variance at each level, which keeps prior weights finite.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class _NationalFit:
    rate: float
    trend: float
    area_prior: float
    """The case count at which an area's own rate and its county's rate have equal weight."""
    county_prior: float
    trend_prior: float


@dataclass(frozen=True)
class AreaTrends:
    areas: DataFrame
    """Each area's sufficient statistics and the values from its latest training report."""
    counties: DataFrame
    nation: _NationalFit

    @classmethod
    def fit(cls, reports: DataFrame, before_year: int | None = None) -> "AreaTrends":
        """Fit the model on usable reports, optionally only those before ``before_year``.

        If ``before_year`` is set, ``outcome`` in ``areas`` holds each area's observed rate in that
        year. It is used only to evaluate forecasts and does not affect the fit.
        """
        areas = materialize(_area_sums(reports, before_year))
        counties = areas.groupBy(F.col("last_county").alias("fips_county")).agg(
            F.count("*").alias("members"),
            F.sum("area_cases").alias("cases"),
            F.sum("area_pop").alias("population"),
            F.sum(F.pow("area_cases", 2) / F.col("area_pop")).alias("squares"),
            F.sum("trend_score").alias("score"),
            F.sum(F.col("area_cases") * F.col("year_variance")).alias("information"),
        )
        counties = materialize(counties)
        return cls(areas, counties, _fit_nation(counties))

    def with_expected_rate(self, df: DataFrame) -> DataFrame:
        """Add ``expected_rate`` to rows with ``area_id``, ``fips_county`` and ``report_year``."""
        joined = df.join(self.areas, "area_id", "left")
        return self._predict(joined).select(*df.columns, "expected_rate")

    def project(self, year: int) -> DataFrame:
        """Return ``areas`` with each area's ``expected_rate`` in ``year``."""
        columns = {"fips_county": F.col("last_county"), "report_year": F.lit(year)}
        projected = self._predict(self.areas.withColumns(columns))
        return projected.select(*self.areas.columns, "expected_rate")

    def _predict(self, df: DataFrame) -> DataFrame:
        nation = self.nation
        trend = _shrink_to_prior(
            "score", "information", F.lit(nation.trend), nation.trend_prior
        )
        county_rate = _shrink_rate(
            "cases", "population", F.lit(nation.rate), nation.county_prior
        )
        baseline = _shrink_rate(
            "area_cases", "area_pop", F.col("county_rate"), nation.area_prior
        )
        # Convexity correction: the baseline is a multi-year mean, so it exceeds the midpoint rate.
        years = F.expr(
            "coalesce(report_year - mean_year - trend * year_variance / 2, 0)"
        )
        growth = F.exp(F.least(F.col("trend") * years, F.lit(20.0)))
        # Safe to broadcast: there are at most 100,000 well-formed county codes.
        return (
            df.join(F.broadcast(self.counties), "fips_county", "left")
            .withColumns({"trend": trend, "county_rate": county_rate})
            .withColumn("expected_rate", F.least(baseline * growth, F.lit(1.0)))
        )


def _area_sums(reports: DataFrame, before_year: int | None) -> DataFrame:
    year = F.col("report_year").cast("double")
    cutoff_year = F.lit(before_year).cast("int")
    is_training = cutoff_year.isNull() | (year < cutoff_year)
    cases, pop = (F.when(is_training, F.col(name)) for name in ("cases_asd", "pop"))
    mean_year = F.sum(pop * year) / F.sum(pop)
    year_variance = F.sum(pop * year * year) / F.sum(pop) - mean_year * mean_year

    def get_latest(column: Column) -> Column:
        return F.max_by(column, F.when(is_training, year))

    # Keep all aggregation buffers numeric so Spark uses HashAggregate instead of SortAggregate.
    area_stats = reports.groupBy("area_id").agg(
        F.sum(cases).alias("area_cases"),
        F.sum(pop).alias("area_pop"),
        mean_year.alias("mean_year"),
        F.greatest(year_variance, F.lit(0.0)).alias("year_variance"),
        (F.sum(cases * year) - F.sum(cases) * mean_year).alias("trend_score"),
        zero_pad(get_latest(F.col("fips_county").cast("int"))).alias("last_county"),
        get_latest(cases).alias("last_cases"),
        get_latest(pop).alias("last_pop"),
        F.max(F.when(year == cutoff_year, F.col("cases_asd") / F.col("pop"))).alias(
            "outcome"
        ),
    )
    return area_stats.filter(F.col("area_pop").isNotNull())


def _fit_nation(counties: DataFrame) -> _NationalFit:
    """Estimate the national rate and trend, and each level's method-of-moments prior weight."""

    def estimate_prior_weight(
        chi_square: Column, dof: Column, total_weight: Column
    ) -> Column:
        variance = F.try_divide(chi_square - dof, total_weight)
        return 1 / F.greatest(variance, F.lit(_MIN_VARIANCE))

    cases = F.sum("cases")
    information = F.sum("information")
    rate = F.try_divide(cases, F.sum("population"))
    trend = F.try_divide(F.sum("score"), information)
    county_rate = F.col("cases") / F.col("population")
    area_chi2 = F.sum(F.try_divide("squares", county_rate)) - cases
    county_chi2 = F.try_divide(F.sum(F.col("cases") * county_rate), rate) - cases
    trend_chi2 = F.sum(F.try_divide(F.pow("score", 2), "information")) - trend * F.sum(
        "score"
    )
    fitted = counties.agg(
        F.coalesce(rate, F.lit(0.0)),
        F.coalesce(trend, F.lit(0.0)),
        estimate_prior_weight(area_chi2, F.sum("members") - F.count("*"), cases),
        estimate_prior_weight(county_chi2, F.count("*") - 1, cases),
        estimate_prior_weight(trend_chi2, F.count("*") - 1, information),
    )
    return _NationalFit(*fitted.first())


def _shrink_to_prior(
    total: str, weight: str, prior: Column, prior_weight: Column | float
) -> Column:
    """Shrink ``total / weight`` towards ``prior``, returning ``prior`` when there is no data."""
    return (F.zeroifnull(total) + prior * prior_weight) / (
        F.zeroifnull(weight) + prior_weight
    )


def _shrink_rate(cases: str, pop: str, prior: Column, prior_cases: float) -> Column:
    return F.when(
        prior > 0, _shrink_to_prior(cases, pop, prior, prior_cases / prior)
    ).otherwise(0.0)
