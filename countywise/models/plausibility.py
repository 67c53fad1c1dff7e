"""Anomaly scoring of incoming counts against their county's historical rates."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import NUM_COUNTY_CODES, code_from_number
from countywise.functions.rates import round_exact
from countywise.sources.inputs import read_table
from countywise.sources.records import (
    REPORT_VALUE_COLUMNS,
    has_valid_counts,
    read_usable_reports,
)
from countywise.sources.synthetic import CODE_RANGE, POP_RANGE
from countywise.storage.scratch import materialize

SCORE_COLUMNS = ["usual_rate", "score", "verdict"]
# Prior probability of each class of incoming count.
PRIORS = {"usual": 0.94, "test_traffic": 0.05, "entry_error": 0.01}
_NEW_COUNTY_SHARE = 0.02
# The report count at which a county's own statistics and the national ones have equal weight.
_PRIOR_REPORTS = 2
# Log-scale spread of a sender's drift from the stored rates, and of data entry errors.
_DRIFT = 0.25
_ERROR_SPREAD = 3.0
_DEGREES_OF_FREEDOM = 8


def implausible_count_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every incoming count by how likely it is to be test traffic or an entry error."""
    counts = read_table(spark, data_dir, "county_counts")
    scored = score_counts(counts, read_usable_reports(spark, data_dir))
    return scored.select("count_id", *REPORT_VALUE_COLUMNS, *SCORE_COLUMNS)


def score_counts(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the county's ``usual_rate``, a ``score`` and a ``verdict`` to batch or streaming counts.

    Counts are assigned to one of three classes by Bayes' rule. A usual count has a log rate near
    its county's rates in ``reports``; an entry error has one far from them; test traffic has
    uniformly distributed codes and cases. The score is the posterior probability that the count is
    anomalous, and the verdict is the most likely class. Counts that are not a valid proportion are
    'impossible' and score 1. Those missing cases or population are 'incomplete' with a null score.
    """
    enriched = _with_expectations(counts, reports)
    log_rate, code = _log_rate(), F.col("fips_county")
    offset = log_rate - F.col("centre")
    scale = F.sqrt(F.col("variance") + _DRIFT**2 + 1 / (F.col("cases_asd") + 0.5))
    in_test_ranges = code.between(*CODE_RANGE) & F.col("pop").between(*POP_RANGE)
    num_test_codes = CODE_RANGE[1] - CODE_RANGE[0] + 1
    densities = {
        "usual": F.col("code_chance") * _student_t_density(offset, scale),
        "test_traffic": F.when(
            in_test_ranges, F.exp(log_rate) / num_test_codes
        ).otherwise(0.0),
        "entry_error": F.col("code_chance")
        * _student_t_density(offset, F.lit(_ERROR_SPREAD)),
    }
    weighted = enriched.withColumns(
        {
            name: F.when(has_valid_counts(), PRIORS[name] * densities[name])
            for name in PRIORS
        }
    )
    anomalous = F.col("test_traffic") + F.col("entry_error")
    is_complete = F.col("cases_asd").isNotNull() & F.col("pop").isNotNull()
    verdict = (
        F.when(~is_complete, "incomplete")
        .when(~has_valid_counts(), "impossible")
        .when(F.col("usual") >= anomalous, "usual")
        .when(F.col("test_traffic") >= F.col("entry_error"), "test_traffic")
        .otherwise("entry_error")
    )
    score = F.when(
        is_complete, F.coalesce(anomalous / (anomalous + F.col("usual")), F.lit(1.0))
    )
    return weighted.select(
        *counts.columns,
        F.exp("centre").alias("usual_rate"),
        score.alias("score"),
        verdict.alias("verdict"),
    ).withColumns(
        {name: round_exact(F.col(name), 6) for name in ("usual_rate", "score")}
    )


def _with_expectations(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the ``centre`` and ``variance`` of the county's log rates, and its ``code_chance``."""
    county_stats = materialize(
        reports.groupBy(F.col("fips_county").alias("code")).agg(
            F.count("*").alias("reports"),
            F.avg(_log_rate()).alias("mean"),
            F.var_pop(_log_rate()).alias("scatter"),
        )
    )
    num_counties, mean, between_var, within_var = county_stats.agg(
        F.count("*"), F.avg("mean"), F.var_pop("mean"), F.avg("scatter")
    ).first()
    if not num_counties:
        mean = math.log(0.01)
        between_var = _ERROR_SPREAD
        within_var = 0.0

    weight = F.zeroifnull(F.col("reports") / (F.col("reports") + _PRIOR_REPORTS))
    known_prob = (1 - _NEW_COUNTY_SHARE) / max(num_counties, 1)
    code = code_from_number(F.col("fips_county"))
    # Safe to broadcast: there are at most NUM_COUNTY_CODES counties.
    return counts.join(
        F.broadcast(county_stats), code == F.col("code"), "left"
    ).withColumns(
        {
            "centre": weight * F.zeroifnull("mean") + (1 - weight) * mean,
            "variance": weight * F.zeroifnull("scatter")
            + (1 - weight) * (within_var + between_var),
            "code_chance": F.when(weight > 0, known_prob).otherwise(
                _NEW_COUNTY_SHARE / NUM_COUNTY_CODES
            ),
        }
    )


def _log_rate() -> Column:
    return F.log(F.try_divide(F.col("cases_asd") + 0.5, "pop"))


def _student_t_density(offset: Column, scale: Column) -> Column:
    dof = _DEGREES_OF_FREEDOM
    normalizer = (
        math.gamma((dof + 1) / 2) / math.gamma(dof / 2) / math.sqrt(dof * math.pi)
    )
    return (
        normalizer / scale * F.pow(1 + F.pow(offset / scale, 2) / dof, -(dof + 1) / 2)
    )
