"""Test each model against a brute-force reference implementation or held-out data."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from countywise.models import newton
from countywise.models.case_counts import case_count_model
from countywise.models.natural_breaks import natural_break_categories, natural_breaks
from countywise.models.plausibility import implausible_count_scores
from countywise.models.predictions import (
    impute_missing_cases,
    next_year_category_forecast,
)
from countywise.models.smoothing import smoothed_area_rates
from countywise.models.trend_clusters import county_trend_clusters
from countywise.models.year_effects import area_year_effects
from countywise.operators.literals import create_literal_df
from countywise.sources.synthetic import generate_synthetic_counts
from tests.support import assert_same_rows, read_rows, run_named_statement, to_tuples

KEY_COLUMNS = ["area_id", "report_year"]
CATEGORIES = np.array(["<1%", "1-5%", ">5%"])


def read_usable_reports(data_dir: str) -> pd.DataFrame:
    return run_named_statement(data_dir, "usable_reports").to_pandas()


def add_reports(inputs, reports, county: str = "01001") -> None:
    columns = [*KEY_COLUMNS, "cases_asd", "pop"]
    inputs.add(
        "county_records",
        [dict(zip(columns, row), fips_county=county) for row in reports],
    )


def smooth_rates_by_bisection(reports: pd.DataFrame):
    for (county, year), group in reports.groupby(["fips_county", "report_year"]):
        rate = group["rate"].to_numpy()
        pop = group["pop"].to_numpy()
        pooled_rate = (rate * pop).sum() / pop.sum()
        low = 0.0
        high = 1.0
        mean = pooled_rate
        smoothed_rates = [pooled_rate] * len(rate)
        for _ in range(90 if pooled_rate and len(rate) > 1 else 0):
            variance = (low + high) / 2
            weight = 1 / (variance + pooled_rate / pop)
            mean = weight @ rate / weight.sum()
            smoothed_rates = weight * (variance * rate + pooled_rate / pop * mean)
            too_low = weight @ (rate - mean) ** 2 > len(rate) - 1
            low, high = (variance, high) if too_low else (low, variance)
        for area, smoothed_rate in zip(group["area_id"], smoothed_rates):
            yield area, int(year), county, mean, smoothed_rate


def test_smoothed_rates_match_per_county_bisection(spark, sample_dir, inputs):
    inputs.add("county_records", read_rows(sample_dir, "county_records"))
    add_reports(inputs, [(1, 2020, 0, 10), (2, 2020, 0, 99)], "98001")
    add_reports(inputs, [(3, 2020, 5, 100), (4, 2020, 50, 1000)], "98003")
    add_reports(
        inputs, [(5, 2020, 1, 1), (6, 2020, 0, 10**9), (7, 2020, 900, 10**9)], "98005"
    )
    expected = smooth_rates_by_bisection(read_usable_reports(inputs.path))
    assert_same_rows(smoothed_area_rates(spark, inputs.path), expected, tolerance=1e-9)


def test_smoothing_converges_with_extreme_population_ratios(spark, inputs):
    rng = np.random.default_rng(7)
    pops = (10 ** rng.integers(0, 10, 900)).tolist()
    rates = rng.choice([0, 1e-6, 0.02, 0.021, 0.5, 1], len(pops))
    reports = [
        {
            "area_id": n,
            "fips_county": f"{n // 3:05d}",
            "cases_asd": int(rate * pop),
            "pop": pop,
        }
        for n, (rate, pop) in enumerate(zip(rates, pops))
    ]
    inputs.add(
        "county_records", [{**report, "report_year": 2020} for report in reports]
    )
    expected = smooth_rates_by_bisection(read_usable_reports(inputs.path))
    assert_same_rows(smoothed_area_rates(spark, inputs.path), expected, tolerance=1e-9)


def squared_error(values: np.ndarray) -> float:
    return ((values - values.mean(axis=0)) ** 2).sum()


def validate_and_score_classes(classes_df, rates: np.ndarray) -> float:
    """Assert that the classes partition ``rates`` and return the within-class sum of squares."""
    rows = sorted(to_tuples(classes_df))
    members = [rates[(low <= rates) & (rates <= high)] for _, low, high, _, _ in rows]
    assert np.array_equal(np.concatenate(members), rates)
    assert rows == [
        (class_id, part[0], part[-1], pytest.approx(part.mean()), len(part))
        for class_id, part in enumerate(members, start=1)
    ]
    return sum(squared_error(part - part[0]) for part in members)


@pytest.mark.parametrize(
    "values",
    [
        [0.25] * 3,
        [0.0, 0.0, 1.0, 0.3, 0.3 + 1e-16],
        [0.02 + 1e-9 * step**2 for step in range(14)] + [0.9] * 50,
        np.random.default_rng(5).lognormal(-4, 0.6, 16).tolist(),
    ],
    ids=["one rate", "four rates", "all in one bin", "spread out"],
)
def test_natural_breaks_are_near_optimal(spark, values):
    rates = np.sort(values)
    candidate_breaks = np.flatnonzero(np.diff(rates)) + 1
    min_error = min(
        sum(squared_error(part - part[0]) for part in np.split(rates, breaks))
        for breaks in combinations(candidate_breaks, min(4, len(candidate_breaks)))
    )
    classes_df = natural_breaks(create_literal_df(spark, zip(values), "rate double"), 5)
    assert classes_df.count() == min(5, len(candidate_breaks) + 1)
    assert validate_and_score_classes(classes_df, rates) <= 1.05 * min_error


def test_natural_breaks_outperform_quintiles_on_sample(spark, sample_dir):
    rates = np.sort(read_usable_reports(sample_dir)["rate"])
    error = validate_and_score_classes(
        natural_break_categories(spark, sample_dir), rates
    )
    assert error < 0.6 * sum(map(squared_error, np.array_split(rates, 5)))


def test_year_effects_match_iterative_proportional_fitting(spark, data_dir):
    reports = read_usable_reports(data_dir)
    fitted = reports["pop"].to_numpy(float)
    for group in [pd.factorize(reports[name])[0] for name in KEY_COLUMNS] * 200:
        target_sums = np.bincount(group, reports["cases_asd"])
        fitted_sums = np.bincount(group, fitted)
        fitted *= (target_sums / np.maximum(fitted_sums, 1e-300))[group]
    expected = (
        reports[[*KEY_COLUMNS, "cases_asd", "pop"]]
        .assign(fitted=fitted)
        .itertuples(index=False)
    )
    assert_same_rows(area_year_effects(spark, data_dir), expected, tolerance=1e-9)


def test_year_effects_handle_many_years(spark, inputs):
    # Each area links two consecutive years, so the model is saturated and fits the counts exactly.
    expected = [
        (area, year, cases, 100, float(cases))
        for area in range(1200)
        for year, cases in [(area, 5 + area % 2), (area + 1, 6 - area % 2)]
    ]
    add_reports(inputs, expected)
    assert_same_rows(area_year_effects(spark, inputs.path), expected, tolerance=1e-9)


def test_year_effects_return_limit_when_no_finite_fit_exists(spark, inputs):
    expected = [
        # Area 2 has no cases in 2019, and area 1 alone accounts for that year's total.
        (1, 2019, 7, 100, 7.0),
        (2, 2019, 0, 100, 0.0),
        (2, 2020, 1, 100, 2.0),
        (2, 2021, 5, 100, 4.0),
        (3, 2020, 3, 100, 2.0),
        (3, 2021, 3, 100, 4.0),
        # A year and an area with zero cases.
        (3, 2022, 0, 100, 0.0),
        (4, 2021, 0, 100, 0.0),
        # Years that share no area with the others and whose counts differ by a factor of 1e6.
        (5, 1990, 1, 10**6, 1.0),
        (5, 1991, 10**6, 10**6, 1e6),
    ]
    add_reports(inputs, expected)
    assert_same_rows(area_year_effects(spark, inputs.path), expected, tolerance=1e-9)


def test_count_model_matches_dense_poisson_regression(spark, sample_dir, inputs):
    inputs.add("county_records", read_rows(sample_dir, "county_records"))
    add_reports(inputs, [(1, 2020, 0, 500)], "98001")
    reports = read_usable_reports(sample_dir)
    design = pd.get_dummies(reports["fips_state"], prefix="state", dtype=float)
    record_counts = [*design.sum().astype(int), len(reports), len(reports)]
    coefs = np.append(np.full(design.shape[1], -4.0), [0, 0])
    design = design.assign(
        year=reports["report_year"] - 2020, log_pop=np.log(reports["pop"] / 1e4)
    )
    matrix = design.to_numpy()
    for _ in range(30):
        mean = reports["pop"].to_numpy() * np.exp(matrix @ coefs)
        coefs += np.linalg.solve(
            matrix.T * mean @ matrix, matrix.T @ (reports["cases_asd"] - mean)
        )
    expected = zip(design.columns, np.exp(coefs), record_counts)
    assert_same_rows(case_count_model(spark, inputs.path), expected, tolerance=1e-9)


def test_count_model_returns_null_factors_for_single_year(spark, inputs):
    add_reports(inputs, [(1, 2017, 3, 500), (2, 2017, 9, 700)])
    expected = [(term, None, 2) for term in ("state_01", "year", "log_pop")]
    assert_same_rows(case_count_model(spark, inputs.path), expected)


def test_newton_raises_on_non_convergence():
    constant_evaluation = newton.Evaluation(0.0, np.ones(1), np.eye(1))
    with pytest.raises(newton.NoConvergenceError):
        newton.maximize(lambda _: constant_evaluation, np.zeros(1))


def test_newton_backtracks_on_overshoot():
    def evaluate(point):
        x = point[0] - 1
        curvature = np.array([[1 / math.cosh(x) ** 2]])
        return newton.Evaluation(
            -math.log(math.cosh(x)), np.array([-math.tanh(x)]), curvature
        )

    assert newton.maximize(evaluate, np.array([5.4])) == pytest.approx([1])


def test_imputation_is_accurate_without_holdout_leakage(spark, data_dir, inputs):
    imputed_df = impute_missing_cases(spark, data_dir)
    reports = read_usable_reports(data_dir)
    predicted = imputed_df.toPandas()
    training = reports[reports["store_id"] % 10 != 0]
    held_out = reports.merge(predicted, on=[*KEY_COLUMNS, "pop"])
    assert set(held_out["row_role"]) == {"held_out"}
    assert len(held_out) == len(reports) - len(training)
    missing = (
        run_named_statement(data_dir, "current_reports")
        .to_pandas()
        .query("cases_asd.isna() and pop > 0")
    )
    has_valid_fips = missing["fips_county"].str.fullmatch("[0-9]{5}", na=False)
    assert (predicted["row_role"] == "missing").sum() == has_valid_fips.sum()
    assert predicted["predicted_cases"].between(0, predicted["pop"]).all()

    baseline = held_out["pop"] * training["cases_asd"].sum() / training["pop"].sum()
    estimates = (held_out["predicted_cases"], baseline)
    errors = [(held_out["cases_asd"] - estimate).abs().sum() for estimate in estimates]
    assert errors[0] < 0.25 * errors[1]

    masked_records = [
        (
            {**r, "prevalence_asd": 1.0, "cases_asd": 0}
            if r["store_id"] in held_out_ids
            else r
        )
        for held_out_ids in [set(held_out["store_id"])]
        for r in read_rows(data_dir, "county_records")
    ]
    inputs.add("county_records", reversed(masked_records))
    assert_same_rows(impute_missing_cases(spark, inputs.path), imputed_df, tolerance=0)


def test_imputation_uses_national_rate_for_unseen_area_and_county(spark, inputs):
    add_reports(inputs, [(1, 2020, 20, 1000)])
    add_reports(inputs, [(2, 2022, None, 500)], "02001")
    assert to_tuples(impute_missing_cases(spark, inputs.path)) == [
        (2, 2022, "missing", 500, 10.0)
    ]


def test_forecast_outperforms_persistence_without_target_leakage(
    spark, data_dir, inputs
):
    forecast_df = next_year_category_forecast(spark, data_dir)
    reports = read_usable_reports(data_dir).sort_values("report_year")
    reports["category"] = CATEGORIES[np.digitize(reports["rate"], [0.01, 0.05])]
    last_by_area, actual_by_area = (
        dict(zip(part["area_id"], part["category"]))
        for part in (
            reports.query("report_year < 2023"),
            reports.query("report_year == 2023"),
        )
    )
    assert_same_rows(
        forecast_df.select("area_id", "last_category", "actual_category"),
        [
            (area, category, actual_by_area.get(area))
            for area, category in last_by_area.items()
        ],
    )

    labeled = forecast_df.dropna().toPandas()
    probabilities = labeled[["p_low", "p_middle", "p_high"]].to_numpy()
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(
        1, abs=1e-12
    )
    outcome, persistence = (
        (labeled[[name]].to_numpy() == CATEGORIES) * 1.0
        for name in ("actual_category", "last_category")
    )
    assert ((probabilities - outcome) ** 2).sum() < 0.75 * (
        (persistence - outcome) ** 2
    ).sum()

    history = [
        r for r in read_rows(data_dir, "county_records") if r["report_year"] != 2023
    ]
    inputs.add("county_records", reversed(history))
    no_target_df = next_year_category_forecast(spark, inputs.path)
    assert_same_rows(
        no_target_df.drop("actual_category"),
        forecast_df.drop("actual_category"),
        tolerance=0,
    )


def test_trend_clusters_have_lower_inertia_than_growth_quartiles(spark, data_dir):
    totals = run_named_statement(data_dir, "county_year_totals").to_pandas()
    totals["value"] = np.log((totals["cases"] + 0.5) / totals["population"])
    values = totals.pivot(
        index="fips_county", columns="report_year", values="value"
    ).dropna()
    centered = values.sub(values.mean(axis=1), axis=0).to_numpy()
    growth = np.exp(values[2023] - values[2016]).to_numpy()

    counties, actual_growth, clusters = zip(
        *sorted(to_tuples(county_trend_clusters(spark, data_dir)))
    )
    assert list(counties) == list(values.index) and actual_growth == pytest.approx(
        growth
    )
    masks = [np.equal(clusters, cluster_id) for cluster_id in (1, 2, 3, 4)]
    assert (np.diff([growth[mask].mean() for mask in masks]) > 0).all()
    quartiles = np.array_split(centered[np.argsort(growth)], 4)
    assert sum(squared_error(centered[m]) for m in masks) < sum(
        map(squared_error, quartiles)
    )


def test_trend_clusters_ignore_baseline_rate(spark, inputs):
    slopes = [-0.3] * 6 + [-0.1] * 3 + [0.1] * 2 + [0.3] * 4
    for area, slope in enumerate(slopes, start=1):
        cases = [round(1000 * area * math.exp(slope * year)) for year in range(8)]
        add_reports(
            inputs, [(area, 2016 + y, cases[y], 10**7) for y in range(8)], f"{area:05d}"
        )
    clusters = [
        row[2] for row in sorted(to_tuples(county_trend_clusters(spark, inputs.path)))
    ]
    assert clusters == [1] * 6 + [2] * 3 + [3] * 2 + [4] * 4


def test_scores_detect_test_traffic_and_entry_errors(spark, sample_dir, inputs):
    """Train on the years before 2023 and score counts derived from the 2023 reports."""
    records = read_rows(sample_dir, "county_records")
    inputs.add(
        "county_records",
        [record for record in records if record["report_year"] != 2023],
    )
    observed = read_usable_reports(sample_dir).query(
        "report_year == 2023 and cases_asd >= 20"
    )
    observed = observed[["fips_county", "cases_asd", "pop"]].astype(int)
    counts_by_label = {
        "usual": observed,
        "entry_error": observed.assign(pop=observed["pop"] * 100),
        "impossible": observed.rename(columns={"cases_asd": "pop", "pop": "cases_asd"}),
        "incomplete": observed.drop(columns="pop"),
        "test_traffic": generate_synthetic_counts(spark, 1000).toPandas()[
            observed.columns
        ],
    }
    for counts in counts_by_label.values():
        inputs.add("county_counts", counts.to_dict("records"))

    scored = implausible_count_scores(spark, inputs.path).orderBy("count_id").toPandas()
    scored["kind"] = [
        label for label, counts in counts_by_label.items() for _ in range(len(counts))
    ]
    recall = (scored["verdict"] == scored["kind"]).groupby(scored["kind"]).mean()
    assert recall["usual"] > 0.99 and recall.min() > 0.95
    scores = scored.groupby("kind")["score"].mean()
    assert scores["usual"] < 0.02 and scores.drop("usual").min() > 0.8
