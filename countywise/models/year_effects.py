"""Fit expected cases from a fixed effect per area and a nationwide effect per year.

Given the year effects, an area's cases are allocated across its years in proportion to population
times effect. The area effects therefore never need to be stored or joined: Newton's method runs on
the year effects, and each iteration is one scan of a table with one row per area. Sums are stored
only for pairs of years that co-occur in an area, so there is no limit on the number of years.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.models.newton import Evaluation, maximize
from countywise.models.sparse import (
    SparseMatrix,
    solve_symmetric,
    strongly_connected_components,
)
from countywise.sources.records import read_usable_reports
from countywise.storage.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_BATCH_SIZE = 2**20
# Sentinel row indexes for summing the gradient and log-likelihood alongside the year pairs.
_GRADIENT, _LIKELIHOOD = -1, -2


class _Reports(NamedTuple):
    """Reports for a batch of areas, sorted by ``area``. Area and year indexes are 0-based."""

    area: np.ndarray
    year: np.ndarray
    cases: np.ndarray
    pop: np.ndarray

    @classmethod
    def of(cls, areas: pa.RecordBatch, years: np.ndarray) -> "_Reports":
        year, cases, pop = (
            column.to_numpy() for column in areas["reports"].flatten().flatten()
        )
        area = areas["reports"].value_parent_indices().to_numpy()
        return cls(
            area, np.searchsorted(years, year), cases.astype(float), pop.astype(float)
        )

    def area_sum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.area, values)[self.area]

    def area_max(self, values: np.ndarray) -> np.ndarray:
        area_starts = np.flatnonzero(np.diff(self.area, prepend=-1))
        return np.maximum.reduceat(values, area_starts)[self.area]

    def shares(self, groups: np.ndarray, log_effects: np.ndarray) -> np.ndarray:
        """Return each report's share of its area's cases; 0 outside those cases' year component."""
        area_component = self.area_max(np.where(self.cases > 0, groups[self.year], -1))
        logits = np.where(
            groups[self.year] == area_component, log_effects[self.year], -np.inf
        )
        weights = self.pop * np.exp(logits - np.nan_to_num(self.area_max(logits)))
        return weights / np.maximum(self.area_sum(weights), 1)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        """Yield both years and ``left * right`` for each pair of an area's reports, in batches."""
        sizes = np.bincount(self.area)
        area_starts = (np.cumsum(sizes) - sizes)[self.area]
        nonzero_idx = np.flatnonzero(left)
        batch_ids = np.cumsum(sizes[self.area[nonzero_idx]]) // _PAIR_BATCH_SIZE
        for report_idx in np.split(nonzero_idx, np.flatnonzero(np.diff(batch_ids)) + 1):
            counts = sizes[self.area[report_idx]]
            left_idx = np.repeat(report_idx, counts)
            offsets = area_starts[report_idx] - (np.cumsum(counts) - counts)
            right_idx = np.arange(len(left_idx)) + np.repeat(offsets, counts)
            yield self.year[left_idx], self.year[right_idx], left[left_idx] * right[
                right_idx
            ]


@dataclass(frozen=True)
class _Panel:
    """Panel data with one ``reports`` array per area, and its sorted distinct years."""

    areas: DataFrame
    years: np.ndarray

    @classmethod
    def of(cls, reports: DataFrame) -> "_Panel":
        # An area has one current report per year, which bounds the size of the collected array.
        report = F.struct("report_year", "cases_asd", "pop")
        areas = materialize(
            reports.groupBy("area_id").agg(F.collect_list(report).alias("reports"))
        )
        years = areas.select(F.explode("reports.report_year")).distinct().toArrow()
        return cls(areas, np.sort(years[0].to_numpy()))

    def total(self, cells: Callable[[_Reports], Iterator[tuple]]) -> SparseMatrix:
        """Sum the ``(rows, columns, values)`` from ``cells`` over all areas, dropping zero sums."""
        aggregate_entries = partial(_aggregate_matrix_entries, self.years, cells)
        sums = self.areas.select("reports").mapInArrow(
            aggregate_entries, "row long, column long, value double"
        )
        sums = (
            sums.groupBy("row", "column")
            .agg(F.sum("value").alias("value"))
            .filter("value != 0")
        )
        return SparseMatrix(*(column.to_numpy() for column in sums.toArrow().columns))


def area_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``fitted_cases`` for each usable report, matching the observed area and year totals.

    Unlike crude yearly rates, the fit is not biased by areas entering or leaving the panel.
    """
    panel = _Panel.of(read_usable_reports(spark, data_dir))
    groups = _find_year_components(panel)
    return panel.areas.mapInArrow(
        partial(
            _compute_fitted_cases, panel.years, groups, _fit_log_effects(panel, groups)
        ),
        "area_id bigint, report_year int, cases_asd bigint, pop bigint, fitted_cases double",
    )


def _find_year_components(panel: _Panel) -> np.ndarray:
    """Label each year with the index of a reference year in its strongly connected component.

    There is an edge from year A to year B if some area has cases in A and a report in B, so fitted
    cases can shift from A to B. Without a path back, the yearly totals rule out that shift, and the
    fit only approaches them as the ratio of the effects diverges. Ratios are finite within a
    component, and fitting each component separately gives this limit exactly.
    """
    adjacency = panel.total(
        lambda reports: reports.pairs(np.sign(reports.cases), np.sign(reports.pop))
    )
    return strongly_connected_components(adjacency, len(panel.years))


def _fit_log_effects(panel: _Panel, groups: np.ndarray) -> np.ndarray:
    """Fit the log year effects, fixing each component's reference year at 0."""
    is_free = groups != np.arange(len(groups))

    def evaluate(log_effects: np.ndarray) -> Evaluation:
        rows, columns, values = panel.total(
            partial(_compute_derivatives, groups, log_effects)
        )
        gradient_mask = (rows == _GRADIENT) & is_free[columns]
        gradient = np.bincount(
            columns[gradient_mask], values[gradient_mask], len(groups)
        )
        matrix_mask = (rows >= 0) & is_free[rows] & is_free[columns]
        information = SparseMatrix(
            rows[matrix_mask], columns[matrix_mask], values[matrix_mask]
        )
        return Evaluation(values[rows == _LIKELIHOOD].sum(), gradient, information)

    initial_guess = np.zeros(len(groups))
    return (
        maximize(evaluate, initial_guess, solve_symmetric)
        if is_free.any()
        else initial_guess
    )


def _compute_derivatives(
    groups: np.ndarray, log_effects: np.ndarray, reports: _Reports
) -> Iterator[tuple]:
    year = reports.year
    cases = reports.cases
    shares = reports.shares(groups, log_effects)
    fitted = shares * reports.area_sum(cases)
    yield np.full_like(year, _LIKELIHOOD), year, cases * np.log(
        np.where(cases > 0, shares, 1)
    )
    yield np.full_like(year, _GRADIENT), year, cases - fitted
    yield year, year, fitted
    yield from reports.pairs(-fitted, shares)


def _aggregate_matrix_entries(
    years: np.ndarray, cells, batches
) -> Iterator[pa.RecordBatch]:
    names = ["row", "column", "value"]
    for batch in batches:
        for entries in cells(_Reports.of(batch, years)):
            grouped = pa.table(list(entries), names).group_by(
                names[:2], use_threads=False
            )
            yield from grouped.aggregate([("value", "sum")]).rename_columns(
                names
            ).to_batches()


def _compute_fitted_cases(
    years: np.ndarray, groups: np.ndarray, log_effects: np.ndarray, batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = _Reports.of(batch, years)
        fitted = reports.shares(groups, log_effects) * reports.area_sum(reports.cases)
        flattened = pa.RecordBatch.from_struct_array(batch["reports"].flatten())
        flattened = flattened.add_column(
            0, "area_id", batch["area_id"].take(reports.area)
        )
        yield flattened.append_column("fitted_cases", pa.array(fitted))
