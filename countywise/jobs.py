"""Registry of the jobs available from the command line."""

from collections.abc import Callable
from inspect import isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame

from countywise.models import (
    case_counts,
    natural_breaks,
    plausibility,
    predictions,
    smoothing,
    trend_clusters,
    year_effects,
)
from countywise.plans import (
    area_rates,
    counterparts,
    drift,
    enrichment,
    estimates,
    feed_merge,
    history,
    ingestion,
    lookups,
    messages,
    prevalence,
    quality,
    rate_changes,
    reports,
    scraping,
    stages,
)
from countywise.streaming import (
    dashboards,
    dedup,
    delivery,
    landing,
    monitoring,
    screening,
    transport,
    upserts,
)

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find public functions in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


AREAS = {
    "Loading": _discover_jobs(ingestion, enrichment, feed_merge),
    "Watching the sources": _discover_jobs(scraping, drift),
    "Stored records": _discover_jobs(lookups, history, quality),
    "Reports": _discover_jobs(
        prevalence, reports, rate_changes, area_rates, counterparts, estimates
    ),
    "Streams": _discover_jobs(
        transport, landing, delivery, dedup, upserts, screening, dashboards
    ),
    "Watching the topic": _discover_jobs(monitoring, messages),
    "Models": _discover_jobs(
        case_counts, year_effects, smoothing, natural_breaks, trend_clusters
    ),
    "Predictions": _discover_jobs(predictions, plausibility),
    "Single stages": _discover_jobs(stages),
}
JOBS = {name: job for jobs in AREAS.values() for name, job in jobs.items()}


def accepts_parameter(job: Job, parameter: str) -> bool:
    return parameter in signature(job).parameters
