"""Extract state populations from the HTML tables in the ingested population pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import map_lookup
from countywise.functions.text import digits_to_long
from countywise.sources.html_tables import (
    has_headers,
    extract_columns_by_header,
    read_grids,
)
from countywise.sources.inputs import read_payloads

USA = "usa"
BRASIL = "brasil"
# For each country, the flattened headers of the two source columns and their output column names.
HEADERS = {
    USA: {
        "State or territory State or territory": "state_name",
        "Census population[8][a] July 1, 2023 (est.)": "usa_state_pop",
    },
    BRASIL: {
        "Unidade federativa": "br_state",
        "População (Estimativa 2024)[2]": "br_state_pop",
    },
}
PAGE_ORDER = ["fetched_at", "page_id"]


def read_pages(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Read the ingested population pages, optionally filtered by country."""
    pages = read_payloads(spark, data_dir, "population_pages")
    return pages.filter(F.col("country") == country) if country else pages


def read_page_populations(
    spark: SparkSession, data_dir: str, *countries: str
) -> DataFrame:
    """Read populations from all usable pages for the given countries in a single pass."""
    pages = read_pages(spark, data_dir).filter(F.col("country").isin(*countries))
    populations_df = unpack_populations(read_grids(pages), *countries).filter(
        F.col("row_no").isNotNull()
    )
    return populations_df.select(*population_columns(*countries))


def parse_pages(pages: DataFrame, country: str) -> DataFrame:
    """Add each page's parsed grid, and a rejection ``reason`` if it has no data for ``country``."""
    reason = (
        F.when(F.col("names").isNull(), "no_table")
        .when(~has_headers(F.lit(list(HEADERS[country]))), "missing_headers")
        .when(F.col("data_rows") == 0, "no_rows")
    )
    return read_grids(pages).withColumn("reason", reason)


def population_columns(*countries: str) -> list[str]:
    column_names = [name for country in countries for name in HEADERS[country].values()]
    return ["page_id", "fetched_at", "row_no", *column_names]


def unpack_populations(grids_df: DataFrame, *countries: str) -> DataFrame:
    """Explode tables with their country's headers to one row per state; other pages yield one row.

    US populations are parsed as numbers. Brazilian ones use several formats and stay raw strings.
    """
    page_country = F.col("country")
    temp_columns = ["_name", "_population"]
    headers = {
        column: map_lookup(
            page_country,
            {country: list(HEADERS[country])[index] for country in countries},
        )
        for index, column in enumerate(temp_columns)
    }
    output_columns = {
        name: F.when(page_country == country, F.col(column))
        for country in countries
        for name, column in zip(HEADERS[country].values(), temp_columns)
    }
    if USA in countries:
        output_columns["usa_state_pop"] = digits_to_long(
            F.replace(output_columns["usa_state_pop"], F.lit(","))
        )
    return (
        extract_columns_by_header(grids_df, headers)
        .withColumns(output_columns)
        .drop(*temp_columns)
    )
