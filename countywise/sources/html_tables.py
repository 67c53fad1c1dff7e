"""Extract cells, column names and records from HTML tables in raw web pages.

A page's grid is a list of rectangles, one per cell regardless of its span, stored in a single row
until Spark explodes it. This avoids shuffles and defers expanding spans until their individual
slots are needed.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from countywise.functions.text import full_match
from countywise.operators.columns import with_column_no_pushdown
from countywise.sources import html_grid

TABLE_CLASS = "wikitable"
_COLUMN_CHUNK_SIZE = 4096

cloudpickle.register_pickle_by_value(html_grid)


def read_grids(
    pages: DataFrame, css_class: str = TABLE_CLASS, header_only: bool = False
) -> DataFrame:
    """Parse the first table with ``css_class`` in each page's ``html`` and add its grid columns.

    ``header`` and ``data`` hold the rectangles covering the header and data rows, top to bottom.
    ``header_rows``, ``body_rows``, ``data_rows`` and ``width`` are the grid dimensions. ``names``
    holds the header text, joined top to bottom, for each column range starting at an index in
    ``name_starts``. All are null if the page has no matching table.
    """

    @F.arrow_udf(from_arrow_type(html_grid.GRID_TYPE))
    def parse_grid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            yield from html_grid.read_tables(html, css_class, header_only)

    grids = with_column_no_pushdown(pages, "_grid", parse_grid("html")).select(
        *pages.columns, "_grid.*"
    )
    # A table without a header has a single range of unnamed columns.
    first_start = F.when(F.col("width") > 0, F.array(F.lit(0).cast("long"))).otherwise(
        F.array()
    )
    starts = F.sort_array(F.array_union(first_start, "header.left"))
    grids = with_column_no_pushdown(grids, "name_starts", starts)
    headers = F.transform(
        "name_starts", lambda start: F.array_join(_column_texts("header", start), " ")
    )
    names = F.transform(headers, lambda name: F.when(name != "", name))
    return with_column_no_pushdown(grids, "names", names)


def explode_grid_cells(grids: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per grid slot, with its ``section``, grid coordinates and ``text``."""
    cells = grids.select(
        *passthrough_cols,
        "header_rows",
        "body_rows",
        F.inline(F.concat("header", "data")),
    )
    rows = cells.withColumn(
        "row_idx", F.explode(F.sequence("top", F.col("bottom") - 1))
    )
    section = (
        F.when(F.expr("row_idx < header_rows"), "header")
        .when(F.expr("row_idx < header_rows + body_rows"), "body")
        .otherwise("footer")
    )
    return _explode_column_ranges(rows).select(
        *passthrough_cols, section.alias("section"), "row_idx", "col_idx", "text"
    )


def column_names(grids: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per column, with its flattened ``name`` and number of header ``levels``."""
    ranges = _build_column_ranges(
        F.col("name_starts"), lambda _, index: [F.get("names", index).alias("name")]
    )
    ranges_df = grids.select(
        *passthrough_cols, F.col("header_rows").alias("levels"), F.inline(ranges)
    )
    return _explode_column_ranges(ranges_df).select(
        *passthrough_cols, "col_idx", "name", "levels"
    )


def extract_typed_values(grids: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per slot below the header, cast to a number if its entire column is numeric.

    Only commas count as thousands separators, so a column of '3 220 104' or '3.220.104' stays text.
    """

    def strip_commas(text: Column) -> Column:
        return F.replace(text, F.lit(","))

    def build_fields(start: Column, _: Column) -> list[Column]:
        name_idx = (
            F.size(F.filter("name_starts", lambda name_start: name_start <= start)) - 1
        )
        return [
            F.get("names", name_idx).alias("name"),
            _column_texts("data", start).alias("texts"),
        ]

    starts = F.sort_array(F.array_union("name_starts", "data.left"))
    columns = with_column_no_pushdown(grids, "_starts", starts)
    columns = columns.select(
        *passthrough_cols,
        F.inline(_build_column_ranges(F.col("_starts"), build_fields)),
    )
    # array_min ignores the null flags of empty slots, and returns null if all slots are empty.
    numeric_flags = F.transform(
        "texts", lambda text: full_match(strip_commas(text), r"-?[0-9]+(?:\.[0-9]+)?")
    )
    columns = with_column_no_pushdown(
        columns, "is_numeric", F.array_min(numeric_flags).eqNullSafe(True)
    )
    slots = _explode_column_ranges(columns).select(
        "*", F.posexplode("texts").alias("_row", "text")
    )
    is_numeric = F.col("is_numeric")
    text = F.col("text")
    return slots.select(
        *passthrough_cols,
        (F.col("_row") + 1).alias("row_no"),
        "col_idx",
        "name",
        "is_numeric",
        F.when(~is_numeric, text).alias("text_value"),
        F.when(is_numeric, strip_commas(text).try_cast("double")).alias("number_value"),
    )


def has_headers(headers: Column) -> Column:
    """Check whether a grid has a column for every header in the ``headers`` array."""
    return F.array_size(F.array_except(headers, "names")).eqNullSafe(0)


def extract_columns_by_header(
    grids: DataFrame, headers: Mapping[str, Column]
) -> DataFrame:
    """Explode each grid into data rows, numbered by ``row_no``, and add the requested columns.

    ``headers`` maps each output column to its flattened header. For duplicate headers, the leftmost
    is used. A page with a missing header or no data rows yields one row with a null ``row_no``.
    """
    required_headers = F.array(*headers.values())
    starts = F.transform(
        required_headers,
        lambda header: F.get(
            "name_starts", F.array_position("names", header).cast("int") - 1
        ),
    )
    indexed_df = with_column_no_pushdown(grids, "_starts", starts)
    texts = [
        _column_texts("data", F.get("_starts", index)) for index in range(len(headers))
    ]
    row_type = ", ".join(f"{name}: string" for name in headers)
    table = F.when(
        has_headers(required_headers),
        F.arrays_zip(*texts).cast(f"array<struct<{row_type}>>"),
    )
    rows = indexed_df.select("*", F.posexplode_outer(table).alias("row_no", "_row"))
    columns = {name: F.col("_row")[name] for name in headers}
    records = rows.withColumns({"row_no": F.col("row_no") + 1, **columns})
    return records.drop("_starts", "_row", "header", "data")


def _column_texts(section: str, col_idx: Column) -> Column:
    """Return an array of the text at ``col_idx`` for each row in a section."""
    cells = F.filter(
        section, lambda cell: (cell.left <= col_idx) & (col_idx < cell.right)
    )
    return F.flatten(
        F.transform(
            cells, lambda cell: F.array_repeat(cell.text, cell.bottom - cell.top)
        )
    )


def _build_column_ranges(starts: Column, build_fields) -> Column:
    """Build column ranges from sorted ``starts``, adding ``build_fields(start, index)`` to each."""

    def build_range(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), "width")
        return F.struct(
            start.alias("left"), end.alias("right"), *build_fields(start, index)
        )

    return F.transform(starts, build_range)


def _explode_column_ranges(df: DataFrame) -> DataFrame:
    """Explode ``[left, right)`` into one row per ``col_idx``, chunking to limit array size."""
    last_idx = F.col("right") - 1
    chunks = df.withColumn(
        "left", F.explode(F.sequence("left", last_idx, F.lit(_COLUMN_CHUNK_SIZE)))
    )
    col_indexes = F.sequence(
        "left", F.least(last_idx, F.col("left") + (_COLUMN_CHUNK_SIZE - 1))
    )
    return chunks.withColumn("col_idx", F.explode(col_indexes.cast("array<int>")))
