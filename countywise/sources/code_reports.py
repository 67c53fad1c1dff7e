"""Parse plain-text code reports, which have state and county sections of 'code name' lines.

Sections and entries are extracted from each report's array of lines, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.functions.arrays import first_index
from countywise.functions.text import collapse_spaces, split_lines
from countywise.operators.columns import with_column_no_pushdown

# Section headings. Whitespace is significant.
STATE_MARKER = "state-level    place"
COUNTY_MARKER = "county-level      place"
REPORT_ORDER = ["fetched_at", "report_id"]
STATE_COLUMNS = ["report_id", "fetched_at", "line_no", "fips_code", "state_name"]


def with_section(reports: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``section``: the lines of ``text`` between two markers, with 1-based line numbers.

    Lines containing ``start`` are excluded as headings, even if they also contain ``end``. Parsing
    stops at the first other line containing ``end``, even if it precedes the start marker. Without
    an end marker, the section extends to the last line. Without a start marker, it is null.
    """
    lines = F.col("_lines")
    start_idx = first_index(lines, lambda line: line.contains(start))
    end_idx = F.coalesce(_find_section_end(lines, start, end), F.size(lines))
    content_lines = F.filter("section", lambda entry: ~entry["line"].contains(start))
    return _with_section_between(reports, start_idx, end_idx).withColumn(
        "section", content_lines
    )


def with_remainder(reports: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``section``: all lines after the end marker at which ``with_section`` stops."""
    lines = F.col("_lines")
    return _with_section_between(
        reports, _find_section_end(lines, start, end), F.size(lines)
    )


def parse_code_name_entries(
    lines: DataFrame, code_col: str, name_col: str
) -> DataFrame:
    """Split each ``line`` into a code and a name. Lines with fewer than two tokens are dropped."""
    line = F.col("line")
    entries = with_column_no_pushdown(lines, "line", collapse_spaces(line)).filter(
        _is_entry(line)
    )
    return entries.withColumns(
        {code_col: _extract_code(line), name_col: _extract_name(line)}
    ).drop("line")


def parse_reports(reports: DataFrame) -> DataFrame:
    """Add each report's state section ``entries``, and a rejection ``reason`` if it has none."""
    reason = (
        F.when(F.col("text").isNull(), "no_text")
        .when(F.col("entries").isNull(), "no_state_section")
        .when(F.size("entries") == 0, "empty_state_section")
    )
    sections = with_section(reports, STATE_MARKER, COUNTY_MARKER)
    return _with_entries(sections, "fips_code", "state_name").withColumn(
        "reason", reason
    )


def unpack_state_entries(parsed: DataFrame) -> DataFrame:
    """Explode parsed entries into rows with ``STATE_COLUMNS``. Rejected reports yield one row."""
    return parsed.select("*", F.inline_outer("entries")).drop("entries")


def extract_state_codes(reports: DataFrame) -> DataFrame:
    """Return the last ``state_name`` per report and ``fips_code``. Subheaders parse as codes."""
    return _deduplicate_entries(parse_reports(reports), "fips_code")


def listed_counties(reports: DataFrame) -> DataFrame:
    """Return the last ``county_name`` per report and ``fips_county``. Subheaders parse as codes."""
    sections = with_remainder(reports, STATE_MARKER, COUNTY_MARKER)
    return _deduplicate_entries(
        _with_entries(sections, "fips_county", "county_name"), "fips_county"
    )


def _is_entry(normalized_line: Column) -> Column:
    return normalized_line.contains(" ")


def _extract_code(normalized_line: Column) -> Column:
    return F.substring_index(normalized_line, " ", 1)


def _extract_name(normalized_line: Column) -> Column:
    return F.substr(normalized_line, F.instr(normalized_line, " ") + 1)


def _with_entries(sections: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Replace ``section`` with (code, line number, name) ``entries``, skipping incomplete lines."""

    def normalize_line(entry: Column) -> Column:
        return entry.withField("line", collapse_spaces(entry["line"]))

    def parse_entry(entry: Column) -> Column:
        line = entry["line"]
        line_no = entry["line_no"].alias("line_no")
        return F.struct(
            _extract_code(line).alias(code_col),
            line_no,
            _extract_name(line).alias(name_col),
        )

    lines = F.filter(
        F.transform("section", normalize_line), lambda entry: _is_entry(entry["line"])
    )
    return with_column_no_pushdown(
        sections, "entries", F.transform(lines, parse_entry)
    ).drop("section")


def _deduplicate_entries(reports: DataFrame, code_col: str) -> DataFrame:
    """Return one row per report and code, keeping the entry with the highest line number."""
    sorted_df = with_column_no_pushdown(reports, "entries", F.sort_array("entries"))
    entries = sorted_df.select("*", F.posexplode("entries").alias("_index", "_entry"))
    next_code = F.get("entries", F.col("_index") + 1)[code_col]
    deduplicated_df = entries.filter(~next_code.eqNullSafe(F.col("_entry")[code_col]))
    return deduplicated_df.select(*REPORT_ORDER, "_entry.*").drop("line_no")


def _find_section_end(lines: Column, start: str, end: str) -> Column:
    return first_index(lines, lambda line: line.contains(end) & ~line.contains(start))


def _with_section_between(
    reports: DataFrame, start_idx: Column, end_idx: Column
) -> DataFrame:
    """Add ``section``: the lines strictly between two indexes into ``_lines``."""
    lines_df = reports.withColumn("_lines", split_lines(F.col("text")))
    bounds_df = lines_df.withColumns({"_first": start_idx + 2, "_last": end_idx})
    first_line_no = F.col("_first")
    section = F.transform(
        F.slice(
            "_lines",
            first_line_no,
            F.greatest(F.col("_last") - first_line_no + 1, F.lit(0)),
        ),
        lambda line, index: F.struct(
            (first_line_no + index).alias("line_no"), line.alias("line")
        ),
    )
    return with_column_no_pushdown(bounds_df, "section", section).drop(
        "_lines", "_first", "_last"
    )
