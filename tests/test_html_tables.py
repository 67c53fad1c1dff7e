import html
import re
import time
from functools import cache
from operator import itemgetter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countywise.plans import counterparts, drift, history, ingestion, scraping
from countywise.sources import html_grid
from countywise.sources.html_grid import read_table, read_tables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_physical_plan,
    read_rows,
    run_named_statement,
    to_tuples,
)

parsed_pages = cache(brute_force.parsed_pages)


def parse_grid(markup: str, before: str = '<table class="wikitable">') -> dict:
    """Return each section's rows of cell text, asserting that spans have no gaps or overlaps."""
    table = read_table(f"{before}{markup}</table>", "wikitable")
    rows = [[] for _ in range(table["header_rows"] + table["data_rows"])]
    for top, bottom, left, right, text in sorted(
        table["header"] + table["data"], key=itemgetter(2)
    ):
        for row in rows[top:bottom]:
            assert len(row) == left
            row += [text] * (right - left)
    assert all(len(row) == table["width"] for row in rows)
    body_start = table["header_rows"]
    footer_start = table["header_rows"] + table["body_rows"]
    return {
        "header": rows[:body_start],
        "body": rows[body_start:footer_start],
        "footer": rows[footer_start:],
    }


@pytest.mark.parametrize(
    "cell, text",
    [
        ("&nbsp;<a href='a>b'>Ark</a>ansas \n", "Arkansas"),
        ("July<br>1<BR />st<sup>&#91;8&#93;</sup>", "July 1 st[8]"),
        ('<span style="color:red; DISPLAY : None">9<span>9</span>9</span>600', "600"),
        ('<span title="display:none">shown</span>', "shown"),
        ('<img style="display:none">shown', "shown"),
        ('<p style="display:none">hidden<p>shown', "shown"),
        ("<style>td > b {}</style>a<!-- <td>b --> < c &amp;lt;", "a < c &lt;"),
        ("a<table><tr><td>b<td style='display:none'>x<td>c</table>d", "abcd"),
        (
            "<table><td><b style=display:none>x<td>a<i style=display:none>x<tr><td>b</table>",
            "ab",
        ),
        ("a</span></b>b", "ab"),
        (" <i></i> ", None),
    ],
)
def test_extracts_cell_text(cell, text):
    assert parse_grid(f"<tr><td>{cell}<td>next")["body"] == [[text, "next"]]


def test_unclosed_hidden_element_ends_at_cell_boundary():
    assert parse_grid("<tr><td><b style='display:none'>a<td>b")["body"] == [[None, "b"]]


def test_unclosed_and_unmatched_tags_parse_in_linear_time():
    start_time = time.process_time()
    assert parse_grid("<tr><td>" + "<b>x" * 50_000 + "</i>" * 50_000)["body"] == [
        ["x" * 50_000]
    ]
    assert time.process_time() - start_time < 5


def test_spans_expand_within_their_section():
    assert parse_grid(
        "<caption>x</caption><tfoot><tr><td colspan=2>sum</tfoot>"
        "<TR><TH ROWSPAN='9'>a<th colspan=\"2\">b<tr><th>c<th>d"
        "<tr><th>1<td colspan=0>2<td rowspan=3>3<tr><td rowspan=x>4<tr><th>5<th>6<th>7"
    ) == {
        "header": [["a", "b", "b", None], ["a", "c", "d", None]],
        "body": [["1", "2", "3", None], ["4", None, "3", None], ["5", "6", "3", "7"]],
        "footer": [["sum", "sum", None, None]],
    }


def test_colspan_shifts_overlapping_rowspans_in_current_row_only():
    markup = "<tr><td>a<td rowspan=3>b<td rowspan=2>c<tr><td colspan=2>d<td>e<tr><td>f"
    assert parse_grid(markup)["body"] == [
        ["a", "b", "c", None, None],
        ["d", "d", "b", "c", "e"],
        ["f", "b", None, None, None],
    ]


def test_oversized_spans_are_stored_as_one_cell_range():
    markup = (
        f"<table class=wikitable><tr><td rowspan={'9' * 5000} colspan={10**9}>a<tr><tr>"
    )
    assert read_table(markup, "wikitable")["data"] == [(0, 3, 0, 10**9, "a")]


def test_oversized_spans_preserve_records_and_cells(spark, inputs):
    state_header, population_header = brute_force.USA_HEADERS
    markup = (
        f"<table class=wikitable><tr><th>{state_header}<th colspan=1000001>wide<th>{population_header}"
        f"<tr><td rowspan={'9' * 400}>Utah<td colspan=1000001><td>3,400"
    )
    inputs.add("population_pages", [{"country": "usa", "html": markup}])
    assert to_tuples(ingestion.ingest_usa_population(spark, inputs.path)) == [
        (1, 1, "Utah", 3400)
    ]
    cell_stats_df = scraping.html_table_cells(spark, inputs.path).selectExpr(
        "count(*)", "sum(col_idx)"
    )
    assert to_tuples(cell_stats_df) == [(2 * 1_000_003, 2 * sum(range(1_000_003)))]


def test_skips_hidden_sections_rows_and_cells():
    hidden = "style='display:none'"
    assert parse_grid(
        f"<thead {hidden}><tr><th>old</thead><tr><th>State<th {hidden} rowspan=2>key<th>People"
        f"<tr><td>Utah<td>3<tr {hidden}><td>Utah<td>999<tbody {hidden}><tr><td>Ohio<tbody><td>Iowa"
    ) == {
        "header": [["State", "People"]],
        "body": [["Utah", "3"], ["Iowa", None]],
        "footer": [],
    }


def test_empty_thead_yields_no_header_rows():
    assert parse_grid("<thead></thead><tr><th>a") == {
        "header": [],
        "body": [["a"]],
        "footer": [],
    }


def test_th_rows_outside_explicit_thead_are_body_rows():
    table = parse_grid("<thead><tr><td>a</td></tr></thead><tr><th>b</th></tr>")
    assert (table["header"], table["body"]) == ([["a"]], [["b"]])


def test_parses_only_first_table_with_matching_class():
    non_matching_html = (
        '<!-- <table class="wikitable"><tr><td>comment</table> -->'
        "<script>'<table class=wikitable><tr><td>script'</script>"
        '<div class="wikitable"></div><table class="wikitable-key" data-class="wikitable"><tr><td>'
    )
    assert read_table(non_matching_html, "wikitable") is None
    matching_html = "<table class='a\twikitable'><tr><td>real</table><table class=wikitable><tr><td>second"
    assert parse_grid(matching_html, before=non_matching_html)["body"] == [["real"]]


@settings(database=None)
@given(st.lists(st.lists(st.text("ab<>&\"' é"), min_size=3, max_size=3)), st.booleans())
def test_rows_round_trip_through_html(rows, with_end_tags):
    end_tag = "</td>" if with_end_tags else ""
    markup = "".join(
        "<tr>" + "".join(f"<td>{html.escape(c)}{end_tag}" for c in row) for row in rows
    )
    assert parse_grid(markup)["body"] == [
        [" ".join(c.split()) or None for c in row] for row in rows
    ]


@settings(database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\"! a-", "td", "tr", "table", "thead", " colspan=2"])
    )
)
def test_arbitrary_markup_yields_equal_length_rows(tokens):
    rows = [row for section in parse_grid("".join(tokens)).values() for row in section]
    assert len({len(row) for row in rows}) <= 1


def test_grid_memory_is_bounded_for_large_batches():
    # Materializing all of these grids at once would take over 3 MB.
    pages = pa.array(["<table class=wikitable>" + "<tr><td>a<td>1,000" * 50] * 1000)
    baseline_bytes = pa.total_allocated_bytes()
    grids = read_tables(pages, "wikitable", header_only=False)
    assert max(pa.total_allocated_bytes() for _ in grids) - baseline_bytes < 500_000


def test_cells_and_headers_match_reference_parser(spark, data_dir):
    pages = parsed_pages(data_dir)
    cells_df = scraping.html_table_cells(spark, data_dir)
    assert get_physical_plan(cells_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        cells_df,
        [
            (page["page_id"], section, row_idx, col_idx, text)
            for page in pages
            for row_idx, (section, texts) in enumerate(page["grid"])
            for col_idx, text in enumerate(texts)
        ],
    )
    assert_same_rows(
        scraping.flatten_headers(spark, data_dir),
        [
            (p["page_id"], col_idx, name, p["levels"])
            for p in pages
            for col_idx, name in enumerate(p["names"])
        ],
    )


def test_worker_releases_cell_memory_from_previous_pages(spark, inputs, monkeypatch):
    def read_with_memory_as_footer(page, css_class):
        return read_table(
            page and f"{page}<tfoot><td>{pa.total_allocated_bytes()}", css_class
        )

    monkeypatch.setattr(html_grid, "read_table", read_with_memory_as_footer)
    tables = {
        n: f"<table class=wikitable><td>{n}<td>{'x' * 4000}"
        for n in range(1000)
        if n % 7
    }
    inputs.add(
        "population_pages", [{"page_id": n, "html": tables.get(n)} for n in range(1000)]
    )
    cells = (
        scraping.html_table_cells(spark, inputs.path).filter("col_idx = 0").collect()
    )
    body = [(cell.page_id, cell.text) for cell in cells if cell.section == "body"]
    assert_same_rows(body, [(n, str(n)) for n in tables])
    allocated_bytes = [int(cell.text) for cell in cells if cell.section == "footer"]
    assert max(allocated_bytes) - allocated_bytes[0] < 500_000


def reference_typed_cells(pages):
    for page in pages:
        for col_idx, (name, texts) in enumerate(zip(page["names"], zip(*page["rows"]))):
            cleaned = [text.replace(",", "") for text in texts if text]
            is_numeric = bool(cleaned) and all(
                re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) for t in cleaned
            )
            for row_no, text in enumerate(texts, start=1):
                value = (
                    (None, text and float(text.replace(",", "")))
                    if is_numeric
                    else (text, None)
                )
                yield page["page_id"], row_no, col_idx, name, is_numeric, *value


def test_column_is_numeric_only_if_all_values_are_numeric(spark, sample_dir, inputs):
    edge_case_tables = [
        "",
        "<tr><th>only a header",
        "<tr><td>-1,0.5<td><td>1<tr><td><td><td>1 000",
    ]
    inputs.add("population_pages", read_rows(sample_dir, "population_pages"))
    inputs.add(
        "population_pages",
        [
            {"country": "usa", "html": f"<table class=wikitable>{rows}"}
            for rows in edge_case_tables
        ],
    )
    records_df = scraping.html_table_records(spark, inputs.path)
    assert_same_rows(records_df, reference_typed_cells(parsed_pages(inputs.path)))


@pytest.mark.parametrize(
    "job, country",
    [
        (ingestion.ingest_usa_population, "usa"),
        (ingestion.ingest_brasil_population, "brasil"),
    ],
)
def test_population_ingestion_requires_both_headers(spark, data_dir, job, country):
    pages = parsed_pages(data_dir)
    expected = [
        (p["page_id"], *row)
        for p in pages
        for row in brute_force.extract_population_rows(p, country)
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_header_drift_compares_consecutive_pages(spark, data_dir):
    expected, previous_by_country = [], {}
    for page in parsed_pages(data_dir):
        names = set(page["names"]) - {None}
        country = page["country"]
        if names and country in previous_by_country:
            previous_id, previous_names = previous_by_country[country]
            for name in names ^ previous_names:
                change = "added" if name in names else "removed"
                expected.append((page["page_id"], name, country, previous_id, change))
        if names:
            previous_by_country[country] = page["page_id"], names
    assert_same_rows(drift.page_header_drift(spark, data_dir), expected)


def test_matches_drifted_headers(spark, inputs):
    state_header = "State or territory State or territory"
    pages = [
        (
            "usa",
            [
                "",
                state_header,
                "CENSUS population [9] July 1, 2031 (est.)[b]",
                state_header,
            ],
            (1, 2, 2031),
        ),
        (
            "usa",
            ["State or territory", "Census population July 1, 31 (est.)"],
            (None, None, None),
        ),
        (
            "brasil",
            ["POPULAÇÃO (Estimativa 2025)[3]", "População (Estimativa 2024)"],
            (None, 0, 2025),
        ),
        (
            "brasil",
            ["Populacao (Estimativa 2024)", "Unidade federativa[1]"],
            (1, None, None),
        ),
        ("peru", [state_header, "Unidade federativa"], (None, None, None)),
    ]
    inputs.add(
        "population_pages",
        [
            {
                "country": country,
                "html": "<table class=wikitable><tr><th>" + "<th>".join(names),
            }
            for country, names, _ in pages
        ],
    )
    inputs.add("population_pages", [{"page_id": 0, "country": "usa"}])
    expected = [
        (n, country, *matches) for n, (country, _, matches) in enumerate(pages, start=1)
    ]
    assert_same_rows(
        drift.match_drifted_headers(spark, inputs.path),
        [*expected, (0, "usa", None, None, None)],
    )


def test_as_of_join_uses_latest_population_at_load_time(spark, data_dir):
    state_names = {
        code: name
        for code, name, _ in to_tuples(run_named_statement(data_dir, "state_names"))
    }
    versions_by_state = {}
    for page in parsed_pages(data_dir):
        for _, name, population in brute_force.extract_population_rows(page, "usa"):
            if name and population is not None:
                entry = (page["fetched_at"], page["page_id"], population)
                versions_by_state.setdefault(name.upper(), []).append(entry)
    expected = []
    for record in read_rows(data_dir, "county_records"):
        name = state_names.get((record["fips_county"] or "")[:2])
        candidates = [
            entry[1:]
            for entry in versions_by_state.get(name, [])
            if entry[0] <= record["loaded_at"]
        ]
        expected.append(
            (
                record["store_id"],
                name,
                *(candidates[-1] if candidates else (None, None)),
            )
        )
    assert_same_rows(history.population_as_of_load(spark, data_dir), expected)


def reference_nearest_matches(pages):
    candidates = []
    for page in sorted(
        pages, key=lambda page: (page["fetched_at"], page["country"] == "usa")
    ):
        brasil_rows = [
            (
                page["page_id"],
                name,
                brute_force.parse_whole_number(text, r"\[.*?\]|[.\s]"),
            )
            for _, name, text in brute_force.extract_population_rows(page, "brasil")
        ]
        candidates = [row for row in brasil_rows if None not in row] or candidates
        for usa_row in brute_force.extract_population_rows(page, "usa"):
            if None not in usa_row:
                nearest = min(
                    candidates,
                    key=lambda c: abs(c[2] - usa_row[2]),
                    default=(None,) * 3,
                )
                yield page["page_id"], *usa_row, *nearest


def test_nearest_counterparts_match_brute_force_search(spark, data_dir):
    matches_df = counterparts.nearest_population_counterpart(spark, data_dir)
    assert_same_rows(matches_df, reference_nearest_matches(parsed_pages(data_dir)))


def test_nearest_counterpart_breaks_ties_by_row_order(spark, inputs):
    def make_page(country, headers, populations, day):
        rows = "".join(
            f"<tr><td>S{n}<td>{population}" for n, population in enumerate(populations)
        )
        markup = f"<table class=wikitable><tr><th>{headers[0]}<th>{headers[1]}{rows}"
        return {
            "country": country,
            "fetched_at": timestamp_at(days=day),
            "html": markup,
        }

    inputs.add(
        "population_pages",
        [
            make_page("usa", brute_force.USA_HEADERS, [5], 0),
            make_page("usa", brute_force.USA_HEADERS, [0, 10, 15, 25, 30, 99], 1),
            make_page(
                "brasil", brute_force.BRASIL_HEADERS, [20, 10, 30, 10, 20, 30], 1
            ),
            make_page("brasil", brute_force.BRASIL_HEADERS, ["—"], 1),
        ],
    )
    matches_df = counterparts.nearest_population_counterpart(spark, inputs.path)
    assert_same_rows(matches_df, reference_nearest_matches(parsed_pages(inputs.path)))
