from countywise.plans import history, ingestion
from countywise.sources import code_reports
from countywise.sources.code_reports import COUNTY_MARKER as END
from countywise.sources.code_reports import STATE_MARKER as START
from countywise.sources.inputs import read_table
from countywise.storage.tables import Table
from tests.support import assert_same_rows, timestamp_at, get_physical_plan


def test_parses_state_section_between_markers(spark, inputs, out_dir):
    expected_by_report = {
        f"a b\n{START}\n 05\tARKANSAS\r\n34  NEW \xa0 Jersey \n{END}\n05001 X": [
            (3, "05", "ARKANSAS"),
            (4, "34", "NEW Jersey"),
        ],
        f"{START}\nFIPS code name\n---- ----\n\n9\n{END}": [
            (2, "FIPS", "code name"),
            (3, "----", "----"),
        ],
        f"{START}\f01 A\x85x {START} y\r\r02\x1fB\n": [(2, "01", "A"), (5, "02", "B")],
        f"{END} {START}\n01 A": [(2, "01", "A")],
        f"{END}\n{START}\n01 A": "empty_state_section",
        f"{START}\n9": "empty_state_section",
        f"{START.upper()}\nstate-level place\n01 A": "no_state_section",
        "": "no_state_section",
        None: "no_text",
    }
    inputs.add("code_reports", [{"text": text} for text in expected_by_report])
    expected = list(enumerate(expected_by_report.values(), start=1))
    assert_same_rows(
        ingestion.ingest_state_codes(spark, inputs.path, out_dir),
        [
            (n, *entry)
            for n, entries in expected
            if isinstance(entries, list)
            for entry in entries
        ],
    )
    assert_same_rows(
        Table(spark, out_dir, "state_code_fetches_quarantine")
        .read()
        .select("text", "reason"),
        [
            (text, reason)
            for text, reason in expected_by_report.items()
            if isinstance(reason, str)
        ],
    )


def test_section_parsing_does_not_shuffle(spark, sample_dir):
    reports_df = read_table(spark, sample_dir, "code_reports")
    for parse_section in (ingestion.STATE_CODES.records, code_reports.listed_counties):
        plan = get_physical_plan(parse_section(reports_df))
        assert "Exchange" not in plan and plan.count("regexp_replace") == 1


def test_county_directory_counts_each_report_once_and_keeps_latest_name(spark, inputs):
    inputs.add(
        "code_reports",
        [
            {
                "fetched_at": timestamp_at(days=2),
                "text": f"{END}\n01001 Old\n01001 New  Name\n01000 State",
            },
            {
                "fetched_at": timestamp_at(days=1),
                "text": f"01003 Early\n{END}\n{START}\n01001 First\n01005",
            },
            {
                "fetched_at": timestamp_at(days=3),
                "text": f"{START} {END}\n01001 No County Section",
            },
        ],
    )
    assert_same_rows(
        history.county_directory(spark, inputs.path),
        [("01001", "New Name", 2, timestamp_at(days=1), timestamp_at(days=2))],
    )
