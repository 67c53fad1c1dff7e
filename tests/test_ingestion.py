import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext

from countywise.plans import enrichment, ingestion
from countywise.plans.drift import source_outages
from countywise.sources.code_reports import STATE_MARKER
from countywise.sources.states import COUNTERPARTS
from countywise.storage.tables import Table
from tests import brute_force
from tests.support import (
    Inputs,
    assert_same_rows,
    timestamp_at,
    read_rows,
    run_named_statement,
    to_tuples,
)


def make_page(
    country: str, *rows: tuple, day: int = 0, headers: tuple | None = None
) -> dict:
    default_headers = (
        brute_force.USA_HEADERS if country == "usa" else brute_force.BRASIL_HEADERS
    )
    cells = "".join(f"<tr><td>{name}<td>{population}" for name, population in rows)
    markup = f"<table class=wikitable><tr><th>{'<th>'.join(headers or default_headers)}{cells}</table>"
    return {"country": country, "fetched_at": timestamp_at(days=day), "html": markup}


def make_response(*records: dict, status: int = 200) -> dict:
    return {"status_code": status, "body": json.dumps(records)}


@pytest.fixture
def landed(inputs):
    """Seed the sources with superseded, current, and newer but invalid payloads."""
    inputs.add(
        "feed_payloads",
        [
            make_response(
                {"fips_county": "05001", "note": "5", "rank": 5, "flags": [1]},
                {"fips_county": 5001},
            ),
            make_response({"fips_county": "05001"}),
            make_response({"fips_county": "05003"}, status=503),
        ],
    )
    inputs.add(
        "code_reports",
        [
            {
                "fetched_at": timestamp_at(days=1),
                "text": f"{STATE_MARKER}\n05 Old Name\n05 Arkansas",
            },
            {"fetched_at": timestamp_at(days=0), "text": f"{STATE_MARKER}\n50 Vermont"},
            {"fetched_at": timestamp_at(days=2), "text": "Service unavailable"},
        ],
    )
    inputs.add(
        "population_pages",
        [
            make_page("usa", ("Arkansas", "1")),
            make_page("usa", ("Arkansas", "3,000")),
            make_page("usa", ("Arkansas", "9"), day=1, headers=("State", "Population")),
            make_page("brasil", ("Alagoas", "3 200")),
            make_page("brasil", day=1),
        ],
    )
    return inputs


def read_snapshots(spark, out_dir):
    tables = [Table(spark, out_dir, source.name) for source in ingestion.SOURCES]
    return {
        table.name: sorted(to_tuples(table.read()))
        for table in tables
        if table.exists()
    }


def test_ingestion_reports_load_metrics_and_is_idempotent(spark, landed, out_dir):
    expected_report = [
        ("county_feed", 3, 2, 1, 2, 3),
        ("state_codes", 3, 2, 1, 4, 2),
        ("usa_population", 3, 2, 1, 8, 1),
        ("brasil_population", 2, 1, 1, 10, 1),
    ]
    assert (
        to_tuples(ingestion.ingest_sources(spark, landed.path, out_dir))
        == expected_report
    )
    initial_snapshots = read_snapshots(spark, out_dir)
    assert (
        to_tuples(ingestion.ingest_sources(spark, landed.path, out_dir))
        == expected_report
    )
    assert read_snapshots(spark, out_dir) == initial_snapshots

    other_fields_df = (
        Table(spark, out_dir, "county_feed").read().selectExpr("to_json(other_fields)")
    )
    assert_same_rows(
        other_fields_df, [('{"flags":[1],"note":"5","rank":5}',), ("{}",), ("{}",)]
    )
    rejected_row = Table(spark, out_dir, "usa_population").quarantine().read().first()
    assert (rejected_row.reason, rejected_row.names) == (
        "missing_headers",
        ["State", "Population"],
    )
    assert "<th>Population" in rejected_row.html


def test_preserves_snapshots_when_no_payloads_are_valid(
    spark, landed, out_dir, tmp_path
):
    ingestion.ingest_sources(spark, landed.path, out_dir)
    initial_snapshots = read_snapshots(spark, out_dir)
    outage_inputs = Inputs(tmp_path / "outage")
    outage_inputs.add("feed_payloads", [make_response()])
    report_df = ingestion.ingest_sources(spark, outage_inputs.path, out_dir)
    assert (
        to_tuples(report_df.select("accepted", "newest_id", "rows_written"))
        == [(0, None, 0)] * 4
    )
    assert ingestion.ingest_county_feed(spark, outage_inputs.path, out_dir).count() == 3
    assert read_snapshots(spark, out_dir) == initial_snapshots


def test_source_failure_does_not_block_other_sources(spark, landed, out_dir):
    # Deliberately write a corrupt Parquet file.
    Path(landed.path, "code_reports.parquet", "broken.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(Py4JJavaError, match="broken.parquet"):
        ingestion.ingest_sources(spark, landed.path, out_dir)
    assert set(read_snapshots(spark, out_dir)) == {
        "county_feed",
        "usa_population",
        "brasil_population",
    }


def test_enrichment_resumes_from_published_snapshots(spark, landed, out_dir):
    columns = ["fips_county", "state_name", "usa_state_pop", "br_state", "br_state_pop"]
    expected = [("05001", "ARKANSAS", 3000, "ALAGOAS", "3 200")] * 2 + [
        ("5001", *[None] * 4)
    ]
    end_to_end_df = enrichment.raw_to_enriched(spark, landed.path, out_dir)
    assert_same_rows(end_to_end_df.select(columns), expected)
    assert_same_rows(
        enrichment.enrich_snapshots(spark, out_dir).select(columns), expected
    )


def test_hidden_duplicate_state_row_does_not_fan_out_join(spark, landed):
    latest_page = make_page(
        "usa", ("Arkansas", "7<tr style='display:none'><td>Arkansas<td>999"), day=5
    )
    landed.add("population_pages", [latest_page])
    enriched_df = enrichment.raw_to_enriched(spark, landed.path)
    assert_same_rows(enriched_df.select("usa_state_pop"), [(7,), (7,), (None,)])


def test_schema_evolution_adds_extra_feed_keys_as_typed_columns(spark, inputs, out_dir):
    inputs.add("state_codes", [{"fips_code": "05", "state_name": "Arkansas"}])
    first_record = {
        "fips_county": "05001",
        "_id": 1,
        "n": 5,
        "x": 1,
        "mixed": "5",
        "POP": True,
        "none": None,
    }
    second_record = {"N": [1], "x": 2.0, "mixed": {"a": 1}, "state_name": {"b": None}}
    inputs.add(
        "feed_payloads",
        [{"payload_id": 9, **make_response(first_record, second_record, {})}],
    )
    assert_same_rows(
        enrichment.evolve_final_table(spark, inputs.path, out_dir),
        [
            (9, 0, "ARKANSAS", "n", "long", 5.0, None, None, None),
            (9, 0, "ARKANSAS", "x", "double", 1.0, None, None, None),
            (9, 0, "ARKANSAS", "mixed", "string", None, None, "5", None),
            (9, 0, "ARKANSAS", "POP", "boolean", None, True, None, None),
            (9, 1, None, "N", "array", None, None, None, "[1]"),
            (9, 1, None, "x", "double", 2.0, None, None, None),
            (9, 1, None, "mixed", "string", None, None, '{"a":1}', None),
            (9, 1, None, "state_name", "struct", None, None, None, '{"b":null}'),
        ],
    )
    written_df = Table(spark, out_dir, "enriched_feed").read()
    assert written_df.count() == 3 and {("n", "bigint"), ("none", "string")} < set(
        written_df.dtypes
    )


def test_preserves_facts_when_lookups_are_empty(spark, inputs):
    inputs.add("feed_payloads", [make_response({"fips_county": "05001"})])
    enriched_df = enrichment.raw_to_enriched(spark, inputs.path)
    assert to_tuples(enriched_df.select("fips_state", "state_name")) == [("05", None)]


def test_batch_pipeline_end_to_end_on_sample_payloads(spark, data_dir):
    code_rows = to_tuples(run_named_statement(data_dir, "ingest_state_codes"))
    fetch_times = {
        row["report_id"]: row["fetched_at"]
        for row in read_rows(data_dir, "code_reports")
    }
    _, latest_id = max((fetch_times[row[0]], row[0]) for row in code_rows)
    state_names = {
        code: name.upper()
        for report_id, _, code, name in sorted(code_rows)
        if report_id == latest_id
    }
    pages = brute_force.parsed_pages(data_dir)
    usa_rows, brasil_rows = (
        [
            rows
            for page in pages
            if (rows := brute_force.extract_population_rows(page, country))
        ][-1]
        for country in ("usa", "brasil")
    )

    def lookup_populations(state_name, rows):
        return [
            population
            for _, name, population in rows
            if name and name.upper() == state_name
        ] or [None]

    expected = []
    for fact in to_tuples(run_named_statement(data_dir, "ingest_county_feed")):
        fips_state = fact[4] and fact[4][:2]
        name = state_names.get(fips_state)
        expected += [
            (
                COUNTERPARTS.get(name),
                name,
                *fact,
                fips_state,
                usa_population,
                brasil_population,
            )
            for usa_population in lookup_populations(name, usa_rows)
            for brasil_population in lookup_populations(
                COUNTERPARTS.get(name), brasil_rows
            )
        ]
    assert_same_rows(enrichment.raw_to_enriched(spark, data_dir), expected)


def test_task_retry_does_not_duplicate_rows_or_metrics(spark, landed, out_dir):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    payloads_df = ingestion.COUNTY_FEED.payloads(spark, landed.path)
    flaky_df = payloads_df.mapInArrow(fail_at_end_of_first_attempt, payloads_df.schema)
    table = Table(spark, out_dir, "county_feed")
    report = ingestion.load_all(ingestion.COUNTY_FEED, flaky_df, table)
    assert report == ingestion.LoadReport("county_feed", 3, 2, 1, 2, 3)
    assert (table.read().count(), table.quarantine().read().count()) == (3, 1)


def test_outage_ends_when_fetch_outcome_changes(spark, landed):
    later_fetches = [
        (1, make_response({}, status=503)),
        (2, make_response()),
        (3, make_response({})),
        (4, {}),
    ]
    landed.add(
        "feed_payloads",
        [
            {**row, "fetched_at": timestamp_at(days=day)}
            for day, row in later_fetches[::-1]
        ],
    )
    assert_same_rows(
        source_outages(spark, landed.path),
        [
            ("county_feed", 2, "bad_status", timestamp_at(), timestamp_at(days=2), 2),
            (
                "county_feed",
                3,
                "empty_array",
                timestamp_at(days=2),
                timestamp_at(days=3),
                1,
            ),
            ("county_feed", 5, "bad_status", timestamp_at(days=4), None, 1),
            ("state_codes", 2, "no_state_section", timestamp_at(days=2), None, 1),
            ("usa_population", 2, "missing_headers", timestamp_at(days=1), None, 1),
            ("brasil_population", 2, "no_rows", timestamp_at(days=1), None, 1),
        ],
    )


def test_outages_account_for_every_rejected_payload(spark, data_dir):
    outage_counts_df = source_outages(spark, data_dir).groupBy("source").sum("fetches")
    rejected_counts_df = ingestion.ingest_sources(spark, data_dir).select(
        "source", "rejected"
    )
    assert_same_rows(outage_counts_df, rejected_counts_df.filter("rejected > 0"))
