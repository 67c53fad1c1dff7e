import os
from datetime import datetime

from countywise.plans import enrichment, ingestion
from countywise.plans.downloads import land_files
from countywise.sources.code_reports import STATE_MARKER
from countywise.sources.inputs import read_table
from tests.support import assert_same_rows, to_tuples
from tests.test_ingestion import make_page


def write_download(path, content: bytes, seconds: int = 0) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (seconds, seconds))
    return str(path)


def test_builds_enriched_table_from_four_source_downloads(spark, tmp_path):
    content_by_source = {
        "county_feed": '[\n  {"fips_county": "34003"}\n]'.encode("utf-8-sig"),
        "state_codes": f"{STATE_MARKER}\r\n34 New Jersey".encode(),
        "usa_population": make_page("usa", ("New Jersey", "9,000"))["html"].encode(),
        "brasil_population": make_page("brasil", ("Ceará", "9 200"))["html"].encode(
            "latin-1"
        ),
    }
    data_dir = str(tmp_path / "in")
    for source in ingestion.SOURCES:
        path = write_download(tmp_path / source.name, content_by_source[source.name])
        assert land_files(spark, source, path, data_dir) == 1
    enriched_df = enrichment.raw_to_enriched(spark, data_dir)
    actual_df = enriched_df.select(
        "state_name", "usa_state_pop", "br_state", "br_state_pop"
    )
    assert to_tuples(actual_df) == [("NEW JERSEY", 9000, "CEARÁ", "9 200")]


def test_landing_deduplicates_by_path_and_modification_time(spark, tmp_path):
    download_dir = tmp_path / "downloads"
    data_dir = str(tmp_path / "in")

    def land_downloads() -> int:
        return land_files(spark, ingestion.STATE_CODES, str(download_dir), data_dir)

    write_download(download_dir / "codes.txt", b"first", seconds=60)
    write_download(download_dir / "older" / "codes.txt", b"first", seconds=1)
    assert (land_downloads(), land_downloads()) == (2, 0)
    write_download(download_dir / "codes.txt", b"second", seconds=3600)
    assert land_downloads() == 1
    assert_same_rows(
        read_table(spark, data_dir, "code_reports").select("fetched_at", "text"),
        [
            (datetime(1970, 1, 1, 0, 0, 1), "first"),
            (datetime(1970, 1, 1, 0, 1), "first"),
            (datetime(1970, 1, 1, 1), "second"),
        ],
    )
