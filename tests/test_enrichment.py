import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from countywise.operators.columns import MissingColumnsError
from countywise.operators.literals import create_literal_df
from countywise.plans import enrichment
from countywise.sources.records import read_records
from countywise.sources.states import LOOKUP_TABLES, StateLookups
from countywise.storage.tables import Table
from tests.support import Inputs, assert_same_rows, get_physical_plan, to_tuples

ENRICHMENT_COLUMNS = [
    "fips_county",
    "fips_state",
    "state_name",
    "usa_state_pop",
    "br_state",
    "br_state_pop",
]
EXPECTED_ENRICHED_ROWS = [
    ("05001", "05", "ARKANSAS", 3000, "ALAGOAS", "3 200"),
    ("34003", "34", "NEW JERSEY", 9000, "CEARÁ", "9 200"),
    ("06001", "06", "CALIFORNIA", 39000, None, None),
    ("49011", "49", "UTAH", None, "ESPÍRITO SANTO", "4 100"),
    ("5001", "50", "VERMONT", 600, "ACRE", None),
    ("99001", "99", None, None, None, None),
    (None, None, None, None, None, None),
]


@pytest.fixture
def stored(inputs):
    codes = [
        "05 Old",
        "05 Arkansas",
        "06 California",
        "34 New Jersey",
        "49 Utah",
        "50 Vermont",
    ]
    usa = {
        "Arkansas": 3000,
        "California": 39000,
        "new jersey": 9000,
        "Vermont": 600,
        None: 1,
    }
    brasil = {
        "Alagoas": "3 200",
        "Ceará": "9 200",
        "Espírito Santo": "4 100",
        None: "1",
    }
    inputs.add(
        "state_codes",
        [{"fips_code": line[:2], "state_name": line[3:]} for line in codes],
    )
    inputs.add(
        "usa_populations",
        [{"state_name": k, "usa_state_pop": v} for k, v in usa.items()],
    )
    brasil_rows = [{"br_state": k, "br_state_pop": v} for k, v in brasil.items()]
    inputs.add("brasil_populations", brasil_rows)
    inputs.add(
        "county_records", [{"fips_county": row[0]} for row in EXPECTED_ENRICHED_ROWS]
    )
    return inputs


def test_preserves_all_records_with_nulls_for_unmatched_lookups(spark, stored, out_dir):
    for _ in range(2):
        enriched_df = enrichment.enrich_counties(spark, stored.path, out_dir)
        assert_same_rows(enriched_df.select(ENRICHMENT_COLUMNS), EXPECTED_ENRICHED_ROWS)


def test_join_fans_out_only_on_case_variant_keys(spark, stored):
    stored.add("usa_populations", [{"state_name": "ARKANSAS", "usa_state_pop": 1}])
    stored.add("usa_populations", [{"state_name": " Utah[b]", "usa_state_pop": 2}])
    stored.add(
        "brasil_populations", [{"br_state": "Ceara", "br_state_pop": "9.201[4]"}]
    )
    assert_same_rows(
        enrichment.enrich_counties(spark, stored.path).select(ENRICHMENT_COLUMNS),
        [*EXPECTED_ENRICHED_ROWS, ("05001", "05", "ARKANSAS", 1, "ALAGOAS", "3 200")],
    )
    assert_same_rows(
        enrichment.enrich_counties_cleaned(spark, stored.path).drop("store_id"),
        [
            ("05001", "ARKANSAS", 1, "ALAGOAS", 3200),
            ("34003", "NEW JERSEY", 9000, "CEARÁ", 9201),
            ("06001", "CALIFORNIA", 39000, None, None),
            ("49011", "UTAH", 2, "ESPÍRITO SANTO", 4100),
            ("05001", "ARKANSAS", 1, "ALAGOAS", 3200),
            ("99001", None, None, None, None),
            (None, None, None, None, None),
        ],
    )


def test_enrich_preserves_unknown_columns_and_supports_fips_padding(spark, stored):
    facts_df = create_literal_df(
        spark, [("x", 5001, True)], "_id string, fips_county int, `a.b` boolean"
    )
    lookups = StateLookups.read(spark, stored.path)
    assert to_tuples(enrichment.enrich(facts_df, lookups, pad_to=5)) == [
        ("ALAGOAS", "ARKANSAS", "5001", True, "05", 3000, "3 200")
    ]


def test_schema_merge_preserves_column_added_in_later_file(spark, stored):
    table_dir = Path(stored.path, "county_records.parquet")
    evolved_table = (
        pq.read_table(table_dir).slice(0, 1).append_column("screening", pa.array([7]))
    )
    pq.write_table(evolved_table, table_dir / "part-999.parquet")
    screenings_df = enrichment.enrich_counties(spark, stored.path).select("screening")
    assert_same_rows(screenings_df, [(7,), *[(None,)] * len(EXPECTED_ENRICHED_ROWS)])


def test_supports_orc_input_tables(spark, stored, tmp_path):
    for name in ("county_records", *LOOKUP_TABLES):
        spark.read.parquet(f"{stored.path}/{name}.parquet").write.orc(
            f"{tmp_path}/{name}.orc"
        )
    enriched_df = enrichment.enrich_counties(spark, str(tmp_path), file_format="orc")
    assert_same_rows(enriched_df.select(ENRICHMENT_COLUMNS), EXPECTED_ENRICHED_ROWS)


def test_missing_column_fails_fast_and_preserves_enriched_table(
    spark, stored, out_dir, tmp_path
):
    enrichment.enrich_counties(spark, stored.path, out_dir)
    drifted_inputs = Inputs(tmp_path / "drifted")
    lookup_file = Path(
        drifted_inputs.path, "usa_populations.parquet", "part-000.parquet"
    )
    pq.write_table(pa.table({"state_name": ["Utah"]}), lookup_file)
    with pytest.raises(
        MissingColumnsError, match="usa_populations lacks .*usa_state_pop"
    ):
        enrichment.enrich_counties(spark, drifted_inputs.path, out_dir)
    assert Table(spark, out_dir, enrichment.ENRICHED_TABLE).read().count() == len(
        EXPECTED_ENRICHED_ROWS
    )


def test_plan_has_no_fact_shuffle_or_python_udfs(spark, sample_dir):
    lookups = StateLookups.read(spark, sample_dir)
    plan = get_physical_plan(
        enrichment.enrich(read_records(spark, sample_dir), lookups)
    )
    plan_above_fact_scan = plan[: plan.index("FileScan")]
    assert plan_above_fact_scan.count("BroadcastHashJoin") == 3
    assert "Exchange" not in plan_above_fact_scan and "Python" not in plan


def test_export_removes_stale_partitions(spark, stored, out_dir, tmp_path):
    def get_partition_dirs():
        files = Path(out_dir, "enriched_by_state").rglob("*.json")
        return {file.parent.name.partition("=")[2]: file.parent for file in files}

    enrichment.export_enriched_by_state(spark, stored.path, out_dir)
    assert set(get_partition_dirs()) == {"05", "06", "34", "49", "50", "unknown"}
    (file,) = get_partition_dirs()["34"].glob("*.json")
    assert json.loads(file.read_text(encoding="utf-8"))["br_state"] == "CEARÁ"

    reduced_inputs = Inputs(tmp_path / "smaller")
    reduced_inputs.add("county_records", [{"county_name": "Sã𝒳", "cases_asd": -1}])
    manifest_df = enrichment.export_enriched_by_state(
        spark, reduced_inputs.path, out_dir
    )
    assert to_tuples(manifest_df) == [("unknown", 1, -1, 0, 0, 3)]
    assert set(get_partition_dirs()) == {"unknown"}
