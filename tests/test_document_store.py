"""Tests for batch refreshes and streaming writes to the external document store."""

import gzip
import json
import threading
import time
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from countywise.plans.document_store import refresh_store
from countywise.storage.outside import DocumentStore
from countywise.storage.tables import Table
from countywise.streaming.delivery import stream_to_document_store
from countywise.streaming.runner import Pace
from tests import brute_force
from tests.support import assert_same_rows, read_rows, to_tuples
from tests.test_json_sources import EDGE_CASE_PAYLOADS
from tests.test_streams import delete_last_commits


def write_json_lines(
    store_dir: Path, collection: str, *documents: dict, file: str = "all.json"
) -> None:
    (store_dir / collection).mkdir(exist_ok=True)
    (store_dir / collection / file).write_text("\n".join(map(json.dumps, documents)))


def read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def test_refresh_overwrites_target_unless_source_is_malformed_or_empty(spark, tmp_path):
    store = DocumentStore(str(tmp_path))
    target_dir = tmp_path / "enriched_counties"
    assert refresh_store(spark, store).count() == 0
    write_json_lines(
        tmp_path,
        "state_codes",
        {"line_no": 1, "fips_code": "05", "state_name": "Arkansas"},
    )
    write_json_lines(tmp_path, "county_records", {"_id": 1, "fips_county": "99999"})
    refresh_store(spark, store)

    record = {
        "fips_county": "05001",
        "county_name": "",
        "loaded_at": "2024-03-01T00:00:00.000001",
    }
    extra_records = [{"screening": {"wave": 3}}, {"screening": 5, "site": "5"}]
    write_json_lines(tmp_path, "county_records", {"_id": 2, **record})
    write_json_lines(tmp_path, "county_records", *extra_records, file="more.json")
    refresh_store(spark, store)
    enrichment_fields = {
        "fips_state": "05",
        "state_name": "ARKANSAS",
        "br_state": "ALAGOAS",
    }
    expected = [*extra_records, record | enrichment_fields]
    assert sorted(read_json_lines(target_dir), key=len) == expected

    # Deliberately write a malformed record.
    (tmp_path / "county_records" / "more.json").write_text('{"pop": "many"}')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        refresh_store(spark, store)
    for file in ("all.json", "more.json"):
        write_json_lines(tmp_path, "county_records", file=file)
    assert refresh_store(spark, store).count() == 3
    assert sorted(read_json_lines(target_dir), key=len) == expected


def test_gzip_store_refresh_reads_plain_and_compressed_files(spark, tmp_path):
    store = DocumentStore(str(tmp_path), "json", {"compression": "gzip"})
    plain_doc = {"county_name": " São "}
    gzip_doc = {"loaded_at": "2024-03-01T00:00:00.000001", "n": "05"}
    write_json_lines(tmp_path, "county_records", plain_doc)
    gzip_path = tmp_path / "county_records" / "more.json.gz"
    gzip_path.write_bytes(gzip.compress(json.dumps(gzip_doc).encode()))
    for _ in range(2):
        assert refresh_store(spark, store).count() == 2
    target_dir = tmp_path / "enriched_counties"
    lines = b"".join(
        gzip.decompress(file.read_bytes()) for file in target_dir.glob("*.json.gz")
    )
    assert sorted(map(json.loads, lines.splitlines()), key=len) == [plain_doc, gzip_doc]
    assert spark.read.json(str(target_dir)).count() == 2


def test_single_partition_gzip_output_is_read_in_parallel(spark, tmp_path):
    collection = DocumentStore(
        str(tmp_path), "json", {"compression": "gzip"}
    ).collection("ids")
    ids_df = spark.range(450_000, numPartitions=1)
    collection.replace(ids_df)
    read_session = spark.newSession()
    read_session.conf.set("spark.sql.files.minPartitionNum", "8")
    stored_df = collection.read(read_session, ids_df.schema)
    assert stored_df.selectExpr("spark_partition_id()").distinct().count() == 3
    assert to_tuples(stored_df.selectExpr("count(*)", "sum(id)")) == [
        (450_000, sum(range(450_000)))
    ]


def test_mongodb_collection_sets_connector_options():
    store = DocumentStore("mongodb://host", "mongodb", {"database": "cases"})
    assert store.collection("final").options == {
        "connection.uri": "mongodb://host",
        "database": "cases",
        "collection": "final",
    }


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_json_objects_are_delivered_intact_exactly_once(
    spark, sample_dir, inputs, out_dir, file_format
):
    store = DocumentStore(f"{out_dir}/elsewhere", file_format)
    for rows in (
        read_rows(sample_dir, "topic_messages"),
        [{"value": value} for value in EDGE_CASE_PAYLOADS],
    ):
        delete_last_commits(out_dir)
        inputs.add("topic_messages", rows)
        stored_df = stream_to_document_store(spark, inputs.path, out_dir, store=store)
    expected, rejected = [], []
    for row in read_rows(inputs.path, "topic_messages"):
        text = (row["value"] or b"").decode(errors="replace")
        document = brute_force.strict_json(text)
        if isinstance(document, dict) and text.encode() == row["value"]:
            expected.append(
                (row["partition_id"], row["msg_offset"], document, len(document))
            )
        else:
            rejected.append(row.values())
    delivered = [
        (*key, json.loads(text), count) for *key, text, count in to_tuples(stored_df)
    ]

    def sort_key(row: tuple) -> tuple:
        return row[0], row[1], row[3]

    assert sorted(delivered, key=sort_key) == sorted(expected, key=sort_key)
    assert_same_rows(
        Table(spark, out_dir, "delivered_messages").quarantine().read(), rejected
    )


def test_micro_batches_are_visible_while_stream_is_running(spark, inputs, out_dir):
    stream_args = (spark, inputs.path, out_dir, Pace("200 milliseconds"))
    stream_thread = threading.Thread(target=stream_to_document_store, args=stream_args)
    stream_thread.start()
    try:
        deadline = time.monotonic() + 120
        for sent_count in (1, 2):
            inputs.add("topic_messages", [{"value": b'{"pop": "5"}'}])
            while (
                len(documents := read_json_lines(Path(out_dir, "store", "messages")))
                < sent_count
            ):
                assert stream_thread.is_alive() and time.monotonic() < deadline
                time.sleep(0.2)
        assert [document["document"] for document in documents] == ['{"pop": "5"}'] * 2
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
