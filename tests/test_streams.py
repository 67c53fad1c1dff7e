import json
import random
import threading
import time
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader

from countywise.models.plausibility import implausible_count_scores
from countywise.operators.literals import create_literal_df
from countywise.sources.messages import MESSAGE_KEY
from countywise.storage.files import Location
from countywise.storage.tables import Table
from countywise.streaming import (
    dashboards,
    dedup,
    landing,
    monitoring,
    screening,
    transport,
    upserts,
)
from countywise.streaming.runner import Pace
from countywise.streaming.topics import FolderTopic, KafkaTopic
from tests import brute_force
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    timestamp_at,
    read_rows,
    run_named_statement,
    to_tuples,
)

# (streaming job, source table, name of the reference query for its expected result)
STREAMS = [
    (transport.prevalence_stream, "county_counts", "prevalence_stream"),
    (landing.land_messages, "topic_messages", "decoded_messages"),
    (landing.stream_enrich_messages, "topic_messages", "stream_enrich_messages"),
    (dedup.stream_dedup_messages, "topic_messages", "stream_dedup_messages"),
    (upserts.stream_latest_per_county, "topic_messages", "stream_latest_per_county"),
    (upserts.stream_feed_upsert, "feed_payloads", "stream_feed_upsert"),
    (
        dashboards.stream_hourly_state_prevalence,
        "county_counts",
        "stream_hourly_state_prevalence",
    ),
    (dashboards.stream_category_changes, "county_counts", "stream_category_changes"),
    (monitoring.stream_corrupt_share, "topic_messages", "stream_corrupt_share"),
    (monitoring.stream_send_bursts, "topic_messages", "stream_send_bursts"),
]


def shuffle_and_split(sample_dir: str, table_name: str) -> list[list[dict]]:
    rows = read_rows(sample_dir, table_name)
    random.Random(4).shuffle(rows)
    return [rows[::2], rows[1::2]]


def delete_last_commits(out_dir: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(out_dir).rglob("commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job, table, statement", STREAMS, ids=[row[0].__name__ for row in STREAMS]
)
def test_output_is_independent_of_input_order_batching_and_crashes(
    spark, sample_dir, inputs, out_dir, job, table, statement
):
    for lookup_table in ("state_codes", "usa_populations", "brasil_populations"):
        inputs.add(lookup_table, read_rows(sample_dir, lookup_table))
    first_batch, second_batch = shuffle_and_split(sample_dir, table)
    inputs.add(table, first_batch)
    job(spark, inputs.path, out_dir)
    delete_last_commits(out_dir)
    inputs.add(table, second_batch)
    assert_matches_statement(job(spark, inputs.path, out_dir), sample_dir, statement)


def test_producer_publishes_each_count_once_with_seven_fields(
    spark, sample_dir, inputs, out_dir
):
    topic = FolderTopic(f"{out_dir}/elsewhere")
    for batch in shuffle_and_split(sample_dir, "county_counts"):
        delete_last_commits(out_dir)
        inputs.add("county_counts", batch)
        messages_df = transport.publish_prevalence_messages(
            spark, inputs.path, out_dir, topic=topic
        )
    decoded = [
        (count_id, json.loads(value)) for count_id, value in to_tuples(messages_df)
    ]
    assert all(list(record) == list(brute_force.MESSAGE_TYPES) for _, record in decoded)
    assert_same_rows(
        [(count_id, *record.values()) for count_id, record in decoded],
        run_named_statement(sample_dir, "rated_counts"),
        tolerance=0,
    )


def test_round_trip_preserves_edge_case_values(spark, inputs):
    names = ["", ' a "b" \\', "two\r\nlines", "São 𝒳\x00", "null", None]
    counts = [
        {"county_name": name, "cases_asd": 12, "pop": 1_000_000} for name in names
    ]
    inputs.add(
        "county_counts",
        [*counts, {"fips_county": -(2**63), "cases_asd": 2**60, "pop": 1}],
    )
    landed_df = transport.prevalence_stream(spark, inputs.path)
    assert_matches_statement(landed_df, inputs.path, "prevalence_stream")


def test_producer_and_consumer_run_until_stopped(spark, inputs, out_dir):
    job_args = (spark, inputs.path, out_dir, Pace("200 milliseconds"))
    stream_thread = threading.Thread(target=transport.prevalence_stream, args=job_args)
    table = Table(spark, out_dir, "prevalence_records")
    stream_thread.start()
    try:
        deadline = time.monotonic() + 120
        for num_sent in (1, 2):
            inputs.add("county_counts", [{"cases_asd": num_sent, "pop": 10}])
            while not table.exists() or table.read().count() < num_sent:
                assert stream_thread.is_alive() and time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()


def test_failed_batch_raises_and_is_retried_on_restart(
    spark, inputs, out_dir, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is unavailable")

    inputs.add("county_counts", [{"cases_asd": 1, "pop": 10}])
    with monkeypatch.context() as patch:
        patch.setattr(Table, "append", raise_storage_error)
        with pytest.raises(StreamingQueryException, match="storage is unavailable"):
            transport.prevalence_stream(spark, inputs.path, out_dir)
    assert transport.prevalence_stream(spark, inputs.path, out_dir).count() == 1


def test_invalid_input_is_archived_or_quarantined(spark, inputs, out_dir):
    # The second message and both feed responses are deliberately invalid.
    inputs.add("topic_messages", [{"value": b'{"pop": 7}'}, {"value": b"{bad"}])
    responses = [(503, "try later"), (200, '[{"pop": 9}]')]
    inputs.add(
        "feed_payloads",
        [{"status_code": code, "body": body} for code, body in responses],
    )
    archived_df = landing.archive_messages(spark, inputs.path, out_dir)
    assert_same_rows(
        archived_df, map(dict.values, read_rows(inputs.path, "topic_messages"))
    )
    assert to_tuples(
        landing.land_sound_records(spark, inputs.path, out_dir).select("pop")
    ) == [(7,)]

    assert landing.stream_enrich_messages(spark, inputs.path, out_dir).count() == 1
    for table_name in ("sound_records", "enriched_messages"):
        corrupt_df = Table(spark, out_dir, table_name).quarantine().read()
        assert to_tuples(corrupt_df.select("value")) == [(b"{bad",)]
    assert upserts.stream_feed_upsert(spark, inputs.path, out_dir).count() == 0
    rejected_df = Table(spark, out_dir, "live_records").quarantine().read()
    assert_same_rows(
        rejected_df.select("body", "pop", "reason"),
        [("try later", None, "bad_status"), (None, 9, "no_report_key")],
    )


def test_dedup_key_lookup_reads_only_matching_blocks(spark, inputs, out_dir):
    keys = [(partition, 0) for partition in range(500)] + [(7, 10**6), (7, 10**7)]
    inputs.add("topic_messages", [dict(zip(MESSAGE_KEY, key)) for key in keys])
    dedup.stream_dedup_messages(spark, inputs.path, out_dir)
    batch_df = create_literal_df(
        spark, [*keys[:300], keys[-1]], "partition_id long, msg_offset long"
    )
    existing_keys_df = dedup.read_existing_keys(
        dedup.with_block_columns(batch_df),
        Location(spark, f"{out_dir}/unique_messages"),
    )
    assert_same_rows(existing_keys_df, batch_df)


def test_late_message_merges_two_bursts(spark, inputs, out_dir):
    def run_batch(*seconds):
        inputs.add(
            "topic_messages",
            [{"sent_at": timestamp_at(seconds=second)} for second in seconds],
        )
        monitoring.stream_send_bursts(spark, inputs.path, out_dir)
        return sorted(to_tuples(bursts_table.read().select("first_sent", "deliveries")))

    bursts_table = monitoring.get_bursts_table(spark, out_dir)
    isolated_burst = (timestamp_at(seconds=900), 1)
    assert run_batch(0, 60, 120.000001, 900) == [
        (timestamp_at(), 2),
        (timestamp_at(seconds=120.000001), 1),
        isolated_burst,
    ]
    assert run_batch(90) == [(timestamp_at(), 4), isolated_burst]
    assert_same_rows(
        bursts_table.table.read_batch(1).select("is_deleted"), [(False,), (True,)]
    )


def test_late_count_retracts_category_change(spark, inputs, out_dir):
    def run_batch(*counts):
        rows = [
            {"cases_asd": cases, "produced_at": timestamp_at(days=day)}
            for day, cases in counts
        ]
        inputs.add(
            "county_counts", [{"fips_county": 1001, "pop": 1000, **row} for row in rows]
        )
        return to_tuples(
            dashboards.stream_category_changes(spark, inputs.path, out_dir)
        )

    expected = (
        1001,
        timestamp_at(days=3).date(),
        0.02,
        "1-5%",
        timestamp_at().date(),
        "<1%",
    )
    assert run_batch((0, 5), *[(day, 20) for day in range(3, 30)]) == [expected]
    assert run_batch((0, 35)) == []
    assert (
        dashboards.get_category_changes_table(spark, out_dir)
        .table.read_batch(1)
        .count()
        == 2
    )


def test_active_counties_are_counted_once_across_batches(
    spark, sample_dir, inputs, out_dir
):
    inputs.add("county_counts", [{"fips_county": None}])
    for batch in shuffle_and_split(sample_dir, "county_counts"):
        delete_last_commits(out_dir)
        inputs.add("county_counts", batch)
        active_df = dashboards.stream_approx_active_counties(
            spark, inputs.path, out_dir
        )
    codes_by_day = defaultdict(list)
    for row in read_rows(inputs.path, "county_counts"):
        codes_by_day[row["produced_at"].date()].append(row["fips_county"])
    assert sorted(to_tuples(active_df)) == [
        (day, len(codes), pytest.approx(len(set(codes) - {None}), rel=0.05))
        for day, codes in sorted(codes_by_day.items())
    ]


def test_streaming_plausibility_verdicts_match_batch_model(
    spark, sample_dir, inputs, out_dir
):
    inputs.add("county_records", read_rows(sample_dir, "county_records"))
    for batch in shuffle_and_split(sample_dir, "county_counts"):
        delete_last_commits(out_dir)
        inputs.add("county_counts", batch)
        valid_df = screening.stream_plausible_counts(spark, inputs.path, out_dir)
    quarantined_df = Table(spark, out_dir, "plausible_counts").quarantine().read()
    verdicts_df = valid_df.selectExpr("count_id", "'usual'").union(
        quarantined_df.select("count_id", "verdict")
    )
    scored_df = implausible_count_scores(spark, sample_dir)
    assert_same_rows(verdicts_df, scored_df.select("count_id", "verdict"))


def test_consumer_ingests_kafka_records_with_utc_timestamps(
    spark, tmp_path, out_dir, monkeypatch
):
    # Mock the broker with Parquet files that use Spark's Kafka source columns. Daylight saving time
    # ends between the two timestamps, so they have the same local time in the session time zone.
    timestamps = [datetime(2024, 11, 3, hour, tzinfo=UTC) for hour in (4, 5)]
    records = [(3, offset, ts, b'{"pop": 7}') for offset, ts in enumerate(timestamps)]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    create_literal_df(spark, records, schema).write.parquet(str(tmp_path / "broker"))
    load_calls = []

    def fake_load(reader, **options):
        load_calls.append(options)
        return reader.schema(schema).parquet(str(tmp_path / "broker"))

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    landed_df = landing.land_messages(
        spark, "", out_dir, topic=KafkaTopic("broker:9092", "counts")
    )
    assert_same_rows(
        landed_df.select("partition_id", "msg_offset", "sent_at", "pop"),
        [
            (3, offset, ts.replace(tzinfo=None), 7)
            for offset, ts in enumerate(timestamps)
        ],
    )
    expected = {
        "format": "kafka",
        "subscribe": "counts",
        "kafka.bootstrap.servers": "broker:9092",
    }
    assert expected.items() <= load_calls[0].items()
    assert int(load_calls[0]["maxOffsetsPerTrigger"]) == Pace().max_messages
