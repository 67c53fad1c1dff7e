"""Tests for table maintenance: feed merges, record quarantine and message compaction."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from countywise.plans import feed_merge, quality
from countywise.plans.compaction import compact_by_day
from countywise.sources import feed
from countywise.sources.inputs import read_table
from countywise.sources.records import read_records
from countywise.storage.tables import ConcurrentWriteError, Table
from countywise.streaming.landing import land_messages
from countywise.streaming.runner import Pace
from tests.support import Inputs, assert_same_rows, timestamp_at, to_tuples


@pytest.fixture
def revised(inputs):
    """Create stored records for three areas and a feed that updates two and inserts a fourth."""
    inputs.add(
        "county_records",
        [
            {
                "area_id": area,
                "report_year": 2023,
                "pop": 10,
                "loaded_at": timestamp_at(days=area),
            }
            for area in (1, 2, 3)
        ],
    )
    pops = [(1, 19), (1, 20), (2, "suppressed"), (3, 20), (4, 20), (None, 99)]
    body = json.dumps(
        [{"area_id": area, "report_year": 2023, "pop": pop} for area, pop in pops]
    )
    inputs.add(
        "feed_payloads",
        [{"status_code": 200, "fetched_at": timestamp_at(days=2), "body": body}],
    )
    return inputs


def test_feed_merge_is_idempotent(spark, revised, out_dir):
    merged_df = feed_merge.merge_feed_into_records(spark, revised.path, out_dir)
    assert_same_rows(
        merged_df.select("area_id", "pop", "action"),
        [
            (1, 20, "updated"),
            (2, None, "updated"),
            (3, 10, "kept"),
            (4, 20, "inserted"),
        ],
    )
    rerun_df = feed_merge.merge_feed_into_records(spark, revised.path, out_dir)
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))
    null_key_df = Table(spark, out_dir, "current_records").quarantine().read()
    assert to_tuples(null_key_df.select("pop")) == [(99,)]


def test_failed_merge_leaves_table_unchanged(spark, revised, out_dir):
    merged_rows = to_tuples(
        feed_merge.merge_feed_into_records(spark, revised.path, out_dir)
    )
    payloads_df = read_table(spark, revised.path, "feed_payloads")
    records_df = feed.extract_feed_records(feed.parse_payloads(payloads_df))
    failing_col = F.when(
        F.col("area_id") == 4, F.raise_error("executor lost")
    ).otherwise(F.col("pop"))
    target = feed_merge.current_records(spark, out_dir)
    with pytest.raises(SparkRuntimeException, match="executor lost"):
        feed_merge.merge_feed(target, records_df.withColumn("pop", failing_col))
    assert_same_rows(target.read().drop("merge_no"), merged_rows)


def test_incremental_merge_writes_and_reports_only_new_changes(
    spark, revised, out_dir, tmp_path
):
    feed_merge.merge_feed_into_records(spark, revised.path, out_dir)
    new_inputs = Inputs(tmp_path / "later")
    body = json.dumps([{"area_id": 4, "report_year": 2023, "pop": 30}])
    new_inputs.add(
        "feed_payloads",
        [{"status_code": 200, "fetched_at": timestamp_at(days=9), "body": body}],
    )
    merged_df = feed_merge.merge_feed_into_records(spark, new_inputs.path, out_dir)
    assert_same_rows(
        merged_df.select("area_id", "pop", "action"),
        [(1, 20, "kept"), (2, None, "kept"), (3, 10, "kept"), (4, 30, "updated")],
    )
    assert (
        spark.read.parquet(
            Table(spark, out_dir, "current_records").folders()[-1]
        ).count()
        == 1
    )


def test_every_record_is_either_clean_or_quarantined(spark, data_dir, out_dir):
    violations_df = quality.validate_county_records(spark, data_dir, out_dir)
    clean_table = Table(spark, out_dir, "clean_records")
    quarantined_df = clean_table.quarantine().read()
    assert_same_rows(
        clean_table.read().union(quarantined_df.drop("rules")),
        read_records(spark, data_dir),
    )
    assert_same_rows(
        quarantined_df.select("store_id"), violations_df.select("store_id").distinct()
    )


def test_compaction_preserves_rows_and_stream_resumes(spark, inputs, out_dir):
    duplicate = {"msg_offset": 0, "sent_at": timestamp_at(hours=23), "value": b"{}"}
    for _ in range(4):
        inputs.add(
            "topic_messages", [*[duplicate] * 25, {"sent_at": timestamp_at(days=1)}]
        )
    inputs.add(
        "topic_messages", [{"sent_at": timestamp_at(days=-1), "value": b"\xff"}] * 99
    )
    landed_rows = to_tuples(
        land_messages(spark, inputs.path, out_dir, Pace(max_files=2))
    )

    table = Table(spark, out_dir, "landed_messages")
    daily_stats_df = compact_by_day(table, rows_per_file=50)
    assert_same_rows(
        daily_stats_df.drop("last_sent"),
        [
            (timestamp_at(days=-1).date(), 99, 99, 99, timestamp_at(days=-1), 1, 1),
            (timestamp_at().date(), 100, 1, 200, timestamp_at(hours=23), 4, 2),
            (timestamp_at(days=1).date(), 4, 4, 0, timestamp_at(days=1), 4, 1),
        ],
    )
    assert_same_rows(table.read().drop("value", "sent_day"), landed_rows)

    inputs.add("topic_messages", [{"sent_at": timestamp_at(days=1)}])
    resumed_df = land_messages(spark, inputs.path, out_dir)
    assert resumed_df.count() == len(landed_rows) + 1 and len(
        resumed_df.columns
    ) == len(landed_rows[0])

    first_compacted_folder = table.folders()[0]
    assert to_tuples(compact_by_day(table).select("deliveries")) == [(1,)]
    assert compact_by_day(table).count() == 0
    assert table.folders()[0] == first_compacted_folder and len(table.folders()) == 2
    daily_counts_df = table.read().groupBy("sent_day").count().select("count")
    assert sorted(to_tuples(daily_counts_df)) == [(5,), (99,), (100,)]


def test_batch_appended_during_compaction_is_not_lost(
    spark, inputs, out_dir, monkeypatch
):
    def ingest_message():
        inputs.add("topic_messages", [{"value": b"{}"}])
        land_messages(spark, inputs.path, out_dir)

    def compact_after_concurrent_append(*args, **kwargs):
        ingest_message()
        return Table.pack(table, *args, **kwargs)

    ingest_message()
    table = Table(spark, out_dir, "landed_messages")
    monkeypatch.setattr(table, "pack", compact_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        compact_by_day(table)
    assert table.read().count() == 2
