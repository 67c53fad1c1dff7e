from collections import deque
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from countywise.operators import sizing
from countywise.operators.literals import create_literal_df
from countywise.session import run_concurrently
from countywise.storage import retention, scratch, tables
from countywise.storage.files import Location
from countywise.storage.keyed import KeyedTable
from countywise.storage.outside import Collection
from countywise.storage.tables import EmptyLoadError, QuarantineSplitter, Table
from tests.support import assert_same_rows, timestamp_at, get_physical_plan, to_tuples


@pytest.fixture
def table(spark, out_dir):
    return Table(spark, out_dir, "numbers")


def ids(table):
    return sorted(row_id for (row_id,) in to_tuples(table.read()))


def create_failing_df(spark):
    row_id = F.col("id")
    return spark.range(1000).select(
        F.when(row_id == 999, F.raise_error("disk on fire"))
        .otherwise(row_id)
        .alias("id")
    )


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, table):
    table.replace(spark.range(3))
    old_df = table.read()
    old_folders = table.folders()
    assert table.replace(spark.range(5, 7)) == 2
    assert ids(table) == [5, 6]
    assert old_df.count() == 3
    assert table.superseded() == old_folders


def test_empty_load_raises_unless_allowed(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(EmptyLoadError):
        table.replace(spark.range(9).filter("id < 0"))
    assert ids(table) == [0, 1]
    assert table.replace(spark.range(0), allow_empty=True) == 0
    assert ids(table) == []


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_is_not_committed_and_does_not_block_next_write(
    spark, table, write
):
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        write(table, create_failing_df(spark))
    assert ids(table) == [0, 1]
    assert table.superseded() == []
    table.replace(spark.range(7, 8))
    assert ids(table) == [7] and len(table.superseded()) == 2


def test_write_is_not_committed_until_validation_passes(spark, table):
    def fail_validation(staged_df):
        assert staged_df.count() == 9 and ids(table) == [0]
        raise RuntimeError("looks wrong")

    table.replace(spark.range(1))
    with pytest.raises(RuntimeError, match="looks wrong"):
        table.replace(spark.range(9), check=fail_validation)
    assert ids(table) == [0]


def test_root_path_supports_spaces_commas_and_accents(spark, out_dir):
    table = Table(spark, f"{out_dir}/São Paulo, 100%", "numbers")
    table.replace(spark.range(1))
    table.append(spark.range(1, 2))
    assert ids(table) == [0, 1] and table.version() == 2


def test_reading_missing_table_raises_without_fallback_schema(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(if_missing=spark.range(1).schema).collect() == []


def test_batch_append_is_idempotent_even_after_rewrite(spark, table):
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    table.replace(table.read())
    table.append(spark.range(1, 2), batch_id=1)
    assert ids(table) == [0, 1]


def test_append_makes_constant_number_of_filesystem_calls(spark, table, monkeypatch):
    calls = []

    def create_spy(name):
        method = getattr(Location, name)
        return lambda location: calls.append(name) or method(location)

    for name in ("exists", "names", "read_bytes"):
        monkeypatch.setattr(Location, name, create_spy(name))
    calls_per_append = []
    for batch_id in range(6):
        calls.clear()
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        calls_per_append.append(tuple(calls))
    assert len(set(calls_per_append)) == 1 and "names" not in calls
    assert ids(Table(spark, table.root, table.name)) == list(range(6))


def test_failed_append_stays_uncommitted_when_its_version_is_reused(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "_APPENDS_IN_HEAD", 1)
    table.append(spark.range(1))
    with pytest.raises(TypeError, match="cannot append id:string"):
        table.append(spark.range(1).selectExpr("'text' as id"))
    table.append(spark.range(1, 2))
    assert ids(table) == [0, 1] and len(table.superseded()) == 1


def test_read_merges_schemas_across_appends(spark, table):
    table.append(spark.range(1).withColumn("early", F.lit("a")))
    table.append(spark.range(1, 2).withColumn("late", F.lit(True)))
    assert_same_rows(table.read(), [(0, "a", None), (1, None, True)])


def test_retention_deletes_only_superseded_loads_of_current_run(
    spark, table, out_dir, monkeypatch
):
    collection = Collection("json", {"path": f"{out_dir}/copy"})

    def load(num_rows: int) -> None:
        table.replace(spark.range(num_rows))
        collection.replace(spark.range(num_rows))

    load(1)
    previous_run_folders = table.folders()
    monkeypatch.setattr(retention, "_written", set())
    monkeypatch.setattr(retention, "_replaced", deque())
    monkeypatch.setattr(retention, "DEFAULT_RETENTION_SECONDS", 0)
    load(2)
    load(3)
    assert table.superseded() == previous_run_folders and ids(table) == [0, 1, 2]
    (retired_dir,) = Path(out_dir, "_copy.retired").iterdir()
    assert (
        spark.read.json(str(retired_dir)).count(),
        collection.read(spark).count(),
    ) == (1, 3)


def create_screened_numbers(spark, *numbers):
    """Return a DataFrame of numbers and their strings, and a splitter quarantining negatives."""
    rows = [(number, str(number), "negative") for number in numbers]
    splitter = QuarantineSplitter(F.col("id") < 0, ["id", "as.text"], ["reason", "id"])
    return (
        create_literal_df(spark, rows, "id long, `as.text` string, reason string"),
        splitter,
    )


def test_splitter_routes_each_row_to_table_or_quarantine(spark, table):
    df, splitter = create_screened_numbers(spark, 1, -2, None, 1)
    assert table.replace(df, screen=splitter) == 3
    assert_same_rows(table.read(), [(1, "1"), (1, "1"), (None, "None")])
    assert to_tuples(table.quarantine().read()) == [("negative", -2)]

    table.replace(df.filter("id = 1"), screen=splitter)
    assert table.read().count() == 2 and table.quarantine().read().count() == 0


def test_fully_rejected_load_is_quarantined_and_leaves_table_unchanged(spark, table):
    df, splitter = create_screened_numbers(spark, 1, -2)
    table.replace(df.filter("id = 1"), screen=splitter)
    with pytest.raises(EmptyLoadError):
        table.replace(df.filter("id < 0"), screen=splitter)
    assert to_tuples(table.read()) == [(1, "1")]
    assert to_tuples(table.quarantine().read()) == [("negative", -2)]


def test_replaying_partially_committed_batch_creates_no_duplicates(spark, table):
    df, splitter = create_screened_numbers(spark, 1, -2)
    table.quarantine().append(df.filter("id < 0").select("reason", "id"), batch_id=0)
    for _ in range(2):
        table.append(df, 0, splitter)
    table.append(df.filter("id < 0"), 1, splitter)
    assert table.read().count() == 1 and table.quarantine().read().count() == 2


def test_json_round_trip_preserves_leading_zeros_empty_strings_and_microseconds(
    spark, out_dir
):
    rows = [
        ("", timestamp_at(microseconds=1), "05"),
        ('"a"\n', timestamp_at(days=9, hours=2), "10"),
        (None, timestamp_at(), "10"),
    ]
    export = Collection("json", {"path": f"{out_dir}/export"})
    df = create_literal_df(spark, rows, "name string, time timestamp_ntz, state string")
    export.replace(df, partition_by=["state"])
    assert_same_rows(export.read(spark, df.schema), rows)


def test_upserts_keep_latest_row_across_replays_and_compaction(spark, table):
    keyed_table = KeyedTable(table, ["key"], ["time"], max_appends=2)
    batches = [
        [(1, 5, "a"), (1, 4, "b")],
        [(2, 1, "c")],
        [(1, 3, "late")],
        [(2, 2, None)],
    ]
    for batch in [*batches, batches[1]]:
        keyed_table.upsert(
            create_literal_df(spark, batch, "key int, time int, value string")
        )
        assert table.appended_loads() <= 2
    assert_same_rows(keyed_table.read(), [(1, 5, "a"), (2, 2, None)])


def test_small_upsert_does_not_rewrite_or_shuffle_snapshot(spark, table):
    keyed_table = KeyedTable(table, ["id"], ["time"], upserts_win=True)
    table.replace(spark.range(1000).withColumn("time", F.lit(0)))
    snapshot_folders = table.folders()
    keyed_table.upsert(spark.range(999, 1001).withColumn("time", F.lit(1)))
    assert table.folders()[:1] == snapshot_folders
    assert_same_rows(keyed_table.read().groupBy("time").count(), [(0, 999), (1, 2)])
    assert "SortMergeJoin" not in get_physical_plan(keyed_table.read())


def test_snapshot_is_rewritten_only_after_upsert_ratio_reaches_threshold(
    spark, table, monkeypatch
):
    keyed_table = KeyedTable(table, ["id"], ["time"], max_appends=1)
    table.replace(spark.range(100).withColumn("time", F.lit(1)))
    (snapshot_folder,) = table.folders()
    for time in (0, 2):
        keyed_table.upsert(spark.range(time, time + 1).withColumn("time", F.lit(time)))
    assert table.folders()[0] == snapshot_folder and table.appended_loads() == 0
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    assert_same_rows(keyed_table.read().groupBy("time").count(), [(1, 99), (2, 1)])
    assert "Join" not in get_physical_plan(keyed_table.read())
    for _ in range(2):
        keyed_table.upsert(spark.range(20).withColumn("time", F.lit(3)))
    assert snapshot_folder not in table.folders() and table.row_counts() == (100, 0)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(root)
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=yarn_context, conf={})
        )


def test_run_concurrently_runs_all_actions_and_reports_all_errors(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(3).count]) == [
        2,
        3,
    ]
    finished = []
    with pytest.raises(ExceptionGroup) as exc_info:
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(True), lambda: [][0]]
        )
    assert finished and len(exc_info.value.exceptions) == 2
