"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears the target before writing, so a failed job loses the table. Here each
load is written to a new versioned directory and becomes visible only once its commit file exists::

    landed_messages/
        _published/                    commit files for versions 1 to 4
        0000000001-snapshot-1f0c.../   full load, overwrites all earlier versions
        0000000002-append-9a41.../     superseded by the next version
        0000000003-packed-5d02.../     earlier appends, compacted into fewer files
        0000000004-append-77be.../     rows appended since the compaction
        0000000005-append-c2d3.../     uncommitted (in progress or failed), not visible to readers

Writers only need the latest commit file, so an append requires no directory listing and its cost is
independent of the table's history. Only one writer per table is supported at a time. Superseded
loads are retained as readers may still be scanning them: see ``retention`` and ``Table.superseded``.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countywise.operators.columns import quoted
from countywise.operators.literals import create_empty_df
from countywise.storage import retention
from countywise.storage.files import Location

log = logging.getLogger(__name__)

_SNAPSHOTS_DIR = "_published"
_APPENDS_IN_HEAD = 64
_SCHEMA_FILE = "_schema.json"
# Partition each load so that a single write can output both accepted and rejected rows.
_PARTITION_COLUMN = "load_part"
_ACCEPTED_PARTITION = f"{_PARTITION_COLUMN}=rows"
_REJECTED_PARTITION = f"{_PARTITION_COLUMN}=rejected"

LoadValidator = Callable[[DataFrame], None]
"""Callback that validates a load's staged data and raises to abort the commit."""


class EmptyLoadError(ValueError):
    """Raised when an empty load would overwrite a table."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the table while a load is in progress."""


@dataclass(frozen=True)
class QuarantineSplitter:
    """Splits a load between the target table and its quarantine table.

    Both outputs are written in a single pass, so rows are computed once and need no caching. Each
    output's files also contain the columns exclusive to the other output, filled with nulls.
    """

    is_rejected: Column
    columns: Sequence[str]
    rejected_columns: Sequence[str]

    def marked(self, df: DataFrame) -> DataFrame:
        """Tag each row with its output partition and null out columns that output does not use."""

        def mask_column(name: str) -> Column:
            column = F.col(quoted(name))
            rejected_value = column if name in self.rejected_columns else None
            accepted_value = column if name in self.columns else None
            return (
                F.when(self.is_rejected, rejected_value)
                .otherwise(accepted_value)
                .alias(name)
            )

        column_names = dict.fromkeys([*self.columns, *self.rejected_columns])
        partition = F.when(self.is_rejected, "rejected").otherwise("rows")
        return df.select(
            *map(mask_column, column_names), partition.alias(_PARTITION_COLUMN)
        )


@dataclass(frozen=True)
class _TableSnapshot:
    """Table metadata as of one commit. All loads after ``settled_version`` are appends."""

    version: int = 0
    folder: str | None = None
    last_batch_id: int = -1
    snapshot: str | None = None
    packed: list[str] = field(default_factory=list)
    settled_version: int = 0
    last_appended: list[str] = field(default_factory=list)
    appended_schema: dict | None = None
    snapshot_rows: int = 0
    later_rows: int = 0

    def has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.last_batch_id


@dataclass
class _PendingLoad:
    """An uncommitted load on top of the table state ``base``."""

    base: _TableSnapshot
    kind: str
    batch_id: int | None = None
    schema: StructType | None = None
    rows: int = 0

    def __post_init__(self) -> None:
        self.folder = f"{self.base.version + 1:010d}-{self.kind}-{uuid.uuid4().hex}"

    def head(self) -> _TableSnapshot:
        base, version = self.base, self.base.version + 1
        batch_id = base.last_batch_id if self.batch_id is None else self.batch_id
        head = _TableSnapshot(version, self.folder, batch_id, settled_version=version)
        if self.kind == "snapshot":
            return replace(head, snapshot=self.folder, snapshot_rows=self.rows)
        head = replace(head, snapshot=base.snapshot, snapshot_rows=base.snapshot_rows)
        if self.kind == "packed":
            return replace(
                head, packed=[*base.packed, self.folder], later_rows=base.later_rows
            )
        return replace(
            head,
            packed=base.packed,
            settled_version=base.settled_version,
            last_appended=[*base.last_appended, self.folder][-_APPENDS_IN_HEAD:],
            appended_schema=_merge_schemas(
                base.appended_schema, self.schema
            ).jsonValue(),
            later_rows=base.later_rows + self.rows,
        )


class Table:
    """A versioned Parquet table stored at ``root/name``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root
        self.name = name
        self.location = Location(spark, f"{root}/{name}")
        self._last_seen = _TableSnapshot()
        self._quarantine: Table | None = None

    def quarantine(self) -> "Table":
        """Return the sibling table that stores this table's rejected input rows."""
        name = f"{self.name}_quarantine"
        self._quarantine = self._quarantine or Table(self.spark, self.root, name)
        return self._quarantine

    # Reading

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which is 0 initially and increments with each commit."""
        return self._head().version

    def read(self, if_missing: StructType | None = None) -> DataFrame:
        """Read the current version, merging schemas across its loads.

        If the table has no commits, return an empty DataFrame with the ``if_missing`` schema, or
        raise ``FileNotFoundError`` if no schema is given.
        """
        df = _union_by_name(
            [part_df for part_df in self.read_apart() if part_df is not None]
        )
        if df is not None:
            return df
        if if_missing is None:
            raise FileNotFoundError(f"no published load in {self.location.path}")
        return create_empty_df(self.spark, if_missing)

    def read_apart(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the latest full load and the rows appended since, each None if absent."""
        head = self._head()
        # Loads with their own partition directories must be scanned separately.
        incremental_dfs = [self._scan_load(folder) for folder in head.packed]
        incremental_dfs += [self._scan_appended(head)] if head.appended_schema else []
        return (
            self._scan_load(head.snapshot) if head.snapshot else None
        ), _union_by_name(incremental_dfs)

    def read_appended(self) -> DataFrame:
        """Read the rows appended since the last overwrite or compaction in a single file scan."""
        head = self._head()
        if head.appended_schema:
            return self._scan_appended(head)
        return self._scan([], self.read().schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by ``batch_id``, which must be the latest batch."""
        head = self._head()
        if head.last_batch_id != batch_id:
            raise LookupError(f"batch {batch_id} is not the newest of {self.name}")
        while head.version == head.settled_version:
            head = self._head_at(head.version - 1)
        return self._scan_load(head.folder)

    # Writing

    def replace(
        self,
        df: DataFrame,
        *,
        allow_empty: bool = False,
        partition_by: Sequence[str] = (),
        screen: QuarantineSplitter | None = None,
        check: LoadValidator | None = None,
    ) -> int:
        """Atomically overwrite the table with ``df`` and return the new row count.

        Existing data is preserved if the write or ``check`` fails, or if the load is empty and
        ``allow_empty`` is not set. Rows rejected by ``screen`` overwrite the quarantine table, even
        when every row is rejected.
        """
        load = self._write(
            _PendingLoad(self._head(), "snapshot"), df, partition_by, screen
        )
        if not load.rows and not allow_empty:
            raise EmptyLoadError(f"refusing to replace {self.name} with an empty load")
        self._publish(load, check)
        return load.rows

    def refresh(self, df: DataFrame) -> DataFrame:
        """Overwrite a derived table, allowing an empty result, and read it back."""
        self.replace(df, allow_empty=True)
        return self.read()

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        screen: QuarantineSplitter | None = None,
    ) -> None:
        """Atomically append ``df``, skipping batch IDs at or below the last committed one.

        ``df`` may add new columns or omit existing ones, but cannot change a column's type.
        """
        head = self._head()
        if not head.has_batch(batch_id):
            self._publish(
                self._write(_PendingLoad(head, "append", batch_id), df, screen=screen)
            )

    def pack(
        self,
        df: DataFrame,
        version: int,
        *,
        partition_by: Sequence[str] = (),
        check: LoadValidator | None = None,
    ) -> DataFrame:
        """Commit ``df`` as the compaction of ``read_appended`` at ``version`` and read it back."""
        load = self._write(
            _PendingLoad(self._head_at(version), "packed"), df, partition_by
        )
        if load.base.appended_schema:
            self._publish(load, check)
        return self._scan([load.folder], load.schema)

    # Maintenance

    def appended_loads(self) -> int:
        """Return the number of appends since the last overwrite or compaction."""
        head = self._head()
        return head.version - head.settled_version

    def row_counts(self) -> tuple[int, int]:
        """Return the row count of the latest full load and the number of rows appended since."""
        head = self._head()
        return head.snapshot_rows, head.later_rows

    def folders(self) -> list[str]:
        """Return the data directories of the current version, for use by external readers."""
        return [self._path(folder) for folder in self._current_folders(self._head())]

    def superseded(self) -> list[str]:
        """Return the data directories of superseded or failed loads up to the current version."""
        head = self._head()
        written_folders = {
            name for version, name in self._written_folders() if version <= head.version
        }
        return sorted(
            map(self._path, written_folders - set(self._current_folders(head)))
        )

    def _record(self, version: int) -> Location:
        return self.location / f"{_SNAPSHOTS_DIR}/{version:010d}"

    def _head(self) -> _TableSnapshot:
        """Find the latest commit by exponential search, which relies on contiguous versions."""
        version, step = self._last_seen.version, 1
        while step:
            if self._record(version + step).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._last_seen = self._head_at(version)
        return self._last_seen

    def _head_at(self, version: int) -> _TableSnapshot:
        if version == self._last_seen.version:
            return self._last_seen
        return _TableSnapshot(**json.loads(self._record(version).read_text()))

    def _written_folders(self) -> list[tuple[int, str]]:
        return [
            (int(name[:10]), name)
            for name in self.location.names()
            if name[0].isdigit()
        ]

    def _appended_folders(self, head: _TableSnapshot) -> list[str]:
        """Return uncompacted append directories, listing storage if ``head`` does not track all.

        If a failed load left a second directory for a version, resolve it from the commit file.
        """
        if len(head.last_appended) == head.version - head.settled_version:
            return head.last_appended
        folder_by_version: dict[int, str] = {}
        for version, name in self._written_folders():
            if head.settled_version < version <= head.version:
                folder_by_version[version] = (
                    self._head_at(version).folder
                    if version in folder_by_version
                    else name
                )
        return list(folder_by_version.values())

    def _current_folders(self, head: _TableSnapshot) -> list[str]:
        return [
            *filter(None, [head.snapshot]),
            *head.packed,
            *self._appended_folders(head),
        ]

    def _path(self, folder: str) -> str:
        return f"{self.location.path}/{folder}/{_ACCEPTED_PARTITION}"

    def _scan_load(self, folder: str) -> DataFrame:
        schema_json = (self.location / f"{folder}/{_SCHEMA_FILE}").read_text()
        return self._scan([folder], StructType.fromJson(json.loads(schema_json)))

    def _scan_appended(self, head: _TableSnapshot) -> DataFrame:
        return self._scan(
            self._appended_folders(head), StructType.fromJson(head.appended_schema)
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(list(map(self._path, folders)), "parquet", schema)

    def _write(
        self,
        load: _PendingLoad,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        screen: QuarantineSplitter | None = None,
    ) -> _PendingLoad:
        """Stage a load's files without committing it, and record the accepted row count."""
        folder = self.location / load.folder
        observation = Observation()
        if screen:
            counts = [
                F.count_if(F.col(_PARTITION_COLUMN) == part).alias(part)
                for part in ("rows", "rejected")
            ]
            tagged_df = screen.marked(df).observe(observation, *counts)
            tagged_df.write.partitionBy(_PARTITION_COLUMN, *partition_by).parquet(
                folder.path
            )
            rejected_schema = df.select(*map(quoted, screen.rejected_columns)).schema
            self.quarantine()._adopt(
                folder / _REJECTED_PARTITION,
                load,
                rejected_schema,
                observation.get["rejected"],
            )
            df = df.select(*map(quoted, screen.columns))
        else:
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            observed_df.write.partitionBy(*partition_by).parquet(
                self._path(load.folder)
            )
        load.schema, load.rows = df.schema, observation.get["rows"]
        self._describe(load)
        return load

    def _adopt(
        self,
        files: Location,
        source_load: _PendingLoad,
        schema: StructType,
        row_count: int,
    ) -> None:
        """Move files staged by another table's load into this table and commit them."""
        load = _PendingLoad(
            self._head(), source_load.kind, source_load.batch_id, schema, row_count
        )
        if load.base.has_batch(source_load.batch_id):
            return
        if files.exists():
            files.move_to(self.location / f"{load.folder}/{_ACCEPTED_PARTITION}")
        self._describe(load)
        self._publish(load)

    def _describe(self, load: _PendingLoad) -> None:
        # A partitioned write does not create directories for empty partitions.
        (self.location / f"{load.folder}/{_ACCEPTED_PARTITION}").make_folder()
        (self.location / f"{load.folder}/{_SCHEMA_FILE}").write_text(load.schema.json())

    def _publish(self, load: _PendingLoad, check: LoadValidator | None = None) -> None:
        if check:
            check(self._scan([load.folder], load.schema))
        head = load.head()
        temp_file = self.location / f"{load.folder}/_head.json"
        temp_file.write_text(json.dumps(asdict(head)))
        try:
            temp_file.move_to(self._record(head.version))
        except FileExistsError:
            message = f"{self.name} changed while {load.folder} was being written"
            raise ConcurrentWriteError(message) from None
        self._last_seen = head
        log.info("published %s of %s", load.folder, self.name)
        self._retire_replaced(load)

    def _retire_replaced(self, load: _PendingLoad) -> None:
        retention.mark_written(load.folder)
        if load.kind != "append":
            get_replaced_folders = (
                self._current_folders
                if load.kind == "snapshot"
                else self._appended_folders
            )
            for folder in get_replaced_folders(load.base):
                retention.mark_replaced(self.location, folder)
        retention.remove_expired(self.spark)


def _merge_schemas(stored_schema: dict | None, schema: StructType) -> StructType:
    """Extend the stored schema with new fields from ``schema``, raising on a type mismatch."""
    fields_by_name = (
        {f.name.lower(): f for f in StructType.fromJson(stored_schema)}
        if stored_schema
        else {}
    )
    for new_field in schema:
        existing_field = fields_by_name.setdefault(new_field.name.lower(), new_field)
        if existing_field.dataType.simpleString() != new_field.dataType.simpleString():
            raise TypeError(
                f"cannot append {new_field.simpleString()} to {existing_field.simpleString()}"
            )
    return StructType(list(fields_by_name.values()))


def _union_by_name(dfs: list[DataFrame]) -> DataFrame | None:
    if not dfs:
        return None
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
