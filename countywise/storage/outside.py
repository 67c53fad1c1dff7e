"""Sources and sinks shared with external systems, at a fixed location and in their own format."""

import uuid
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from countywise.operators.literals import create_empty_df
from countywise.storage import retention
from countywise.storage.files import Location

# Text formats would otherwise truncate timestamps to milliseconds and read malformed rows as nulls.
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_READ_OPTIONS = {"mergeSchema": "true", "mode": "FAILFAST"}
# Gzip is not splittable, so keep files small to allow parallel reads. The fastest compression level
# is enough because most of the size comes from field names repeated in every document.
_COMPRESSED_TEXT_OPTIONS = {
    "maxRecordsPerFile": "200000",
    "zlib.compress.level": "BEST_SPEED",
}
_TEXT_FORMATS = ("json", "csv", "text")
# Each database connector's option keys for the connection URL and the table or collection name.
_CONNECTOR_OPTION_KEYS = {
    "jdbc": ("url", "dbtable"),
    "mongodb": ("connection.uri", "collection"),
}
_LOAD_NAME = "_load"


@dataclass(frozen=True)
class Collection:
    """A Spark source or sink, treated as a folder of files if its options include ``path``.

    Files are written to a sibling ``_<name>.staging`` folder and then moved into place, so readers
    never see a partial load. Connectors provide only their own guarantees. With the ``compression``
    option, text formats are written as small files that can be read in parallel.
    """

    format: str
    options: Mapping[str, str]

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read all rows, merging file schemas by default. A folder with no data reads as empty."""
        options = self.options
        if folder := self._folder(spark):
            options = {**_READ_OPTIONS, **options}
            if all(name[0] in "_." for name in folder.names()):
                return create_empty_df(spark, schema or StructType())
        # The JDBC connector gets the schema from the database and rejects a user-specified one.
        schema = None if self.format == "jdbc" else schema
        return spark.read.load(format=self.format, schema=schema, **options)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the contents with ``df``. A folder's old data moves to ``_<name>.retired``."""
        if not (folder := self._folder(df.sparkSession)):
            self._writer(df).mode("overwrite").save()
            return
        load_id = uuid.uuid4().hex
        staging_folder = self._staged(
            df, _get_sibling_folder(folder, "staging") / load_id, partition_by
        )
        (staging_folder / _LOAD_NAME).write_text(load_id)
        retention.mark_written(load_id)
        if folder.exists():
            _promote_staged_folder(staging_folder, folder)
        else:
            staging_folder.move_to(folder)
        retention.remove_expired(df.sparkSession)

    def append_batch(self, df: DataFrame, stream_name: str, batch_id: int) -> None:
        """Append a micro-batch from the named stream.

        File sinks get each batch exactly once, as a subfolder. Connectors are at-least-once: a
        batch is redelivered if the stream stopped while writing it.
        """
        if not (folder := self._folder(df.sparkSession)):
            self._writer(df).mode("append").save()
            return
        target = folder / f"delivery=s{zlib.crc32(stream_name.encode()):08x}-{batch_id}"
        if not target.exists():
            self._staged(
                df, _get_sibling_folder(folder, "staging") / uuid.uuid4().hex
            ).move_to(target)

    def _option(self, name: str) -> str | None:
        return {option.lower(): value for option, value in self.options.items()}.get(
            name
        )

    def _folder(self, spark: SparkSession) -> Location | None:
        path = self._option("path")
        return None if path is None else Location(spark, path)

    def _is_compressed_text(self) -> bool:
        codec = (self._option("compression") or "none").lower()
        return self.format in _TEXT_FORMATS and codec not in ("none", "uncompressed")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.format).options(**self.options)

    def _staged(
        self, df: DataFrame, staging_folder: Location, partition_by: Sequence[str] = ()
    ) -> Location:
        compression_options = (
            _COMPRESSED_TEXT_OPTIONS if self._is_compressed_text() else {}
        )
        writer = Collection(
            self.format, {**_WRITE_OPTIONS, **compression_options, **self.options}
        )._writer(df)
        writer.option("path", staging_folder.path).partitionBy(*partition_by).save()
        return staging_folder


@dataclass(frozen=True)
class DocumentStore:
    """Named collections, stored in a database if ``format`` is 'jdbc' or 'mongodb', else a folder.

    For a large JSON store, set ``options`` to ``{"compression": "gzip"}`` if its consumers support
    gzip. Both compressed and uncompressed files can be read regardless of this option.
    """

    address: str
    format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict)

    def collection(self, name: str) -> Collection:
        if self.format in _CONNECTOR_OPTION_KEYS:
            location_options = dict(
                zip(_CONNECTOR_OPTION_KEYS[self.format], [self.address, name])
            )
        else:
            location_options = {"path": f"{self.address}/{name}"}
        return Collection(self.format, {**self.options, **location_options})


def _get_sibling_folder(folder: Location, suffix: str) -> Location:
    return folder.parent / f"_{folder.name}.{suffix}"


def _promote_staged_folder(staging_folder: Location, target: Location) -> None:
    retired_folder = _get_sibling_folder(target, "retired")
    marker_file = target / _LOAD_NAME
    load_id = (
        uuid.UUID(marker_file.read_text()).hex
        if marker_file.exists()
        else uuid.uuid4().hex
    )
    target.move_to(retired_folder / load_id)
    try:
        staging_folder.move_to(target)
    except BaseException:
        (retired_folder / load_id).move_to(target)
        raise
    retention.mark_replaced(retired_folder, load_id)
