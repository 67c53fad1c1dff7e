"""Load downloaded files into the payload landing tables that ingestion reads."""

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countywise.functions.times import as_utc
from countywise.operators.sizing import broadcast_if_small
from countywise.plans.ingestion import Source
from countywise.sources.inputs import SCHEMAS, read_table, table_path
from countywise.sources.strict_json import decode_utf8_or_latin1
from countywise.storage.files import Location


def land_files(
    spark: SparkSession, source: Source, input_path: str, data_dir: str
) -> int:
    """Append a ``source`` payload for each new file under ``input_path`` and return the count.

    Each file is treated as one successful fetch at its modification time. The id is a hash of the
    path and that time, so reruns are idempotent, while a file downloaded again under the same name
    counts as a new fetch.
    """
    downloads = spark.read.load(
        input_path, format="binaryFile", recursiveFileLookup=True
    )
    text_without_bom = F.regexp_replace(
        decode_utf8_or_latin1(F.col("content")), r"\A﻿", ""
    )
    columns = {
        source.id_column: F.shiftrightunsigned(
            F.xxhash64("path", "modificationTime"), 1
        ),
        source.payload_column: text_without_bom,
        "fetched_at": as_utc(F.col("modificationTime")),
        "status_code": F.lit(200),
        "country": F.lit(source.country),
    }
    declared_columns = StructType.fromDDL(SCHEMAS[source.landed_in]).names
    payloads = downloads.withColumns(columns).select(*declared_columns)

    target = Location(spark, table_path(data_dir, source.landed_in))
    if target.exists():
        existing_ids = read_table(spark, data_dir, source.landed_in).select(
            source.id_column
        )
        payloads = payloads.join(
            broadcast_if_small(existing_ids), source.id_column, "left_anti"
        )
    observation = Observation()
    payloads.observe(observation, F.count("*").alias("files")).write.parquet(
        target.path, mode="append"
    )
    return observation.get["files"]
