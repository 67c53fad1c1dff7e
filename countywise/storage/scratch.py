"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from countywise.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="countywise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder, deleted when the application exits."""
    folder = Location(
        spark, f"{get_checkpoint_folder(spark)}/countywise-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return folder.path


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output folder: ``out_dir`` if given, otherwise a new scratch folder."""
    return str(out_dir) if out_dir else create_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once to a scratch Parquet table and return a DataFrame that reads it."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
