"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the output of the previous stage. See the docstring of each stage's operator
for how it handles nulls, duplicate rows and extra columns. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from countywise.llm import curriculum, decontamination, quality, simhash, token_store
from countywise.llm.frames import read_corpus
from countywise.storage.scratch import resolve_output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop the documents it rejects."""
    model = quality.fit_quality_model(docs, quality.training_labels(spark, sf_dir))
    return quality.filter_quality_documents(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and return them in training order."""
    return curriculum.apply_curriculum(docs, curriculum.cycling_schedules(docs))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row as token IDs and return its location, checksum and training ``rank``."""
    return token_store.write_and_checksum_tokens(docs, out_dir, keep_order=True)


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under the stage name, in ``out_dir`` or scratch space.
    ``mixing`` contains the documents in training order. The ``token_ids`` store is organized by ID
    and records the training order as ``rank`` in its index.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    for name, stage in [
        *upstream_stages,
        (last_name, partial(last_stage, out_dir=output_dir)),
    ]:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
