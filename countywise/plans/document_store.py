"""Refresh the enriched collection that dashboards read from the external document store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, VariantType

from countywise.plans.enrichment import ENRICHED_TABLE, enrich
from countywise.sources.inputs import SCHEMAS, require_declared_columns
from countywise.sources.states import LOOKUP_TABLES, StateLookups
from countywise.storage.outside import DocumentStore

log = logging.getLogger(__name__)


def refresh_store(spark: SparkSession, store: DocumentStore) -> DataFrame:
    """Rebuild ``enriched_counties`` from the store's four source collections and read it back.

    Safe to run on a schedule. The store is unchanged if a refresh fails or finds no county records.
    """
    records = read_documents(spark, store, "county_records")
    lookups = StateLookups(
        *[read_documents(spark, store, name) for name in LOOKUP_TABLES]
    )
    enriched = enrich(records, lookups)
    target = store.collection(ENRICHED_TABLE)
    if records.isEmpty():
        log.warning(
            "the store has no county records, so its final collection stays as it was"
        )
    else:
        target.replace(enriched)
    return target.read(spark, enriched.schema)


def read_documents(spark: SparkSession, store: DocumentStore, name: str) -> DataFrame:
    """Read a collection, including every field that appears in any of its documents.

    JSON omits null fields and has no types for codes or timestamps, so declared fields are read
    with the declared schema and extra fields as VARIANT, which distinguishes 5 from "5". In other
    formats, all declared fields must be present.
    """
    collection = store.collection(name)
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    inferred_df = collection.read(spark)
    if store.format != "json" and inferred_df.columns:
        return require_declared_columns(inferred_df, name)
    extra_columns = [
        key for key in inferred_df.columns if key not in declared_schema.names
    ]
    extra_fields = [StructField(key, VariantType()) for key in extra_columns]
    return collection.read(spark, StructType([*declared_schema, *extra_fields]))
