"""State lookups: names by FIPS code, US and Brazilian populations, and the US-Brazil crosswalk."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import map_lookup
from countywise.functions.text import spaced_number, tolerant_name
from countywise.operators.columns import rename_columns_strict
from countywise.operators.lookup import join_normalized, lookup_latest
from countywise.operators.sizing import broadcast_if_small
from countywise.sources.inputs import read_collection, read_table
from countywise.storage.scratch import materialize

# Maps each of ten US states to a Brazilian state of similar population for comparison.
COUNTERPARTS = {
    "ARIZONA": "SANTA CATARINA",
    "ARKANSAS": "ALAGOAS",
    "MINNESOTA": "MARANHÃO",
    "NEW JERSEY": "CEARÁ",
    "OKLAHOMA": "AMAZONAS",
    "TENNESSEE": "GOIÁS",
    "UTAH": "ESPÍRITO SANTO",
    "VERMONT": "ACRE",
    "VIRGINIA": "CEARÁ",
    "WISCONSIN": "AMAZONAS",
}
LOOKUP_TABLES = ("state_codes", "usa_populations", "brasil_populations")


def read_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_codes")


def with_state_name(
    df: DataFrame,
    codes_df: DataFrame,
    join_key: str = "fips_state",
    name: str = "state_name",
) -> DataFrame:
    """Add the uppercase state name for the code in ``join_key``, using each code's last entry."""
    names_df = codes_df.select(
        "line_no", "fips_code", F.upper("state_name").alias("state_name")
    )
    names_df = rename_columns_strict(
        names_df, {"fips_code": join_key, "state_name": name}
    )
    return lookup_latest(df, names_df, join_key, ["line_no"])


@dataclass(frozen=True)
class StateLookups:
    """Enriches rows with state attributes by ``fips_state``. Unmatched rows get nulls."""

    codes: DataFrame
    usa: DataFrame
    brasil: DataFrame
    counterparts: Mapping[str, str] = field(default_factory=COUNTERPARTS.copy)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, file_format: str = "parquet"
    ) -> "StateLookups":
        """Read the lookup tables, failing fast if a column is missing."""
        return cls(
            *[
                read_collection(spark, data_dir, name, file_format)
                for name in LOOKUP_TABLES
            ]
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add ``state_name`` and its Brazilian counterpart ``br_state``."""
        counterpart = map_lookup(F.col("state_name"), self.counterparts)
        return with_state_name(df, self.codes).withColumn("br_state", counterpart)

    def with_usa_population(self, df: DataFrame) -> DataFrame:
        return join_normalized(
            df, self.usa.select("state_name", "usa_state_pop"), "state_name"
        )

    def with_brasil_population(self, df: DataFrame) -> DataFrame:
        return join_normalized(
            df, self.brasil.select("br_state", "br_state_pop"), "br_state"
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the US and Brazilian state names and their populations as stored.

        Names are matched case-insensitively. Duplicate names in a population table fan out rows.
        """
        return self.with_brasil_population(
            self.with_usa_population(self.with_names(df))
        )

    def describe_tolerantly(self, df: DataFrame) -> DataFrame:
        """Enrich like ``describe``, but with numeric populations and no join fan-out.

        Name matching ignores footnote markers, accents and spacing, and uses the last stored match.
        """
        brasil_df = self.brasil.withColumn(
            "br_state_pop", spaced_number(F.col("br_state_pop"))
        )
        states_df = self.with_names(
            self.codes.select(F.col("fips_code").alias("fips_state"))
        )
        states_df = _join_population(
            states_df.distinct(), self.usa, "state_name", "usa_state_pop"
        )
        states_df = _join_population(states_df, brasil_df, "br_state", "br_state_pop")
        return df.join(broadcast_if_small(materialize(states_df)), "fips_state", "left")


def _join_population(
    states_df: DataFrame, populations_df: DataFrame, name: str, value_column: str
) -> DataFrame:
    join_key = tolerant_name(F.col(name))
    lookup_df = populations_df.select(join_key.alias("_name"), "store_id", value_column)
    joined_df = lookup_latest(
        states_df.withColumn("_name", join_key), lookup_df, "_name", ["store_id"]
    )
    return joined_df.drop("_name")
