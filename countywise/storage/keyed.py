"""Merge-on-read tables that expose one row per key and support upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countywise.operators.latest import latest_per_key
from countywise.operators.sizing import fits_broadcast
from countywise.storage.tables import QuarantineSplitter, Table

DELETED_COLUMN = "is_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A table that exposes the latest row by ``order`` for each non-null key.

    An upsert only appends its rows as a delta, which is merged on read. After ``max_appends``
    upserts, the deltas are compacted into one load. The snapshot is rewritten only once the deltas
    reach ``fold_share`` of its row count, so the cost per upserted row does not grow with the
    table. Upserts are idempotent and order-independent.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str]
    upserts_win: bool = False
    """Whether upserted rows always supersede stored rows, which saves readers a scan. Such a table
    may have an ``is_deleted`` tombstone column, which lets an upsert delete a key."""
    max_appends: int = 32
    fold_share: float = 0.25

    def exists(self) -> bool:
        return self.table.exists()

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        splitter: QuarantineSplitter | None = None,
    ) -> None:
        """Upsert ``df`` and compact if needed. See ``Table.append`` for the other arguments."""
        self.table.append(df, batch_id, splitter)
        if self.table.appended_loads() <= self.max_appends:
            return
        snapshot_count, delta_count = self.table.row_counts()
        if delta_count >= self.fold_share * snapshot_count:
            self.table.replace(
                self._resolved().sortWithinPartitions(*self.keys), allow_empty=True
            )
        else:
            version = self.table.version()
            self.table.pack(self._latest(self.table.read_appended()), version)

    def read(self, if_missing: StructType | None = None) -> DataFrame:
        """Return the current row for each key. See ``Table.read`` for ``if_missing``."""
        return (
            self._resolved() if self.exists() else self.table.read(if_missing)
        ).drop(DELETED_COLUMN)

    def _resolved(self) -> DataFrame:
        snapshot_df, delta_df = self.table.read_apart()
        if delta_df is None:
            return snapshot_df
        df = (
            self._latest(delta_df)
            if snapshot_df is None
            else self._merged(snapshot_df, delta_df)
        )
        return df.filter(~F.col(DELETED_COLUMN)) if DELETED_COLUMN in df.columns else df

    def _merged(self, snapshot_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge in the delta. The snapshot is shuffled once unless the delta keys are broadcast."""
        keys = list(self.keys)
        delta_keys_df = delta_df.select(*keys).distinct()
        if not fits_broadcast(delta_keys_df):
            return self._latest(
                delta_df.unionByName(snapshot_df, allowMissingColumns=True)
            )
        if not self.upserts_win:
            matched_df = snapshot_df.join(F.broadcast(delta_keys_df), keys, "left_semi")
            delta_df = delta_df.unionByName(matched_df, allowMissingColumns=True)
        unmatched_df = snapshot_df.join(F.broadcast(delta_keys_df), keys, "left_anti")
        return self._latest(delta_df).unionByName(
            unmatched_df, allowMissingColumns=True
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)
