"""Keyed tables that hold one row per key and support upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import Table

_SETTLED, _CHANGED = "settled", "changed"
_WRITTEN_IN = "written_in_version"
_IS_REMOVED = "is_removed"


class KeyedTable:
    """A merge-on-read table with last-write-wins semantics per key.

    An upsert writes only the changed rows, as a delta. Every `compact_after` upserts, the deltas
    are compacted into the base partition if they hold at least half as many rows as it does, which
    bounds write amplification. Key comparison is null-safe.
    """

    def __init__(self, table: Table, key: Sequence[str], compact_after: int = 24):
        self._table = table
        self._key = list(key)
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._table.exists()

    def note(self) -> Mapping[str, Any]:
        """Return the commit metadata of the latest version."""
        return self._table.current().note

    def replace(self, df: DataFrame, note: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with `df`, which must have unique keys."""
        self._table.replace(self._stamped(df), lit(_SETTLED), self._with_key(note))

    def start_empty(self, schema: StructType) -> None:
        """Commit an empty version of the table with the given schema."""
        full_schema = (
            StructType(list(schema))
            .add(_WRITTEN_IN, "long")
            .add(_IS_REMOVED, "boolean")
        )
        self._table.start_empty(full_schema, self._with_key(None))

    def upsert(
        self,
        df: DataFrame,
        note: Mapping[str, Any] | None = None,
        removed_keys: DataFrame | None = None,
    ) -> None:
        """Idempotently upsert `df` and delete `removed_keys`. Keys must be unique across both."""
        changes = self._stamped(df)
        if removed_keys is not None:
            tombstones = self._stamped(removed_keys, is_removed=True)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._table.append(changes, lit(_CHANGED), self._with_key(note))
        if self._is_worth_compacting():
            self.replace(self.read(), note)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        version = self._table.published()
        base_df = self._table.rows_of(version, [_SETTLED])
        delta_df = self._table.rows_of(version, [_CHANGED])
        partitions = set(version.folders.values())
        if _CHANGED not in partitions:
            return base_df.drop(_WRITTEN_IN, _IS_REMOVED)
        latest_first = Window.partitionBy(*self._key).orderBy(desc(_WRITTEN_IN))
        ranked_df = delta_df.withColumn(_WRITTEN_IN, row_number().over(latest_first))
        latest_df = ranked_df.filter((col(_WRITTEN_IN) == 1) & ~col(_IS_REMOVED))
        if _SETTLED in partitions:
            join_condition = [
                base_df[name].eqNullSafe(delta_df[name]) for name in self._key
            ]
            latest_df = base_df.join(delta_df, join_condition, "left_anti").unionByName(
                latest_df
            )
        return latest_df.drop(_WRITTEN_IN, _IS_REMOVED)

    def _is_worth_compacting(self) -> bool:
        n_upserts = list(self._table.current().folders.values()).count(_CHANGED)
        if not n_upserts or n_upserts % self._compact_after:
            return False
        return (
            2 * self._table.read([_CHANGED]).count()
            >= self._table.read([_SETTLED]).count()
        )

    def _stamped(self, df: DataFrame, is_removed: bool = False) -> DataFrame:
        version = lit(self._table.current().number + 1).cast("long")
        return df.withColumns({_WRITTEN_IN: version, _IS_REMOVED: lit(is_removed)})

    def _with_key(self, note: Mapping[str, Any] | None) -> dict[str, Any]:
        return {**(note or {}), "key": self._key}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the keyed or unkeyed table at `path`."""
    table = Table(spark, path)
    key = table.published().note.get("key")
    return KeyedTable(table, key).read() if key else table.read()
