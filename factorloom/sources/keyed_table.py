"""Upserts into a warehouse table."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from factorloom.limits import fits_broadcast
from factorloom.operators.ordering import last_per_key
from factorloom.sources.scratch import WriteResult
from factorloom.sources.warehouse import Snapshot, Transaction

_COMMIT_COLUMN = "commit_no"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base plus subsequent deltas.

    An upsert writes only its input rows, and readers merge the deltas with the base. For each key,
    the row with the highest ``order`` values is kept, with ties broken by the latest commit.
    """

    name: str
    columns: str
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()

    @property
    def schemas(self) -> dict[str, str]:
        """The mapping of table name to schema to pass to the warehouse."""
        return {self.name: f"{self.columns}, {_COMMIT_COLUMN} bigint"}

    def read(self, snapshot: Snapshot, slices: Collection | None = None) -> DataFrame:
        """Return the current row for each key. Keys must not move between partitions (slices)."""
        parts = snapshot.parts_of(self.name)
        base = snapshot.read(self.name, parts[:1], slices)
        if len(parts) < 2:
            return base.drop(_COMMIT_COLUMN)
        max_delta_rows = sum(part["rows"] for part in parts[1:])
        deltas = WriteResult(
            snapshot.read(self.name, parts[1:], slices), max_delta_rows
        )
        latest = deltas.frame
        if self.order:
            latest = self._winners(
                latest.unionByName(self._filter(base, deltas, "left_semi"))
            )
        elif len(parts) > 2:
            latest = self._winners(latest)
        return (
            self._filter(base, deltas, "left_anti")
            .unionByName(latest)
            .drop(_COMMIT_COLUMN)
        )

    def read_keys(self, snapshot: Snapshot, lookup_keys: WriteResult) -> DataFrame:
        """Return the rows matching ``lookup_keys``, which must not contain duplicate keys."""
        return self._filter(self.read(snapshot), lookup_keys, "left_semi")

    def upsert(self, txn: Transaction, rows: DataFrame) -> WriteResult:
        """Upsert ``rows``, which must have unique keys. Call at most once per transaction."""
        txn.compact(self.name, self._winners)
        return txn.append(self.name, rows.withColumn(_COMMIT_COLUMN, lit(txn.number)))

    def _winners(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.keys, [*self.order, _COMMIT_COLUMN])

    def _filter(self, rows: DataFrame, key_source: WriteResult, how: str) -> DataFrame:
        """Filter by key, broadcasting small key sets to avoid a shuffle. Neither side is skewed."""
        keys = key_source.frame.select(*self.keys)
        if fits_broadcast(rows.sparkSession, key_source.rows, len(self.keys)):
            keys = broadcast(keys)
        return rows.join(keys, list(self.keys), how).select(*rows.columns)
