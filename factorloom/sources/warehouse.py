"""Persistent tables with atomic multi-table commits.

Every write goes to a new directory, ``<root>/<table>/<part>``. A small numbered JSON manifest under
``<root>/_commits`` then lists the parts that make up each table, along with state such as a
high-water mark. Readers use the latest commit, so they never see a partial transaction, and a
failed writer leaves only unreferenced directories. Files are never overwritten or deleted.

A warehouse supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from typing import Any, TypedDict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from factorloom.errors import CommitConflict
from factorloom.operators.lookup import lookup
from factorloom.sources.files import Location
from factorloom.sources.scratch import WriteResult, write_with_metrics
from factorloom.sources.tables import create_local_df, struct_type

_MOST_PARTS = 32


class TablePart(TypedDict):
    """Metadata for one write to a table. The label lets later reads and writes select it."""

    folder: str
    rows: int
    label: int | None


@dataclass
class Snapshot:
    """The tables and state of a warehouse as of a given commit."""

    warehouse: Warehouse
    number: int
    parts: dict[str, list[TablePart]]
    state: dict[str, Any]

    def parts_of(self, table: str) -> list[TablePart]:
        """Return the table's parts, oldest first."""
        return self.parts.get(table, [])

    def rows(self, table: str) -> int:
        return sum(part["rows"] for part in self.parts_of(table))

    def read(
        self,
        table: str,
        parts: list[TablePart] | None = None,
        slices: Iterable | None = None,
    ) -> DataFrame:
        """Read a table with its declared schema, optionally pruned to given parts or partitions."""
        warehouse = self.warehouse
        parts = self.parts_of(table) if parts is None else parts
        paths = [f"{warehouse.root}/{part['folder']}" for part in parts]
        if not paths:
            return create_local_df(warehouse.spark, [], warehouse.schemas[table])
        if slices is None:
            reader = warehouse.spark.read.options(
                **warehouse.options, recursiveFileLookup=True
            )
            return reader.load(paths, warehouse.format, warehouse.schemas[table])
        # Each part is a separate base path for partition discovery; by default Spark allows one.
        reader = warehouse.spark.read.options(
            **warehouse.options, ignoreInvalidPartitionPaths=True
        )
        df = reader.load(
            paths, warehouse.format, f"{warehouse.schemas[table]}, slice string"
        )
        return df.filter(df["slice"].isin([str(value) for value in slices])).drop(
            "slice"
        )


class Transaction(Snapshot):
    """A pending commit with read-your-writes semantics."""

    def append(
        self, table: str, rows: DataFrame, label: int | None = None, **metrics: Column
    ) -> WriteResult:
        """Append rows to a table. Different tables may be written from different threads."""
        if label is None:
            self.compact(table)
        warehouse = self.warehouse
        folder = f"{table}/{self.number:08d}-{uuid4().hex[:12]}"
        conformed_df = rows.to(struct_type(warehouse.schemas[table]))
        path = f"{warehouse.root}/{folder}"
        write_args = warehouse.format, warehouse.options, warehouse.slicing.get(table)
        result = write_with_metrics(conformed_df, path, metrics, *write_args)
        if result.rows:
            part = TablePart(folder=folder, rows=result.rows, label=label)
            self.parts[table] = [*self.parts_of(table), part]
        return result

    def replace(
        self, table: str, rows: DataFrame, label: int | None = None, **metrics: Column
    ) -> WriteResult:
        """Overwrite the parts with the given label, or the whole table if ``label`` is None."""
        retained_parts = [
            part for part in self.parts_of(table) if part["label"] != label
        ]
        self.parts[table] = [] if label is None else retained_parts
        return self.append(table, rows, label, **metrics)

    def delete(self, table: str, keys: WriteResult) -> int:
        """Delete rows matching ``keys``, which must be distinct, and return the number deleted."""
        join_on_keys = partial(
            lookup, self.read(table), keys.frame, keys.frame.columns, rows=keys.rows
        )
        if n_deleted := join_on_keys("left_semi").count():
            self.replace(table, join_on_keys("left_anti"))
        return n_deleted

    def compact(
        self, table: str, combine: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Merge a table's recent parts into one once the part count reaches the limit.

        Leading parts with more rows than all later parts combined are skipped, so small appends
        do not cause a large table to be rewritten.
        """
        parts = self.parts_of(table)
        if len(parts) < _MOST_PARTS:
            return
        row_counts = [part["rows"] for part in parts]
        n_skipped = 0
        while n_skipped < len(parts) - 2 and row_counts[n_skipped] > sum(
            row_counts[n_skipped + 1 :]
        ):
            n_skipped += 1
        recent_df = self.read(table, parts[n_skipped:])
        self.parts[table] = parts[:n_skipped]
        self.append(table, combine(recent_df) if combine else recent_df)


class Warehouse:
    """A directory of tables with declared schemas.

    ``slicing`` maps table names to a partition expression, such as the week, so that reads can
    open only the files of the requested partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        slicing: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.schemas = dict(schemas)
        self.format = file_format
        self.options = dict(options or {})
        self.slicing = dict(slicing or {})

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. It remains readable after later commits."""
        number = self._newest_commit()
        if number == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._commit_file(number).read_text())
        return Snapshot(self, number, manifest["parts"], manifest["state"])

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it on exit, unless the block raised or made no changes."""
        base = self.snapshot()
        txn = Transaction(
            self, base.number + 1, deepcopy(base.parts), deepcopy(base.state)
        )
        yield txn
        if (txn.parts, txn.state) == (base.parts, base.state):
            return
        staged_manifest = self.root / f"_commits/.draft-{uuid4().hex}"
        staged_manifest.write_text(json.dumps({"parts": txn.parts, "state": txn.state}))
        try:
            staged_manifest.move_to(self._commit_file(txn.number))
        except FileExistsError as error:
            raise CommitConflict(
                f"another writer has committed to {self.root}"
            ) from error

    def unused_folders(self, *tables: str) -> list[str]:
        """List directories of ``tables`` (default: all) not referenced by the latest commit.

        They are safe to delete once no writer and no reader of an older snapshot is running.
        """
        referenced = {
            part["folder"] for parts in self.snapshot().parts.values() for part in parts
        }
        tables = [
            table for table in tables or self.schemas if (self.root / table).exists()
        ]
        existing = {
            f"{table}/{name}"
            for table in tables
            for name in (self.root / table).names()
        }
        return sorted(f"{self.root}/{folder}" for folder in existing - referenced)

    def _commit_file(self, number: int) -> Location:
        return self.root / f"_commits/{number:08d}.json"

    def _newest_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits.

        Commit numbers are contiguous, so an exponential search avoids a long directory listing.
        """
        upper = 1
        while self._commit_file(upper).exists():
            upper *= 2
        first_missing = bisect_left(
            range(upper),
            True,
            lo=upper // 2 + 1,
            key=lambda n: not self._commit_file(n).exists(),
        )
        return first_missing - 1
