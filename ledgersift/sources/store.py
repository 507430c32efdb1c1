"""Storage for a job's Parquet tables, with atomic and idempotent batch commits.

A batch writes only its own rows to new folders, then creates a single commit marker. Readers ignore
uncommitted folders, so all of a job's tables update atomically, a failure at any point leaves the
last committed state readable, and a replayed batch is applied only once. Files are never
overwritten or deleted. A store supports one writer at a time.

    <root>/_commits/<commit>
    <root>/<table>/commit=<commit>[.whole|.after<n>]/*.parquet

A suffix marks a compacted folder, which includes and supersedes all earlier folders (`.whole`) or all
but the first n (`.after<n>`).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.operators.joins import null_safe_join
from ledgersift.operators.pruning import build_pruning_filter
from ledgersift.operators.sieve import bloom_anti_join
from ledgersift.operators.versions import latest_per_key
from ledgersift.sources.folders import create_marker, list_names, size_in_bytes
from ledgersift.workspace import COMPACT_PARQUET, scratch_scope

# Lookups in a sorted table read whole Parquet pages, so keep pages small.
PAGE_ROWS = 256

# A base folder this many times larger than its deltas is scanned twice rather than shuffled.
_LARGE_BASE = 4

_FOLDER = re.compile(
    r"commit=(?P<commit>[^.]+)(?P<merged>\.whole|\.after(?P<kept>\d+))?"
)
_REMOVED = "is_removed"


@dataclass(frozen=True)
class Table:
    """A table definition for a `Store`. Tables with a `key` support upserts; the rest are append-only.

    A table is either partitioned by `partition_by` or `sorted_by` its lookup columns.
    `sorts_each_file` avoids a shuffle on write, but each lookup then reads a page from every file.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    sorts_each_file: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the table's columns."""
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class Store:
    """The tables under `root`. Each has a base folder and at most `max_changes` live delta folders."""

    spark: SparkSession
    root: str
    max_changes: int = 16

    def batch_ids(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [commit.split("-", 2)[2] for commit in self._commits()]

    def apply(self, batch_id: str, write_fn: Callable[[Batch], object]) -> bool:
        """Run `write_fn` and commit its writes. Do nothing and return False if `batch_id` is already committed."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", batch_id):
            raise ValueError(
                f"A batch id holds only letters, digits, '_' and '-', unlike {batch_id!r}."
            )
        committed_ids = self.batch_ids()
        if batch_id in committed_ids:
            return False
        commit = f"{len(committed_ids):010d}-{uuid.uuid4().hex[:12]}-{batch_id}"
        with scratch_scope():
            write_fn(Batch(self, commit))
        create_marker(self.spark, f"{self.root}/_commits/{commit}")
        return True

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table as of the latest commit. Later batches do not affect the result."""
        rows = self.merge(table, self.live_folders(table.name))
        return (
            rows.where(~F.col(_REMOVED).eqNullSafe(True)) if table.key else rows
        ).select(*table.columns)

    def read_around(
        self, table: Table, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Read a superset of the records matching `rows` on `keys`. Skips most other data if sorted by `keys`."""
        return (
            self.read(table).where(build_pruning_filter(rows, keys))
            if self.live_folders(table.name)
            else self.read(table)
        )

    def read_versions_around(
        self, table: Table, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Like `read_around`, but shuffle-free: a key may appear once per live folder, and tombstones are ignored."""
        folders = self.live_folders(table.name)
        versions = (
            self.scan(table, folders)
            .where(~F.col(_REMOVED).eqNullSafe(True))
            .select(*table.columns)
        )
        return versions.where(build_pruning_filter(rows, keys)) if folders else versions

    def read_matching(
        self, table: Table, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Read exactly the records matching `rows` on `keys`. The table is not shuffled if `rows` is small."""
        stored = (
            self.read_around(table, rows, keys) if table.sorted_by else self.read(table)
        )
        return null_safe_join(stored, rows.select(*keys).distinct(), keys, "left_semi")

    def live_folders(self, name: str) -> list[str]:
        """List the folders in the table's current snapshot, oldest first. Any others may be archived."""
        commits, folders = set(self._commits()), []
        for entry in filter(
            None, map(_FOLDER.fullmatch, list_names(self.spark, f"{self.root}/{name}"))
        ):
            if entry["commit"] in commits:
                num_retained = (
                    int(entry["kept"] or 0) if entry["merged"] else len(folders)
                )
                folders[num_retained:] = [f"{self.root}/{name}/{entry[0]}"]
        return folders

    def merge(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Merge consecutive folders. For a keyed table, keep the latest version of each key, including tombstones."""
        if not table.key or len(folders) < 2:
            return self.scan(table, folders).drop("commit")
        changes = self.scan(table, folders[1:])
        if len(folders) > 2:
            changes = latest_per_key(changes, table.key, ["commit"])
        base = self.scan(table, folders[:1])
        base_size, *delta_sizes = (
            size_in_bytes(self.spark, folder) for folder in folders
        )
        if base_size > _LARGE_BASE * sum(delta_sizes):
            return (
                bloom_anti_join(base, self.scan(table, folders[1:]), table.key)
                .unionByName(changes)
                .drop("commit")
            )
        return _upsert_rows(table, base, changes).drop("commit")

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read all rows in `folders`, each with the commit that wrote it."""
        schema = f"{table.schema}, {_REMOVED} boolean, commit string"
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*folders)

    def _commits(self) -> list[str]:
        return list_names(self.spark, f"{self.root}/_commits")


@dataclass(frozen=True)
class Batch:
    """The uncommitted writes of one batch, at most one per table. `store.read` still sees the previous snapshot."""

    store: Store
    commit: str

    def folder(self, name: str) -> str:
        """Return this batch's output folder for a table or saved model."""
        return f"{self.store.root}/{name}/commit={self.commit}"

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` to a table without a key."""
        self._add(table, rows.select(*table.columns))

    def upsert(
        self, table: Table, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete the keys in `removed`. Keys must be unique across both inputs."""
        changes = rows.select(*table.columns, F.lit(False).alias(_REMOVED))
        if removed is not None:
            tombstones = removed.select(*table.key, F.lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(table, changes)

    def _add(self, table: Table, changes: DataFrame) -> None:
        """Write `changes` to a new folder, compacting the newest folders into it if the table is at its limit.

        An older folder is compacted only if it is no larger than all later folders combined, so a large
        folder is not rewritten until the table has doubled in size.
        """
        folders = self.store.live_folders(table.name)
        if len(folders) <= self.store.max_changes:
            _write(table, changes, self.folder(table.name))
            return
        sizes = [size_in_bytes(self.store.spark, folder) for folder in folders]
        num_retained = self.store.max_changes
        while num_retained and sizes[num_retained - 1] <= sum(sizes[num_retained:]):
            num_retained -= 1
        compacted = _upsert_rows(
            table,
            self.store.merge(table, folders[num_retained:]).select(*changes.columns),
            changes,
        )
        if table.key and not num_retained:
            compacted = compacted.where(~F.col(_REMOVED).eqNullSafe(True))
        _write(
            table,
            compacted,
            self.folder(table.name)
            + (f".after{num_retained}" if num_retained else ".whole"),
        )


def _upsert_rows(table: Table, existing: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged = (
        null_safe_join(existing, updates.select(*table.key), table.key, "left_anti")
        if table.key
        else existing
    )
    return unchanged.unionByName(updates)


def _write(table: Table, rows: DataFrame, folder: str) -> None:
    options = dict(COMPACT_PARQUET)
    if table.partition_by:
        # Rebalance to avoid small files while still splitting partitions that are too large for one task.
        rows = rows.hint("rebalance", *table.partition_by)
    elif table.sorted_by:
        options["parquet.page.row.count.limit"] = str(PAGE_ROWS)
        if table.sorts_each_file:
            rows = rows.sortWithinPartitions(*table.sorted_by)
        else:
            # Break ties by the key, or else a row hash, so that a skewed value can be split across files.
            rows = rows.orderBy(
                *table.sorted_by, *(table.key or [F.xxhash64(*rows.columns)])
            )
    rows.write.options(**options).partitionBy(*table.partition_by).parquet(folder)
