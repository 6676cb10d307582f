"""Upserts and deletes on plain Parquet, for jobs that update a table incrementally."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stockwarden.operators.joins import filter_matching_rows
from stockwarden.operators.ordering import latest_per_key
from stockwarden.sources import files

_FOLDER_NAME = re.compile(r"(?P<version>[0-9]+)-(?P<kind>changes|snapshot)")
# Group versions into parent folders of 1,000, so finding the latest does not require listing them all.
_VERSIONS_PER_SERIES = 1000
# Defer compaction until the changes reach this fraction of the snapshot size, or this many folders.
_SNAPSHOT_THRESHOLD_RATIO = 0.25
_MAX_CHANGE_FOLDERS = 256


class _VersionFolder(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


class KeyedTable:
    """A merge-on-read table with one row per key, stored as immutable, versioned Parquet folders.

    Each version writes only its changed rows, and reads return the latest row per key. A folder is visible
    only after Spark marks it complete, so an interrupted write leaves the previous version readable.
    Files are sorted by `keys`, so put first the key that best clusters a batch's rows, such as the week.

    After at least `snapshot_every` versions the table is compacted into a full snapshot, which bounds the
    number of folders a read must merge. Folders older than the second-latest snapshot are no longer read.
    Those written by this instance are then deleted, and `expired` lists the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ) -> None:
        self._spark = spark
        self.folder = folder
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        fields = (
            (StructType.fromDDL(schema) if isinstance(schema, str) else schema)
            .toNullable()
            .fields
        )
        self._columns = [field.name for field in fields]
        self._stored_schema = (
            StructType(list(fields)).add("_version", "long").add("_live", "boolean")
        )
        self._written: dict[_VersionFolder, files.ManagedFolder] = {}

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no committed versions."""
        return next((folder.version + 1 for folder in self._complete_folders()), 0)

    def seed(self, df: DataFrame) -> None:
        """Write `df` as version 0, unless the table already has a committed version."""
        if self.next_version() == 0:
            self._write(df.withColumn("_live", lit(True)), 0, is_snapshot=True)

    def commit(
        self,
        version: int,
        df: DataFrame,
        deletes: DataFrame | None = None,
        keep: Column | bool = True,
    ) -> DataFrame:
        """Commit `version` unless it already exists, and return its upserts read back from storage.

        Rows in `df` are upserted where `keep` is true and deleted otherwise. Keys in `deletes` are
        also deleted, unless the same commit upserts them.
        """
        changes = df.select(*self._columns, lit(keep).alias("_live"))
        if deletes is not None:
            tombstones = deletes.select(*self._keys, lit(False).alias("_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        commit_folder = self._write(changes, version, is_snapshot=False)
        if self._is_snapshot_due(active_folders := self._folders(before=version + 1)):
            snapshot = self.read(before=version + 1).repartitionByRange(*self._keys)
            self._write(
                snapshot.withColumn("_live", lit(True)), version, is_snapshot=True
            )
            for folder in [
                folder for folder in self._written if folder < active_folders[-1]
            ]:
                self._written.pop(folder).remove()
        return self._scan([commit_folder]).filter("_live").select(*self._columns)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`, which must not have expired."""
        folders = self._folders(before)
        snapshot = self._scan([folder for folder in folders if folder.is_snapshot])
        if all(folder.is_snapshot for folder in folders):
            return snapshot.select(*self._columns)
        changes = self._scan([folder for folder in folders if not folder.is_snapshot])
        upserts = self._newest(changes, self._columns)
        return (
            snapshot.join(changes, self._keys, "left_anti")
            .select(*self._columns)
            .union(upserts)
        )

    def find(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Look up rows matching `keys_df`, a cheap-to-compute DataFrame with some or all of the key columns.

        Rows are filtered during the scan, before versions are merged, so only the matches are shuffled.
        Pass non-key `columns` to read only those columns and the keys.
        """
        folders = self._folders(before)
        matches = (
            filter_matching_rows(self._scan(folders), keys_df)
            if folders
            else self._scan([])
        )
        return self._newest(
            matches, self._columns if columns is None else [*self._keys, *columns]
        )

    def expired(self) -> list[str]:
        """Return the paths of folders that readers no longer need, for a retention job to delete."""
        folders = list(self._complete_folders())
        snapshot_indices = [i for i, folder in enumerate(folders) if folder.is_snapshot]
        return (
            [folder.path for folder in folders[snapshot_indices[1] + 1 :]]
            if len(snapshot_indices) > 1
            else []
        )

    def _is_snapshot_due(self, active_folders: Sequence[_VersionFolder]) -> bool:
        change_count = sum(not folder.is_snapshot for folder in active_folders)
        if change_count < self._snapshot_every:
            return False
        *change_sizes, base_size = (
            files.get_folder_size_bytes(self._spark, folder.path)
            for folder in active_folders
        )
        return (
            change_count >= _MAX_CHANGE_FOLDERS
            or sum(change_sizes) >= _SNAPSHOT_THRESHOLD_RATIO * base_size
        )

    def _newest(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        order_by = ["_version", "_live"]
        return (
            latest_per_key(df.select(*columns, *order_by), self._keys, order_by)
            .filter("_live")
            .select(*columns)
        )

    def _complete_folders(self) -> Iterator[_VersionFolder]:
        """Yield committed version folders, newest first, listing them lazily."""
        for series in filter(
            str.isdigit, reversed(files.list_child_names(self._spark, self.folder))
        ):
            for name in reversed(
                files.list_child_names(self._spark, files.child(self.folder, series))
            ):
                match = _FOLDER_NAME.fullmatch(name)
                path = files.child(self.folder, f"{series}/{name}")
                if match and files.is_complete(self._spark, path):
                    yield _VersionFolder(
                        int(match["version"]), match["kind"] == "snapshot", path
                    )

    def _folders(self, before: int | None = None) -> list[_VersionFolder]:
        """Return the folders needed to read the table, from the newest back to the nearest snapshot."""
        active_folders = []
        for folder in self._complete_folders():
            if before is None or folder.version < before:
                active_folders.append(folder)
                if folder.is_snapshot:
                    break
        return active_folders

    def _scan(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        df = self._spark.read.schema(self._stored_schema).parquet(
            *(folder.path for folder in folders)
        )
        return df if folders else df.limit(0)

    def _write(self, df: DataFrame, version: int, is_snapshot: bool) -> _VersionFolder:
        name = f"{version // _VERSIONS_PER_SERIES:07d}/{version:010d}-{'snapshot' if is_snapshot else 'changes'}"
        folder = _VersionFolder(version, is_snapshot, files.child(self.folder, name))
        if not files.exists(self._spark, folder.path):
            self._written[folder] = files.ManagedFolder(self._spark, folder.path)
        if not files.is_complete(self._spark, folder.path):
            versioned_df = df.withColumn("_version", lit(version)).to(
                self._stored_schema
            )
            writer = versioned_df.sortWithinPartitions(*self._keys).write.mode(
                "overwrite"
            )
            writer.options(**files.SUCCESS_MARKER_OPTIONS).parquet(folder.path)
        return folder
