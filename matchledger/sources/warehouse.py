"""A warehouse of Parquet tables with atomic multi-table commits.

Every write goes to a new folder. `commit` then adds a small, versioned manifest listing each
table's folders, and readers use the latest manifest. A job that stops before committing leaves
no visible changes, and stored files are never overwritten or deleted.

Large tables are partitioned by a hash bucket of the competition and sorted by season. A job that
processes a few competitions reads only their buckets, regardless of how much history is stored.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.operators.changes import (
    ACTION,
    IS_WRITTEN,
    apply_changes,
    combine_changes,
)
from matchledger.operators.frames import union_all
from matchledger.schemas import SEASON_KEY, Table
from matchledger.sources import files
from matchledger.sources.scratch import make_scratch_folder
from matchledger.sources.tables import read_parquet, table_path

# When a table exceeds MAX_FOLDERS, its newest folders are compacted into one. An older folder is
# included only once the folders after it total at least REWRITE_THRESHOLD times its size.
MAX_FOLDERS = 8
REWRITE_THRESHOLD = 0.25
# Bucket count for a new warehouse. For a large one, use about one bucket per GB of match data.
BUCKETS_SETTING = "spark.matchledger.buckets"
DEFAULT_BUCKETS = 8

_BUCKET = "bucket"
_BUCKETED_SUFFIX = "-by-bucket"

# A subset of a table's bucket IDs; None means all buckets.
Buckets = Sequence[int] | None


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has committed since this job opened the warehouse."""


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry. If `patch_key` is set, folders after the first hold change sets."""

    area: str
    ddl: str
    folders: list[str]
    patch_key: list[str] | None = None


class Warehouse:
    """A snapshot of the warehouse at the time it was opened, plus this job's staged changes.

    `marks` holds small JSON values that track job progress. They are committed atomically with
    the tables, so progress and data stay consistent. Different tables may be written from
    different threads, but only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        file_names = files.list_names(spark, f"{self.root}/_commits")
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        self.marks: dict = {}
        self.n_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        self._entries: dict[str, _ManifestEntry] = {}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
            self.marks = manifest["marks"]
            self.n_buckets = manifest.get("buckets", self.n_buckets)
            self._entries = {
                name: _ManifestEntry(**entry)
                for name, entry in manifest["tables"].items()
            }

    def has(self, table: Table) -> bool:
        return table.name in self._entries

    def require(self, *tables: Table) -> None:
        """Raise SchemaMismatchError if any table's stored schema differs from its declared one."""
        for table in filter(self.has, tables):
            self._checked_entry(table)

    def tables(self) -> list[Table]:
        """Return all tables with their stored schemas."""
        return [
            Table(entry.area, name, (), entry.ddl)
            for name, entry in self._entries.items()
        ]

    def folders(self, table: Table) -> list[str]:
        """Return a table's data folders, oldest first and relative to `root` unless attached."""
        return list(self._entries[table.name].folders) if self.has(table) else []

    def read(self, table: Table, buckets: Buckets = None) -> DataFrame:
        """Read a table, returning an empty DataFrame if it doesn't exist.

        Raises SchemaMismatchError if the stored schema differs from the declared one.
        """
        if not self.has(table):
            return table.empty(self.spark)
        entry = self._checked_entry(table)
        if not entry.patch_key:
            return union_all(
                self._scan(table, folder, buckets) for folder in entry.folders
            )
        base_folder, *change_folders = entry.folders
        changes = [
            self._changes_for(buckets, table, folder) for folder in change_folders
        ]
        return apply_changes(
            self._scan(table, base_folder, buckets), changes, entry.patch_key
        )

    def is_plain(self, table: Table) -> bool:
        """Return whether a table is a single managed folder with only its own rows and columns."""
        folders = self.folders(table)
        if len(folders) != 1 or (path := self.locate(folders[0])) == folders[0]:
            return False
        if not self.read(table).inputFiles():
            return True
        return self.spark.read.parquet(path).drop(_BUCKET).columns == list(
            table.columns
        )

    def read_changes(
        self, table: Table, folder: str, buckets: Buckets = None
    ) -> DataFrame:
        """Read the change set that `patch` wrote to one of the table's folders."""
        changes = self.spark.read.schema(f"{table.ddl}, {ACTION} string").parquet(
            self.locate(folder)
        )
        return self._within(buckets, changes)

    def changes_since(
        self, table: Table, processed_folders: Sequence[str] | None
    ) -> list[DataFrame] | None:
        """Return the change sets added since the table had `processed_folders`, oldest first.

        They may repeat earlier changes. Returns None if no folders were processed or the table
        has since been rewritten.
        """
        folders = self.folders(table)
        if not processed_folders or folders[:1] != processed_folders[:1]:
            return None
        return [
            self.read_changes(table, folder)
            for folder in folders
            if folder not in processed_folders
        ]

    def buckets_of(self, table: Table, df: DataFrame) -> Buckets:
        """Return the buckets of the competitions in `df`, or None (all) for an unbucketed table."""
        if not any(folder.endswith(_BUCKETED_SUFFIX) for folder in self.folders(table)):
            return None
        return sorted(
            bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
        )

    def buckets_holding(self, table: Table, df: DataFrame, id_column: str) -> Buckets:
        """Return the buckets for `df`, plus any that store its IDs under another competition.

        The other buckets are scanned, reading just two columns, only if an ID is missing from
        the expected buckets.
        """
        expected_buckets = self.buckets_of(table, df)
        if expected_buckets is None or len(expected_buckets) == self.n_buckets:
            return None
        unmatched_ids = df.select(id_column).join(
            self.read(table, expected_buckets), id_column, "anti"
        )
        if unmatched_ids.isEmpty():
            return expected_buckets
        other_buckets_df = self.read(
            table, sorted(set(range(self.n_buckets)) - set(expected_buckets))
        )
        moved_df = other_buckets_df.join(unmatched_ids, id_column, "semi")
        return sorted([*expected_buckets, *self.buckets_of(table, moved_df)])

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet data as an external table without copying or modifying it."""
        folders = [files.qualify_path(self.spark, path)]
        self._entries[table.name] = _ManifestEntry(table.area, table.ddl, folders)

    def write(self, table: Table, df: DataFrame, by_bucket: bool = False) -> DataFrame:
        """Stage a full overwrite of the table with `df` and return the written rows.

        Set `by_bucket` to skip the shuffle when `df` is already clustered by bucket, for example
        when it was read from another bucketed table.
        """
        folder = self._store(table, df, by_bucket=by_bucket)
        self._entries[table.name] = _ManifestEntry(table.area, table.ddl, [folder])
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage an append and return the written rows. Only for tables that are never patched."""
        if not self.has(table):
            return self.write(table, df)
        return self._scan(table, self._extend(table, df, None))

    def patch(
        self, table: Table, changes: DataFrame, key: Sequence[str] = ()
    ) -> DataFrame:
        """Stage a change set to merge on `key` (default: the table key) and return it as written.

        Only the changes are written; files containing other keys are left untouched.
        """
        if self.has(table):
            folder = self._extend(table, changes, list(key or table.key))
        else:
            folder = self._store(table, changes.where(IS_WRITTEN), [ACTION])
            self._entries[table.name] = _ManifestEntry(table.area, table.ddl, [folder])
        return self.read_changes(table, folder)

    def drop(self, table: Table) -> None:
        """Remove a table from the manifest, retaining its files for readers of earlier commits."""
        del self._entries[table.name]

    def commit(self) -> None:
        """Atomically publish all staged changes."""
        tables = {name: asdict(entry) for name, entry in sorted(self._entries.items())}
        state = {"tables": tables, "marks": self.marks, "buckets": self.n_buckets}
        manifest = json.dumps(state, indent=2)
        try:
            files.create_text(
                self.spark, self._manifest_path(self.version + 1), manifest
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} has moved on; run the job again"
            ) from error
        self.version += 1

    def unused_folders(self) -> list[str]:
        """Return data folders this snapshot doesn't reference, for the storage retention policy."""
        referenced_folders = {
            folder for entry in self._entries.values() for folder in entry.folders
        }
        stored_folders = (
            f"tables/{table_name}/{folder_name}"
            for table_name in files.list_names(self.spark, f"{self.root}/tables")
            for folder_name in files.list_names(
                self.spark, f"{self.root}/tables/{table_name}"
            )
        )
        return [
            self.locate(folder)
            for folder in stored_folders
            if folder not in referenced_folders
        ]

    def locate(self, folder: str) -> str:
        """Return the fully qualified path of a table folder."""
        return folder if ":" in folder else f"{self.root}/{folder}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _checked_entry(self, table: Table) -> _ManifestEntry:
        entry = self._entries[table.name]
        table.require(replace(table, ddl=entry.ddl).columns)
        return entry

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("competition_code"), F.lit(self.n_buckets)).cast("int")

    def _scan(self, table: Table, folder: str, buckets: Buckets = None) -> DataFrame:
        return self._within(
            buckets, read_parquet(self.spark, table, self.locate(folder))
        )

    def _within(self, buckets: Buckets, df: DataFrame) -> DataFrame:
        if buckets is not None:
            bucket_column = F.col(_BUCKET) if _BUCKET in df.columns else self._bucket()
            df = df.where(bucket_column.isin(list(buckets)))
        return df.drop(_BUCKET)

    def _changes_for(self, buckets: Buckets, table: Table, folder: str) -> DataFrame:
        """Read a change set for `buckets`, treating keys that moved to other buckets as deletes."""
        changes = self.read_changes(table, folder, buckets)
        key = self._entries[table.name].patch_key
        if buckets is None or "competition_code" in key:
            return changes
        tombstones = self.read_changes(table, folder).select(
            *key, F.lit("deleted").alias(ACTION)
        )
        return union_all([changes, tombstones])

    def _store(
        self,
        table: Table,
        df: DataFrame,
        extra_columns: Sequence[str] = (),
        by_bucket: bool = False,
    ) -> str:
        table.require(
            {name: dtype for name, dtype in df.dtypes if name not in extra_columns}
        )
        folder = f"tables/{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        df = df.selectExpr(*table.columns, *extra_columns)
        if table.bucketed:
            folder += _BUCKETED_SUFFIX
            sort_columns = dict.fromkeys(
                name for name in (*SEASON_KEY, *table.key) if name in table.columns
            )
            df = df.withColumn(_BUCKET, self._bucket())
            clustered_df = df if by_bucket else df.hint("rebalance", _BUCKET)
            df = clustered_df.sortWithinPartitions(_BUCKET, *sort_columns)
        df.write.parquet(
            self.locate(folder), partitionBy=_BUCKET if table.bucketed else None
        )
        return folder

    def _extend(self, table: Table, df: DataFrame, patch_key: list[str] | None) -> str:
        entry = self._checked_entry(table)
        if len(entry.folders) > 1 and entry.patch_key != patch_key:
            raise ValueError(
                f"{table.name} was extended by {entry.patch_key or 'appending'}"
            )
        # Incremental writes are too small to bucket, so bucketing is deferred until compaction.
        folder = self._store(
            replace(table, bucketed=False), df, [ACTION] if patch_key else []
        )
        entry = replace(entry, folders=[*entry.folders, folder], patch_key=patch_key)
        self._entries[table.name] = entry
        if len(entry.folders) > MAX_FOLDERS:
            self._fold(table, entry)
        return folder

    def _fold(self, table: Table, entry: _ManifestEntry) -> None:
        sizes = [
            files.get_size_bytes(self.spark, self.locate(folder))
            for folder in entry.folders
        ]
        n_retained = 0
        while (
            n_retained < len(sizes) - 2
            and sum(sizes[n_retained + 1 :]) < REWRITE_THRESHOLD * sizes[n_retained]
        ):
            n_retained += 1
        retained_folders = entry.folders[:n_retained]
        folders_to_compact = entry.folders[n_retained:]
        if not retained_folders:
            self.write(table, self.read(table))
            return
        if entry.patch_key:
            changes = [
                self.read_changes(table, folder) for folder in folders_to_compact
            ]
            compacted_folder = self._store(
                table, combine_changes(changes, entry.patch_key), [ACTION]
            )
        else:
            compacted_folder = self._store(
                table,
                union_all(self._scan(table, folder) for folder in folders_to_compact),
            )
        self._entries[table.name] = replace(
            entry, folders=[*retained_folders, compacted_folder]
        )


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in scratch storage with the given input tables attached from `folder`."""
    warehouse = Warehouse(spark, make_scratch_folder(spark))
    for table in tables:
        warehouse.attach(table, table_path(folder, table))
    return warehouse


def publish(table: Table, df: DataFrame) -> DataFrame:
    """Commit a table to scratch storage and return the written rows.

    The table is not bucketed because it will only be read in full.
    """
    warehouse = Warehouse(df.sparkSession, make_scratch_folder(df.sparkSession))
    written_df = warehouse.write(replace(table, bucketed=False), df)
    warehouse.commit()
    return written_df
