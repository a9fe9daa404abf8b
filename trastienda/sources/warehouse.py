"""A warehouse of plain Parquet folders tracked by a versioned commit log.

A load writes new folders under `data/` and then commits a small JSON manifest listing each
table's folders. Readers use the latest manifest, so loads are atomic across tables, files being
read are never overwritten, and a crashed load leaves only unreferenced files.
Large tables are partitioned (see `filing`), so an update rewrites only the affected partitions.
"""

import json
import threading
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from hashlib import sha256
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from trastienda.errors import ConcurrentCommit, InputError
from trastienda.operators.dedupe import dedupe_keep_last
from trastienda.operators.evolution import add_column, add_missing_columns
from trastienda.operators.frames import empty_frame, union_all
from trastienda.schemas.model import INT, TEXT, Field, Table
from trastienda.schemas.stored import LOOKUP_TABLES, COMBINED_LOOKUPS, STORED_TABLES
from trastienda.session import configure_skew_join
from trastienda.sources import files, filing
from trastienda.sources.filing import BUCKET, MONTH, Partitions, with_month
from trastienda.sources.outputs import COMPACT_CODEC
from trastienda.sources.snapshot import read_snapshot

BUCKETS_SETTING = "spark.trastienda.dimensionBuckets"
# Suffix of folders written by compaction.
COMPACTED = "_compacted"

Transform = Callable[[DataFrame], DataFrame]

_COMMITS_FOLDER = "_commits"
_COMMIT_FILE = "commit.json"
_PATCH = Field("patch", INT)
_FOLDER = "_folder"


@dataclass
class Contents:
    """A table's manifest entry: its data locations and metadata.

    Attributes:
        folders: Data folders, or the remaining files of a partially compacted folder.
        last_ids: The high-water mark of each id column.
        added: The type of each column added through schema evolution.
        keys: The `key_name` and `parent` of each foreign key added the same way, by column.
        buckets: The number of buckets in a dimension table.
        patches: Folders of upserted rows, which supersede earlier rows with the same key.
        last_patch: The sequence number of the latest patch.
    """

    folders: list[str] = field(default_factory=list)
    inherited_from: str | None = None
    last_ids: dict[str, int] = field(default_factory=dict)
    added: dict[str, str] = field(default_factory=dict)
    keys: dict[str, dict[str, str]] = field(default_factory=dict)
    buckets: int = 0
    patches: list[str] = field(default_factory=list)
    last_patch: int = 0

    def widened(self, table: Table) -> Table:
        for name, ddl_type in self.added.items():
            if name not in table.columns:
                table = add_column(table, Field(name, DataType.fromDDL(ddl_type)))
        fields = (
            replace(column, **self.keys.get(column.name, {})) for column in table.fields
        )
        return table.with_fields(*fields)

    def emptied(self, **attributes: Any) -> "Contents":
        """Return an entry with the same schema changes and bucket count, but no data."""
        return Contents(
            added=self.added, keys=self.keys, buckets=self.buckets, **attributes
        )


class Warehouse:
    """A view of the warehouse at `root` as of opening, plus commits made through this instance.

    Jobs may run concurrently, in threads or processes, as long as they modify different tables.
    If two modify the same table, the second to commit fails.

    Attributes:
        notes: Progress metadata committed by jobs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_skew_join(spark)
        self.root = root
        self._lock = threading.Lock()
        self._inherited_ids: dict[str, Row] = {}
        self.catch_up()

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing warehouse, raising `InputError` if there is none at `root`."""
        warehouse = cls(spark, root)
        if not warehouse._tables:
            raise InputError(f"{root} holds no warehouse; create it first")
        return warehouse

    def catch_up(self) -> None:
        """Refresh to the latest commit. Call this only between units of work."""
        with self._lock:
            _, self._tables, self.notes = self._latest()

    def inherit(
        self, folder: str, tables: Iterable[Table] = STORED_TABLES.values()
    ) -> Self:
        """Shallow-clone tables from a snapshot or another warehouse, without copying data."""
        source_path = files.qualify_path(self.spark, folder)
        source_warehouse = Warehouse(self.spark, folder)
        inherited = {
            table.name: source_warehouse.contents(table).emptied(
                inherited_from=source_path
            )
            for table in tables
            if not self.has(table)
        }
        self.commit(inherited, {})
        return self

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def contents(self, table: Table) -> Contents:
        return deepcopy(self._tables.get(table.name, Contents()))

    def declared(self, table: Table) -> Table:
        """Return the table definition with the columns and foreign keys added in this warehouse."""
        return self._tables.get(table.name, Contents()).widened(table)

    def read(
        self, table: Table, parts: Partitions = None, pick: Transform = lambda df: df
    ) -> DataFrame:
        """Read a table's committed rows.

        Args:
            parts: Scan only these month or bucket partitions, plus any unpartitioned data.
            pick: A filter applied before patches and partial rows are merged, so only matching
                rows are shuffled. It must filter on an immutable value.
        """
        if table is COMBINED_LOOKUPS:
            lookup_dfs = (
                self.read(lookup).withColumn("tabla", F.lit(lookup.name))
                for lookup in LOOKUP_TABLES
            )
            return union_all(lookup_dfs)
        contents = self.contents(table)
        evolved_table = self.declared(table)
        source_dfs = []
        if contents.folders or contents.added or not contents.inherited_from:
            source_dfs.append(
                self.scan(evolved_table, filing.prune_paths(contents.folders, parts))
            )
        if contents.inherited_from:
            source_dfs.append(
                read_stored(self.spark, contents.inherited_from, table, parts)
            )
        df = pick(union_all(source_dfs))
        if contents.patches:
            patches_df = pick(
                self.scan(_build_patch_schema(evolved_table), contents.patches)
            )
            latest_df = dedupe_keep_last(patches_df, [table.key], _PATCH.name).drop(
                _PATCH.name
            )
            df = df.join(
                patches_df.select(table.key), table.key, "left_anti"
            ).unionByName(latest_df)
        return table.merge(df) if table.merge else df

    def read_own(self, table: Table) -> DataFrame:
        """Read the rows appended to a table, excluding inherited rows."""
        return self.scan(self.declared(table), self.contents(table).folders)

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, table.schema)
        paths = [files.join(self.root, folder) for folder in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def file_sizes(self, table: Table) -> dict[str, int]:
        """Return the size in bytes of each of a table's non-inherited files.

        The collected result is no larger than the file listing Spark builds to scan them.
        """
        paths = [
            files.join(self.root, folder) for folder in self.contents(table).folders
        ]
        if not paths:
            return {}
        files_df, (path, _, _) = (
            self.spark.read.load(paths, "binaryFile"),
            filing.get_file_location_columns(),
        )
        return dict(files_df.select(path, "_metadata.file_size").collect())

    def buckets_of(self, dimension: Table, rows: DataFrame) -> Partitions:
        """Return the buckets for the keys in `rows`, or None if any stored data is unbucketed."""
        contents = self.contents(dimension)
        is_bucketed = contents.buckets and all(map(filing.part_of, contents.folders))
        if not is_bucketed or contents.inherited_from or contents.patches:
            return None
        buckets_df = rows.select(
            filing.compute_bucket(dimension, contents.buckets)
        ).distinct()
        return {bucket for (bucket,) in buckets_df.collect()}

    def last_id(self, table: Table, column: str = "id") -> int:
        """Return the high-water mark of an id column. Only inherited rows need a scan."""
        contents = self.contents(table)
        recorded_max = contents.last_ids.get(column, 0)
        if not contents.inherited_from:
            return recorded_max
        if table.name not in self._inherited_ids:
            inherited_df = read_stored(self.spark, contents.inherited_from, table)
            max_id_exprs = [F.max(name).alias(name) for name in table.id_columns]
            self._inherited_ids[table.name] = inherited_df.agg(*max_id_exprs).first()
        return max(recorded_max, self._inherited_ids[table.name][column] or 0)

    def transaction(
        self, now: datetime | None = None, rebalance: bool = True
    ) -> "Transaction":
        """Begin a transaction, using `now` for columns that default to the current time.

        `rebalance` causes a shuffle and is unnecessary for rows read from a single partition.
        """
        return Transaction(self, now or datetime.now(), rebalance)

    def commit(self, changes: Mapping[str, Contents], notes: Mapping[str, Any]) -> None:
        """Commit changes on top of the latest manifest, raising `ConcurrentCommit` on conflict."""
        with self._lock:
            while not self._try_commit(changes, notes):
                pass
            self._tables, self.notes = {**self._tables, **changes}, {
                **self.notes,
                **notes,
            }

    def _try_commit(
        self, changes: Mapping[str, Contents], notes: Mapping[str, Any]
    ) -> bool:
        version, latest_tables, latest_notes = self._latest()
        conflicts = [
            name
            for name in changes
            if latest_tables.get(name) != self._tables.get(name)
        ]
        conflicts += [
            key for key in notes if latest_notes.get(key) != self.notes.get(key)
        ]
        if conflicts:
            raise ConcurrentCommit(
                f"another job changed {', '.join(conflicts)} in the meantime"
            )
        tables = {
            name: asdict(entry) for name, entry in {**latest_tables, **changes}.items()
        }
        manifest = json.dumps(
            {"tables": tables, "notes": {**latest_notes, **notes}}, indent=1
        )
        return files.write_text_atomically(
            self.spark, self._commit_folder(version + 1), _COMMIT_FILE, manifest
        )

    def _latest(self) -> tuple[int, dict[str, Contents], dict[str, Any]]:
        """Return the latest manifest's version, tables and notes."""
        version = files.find_last_path_number(self.spark, self._commit_folder)
        if not version:
            return 0, {}, {}
        path = files.join(self._commit_folder(version), _COMMIT_FILE)
        manifest = json.loads(files.read_text(self.spark, path))
        tables = {name: Contents(**entry) for name, entry in manifest["tables"].items()}
        return version, tables, manifest["notes"]

    def _commit_folder(self, version: int) -> str:
        return files.join(self.root, _COMMITS_FOLDER, f"{version:010d}")


@dataclass(frozen=True)
class WriteResult:
    """The rows written by a transaction and their count."""

    rows: DataFrame
    count: int


class Transaction:
    """A set of writes committed atomically when the `with` block exits without an error."""

    def __init__(self, warehouse: Warehouse, now: datetime, rebalance: bool = True):
        self._warehouse = warehouse
        self.now = now
        self._rebalance = rebalance
        self._changed: dict[str, Contents] = {}
        self._notes: dict[str, Any] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None and (self._changed or self._notes):
            self._warehouse.commit(self._changed, self._notes)

    def note(self, key: str, value: Any) -> None:
        """Record progress, such as a finished batch, in the same commit as the data."""
        self._notes[key] = value

    def state_of(self, tables: Iterable[Table]) -> str:
        """Return a fingerprint of the tables' manifest entries, including uncommitted changes."""
        entries = [
            self._changed.get(table.name) or self._warehouse.contents(table)
            for table in tables
        ]
        return sha256(
            json.dumps(list(map(asdict, entries)), sort_keys=True).encode()
        ).hexdigest()

    def depend_on(self, tables: Iterable[Table]) -> None:
        """Make the commit fail if another job concurrently modifies any of these tables."""
        for table in filter(self._warehouse.has, tables):
            self._contents(table)

    def add_column(self, table: Table, field: Field) -> None:
        """Add a column to a table's persisted schema. Existing rows read it as null."""
        contents = self._contents(table)
        add_column(contents.widened(table), field)
        contents.added[field.name] = field.type.simpleString()

    def add_foreign_key(
        self, table: Table, column: str, key_name: str, parent: Table
    ) -> None:
        """Persist a foreign key from `column` to the ids of `parent`, without validating it."""
        self._contents(table).keys[column] = {
            "key_name": key_name,
            "parent": parent.name,
        }

    def append(self, table: Table, rows: DataFrame) -> WriteResult:
        """Append rows, dropping extra columns and filling missing ones with their defaults."""
        contents = self._contents(table)
        return self._write(contents.widened(table), rows, contents.folders)

    def patch(self, table: Table, rows: DataFrame) -> None:
        """Upsert rows by key as a merge-on-read patch, without rewriting existing data."""
        contents = self._contents(table)
        contents.last_patch = max(contents.last_patch, len(contents.patches)) + 1
        patch_df = rows.withColumn(_PATCH.name, F.lit(contents.last_patch))
        self._write(
            _build_patch_schema(contents.widened(table)), patch_df, contents.patches
        )

    def replace(
        self, table: Table, rows: DataFrame, parts: Partitions = None
    ) -> WriteResult:
        """Overwrite the whole table or the given partitions. Deleted ids are never reused."""
        contents = self._contents(table)
        if parts is None:
            self._changed[table.name] = contents.emptied(last_ids=self._last_ids(table))
        else:
            contents.folders = [
                path for path in contents.folders if filing.part_of(path) not in parts
            ]
        return self.append(table, rows)

    def rewrite(
        self,
        table: Table,
        find_matches: Transform,
        transform: Transform,
        parts: Partitions = None,
    ) -> int:
        """Apply `transform` to folders where `find_matches` finds rows, and return the match count.

        Inherited data is treated as one folder, as is an entire table with patches. Both functions
        must preserve their input columns. If `parts` is given, other partitions are not searched.
        """
        warehouse = self._warehouse
        contents = self._contents(table)
        if contents.patches:
            if match_count := find_matches(warehouse.read(table)).count():
                self.replace(table, transform(warehouse.read(table)))
            return match_count

        def read_sources(
            folders: Sequence[str], include_inherited: bool
        ) -> list[DataFrame]:
            source_dfs = [self._scan_placed(table, folders)] if folders else []
            if include_inherited and contents.inherited_from:
                inherited_df = read_stored(
                    warehouse.spark, contents.inherited_from, table
                )
                inherited_df = add_missing_columns(
                    inherited_df, contents.widened(table), self.now
                )
                source_dfs.append(inherited_df.withColumn(_FOLDER, F.lit("")))
            return source_dfs

        candidate_dfs = read_sources(filing.prune_paths(contents.folders, parts), True)
        if not candidate_dfs:
            return 0
        matches_by_folder = dict(
            find_matches(union_all(candidate_dfs)).groupBy(_FOLDER).count().collect()
        )
        if matches_by_folder:
            affected_paths = [
                path
                for path in contents.folders
                if filing.folder_of(path) in matches_by_folder
            ]
            affected_dfs = [
                with_month(df, table, warehouse.read)
                for df in read_sources(affected_paths, "" in matches_by_folder)
            ]
            contents.folders = [
                path
                for path in contents.folders
                if filing.folder_of(path) not in matches_by_folder
            ]
            if "" in matches_by_folder:
                contents.last_ids, contents.inherited_from = self._last_ids(table), None
            self.append(table, transform(union_all(affected_dfs)))
        return sum(matches_by_folder.values())

    def merge_files(
        self,
        table: Table,
        files_to_compact: Collection[str],
        retained_files: Iterable[str],
    ) -> WriteResult:
        """Compact some of a table's files. `retained_files` must list all of its other files."""
        contents = self._contents(table)
        affected_folders = set(map(filing.folder_of, files_to_compact))
        contents.folders = [
            path
            for path in contents.folders
            if filing.folder_of(path) not in affected_folders
        ]
        contents.folders += sorted(
            path
            for path in retained_files
            if filing.folder_of(path) in affected_folders
        )
        df = self._scan_placed(table, sorted(files_to_compact))
        return self._write(contents.widened(table), df, contents.folders, COMPACTED)

    def merge_whole(self, table: Table, num_buckets: int) -> WriteResult:
        """Compact a whole table into `num_buckets` buckets, merging patches and partial rows."""
        contents = self._contents(table).emptied(last_ids=self._last_ids(table))
        self._changed[table.name], contents.buckets = contents, num_buckets
        df = self._warehouse.read(table)
        return self._write(contents.widened(table), df, contents.folders, COMPACTED)

    def _contents(self, table: Table) -> Contents:
        return self._changed.setdefault(table.name, self._warehouse.contents(table))

    def _last_ids(self, table: Table) -> dict[str, int]:
        written_ids = self._contents(table).last_ids
        return {
            column: max(
                self._warehouse.last_id(table, column), written_ids.get(column, 0)
            )
            for column in table.id_columns
        }

    def _scan_placed(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Scan paths, adding each row's source `_FOLDER` and, for facts, its `MONTH` partition."""
        _, folder, partition = filing.get_file_location_columns()
        location_columns = (
            {_FOLDER: folder, MONTH: partition} if table.dated_by else {_FOLDER: folder}
        )
        return self._warehouse.scan(
            self._contents(table).widened(table), paths
        ).withColumns(location_columns)

    def _filed(self, table: Table, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows conformed to the write schema, and the partition column name, if any."""
        rows = add_missing_columns(rows, table, self.now)
        contents = self._contents(table)
        if table.dated_by:
            rows = with_month(rows, table, self._warehouse.read)
            partition_column = MONTH
        elif table.bucketed_by:
            default_buckets = self._warehouse.spark.conf.get(BUCKETS_SETTING, "8")
            contents.buckets = contents.buckets or int(default_buckets)
            bucket = filing.compute_bucket(table, contents.buckets)
            rows = rows.withColumn(BUCKET, bucket)
            partition_column = BUCKET
        else:
            return rows.to(table.schema), []
        return rows.to(add_column(table, Field(partition_column, TEXT)).schema), [
            partition_column
        ]

    def _write(
        self, table: Table, rows: DataFrame, manifest_paths: list[str], suffix: str = ""
    ) -> WriteResult:
        """Write rows to a new folder, or one per partition, and add those to `manifest_paths`."""
        warehouse = self._warehouse
        folder = files.join("data", table.name, uuid4().hex + suffix)
        observation = Observation()
        path = files.join(warehouse.root, folder)
        max_id_exprs = [F.max(column).alias(column) for column in table.id_columns]
        rows, partition_by = self._filed(table, rows)
        # Rebalancing avoids one file per task per partition, and still splits oversized partitions.
        optimize_layout = partition_by or suffix == COMPACTED
        rows = (
            rows.hint("rebalance", *partition_by)
            if optimize_layout and self._rebalance
            else rows
        )
        rows = rows.observe(observation, F.count("*").alias("rows"), *max_id_exprs)
        rows = (
            rows.sortWithinPartitions(*partition_by, table.key)
            if optimize_layout
            else rows
        )
        writer = rows.write.options(
            **filing.get_bloom_filter_options(table)
        ).partitionBy(*partition_by)
        writer.parquet(
            path, compression=COMPACT_CODEC if table.name in STORED_TABLES else None
        )

        metrics = observation.get
        last_ids = self._contents(table).last_ids
        for column in table.id_columns:
            last_ids[column] = max(last_ids.get(column, 0), metrics[column] or 0)
        folders = [folder] if metrics["rows"] else []
        if partition_by:
            names = files.list_names(warehouse.spark, path)
            folders = [files.join(folder, name) for name in names if "=" in name]
        manifest_paths += folders
        return WriteResult(warehouse.scan(table, folders), metrics["rows"])


def _build_patch_schema(table: Table) -> Table:
    return Table(table.name, *table.fields, _PATCH)


def read_stored(
    spark: SparkSession, folder: str, table: Table, parts: Partitions = None
) -> DataFrame:
    """Read a table from a warehouse or snapshot. Snapshots are unpartitioned and ignore `parts`."""
    if files.exists(spark, files.join(folder, _COMMITS_FOLDER)):
        return Warehouse(spark, folder).read(table, parts)
    return read_snapshot(spark, folder, table)
