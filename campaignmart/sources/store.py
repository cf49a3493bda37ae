"""Atomic commits for plain Parquet tables.

Spark cannot safely overwrite a directory it is reading, or update two directories atomically. Each write therefore
goes to a new directory, and a small versioned manifest, written last, lists the active directories::

    <root>/<table>/write_id=<id>/[<column>=<value>/]part-*.parquet
    <root>/_manifests/<version>.json

If a job stops before writing its manifest, none of its changes become visible.
"""

from __future__ import annotations

import json
import posixpath
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from threading import RLock
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from campaignmart.errors import ConcurrentWriteError, DataError, MissingTableError
from campaignmart.sources.files import FileSystemClient, address_of, escape_glob_path
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.scratch import materialized, new_output_folder

COMPRESSION = "zstd"
WRITE_ID = "write_id"

# Row location columns: the file URI and the row index within that file. Committed files are immutable.
FILE, ROW_IN_FILE = "stored_file", "row_in_file"

# Partition directory values for null and for the empty string, which Spark would otherwise read back as null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
EMPTY_PARTITION = "__EMPTY_STRING__"


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, partitioning and data locations.

    ``folders`` maps paths relative to the table directory to their first partition column value, if any. When some
    files in a directory are replaced, the remaining files are listed individually instead of the directory.

    ``imports`` records every imported external file, grouped by directory, with a flag indicating whether it is
    still linked (read in place).
    """

    schema: dict
    partition_by: list[str]
    folders: dict[str, str | None] = field(default_factory=dict)
    imports: dict[str, dict[str, bool]] = field(default_factory=dict)


@dataclass
class Manifest:
    """Metadata for the current tables, plus job progress markers."""

    tables: dict[str, TableMetadata] = field(default_factory=dict)
    marks: dict[str, str | int] = field(default_factory=dict)


class Store:
    """A transactional store of Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystemClient(spark, self.root)
        self._lock = RLock()
        self._version = 0
        self._manifest = Manifest()

    @classmethod
    def fresh(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared checkpoint directory."""
        return cls(spark, new_output_folder(spark))

    def has(self, name: str) -> bool:
        """Return whether the table exists in the current manifest."""
        return name in self._current().tables

    def read(self, name: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later commits are not visible in the returned DataFrame.

        ``partitions`` prunes by values of the first partition column; other directories are neither read nor listed.
        """
        table = self._table(name)
        if partitions is not None:
            pruned = _without_partitions(table, partitions)
            table = replace(
                table,
                folders={
                    path: value
                    for path, value in table.folders.items()
                    if path not in pruned
                },
            )
        return self._scan(name, table)

    def read_located(self, name: str) -> DataFrame:
        """Read a table with the row location columns ``stored_file`` and ``row_in_file``."""
        return self._scan(name, self._table(name), located=True)

    def read_files(self, name: str, uris: Iterable[str]) -> DataFrame:
        """Read the given files of an unpartitioned table."""
        return self._scan(name, self._split_files(name, self._table(name), uris)[0])

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given schema if it does not exist yet."""
        return (
            self.read(name)
            if self.has(name)
            else create_literal_df(self.spark, [], schema)
        )

    def partition_columns(self, name: str) -> list[str]:
        """Return the table's partition columns."""
        return self._table(name).partition_by

    def folder_count(self, name: str) -> int:
        """Return the number of active data directories in a table, excluding linked imports."""
        return len(self._table(name).folders)

    def folder_sizes(self, name: str) -> list[dict[str, int]]:
        """Return directory sizes in bytes for each top-level partition that spans multiple directories."""
        partitions = defaultdict(list)
        for folder, value in self._table(name).folders.items():
            partitions[value].append(folder)
        fragmented = (folders for folders in partitions.values() if len(folders) > 1)
        return [
            {folder: self.files.size(self._path(name, folder)) for folder in folders}
            for folders in fragmented
        ]

    def mark(self, key: str) -> str | int | None:
        """Return the last committed progress marker for a key."""
        return self._current().marks.get(key)

    @contextmanager
    def publish(self) -> Iterator[Transaction]:
        """Open a multi-table transaction and commit it atomically if the block succeeds."""
        txn = Transaction(self, self._current())
        try:
            yield txn
            changes = txn.finish()
        except Exception:
            txn.discard()
            raise
        self._commit(txn.base, changes)
        txn.left_on_disk = [
            path for path in txn.dropped_folders if not self.files.remove_if_own(path)
        ]

    def retired_folders(self, name: str) -> list[str]:
        """List a table's unreferenced directories and files for external cleanup.

        The store never deletes data written by an earlier run. Call this only when no job is writing to the table.
        """
        active_paths = self._table(name).folders
        unreferenced, pending = [], [""]
        while pending:
            parent = pending.pop()
            for folder in (
                parent + child for child in self.files.names(self._path(name, parent))
            ):
                if any(path.startswith(f"{folder}/") for path in active_paths):
                    pending.append(f"{folder}/")
                elif folder not in active_paths:
                    unreferenced.append(self._path(name, folder))
        return sorted(unreferenced)

    def _path(self, name: str, folder: str = "") -> str:
        return f"{self.root}/{name}/{folder}"

    def _table(self, name: str) -> TableMetadata:
        if not self.has(name):
            raise MissingTableError(f"No table {name!r} in {self.root}")
        return self._manifest.tables[name]

    def _scan(
        self, name: str, table: TableMetadata, located: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        location_cols = (
            {
                FILE: F.col("_metadata.file_path"),
                ROW_IN_FILE: F.col("_metadata.row_index"),
            }
            if located
            else {}
        )
        sources = {
            root: [file for file, linked in files.items() if linked]
            for root, files in table.imports.items()
        }
        sources[f"{self.root}/{name}"] = list(table.folders)
        scans = [
            _read_parquet(self.spark, schema, root, paths)
            .withColumns(location_cols)
            .select(*schema.names, *location_cols)
            for root, paths in sources.items()
            if paths
        ]
        if not scans:
            placeholder_cols = (
                {FILE: F.lit(""), ROW_IN_FILE: F.lit(0).cast("long")} if located else {}
            )
            return create_literal_df(self.spark, [], schema).withColumns(
                placeholder_cols
            )
        return _replace_string_values(
            reduce(DataFrame.union, scans), table.partition_by, EMPTY_PARTITION, ""
        )

    def _split_files(
        self, name: str, table: TableMetadata, uris: Iterable[str]
    ) -> tuple[TableMetadata, TableMetadata]:
        """Split an unpartitioned table's metadata into the given files and the remaining files."""
        selected = set(map(address_of, uris))
        table_uri = self.files.qualified(self._path(name))
        affected_folders = set(map(posixpath.dirname, selected))
        paths = [
            path
            for path in table.folders
            if f"{table_uri}/{path}" not in affected_folders
        ]
        for folder in table.folders.keys() - paths:
            paths += [
                f"{folder}/{file}"
                for file in self.files.names(self._path(name, folder))
            ]

        def filter_files(is_selected: bool) -> TableMetadata:
            folders = {
                path: None
                for path in paths
                if (f"{table_uri}/{path}" in selected) == is_selected
            }
            imports = {
                root: {
                    file: linked and (f"{root}/{file}" in selected) == is_selected
                    for file, linked in files.items()
                }
                for root, files in table.imports.items()
            }
            return replace(table, folders=folders, imports=imports)

        matched = filter_files(True)
        if table.partition_by or len(matched.folders) + _count_linked_files(
            matched
        ) != len(selected):
            raise DataError(
                f"{name} is partitioned, or no longer holds all the files asked for"
            )
        return matched, filter_files(False)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010}.json"

    def _current(self) -> Manifest:
        with self._lock:
            is_stale = not self._version or self.files.exists(
                self._manifest_path(self._version + 1)
            )
            if is_stale and (names := self.files.names(f"{self.root}/_manifests")):
                version = int(names[-1].removesuffix(".json"))
                raw_manifest = json.loads(
                    self.files.read_text(self._manifest_path(version))
                )
                tables = {
                    name: TableMetadata(**table)
                    for name, table in raw_manifest["tables"].items()
                }
                self._version, self._manifest = version, Manifest(
                    tables, raw_manifest["marks"]
                )
            return self._manifest

    def _commit(self, base: Manifest, changes: Manifest) -> None:
        """Write the next manifest version, retrying if a concurrent commit to other tables claims it first."""
        while True:
            with self._lock, suppress(FileExistsError):
                latest = self._current()
                if conflicts := [
                    name
                    for name in changes.tables
                    if latest.tables.get(name) != base.tables.get(name)
                ]:
                    raise ConcurrentWriteError(
                        f"Another job has changed {', '.join(conflicts)} in {self.root}"
                    )
                merged = Manifest(
                    latest.tables | changes.tables, latest.marks | changes.marks
                )
                self.files.create_text(
                    self._manifest_path(self._version + 1), json.dumps(asdict(merged))
                )
                self._version, self._manifest = self._version + 1, merged
                return


class Transaction:
    """Uncommitted changes, at most one per table. Writes run concurrently."""

    def __init__(self, store: Store, base: Manifest):
        self.store = store
        self.base = base
        self.appended_tables: list[str] = []
        self.dropped_folders: list[str] = []
        self.left_on_disk: list[str] = []
        self._new_folders: list[str] = []
        self._changes = Manifest()
        self._writers = ThreadPoolExecutor()
        self._writes: dict[str, Future[TableMetadata]] = {}
        self._scratch = ExitStack()

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create a table or overwrite its data, schema and partitioning. Import history is preserved."""
        imports = self.base.tables[name].imports if name in self.base.tables else {}
        unlinked = {
            root: dict.fromkeys(files, False) for root, files in imports.items()
        }
        self._change(
            name,
            TableMetadata(df.schema.jsonValue(), list(partition_by), imports=unlinked),
            df,
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows without modifying existing files."""
        self.replace_partitions(name, df, partition_by, values=())
        self.appended_tables.append(name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        values: Iterable[object],
    ) -> None:
        """Overwrite the partitions whose first partition column is in ``values`` with ``df``.

        A listed partition with no new rows becomes empty. New columns extend the schema and are null in existing rows.
        """
        existing = self.base.tables.get(name) or TableMetadata(
            df.schema.jsonValue(), list(partition_by)
        )
        if existing.partition_by != list(partition_by):
            raise DataError(
                f"{name} is partitioned by {existing.partition_by}, not by {list(partition_by)}"
            )
        retained = _without_partitions(existing, values)
        has_rows = retained or _count_linked_files(existing)
        schema = (
            _merge_schemas(name, StructType.fromJson(existing.schema), df.schema)
            if has_rows
            else df.schema
        )
        self._change(
            name, replace(existing, schema=schema.jsonValue(), folders=retained), df
        )

    def replace_files(self, name: str, df: DataFrame, uris: Iterable[str]) -> None:
        """Replace the given files of an unpartitioned table with ``df``. All other files keep their paths."""
        self._change(
            name, self.store._split_files(name, self.base.tables[name], uris)[1], df
        )

    def merge_folders(self, name: str, folders: Iterable[str]) -> None:
        """Compact the given directories into one per partition without changing the table's rows."""
        existing = self.base.tables[name]
        retained = dict(existing.folders)
        df = self.store._scan(
            name,
            TableMetadata(
                existing.schema,
                existing.partition_by,
                {path: retained.pop(path) for path in folders},
            ),
        )
        self._change(
            name,
            replace(existing, folders=retained),
            df.hint("rebalance", *existing.partition_by),
        )

    def drop_partitions(self, name: str, values: Iterable[object]) -> None:
        """Drop partitions from a table.

        Their directories are deleted if this store instance wrote them. The rest are reported in ``left_on_disk``.
        """
        existing = self.base.tables[name]
        retained = _without_partitions(existing, values)
        self.dropped_folders += [
            self.store._path(name, folder)
            for folder in existing.folders
            if folder not in retained
        ]
        self._change(name, replace(existing, folders=retained))

    def import_files(
        self, name: str, path: str, schema: StructType, link: bool = False
    ) -> int:
        """Import the Parquet files under ``path`` that have not been imported yet, and return the file count.

        Files are identified by URI. With ``link``, no data is copied: each file is read in place until it is replaced.
        """
        spark = self.store.spark
        source_fs = FileSystemClient(self.store.spark, path)
        root = source_fs.qualified(
            posixpath.dirname(path) if source_fs.is_file(path) else path
        )
        existing = self.base.tables.get(name) or TableMetadata(schema.jsonValue(), [])
        imported_files = existing.imports.get(root, {})
        source_uris = (
            spark.read.schema(schema)
            .parquet(escape_glob_path(path), recursiveFileLookup=True)
            .inputFiles()
        )
        new_files = sorted(
            {address_of(uri).removeprefix(f"{root}/") for uri in source_uris}
            - imported_files.keys()
        )
        if new_files or name not in self.base.tables:
            df = (
                _read_parquet(spark, schema, root, new_files).select(*schema.names)
                if new_files and not link
                else None
            )
            self._change(
                name,
                replace(
                    existing,
                    imports=existing.imports
                    | {root: imported_files | dict.fromkeys(new_files, link)},
                ),
                df,
            )
        return len(new_files)

    def mark(self, key: str, value: str | int) -> None:
        """Set a progress marker that commits with the tables, so a restarted job can skip completed work."""
        self._changes.marks[key] = value

    def written(self, name: str) -> DataFrame:
        """Wait for this transaction's write to a table and read back the rows it added."""
        return self.store._scan(name, self._writes[name].result())

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame shared by several writes. The temporary data is deleted when the transaction ends."""
        return self._scratch.enter_context(materialized(df))

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame for reuse until the transaction ends."""
        self._scratch.callback(df.unpersist)
        return df.persist()

    def discard(self) -> None:
        """Roll back by waiting for all writes and deleting their output."""
        self._wind_down()
        for folder in self._new_folders:
            self.store.files.remove_if_own(folder)

    def finish(self) -> Manifest:
        """Wait for all writes and return the changed tables and progress markers."""
        self._wind_down()
        tables = dict(self._changes.tables)
        for name, future in self._writes.items():
            tables[name] = replace(
                tables[name], folders=tables[name].folders | future.result().folders
            )
        return Manifest(tables, self._changes.marks)

    def _wind_down(self) -> None:
        self._writers.shutdown()
        self._scratch.close()

    def _change(
        self, name: str, metadata: TableMetadata, df: DataFrame | None = None
    ) -> None:
        if name in self._changes.tables:
            raise ValueError(f"This publication already changes {name}")
        self._changes.tables[name] = metadata
        if df is not None:
            self._new_folders.append(
                self.store.files.new_folder(f"{self.store.root}/{name}", f"{WRITE_ID}=")
            )
            write = inheritable_thread_target(self.store.spark)(self._write)
            self._writes[name] = self._writers.submit(
                write, df, self._new_folders[-1], metadata.partition_by
            )

    def _write(
        self, df: DataFrame, folder: str, partition_by: list[str]
    ) -> TableMetadata:
        writer = _replace_string_values(df, partition_by, "", EMPTY_PARTITION).write
        writer.parquet(folder, partitionBy=partition_by, compression=COMPRESSION)
        folder_name = posixpath.basename(folder)
        if not partition_by:
            return TableMetadata(df.schema.jsonValue(), [], {folder_name: None})
        partitions = {
            f"{folder_name}/{child}": unquote(child.partition("=")[2])
            for child in self.store.files.names(folder)
        }
        return TableMetadata(df.schema.jsonValue(), partition_by, partitions)


def _read_parquet(
    spark: SparkSession, schema: StructType, root: str, paths: Iterable[str]
) -> DataFrame:
    reader = spark.read.schema(
        StructType([*schema]).add(WRITE_ID, StringType())
    ).option("basePath", root)
    return reader.parquet(*(escape_glob_path(f"{root}/{path}") for path in paths))


def _count_linked_files(table: TableMetadata) -> int:
    return sum(sum(files.values()) for files in table.imports.values())


def _without_partitions(
    table: TableMetadata, values: Iterable[object]
) -> dict[str, str | None]:
    excluded = {
        NULL_PARTITION if value is None else str(value) or EMPTY_PARTITION
        for value in values
    }
    return {
        folder: partition
        for folder, partition in table.folders.items()
        if partition not in excluded
    }


def _replace_string_values(
    df: DataFrame, columns: Sequence[str], old: str, new: str
) -> DataFrame:
    string_cols = [name for name in columns if df.schema[name].dataType == StringType()]
    replacements = {
        name: F.when(F.col(name) == old, new).otherwise(F.col(name))
        for name in string_cols
    }
    return df.withColumns(replacements) if replacements else df


def _merge_schemas(name: str, existing: StructType, incoming: StructType) -> StructType:
    for column in incoming:
        if (
            column.name in existing.names
            and existing[column.name].simpleString() != column.simpleString()
        ):
            raise DataError(
                f"{name} has {existing[column.name].simpleString()}, not {column.simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing.names),
        ]
    )
