"""Result storage: an ordered set of named tables, each stored as plain files in ``<location>/<name>``.

Each table is written to a draft directory, committed by a versioned manifest in ``_manifests``, and published with a
single rename regardless of file count. A job that fails before the commit leaves the previous result intact. If it
fails after the commit, publishing is completed the next time the result is opened. A job can also safely read the
table it is overwriting.

Output from earlier runs is archived in ``_superseded``, never deleted. Files from other writers keep their paths.
"""

import json
import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.concurrency import run_concurrently
from tieout.filesystem import Folder
from tieout.operators.changes import DELETED_COLUMN, latest_per_key
from tieout.operators.key_order import sort_by_key, get_sort_key
from tieout.operators.sifting import prefiltered_join
from tieout.sources.formats import FORMATS

# A table is compacted once it has accumulated this many appends and merges.
MOST_WRITES = 24
_VERSION = "_version"
_DRAFTS, _MERGES = "_drafts", "_merges"
# Data file names are prefixed with the ID of the write that produced them.
_OWN_FILES = "v[0-9]*-part-*"
# Globs have no negation, so enumerate the patterns for names that do not start with "v" and a nine-digit version.
_OTHER_FILES = (
    "{[^v]*,"
    + ",".join(f"v{'[0-9]' * digits}{{,[^0-9]*}}" for digits in range(9))
    + "}"
)

# A task may read several files in sequence, so a table stored in key order must be re-sorted when it is rewritten.
_stored_orders: WeakKeyDictionary[DataFrame, str | None] = WeakKeyDictionary()


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Upsert one row per ``key``, using null-safe equality. A row with ``DELETED_COLUMN`` set deletes its key."""

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class _TableState:
    schema: dict
    file_format: str = "parquet"
    writes: list[str] = field(default_factory=list)
    merges: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    order: str | None = None


class Result:
    """The tables stored at ``location``, which is created on first write. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._version, self._batch_id = 0, None
        self._tables: dict[str, _TableState] = {}
        self._dropped: list[str] = []
        if manifests := self._folder.entries("_manifests/*.json"):
            manifest = json.loads(self._folder.read_text(manifests[-1]))
            self._version = manifest["version"]
            self._batch_id = manifest["batch_id"]
            self._tables = {
                name: _TableState(**table) for name, table in manifest["tables"].items()
            }
            self._dropped = manifest.get("dropped", [])
            self._settle()

    @property
    def location(self) -> str:
        """The fully qualified URI of the result location."""
        return self._folder.uri

    @property
    def names(self) -> list[str]:
        """The table names, in order."""
        return list(self._tables)

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All tables keyed by name, in order."""
        return {name: self.read(name) for name in self._tables}

    def read(self, name: str) -> DataFrame:
        """Read the current table with all merges applied. The DataFrame is valid until the table is rewritten."""
        df = self._read(name, self._tables[name])
        _stored_orders[df] = self._tables[name].order
        return df

    def path(self, name: str) -> str:
        """Return the table's directory for external readers. Merges are only visible there after compaction."""
        return self._folder.path(name)

    def save(
        self,
        tables: Mapping[str, DataFrame],
        *,
        keep_others: bool = False,
        file_format: str = "parquet",
    ) -> "Result":
        """Overwrite the entire result with ``tables``, as ``parquet``, ``csv`` or ``xlsx`` files.

        With ``keep_others``, tables with matching names are replaced in position, other tables are retained, and new
        tables are added at the end.
        """
        if file_format not in FORMATS:
            raise ValueError(
                f"unknown file format {file_format!r}; choose from {', '.join(FORMATS)}"
            )
        write_tasks = (
            partial(self._write_table, name, df, file_format)
            for name, df in tables.items()
        )
        written_tables = dict(zip(tables, run_concurrently(self.spark, *write_tasks)))
        if keep_others:
            return self._commit({**self._tables, **written_tables}, self._batch_id)
        return self._commit(written_tables, None)

    def update(
        self, changes: Mapping[str, Append | Merge], batch_id: int | None = None
    ) -> "Result":
        """Apply incremental changes to several Parquet tables in one commit, creating any missing tables.

        Idempotent per ``batch_id``: repeating the last committed ID is treated as a streaming retry and has no effect.
        """
        if (
            batch_id is not None
            and self._batch_id is not None
            and batch_id < self._batch_id
        ):
            raise ValueError(
                f"batch {batch_id} is behind {self.location}; was the stream's checkpoint lost?"
            )
        write_tasks = (
            partial(self._write_change, name, change)
            for name, change in changes.items()
        )
        changed_tables = dict(zip(changes, run_concurrently(self.spark, *write_tasks)))
        if batch_id is None:
            return self._commit({**self._tables, **changed_tables}, self._batch_id)
        if batch_id != self._batch_id:
            return self._commit({**self._tables, **changed_tables}, batch_id)
        # A replayed batch is still computed above, because that is what advances the streaming state.
        self._discard_unused(changed_tables)
        return self

    def compact(self) -> "Result":
        """Rewrite tables with pending merges so that their data files are up to date."""
        merged_tables = {
            name: self.read(name)
            for name, table in self._tables.items()
            if table.merges
        }
        return self.save(merged_tables, keep_others=True) if merged_tables else self

    def _read(self, name: str, table: _TableState) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        reader = self.spark.read.option("pathGlobFilter", _OWN_FILES)
        base_df = FORMATS[table.file_format].read(reader, self.path(name), schema)
        if not table.merges:
            return base_df
        merge_schema = (
            StructType(list(schema))
            .add(DELETED_COLUMN, "boolean")
            .add(_VERSION, "long")
        )
        changes_df = self.spark.read.schema(merge_schema).parquet(
            *(self.path(f"{_MERGES}/{m}") for m in table.merges)
        )
        latest_df = (
            latest_per_key(changes_df, table.key, [_VERSION])
            if len(table.merges) > 1
            else changes_df
        )
        unchanged_df = prefiltered_join(
            base_df, changes_df.select(*table.key), table.key, "anti", nulls_match=True
        )
        return unchanged_df.unionByName(_drop_deleted_rows(latest_df).drop(_VERSION))

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        place: str = _DRAFTS,
    ) -> str:
        if not re.fullmatch(r"[^\W_][\w -]*", name):
            raise ValueError(
                f"a table name starts with a letter or digit and has no punctuation, unlike {name!r}"
            )
        folder = self._folder.fresh_name(f"{place}/v{self._version + 1:09d}")
        write_id = posixpath.basename(folder)
        FORMATS[file_format].write(
            df, self._folder.path(folder), name, f"{write_id}-part"
        )
        return write_id

    def _write_table(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> _TableState:
        if sort_key := _stored_orders.get(df):
            df = sort_by_key(df, sort_key)
        df = FORMATS[file_format].prepare(df)
        return _TableState(
            df.schema.jsonValue(),
            file_format,
            [self._write(name, df, file_format)],
            order=get_sort_key(df),
        )

    def _write_change(self, name: str, change: Append | Merge) -> _TableState:
        table, df = self._tables.get(name), change.rows
        if table is None:
            return self._write_table(name, _drop_deleted_rows(df))
        if table.file_format != "parquet":
            raise ValueError(
                f"table {name} is saved as {table.file_format} and can only be replaced"
            )
        columns = StructType.fromJson(table.schema).names
        if set(df.columns) - {DELETED_COLUMN} != set(columns):
            raise ValueError(
                f"table {name} has the columns {columns}, not {df.columns}"
            )

        merge_key = list(change.key) if isinstance(change, Merge) else []
        if len(table.writes) + len(table.merges) >= MOST_WRITES or (
            table.merges and merge_key != table.key
        ):
            table = self._write_table(name, self.read(name))
        if isinstance(change, Append):
            return replace(table, writes=[*table.writes, self._write(name, df)])
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        df = df.withColumns(
            {DELETED_COLUMN: is_deleted, _VERSION: F.lit(self._version).cast("long")}
        )
        return replace(
            table,
            merges=[*table.merges, self._write(name, df, place=_MERGES)],
            key=merge_key,
        )

    def _commit(self, tables: dict[str, _TableState], batch_id: int | None) -> "Result":
        version = self._version + 1
        previous_tables = self._tables
        if any(
            name >= _manifest_path(version)
            for name in self._folder.entries("_manifests/*.json")
        ):
            raise FileExistsError(f"another writer has changed {self.location}")
        table_metadata = {name: asdict(table) for name, table in tables.items()}
        dropped = [name for name in previous_tables if name not in tables]
        manifest = {
            "version": version,
            "batch_id": batch_id,
            "tables": table_metadata,
            "dropped": dropped,
        }
        self._folder.publish_text(
            _manifest_path(version), json.dumps(manifest, indent=1)
        )
        self._version, self._batch_id, self._tables, self._dropped = (
            version,
            batch_id,
            tables,
            dropped,
        )
        self._settle()
        self._discard_unused(previous_tables)
        self._folder.discard(_manifest_path(version - 2))
        return self

    def _settle(self) -> None:
        """Sync the table directories with the manifest: publish committed drafts and archive superseded files."""
        draft_ids = set(
            map(posixpath.basename, self._folder.entries(f"{_DRAFTS}/v[0-9]*"))
        )
        for name, table in self._tables.items():
            base_id, *append_ids = table.writes
            if self._folder.count(f"{_DRAFTS}/{base_id}"):
                self._replace(name, f"{_DRAFTS}/{base_id}")
            for write_id in draft_ids.intersection(append_ids):
                for file in self._folder.entries(f"{_DRAFTS}/{write_id}/{_OWN_FILES}"):
                    self._folder.rename(file, f"{name}/{posixpath.basename(file)}")
        for name in self._dropped:
            if self._folder.count(f"{name}/{_OWN_FILES}") or self._folder.count(
                f"{_DRAFTS}/rest-of-{name}"
            ):
                self._replace(name, f"{_DRAFTS}/rest-of-{name}")
        # Write IDs at or above this prefix belong to a later commit, which may still be in progress.
        next_version_prefix = f"v{self._version + 1:09d}"
        for write_id in draft_ids:
            if write_id < next_version_prefix:
                self._folder.retire(f"{_DRAFTS}/{write_id}")

    def _replace(self, name: str, draft_dir: str) -> None:
        """Replace a table's directory with ``draft_dir``, preserving any files added by other writers."""
        for entry in self._folder.entries(f"{name}/{_OTHER_FILES}"):
            self._folder.disown(name)
            self._folder.disown(draft_dir)
            self._folder.rename(entry, f"{draft_dir}/{posixpath.basename(entry)}")
        self._folder.retire(name)
        self._folder.rename(draft_dir, name)

    def _discard_unused(self, tables: Mapping[str, _TableState]) -> None:
        for folder in _referenced_work_dirs(tables) - _referenced_work_dirs(
            self._tables
        ):
            self._folder.discard(folder)


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        if DELETED_COLUMN in df.columns
        else df
    )


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:012d}.json"


def _referenced_work_dirs(tables: Mapping[str, _TableState]) -> set[str]:
    draft_dirs = {
        f"{_DRAFTS}/{write_id}"
        for table in tables.values()
        for write_id in table.writes
    }
    return draft_dirs | {
        f"{_MERGES}/{merge_id}"
        for table in tables.values()
        for merge_id in table.merges
    }
