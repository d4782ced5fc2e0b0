"""A persistent segment index for a large, slowly changing set of names.

Entries are stored in a Parquet table bucketed by shard, so a search shuffles only the other side's entries. Missing
names are appended before each search. Stale names remain in the index and the search filters out their pairs, so the
index is correct for any set of names; overlap with earlier runs only reduces the cost. It is rebuilt when it outgrows
its buckets, contains mostly stale names, has accumulated too many appends, or uses an older layout version.

Entries are written first, then a versioned manifest records which names they cover. Orphaned entries from an
interrupted job are harmless because they can only produce valid pairs.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tieout.filesystem import Folder
from tieout.operators.segment_index import (
    SHARD,
    SegmentIndex,
    repartition_for_indexing,
    with_shard,
)
from tieout.sizing import MAX_TASKS, total_cores

# A task loads one shard at a time. The entries for this many names take about 10 MB.
NAMES_PER_SHARD = 4_000
MOST_ADDITIONS = 24
MOST_GROWTH = 4
MOST_STALE_SHARE = 0.5
# Version of the entry key format and schema. Manifests without this field default to version 1.
LAYOUT = 2


@dataclass(frozen=True)
class StoredEntries:
    """Persisted index ``entries``, with the number of ``names``, ``shards`` and ``buckets``."""

    entries: DataFrame
    names: int
    shards: int
    buckets: int


@dataclass(frozen=True)
class _IndexManifest:
    folder: str
    shards: int
    buckets: int
    names: int = 0
    additions: list[str] = field(default_factory=list)
    layout: int = 1


class NameIndex:
    """An index stored at ``location``, with one subdirectory per threshold. Concurrent writers are not supported.

    ``added`` counts the names indexed by this instance.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self.added = 0

    def covering(self, names: DataFrame, count: int, threshold: int) -> StoredEntries:
        """Index any missing ``names`` (``count`` rows of ``form``, ``side``, ``seeks``) and return the stored entries."""
        spark = names.sparkSession
        threshold_dir = f"threshold-{threshold}"
        version = self._folder.count(f"{threshold_dir}/_manifests/*.json")
        previous = (
            _IndexManifest(
                **json.loads(
                    self._folder.read_text(_manifest_path(threshold_dir, version))
                )
            )
            if version
            else None
        )
        manifest = previous
        missing_df = names
        new_count = count
        if previous:
            indexed_df = spark.read.schema("form string").parquet(
                *map(self._folder.path, previous.additions)
            )
            missing_df = names.join(indexed_df, "form", "anti")
            new_count = missing_df.count()
        if (
            not previous
            or previous.layout != LAYOUT
            or _needs_rebuild(previous, count, new_count)
        ):
            # Size shards to fit an equal number of names from the other side of the join.
            folder = self._folder.fresh_name(f"{threshold_dir}/edition")
            shards = max(2 * count // NAMES_PER_SHARD, total_cores(spark))
            manifest = _IndexManifest(
                folder, shards, min(shards, MAX_TASKS), layout=LAYOUT
            )
            missing_df = names
            new_count = count

        entries = with_shard(
            SegmentIndex(threshold).entries(
                repartition_for_indexing(missing_df, new_count)
            ),
            manifest.shards,
        )
        with self._table(manifest, entries) as table:
            if new_count or manifest is not previous:
                entries.repartition(manifest.buckets, SHARD).write.insertInto(table)
                names_dir = self._folder.fresh_name(f"{manifest.folder}/names")
                missing_df.select("form").write.parquet(self._folder.path(names_dir))
                manifest = replace(
                    manifest,
                    names=manifest.names + new_count,
                    additions=[*manifest.additions, names_dir],
                )
                self._folder.publish_text(
                    _manifest_path(threshold_dir, version + 1),
                    json.dumps(asdict(manifest)),
                )
                self.added += new_count
            if previous and previous.folder != manifest.folder:
                self._folder.retire(previous.folder)
            return StoredEntries(
                spark.table(table), manifest.names, manifest.shards, manifest.buckets
            )

    @contextmanager
    def _table(self, manifest: _IndexManifest, template_df: DataFrame) -> Iterator[str]:
        """Register a temporary external table, since Spark reads bucketing metadata only from the catalog.

        Dropping the table leaves its files and any DataFrames created from it intact.
        """
        spark = template_df.sparkSession
        table_name = f"tieout_names_{uuid.uuid4().hex}"
        path = (
            self._folder.path(f"{manifest.folder}/entries")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        storage_clause = f"USING parquet CLUSTERED BY ({SHARD}) INTO {manifest.buckets} BUCKETS LOCATION '{path}'"
        spark.sql(
            f"CREATE TABLE {table_name} ({template_df.schema.toNullable().toDDL()}) {storage_clause}"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _manifest_path(threshold_dir: str, version: int) -> str:
    return f"{threshold_dir}/_manifests/{version:012d}.json"


def _needs_rebuild(manifest: _IndexManifest, active_count: int, new_count: int) -> bool:
    total = manifest.names + new_count
    over_capacity = total > MOST_GROWTH * NAMES_PER_SHARD * manifest.shards
    return (
        over_capacity
        or total - active_count > MOST_STALE_SHARE * total
        or (new_count > 0 and len(manifest.additions) >= MOST_ADDITIONS)
    )
