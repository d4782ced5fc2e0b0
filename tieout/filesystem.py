"""Small-file operations on any file system supported by the session's Hadoop configuration."""

import posixpath
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.sql import SparkSession

SUPERSEDED_DIR = "_superseded"
_MAX_CONCURRENT_RENAMES = 32


class Folder:
    """A local or remote directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of the entry ``name``."""
        return f"{self.uri}/{name}"

    def entries(self, pattern: str) -> list[str]:
        """Return the sorted names, relative to this folder, that match a glob pattern."""
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern. Unlike listing them, this needs no JVM call per entry."""
        return len(self._fs.globStatus(self._entry(pattern)) or [])

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        target = self._entry(name)
        if self._fs.exists(target):
            raise FileExistsError(self.path(name))
        stream = self._fs.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(temp_path, target):
            raise FileExistsError(self.path(name))
        self._made.add(name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting. It is not an error if another process has already renamed it."""
        source = self._entry(name)
        target = self._entry(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(source) and (
            self._fs.exists(target) or not self._fs.rename(source, target)
        ):
            raise FileExistsError(self.path(new_name))
        if name in self._made or posixpath.dirname(name) in self._made:
            self._made.add(new_name)
        self._made.discard(name)

    def place_all(self, new_names: Mapping[str, str]) -> None:
        """Rename files concurrently, calling :meth:`retire` on each destination first."""

        def replace_entry(name: str, new_name: str) -> None:
            self.retire(new_name)
            self.rename(name, new_name)

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(replace_entry, new_names, new_names.values()))

    def disown(self, name: str) -> None:
        """Exclude an entry from deletion because it contains files that this instance did not create."""
        self._made.discard(name)

    def retire(self, name: str) -> None:
        """Delete an entry if this instance created it; otherwise archive it under ``SUPERSEDED_DIR``."""
        if name in self._made:
            self.discard(name)
        elif self._fs.exists(self._entry(name)):
            self.rename(
                name, f"{SUPERSEDED_DIR}/{name}.{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            )

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it as created by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry if this instance created it; otherwise do nothing."""
        if name in self._made:
            self._fs.delete(self._entry(name), True)
            self._made.remove(name)

    def discard_at_exit(self, name: str) -> None:
        """Like :meth:`discard`, but defer the deletion until the application exits."""
        if name in self._made:
            self._fs.deleteOnExit(self._entry(name))

    def _entry(self, name: str):
        return self._path_class(self.path(name))
