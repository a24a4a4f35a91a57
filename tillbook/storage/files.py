"""File system operations not covered by the DataFrame API, using the session's Hadoop configuration."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _resolve(self):
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString().rstrip("/")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def last_match(self, pattern: str) -> "Location | None":
        """Return this folder's last entry, by name, that matches a glob pattern, or None if nothing matches."""
        fs, path = (self / pattern)._resolve()
        matches = fs.globStatus(path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small file into a string."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location", overwrite: bool = False) -> None:
        """Atomically rename a fully written file or folder to ``target``."""
        fs, source = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        self._hadoop("FileUtil").rename(fs, source, destination, options)


class WorkFolder(Location):
    """A temporary folder owned by a single job run. This is the only kind of location the library deletes.

    A resumable run passes its number as ``run`` to get a deterministic path. On restart it reuses,
    overwrites and cleans up the same folder, so a killed run leaves no orphaned files.
    """

    def __init__(self, parent: Location, label: str, run: int | None = None):
        super().__init__(
            parent.spark,
            f"{parent.path}/_{label}-{uuid.uuid4().hex if run is None else int(run)}",
        )

    def discard(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


@contextmanager
def work_folder(
    parent: Location, label: str, run: int | None = None
) -> Iterator[WorkFolder]:
    """Yield a temporary folder for intermediate files and delete it on exit, even after an exception."""
    folder = WorkFolder(parent, label, run)
    try:
        yield folder
    finally:
        folder.discard()


class Journal:
    """An append-only log of job progress, stored as numbered JSON files. The latest entry is the current state.

    Entries are written atomically and are immutable.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        latest_file = self._last_file()
        self.entry: dict = json.loads(latest_file.read_text()) if latest_file else {}

    def _file(self, entry_number: int) -> Location:
        return self._folder / f"{entry_number:010d}.json"

    def _is_missing(self, entry_number: int) -> bool:
        return not self._file(entry_number).exists()

    def _last_file(self) -> Location | None:
        """Find the latest entry by exponential search, which relies on gapless numbering and scales to long-running streams.

        Falls back to listing the folder only if the first entry is missing: the journal is new, or old entries were archived.
        """
        if self._is_missing(1):
            return self._folder.last_match("[0-9]*.json")
        lower_bound = 1
        while not self._is_missing(2 * lower_bound):
            lower_bound *= 2
        return self._file(
            bisect_left(
                range(2 * lower_bound), True, lower_bound + 1, key=self._is_missing
            )
            - 1
        )

    def record(self, **changes) -> None:
        """Append a new entry that merges ``changes`` into a copy of the latest one."""
        entry = {**self.entry, **changes, "number": self.entry.get("number", 0) + 1}
        temp_file = self._folder / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(entry))
        temp_file.move_to(self._file(entry["number"]))
        self.entry = entry
