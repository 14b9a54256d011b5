"""Folder listing and small metadata file I/O on any file system that Spark can write to."""

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

# An old folder is held in SWAP_FOLDER while it is being replaced, then archived in REPLACED_FOLDER.
SWAP_FOLDER = "_swapping"
REPLACED_FOLDER = "_replaced"


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def subfolder(self, name: str) -> "Folder":
        """Return a handle to a subfolder, which need not exist."""
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield a unique name for a hidden subfolder and delete that subfolder recursively on exit."""
        name = f"_incoming-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._child(name), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder. The target must not already exist."""
        parent = self._child(target).getParent()
        if not self._files.exists(parent):
            self._files.mkdirs(parent)
        if self.has(target) or not self._files.rename(
            self._child(source), self._child(target)
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._as_path(self.path))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._as_path(self.path))

    def partitions(self, column: str) -> dict[str, str]:
        """Map each partition value to the name of its ``column=value`` subfolder."""
        if not self.exists():
            return {}
        prefix = f"{column}="
        names = [
            status.getPath().getName()
            for status in self._files.listStatus(self._as_path(self.path))
        ]
        return {
            unquote(name.removeprefix(prefix)): name
            for name in names
            if name.startswith(prefix)
        }

    def any_data_file(self, subfolder: str) -> str | None:
        """Return the relative path of one Parquet file in a subfolder, or ``None`` if there are none."""
        if not self.has(subfolder):
            return None
        statuses = self._files.listStatusIterator(self._child(subfolder))
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if name.endswith(".parquet"):
                return f"{subfolder}/{name}"
        return None

    def version(self, subfolder: str) -> str:
        """Return a subfolder's fingerprint: overwrites change the file names, and appends change the file count."""
        sample_file = (self.any_data_file(subfolder) or "").rpartition("/")[2]
        return f"{self._files.getContentSummary(self._child(subfolder)).getFileCount()} like {sample_file}"

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> dict:
        """Read JSON metadata saved by ``write_note``. Return an empty dict if the file is missing or truncated."""
        try:
            return json.loads(self.read_text(name)) if self.has(name) else {}
        except json.JSONDecodeError:
            return {}

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a small JSON metadata file."""
        self.write_text(name, json.dumps(metadata))

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")
