"""Manage small control files on any file system Spark is configured to access."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper for listing directories and reading and writing small JSON files."""

    def __init__(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if ``directory`` is missing."""
        fs, path = self._resolve(directory)
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def fingerprint(self, location: str) -> str | None:
        """Return a size and mtime fingerprint to detect rewrites, or None if the path is missing."""
        fs, path = self._resolve(location)
        if not fs.exists(path):
            return None
        size = fs.getContentSummary(path).getLength()
        return f"{size}-{fs.getFileStatus(path).getModificationTime()}"

    def read_json(self, location: str) -> Any:
        """Parse the JSON document at ``location``."""
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, directory: str, name: str, document: Any) -> None:
        """Atomically create a single-line JSON file so readers never see a partial write."""
        fs, target_path = self._resolve(f"{directory}/{name}")
        temp_path = self._path(f"{directory}/_{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{directory}/{name} was written by another job")

    def make_folder(self, location: str) -> None:
        """Create the directory if it does not exist."""
        fs, path = self._resolve(location)
        fs.mkdirs(path)

    def make_scratch(self, parent_dir: str) -> str:
        """Create a unique directory in ``parent_dir`` that is deleted on application exit."""
        fs, path = self._resolve(f"{parent_dir}/waymark-{uuid.uuid4().hex}")
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return fs.makeQualified(path).toString()

    def remove_scratch(self, location: str) -> None:
        """Recursively delete a table inside a directory created by ``make_scratch``."""
        fs, path = self._resolve(location)
        fs.delete(path, True)

    def _resolve(self, location: str) -> tuple[Any, Any]:
        path = self._path(location)
        return path.getFileSystem(self._configuration), path
