"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import posixpath
import re
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def address_of(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of :meth:`FileSystemClient.qualified`."""
    return re.sub(r"^([^/]+):///", r"\1:/", unquote(uri))


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class FileSystemClient:
    """Client for the Hadoop file system that contains ``location``.

    An instance deletes only directories that it allocated through :meth:`new_folder`, so an incorrect
    argument or setting cannot cause data loss.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        return (
            self.exists(path) and self._system.getFileStatus(self._path(path)).isFile()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file. The path must not already exist."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file. The path must not already exist."""
        staging_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid4().hex}")
        with closing(self._system.create(self._path(staging_path), False)) as stream:
            stream.write(content)
        try:
            self.rename(staging_path, path)
        except OSError:
            self._system.delete(self._path(staging_path), False)
            raise

    def join_parts(self, target: str, header: bytes, part_paths: Sequence[str]) -> None:
        """Concatenate a header and sibling part files into ``target``. The part files may be removed in the process.

        On HDFS, the parts' blocks are moved without copying. Elsewhere, they are streamed through a small buffer.
        """
        part_paths = [self._path(part) for part in part_paths if self.size(part)]
        can_concat = self._system.hasPathCapability(
            self._path(target), "fs.capability.paths.concat"
        )
        with closing(self._system.create(self._path(target), False)) as output_stream:
            output_stream.write(header)
            for part in () if can_concat else part_paths:
                with closing(self._system.open(part)) as input_stream:
                    input_stream.transferTo(output_stream)
        if can_concat and part_paths:
            sources = self._gateway.new_array(self._path, len(part_paths))
            sources[:] = part_paths
            self._system.concat(self._path(target), sources)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"Could not rename {source} to {target}")
            )

    def new_folder(self, parent: str, prefix: str) -> str:
        """Allocate a unique directory path under ``parent`` for Spark to write to, without creating it."""
        directory = f"{parent}/{prefix}{uuid4().hex}"
        self._own_folders.add(directory)
        return directory

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        directory = self.new_folder(parent, prefix)
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))
        return directory

    def remove_if_own(self, path: str) -> bool:
        """Delete a directory allocated by :meth:`new_folder`, or a path inside one. Other paths are ignored."""
        path_parts = path.split("/")
        path_prefixes = {
            "/".join(path_parts[:depth]) for depth in range(1, len(path_parts) + 1)
        }
        is_owned = ".." not in path_parts and not path_prefixes.isdisjoint(
            self._own_folders
        )
        return is_owned and self._system.delete(self._path(path), True)
