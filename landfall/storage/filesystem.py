"""File system operations missing from the DataFrame API, for any storage that Spark supports."""

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JVMView
from pyspark.sql import DataFrame, SparkSession

SCAN_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
    # Hadoop's default LocalFileSystem fails during checksum file lookup if a file name contains a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

FOLDERS_AT_ONCE = 256
CONCURRENT_LISTINGS = 8


class FileStatus(NamedTuple):
    """Metadata for a file or directory in a listing."""

    address: str
    is_folder: bool
    size_bytes: int
    modified_millis: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.address.rpartition("/")[2]


class FileSystem:
    """Wrapper for a location's Hadoop file system, using the Spark session's credentials.

    Intended for metadata operations and marker files, not for reading or writing datasets.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def root(self) -> str:
        """The URI scheme and authority. Files can only be moved between paths with the same root."""
        return self._hadoop.getUri().toString()

    def qualify(self, location: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._hadoop.makeQualified(self._path(location)).toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(location))

    def is_folder(self, location: str) -> bool:
        """Return whether the path is a directory. The path must exist."""
        return self._hadoop.getFileStatus(self._path(location)).isDirectory()

    def count_entries(self, folder: str) -> int:
        """Count the files and subdirectories directly under a directory."""
        return len(self._hadoop.listStatus(self._path(folder)))

    def entries(self, folders: Sequence[str]) -> Iterator[FileStatus]:
        """Yield the status of each direct child of the given directories, including hidden entries.

        All paths must exist. A file path yields the status of the file itself.
        """
        new_list, get_iterator, add_all, collect, join, getters = _get_jvm_list_helpers(
            self._jvm
        )
        for batch in batched(folders, FOLDERS_AT_ONCE):
            statuses = new_list()
            with ThreadPoolExecutor(CONCURRENT_LISTINGS) as pool:
                map_fn = pool.map if len(batch) > CONCURRENT_LISTINGS else map
                for listing in map_fn(
                    lambda folder: self._hadoop.listStatus(self._path(folder)), batch
                ):
                    add_all(statuses, get_iterator(listing))
            # Fetch each field in bulk, since a Py4J call per entry would take longer than the listing itself.
            fields = (
                [
                    join(collect(statuses, getter), "\0").split("\0")
                    for getter in getters
                ]
                if len(statuses)
                else []
            )
            for path, is_folder, size_bytes, modified_millis in zip(*fields):
                yield FileStatus(
                    path, is_folder == "true", int(size_bytes), int(modified_millis)
                )

    def walk(self, folders: Sequence[str]) -> Iterator[FileStatus]:
        """Recursively yield the `entries` of the given directories in breadth-first order."""
        while folders:
            current_level, folders = folders, []
            for entry in self.entries(current_level):
                yield entry
                if entry.is_folder:
                    folders.append(entry.address)

    def visible_names(self, folder: str) -> set[str]:
        """Return the entry names that Spark treats as data, or an empty set if the directory does not exist."""
        names = (
            {entry.name for entry in self.entries([folder])}
            if self.exists(folder)
            else ()
        )
        return {
            name
            for name in names
            if not name.startswith(".") and (not name.startswith("_") or "=" in name)
        }

    def first_match(self, folder: str, glob: str) -> str | None:
        """Return the first path matching a Hadoop glob, or None if the directory is missing or has no match."""
        matches = self._hadoop.globStatus(self._path(f"{literal_path(folder)}/{glob}"))
        return matches[0].getPath().toString() if matches else None

    def modification_times(self, folder: str) -> dict[str, float]:
        """Map each directory entry's name to its modification time, in seconds on the storage system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._list(folder)
        }

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target's parent must exist and the target must not."""
        target_path = self._path(target)
        if self._hadoop.exists(target_path) or not self._hadoop.rename(
            self._path(source), target_path
        ):
            raise OSError(f"cannot move {source} to {target}")

    def write_text(self, location: str, text: str) -> None:
        """Write a small text file."""
        stream = self._hadoop.create(self._path(location))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, location: str, text: str) -> None:
        """Write a new small text file under a hidden name, then rename it so readers never see a partial write."""
        folder, _, name = location.rpartition("/")
        self.write_text(f"{folder}/_{name}", text)
        self.move(f"{folder}/_{name}", location)

    def read_text(self, location: str) -> str:
        """Read a small text file."""
        stream = self._hadoop.open(self._path(location))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove_own(self, location: str) -> None:
        """Recursively delete a path. Only use this on paths that the caller named and created in the current run."""
        self._hadoop.delete(self._path(location), True)

    def _list(self, folder: str) -> list:
        path = self._path(folder)
        statuses = self._hadoop.listStatus(path) if self._hadoop.exists(path) else ()
        return [statuses[index] for index in range(len(statuses))]


def scan_files(
    spark: SparkSession, locations: Sequence[str], source: str, **options: object
) -> DataFrame:
    """Recursively read the given files and directories into a DataFrame, with glob expansion disabled."""
    return spark.read.load(
        list(locations), source, __globPaths__=False, **SCAN_OPTIONS, **options
    )


def plain_address(scanned: str) -> str:
    """Decode a percent-encoded URI from a file scan and normalize it to match `FileSystem.qualify`."""
    return unquote(scanned).replace(":///", ":/", 1)


def literal_path(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


@cache
def _get_jvm_list_helpers(jvm: JVMView) -> tuple:
    """Return JVM helpers to create, populate, map and join a list, plus the Hadoop getters for `FileStatus` fields."""
    commons = "org.apache.commons"
    collection_utils = getattr(jvm, f"{commons}.collections4.CollectionUtils")
    as_interface_instance = getattr(
        jvm, f"{commons}.lang3.function.MethodInvokers"
    ).asInterfaceInstance
    transformer_class = getattr(
        jvm, f"{commons}.collections4.Transformer"
    )._java_lang_class
    status_class = getattr(jvm, "org.apache.hadoop.fs.FileStatus")._java_lang_class
    getter_names = ("getPath", "isDirectory", "getLen", "getModificationTime")
    return (
        getattr(jvm, "java.util.ArrayList"),
        getattr(jvm, f"{commons}.collections4.IteratorUtils").getIterator,
        collection_utils.addAll,
        collection_utils.collect,
        getattr(jvm, f"{commons}.lang3.StringUtils").join,
        [
            as_interface_instance(transformer_class, status_class.getMethod(name, None))
            for name in getter_names
        ],
    )
