"""File system access from Python tasks, for operations that Spark's readers and writers do not support."""

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Buffer size used when a task streams a file.
COPY_BUFFER_BYTES = 8 * 2**20

# Hadoop config key suffixes mapped to the equivalent Arrow options for S3 and Azure.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_AZURE_OPTIONS = {
    "oauth2.client.id": "client_id",
    "oauth2.client.secret": "client_secret",
}
_HADOOP_CONF_PATTERN = rf"^fs\.(viewfs\.mounttable\.|azure\.account\.|s3a\.(bucket\..+\.)?({'|'.join(_S3_OPTIONS)})$)"


class TaskFiles:
    """Arrow file systems configured with Hadoop's mounts and credentials, for Python tasks without Hadoop clients.

    Create it on the driver; it is serialized with the tasks. If ``hadoop_conf`` has no credentials,
    Arrow falls back to its default credential chain, such as the instance role.
    """

    def __init__(self, hadoop_conf: Mapping[str, str] | None = None):
        self._settings = dict(hadoop_conf or {})

    @classmethod
    def of(cls, spark: SparkSession) -> "TaskFiles":
        """Create an instance from the session's Hadoop configuration."""
        return cls(
            spark._jsparkSession.sessionState()
            .newHadoopConf()
            .getValByRegex(_HADOOP_CONF_PATTERN)
        )

    def locate(self, uri: str) -> tuple[arrow_fs.FileSystem, str]:
        """Resolve a literal (unescaped) URI to an Arrow file system and path."""
        scheme, authority, path = re.fullmatch(
            r"(?:([a-z][a-z0-9]*):)?(?://([^/]*))?(.*)", uri, re.DOTALL
        ).groups("")
        if scheme in ("", "file"):
            return arrow_fs.LocalFileSystem(), path
        if scheme == "viewfs":
            return self.locate(self._mounted(authority or "default", path))
        if scheme == "s3a" and (options := self._s3_options(authority)):
            return arrow_fs.S3FileSystem(**options), authority + path
        container, _, host = authority.partition("@")
        if scheme == "abfss" and (options := self._azure_options(host)):
            return (
                arrow_fs.AzureFileSystem(host.partition(".")[0], **options),
                container + path,
            )
        return arrow_fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
        )

    @contextmanager
    def open_unchanged(
        self, uri: str, size_bytes: int, modified_at: datetime | None
    ) -> Iterator[pa.NativeFile]:
        """Open a file, and raise on exit if its size or UTC modification time (when given) no longer matches."""
        filesystem, path = self.locate(uri)
        with naming_file(uri), filesystem.open_input_file(path) as file:
            yield file
        file_info = filesystem.get_file_info(path)
        if file_info.size != size_bytes or not (
            modified_at is None or _is_same_mtime(modified_at, file_info.mtime)
        ):
            raise OSError(f"{uri} changed while it was being loaded")

    def _mounted(self, mount_table: str, path: str) -> str:
        link_prefix = f"fs.viewfs.mounttable.{mount_table}.link"
        mount_point = path
        while mount_point and f"{link_prefix}.{mount_point}" not in self._settings:
            mount_point = mount_point.rpartition("/")[0]
        target = self._settings.get(
            f"{link_prefix}.{mount_point}" if mount_point else f"{link_prefix}Fallback"
        )
        if target is None:
            raise FileNotFoundError(
                f"the mount table {mount_table} has no entry for {path}"
            )
        return unquote(target).rstrip("/") + path.removeprefix(mount_point)

    def _s3_options(self, bucket: str) -> dict[str, str]:
        def get_conf(name: str) -> str | None:
            return self._settings.get(
                f"fs.s3a.bucket.{bucket}.{name}"
            ) or self._settings.get(f"fs.s3a.{name}")

        return {
            option: get_conf(name)
            for name, option in _S3_OPTIONS.items()
            if get_conf(name)
        }

    def _azure_options(self, host: str) -> dict[str, str]:
        def get_conf(name: str) -> str | None:
            name = f"fs.azure.account.{name}"
            return self._settings.get(f"{name}.{host}") or self._settings.get(name)

        if all(map(get_conf, [*_AZURE_OPTIONS, "oauth2.client.endpoint"])):
            tenant_id = get_conf("oauth2.client.endpoint").split("/")[3]
            return {
                option: get_conf(name) for name, option in _AZURE_OPTIONS.items()
            } | {"tenant_id": tenant_id}
        account_key = get_conf("key") or os.environ.get("AZURE_STORAGE_ACCOUNT_KEY")
        return {"account_key": account_key} if account_key else {}


@contextmanager
def naming_file(uri: str) -> Iterator[None]:
    """Re-raise read errors as ``OSError`` with the file's URI in the message."""
    try:
        yield
    except (pa.ArrowException, OSError) as error:
        raise OSError(f"cannot read {uri}: {error}") from error


def _is_same_mtime(listed_mtime: datetime, current_mtime: datetime) -> bool:
    """Compare modification times, allowing for differences in precision.

    Hadoop listings use milliseconds. A single-file lookup is more precise on disk, but returns only
    whole seconds on an object store.
    """
    if not current_mtime.microsecond:
        listed_mtime = listed_mtime.replace(microsecond=0)
    return (
        abs((current_mtime.replace(tzinfo=None) - listed_mtime).total_seconds())
        <= 0.001
    )
