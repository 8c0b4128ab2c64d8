"""Ingestion job configuration: source files, reader options and target table."""

import codecs
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

FORMATS = ("csv", "json", "parquet")
OBJECT_STORE_SCHEMES = ("abfss", "s3a", "gs")
TABLE_PREFIX = "bronze_"


class JobError(ValueError):
    """Raised when a job or job list cannot be run as configured."""


@dataclass(frozen=True)
class Job:
    """Configuration for a single ingestion job.

    Attributes:
        source_uri: The landing folder, or a single file.
        source_pattern: Case-sensitive file name glob (``*``, ``?``, ``[abc]``, ``[!a-c]``). A pattern with
            slashes must match the full path relative to the landing folder, segment by segment.
        source_format: ``csv``, ``json`` or ``parquet`` for all files, or ``None`` to detect the format per file.
        source_subfolders: Whether to list files recursively. Defaults to true on object stores. Elsewhere it
            defaults to true only if the pattern contains ``**``, which then matches every file at any depth.
        sniff_format: Detect the format from magic bytes when the extension is not recognized. If false, such
            a file fails the job.
        decompress: Decompress ``.gz``, ``.bz2`` and ``.zst`` files; the preceding extension determines the format.
        csv_delimiter: ``None`` means a tab in ``.tsv`` files and a comma in all others.
        csv_lenient: Drop extra fields and pad missing ones instead of quarantining the record.
        json_multiline: Parse each file as one JSON document instead of one document per line.
        stable_row_ids: Derive row ids from the file hash and record position, so they are stable across reloads.
        instalment_bytes: Approximate input size per commit. The default depends on the cluster size.
        source_object: Name of the single file to load from the folder; set when ``source_uri`` resolves to a
            file. With recursive listing it is treated as a path prefix, as on object stores.
    """

    job_id: str
    dataset: str
    source_uri: str
    table_name: str
    table_location: str
    source_pattern: str = "*"
    source_format: str | None = None
    source_subfolders: bool | None = None
    sniff_format: bool = True
    decompress: bool = True
    csv_header: bool = True
    csv_delimiter: str | None = None
    csv_encoding: str = "utf-8"
    csv_multiline: bool = False
    csv_lenient: bool = False
    json_multiline: bool = False
    stable_row_ids: bool = False
    instalment_bytes: int | None = None
    source_object: str | None = None

    @property
    def forced_format(self) -> str | None:
        """``source_format``, trimmed and lowercased."""
        return (
            None if self.source_format is None else self.source_format.strip().lower()
        )

    @property
    def source_folder(self) -> str:
        """``source_uri`` with a trailing slash, so the prefix ``customers`` does not match ``customers2``."""
        return self.source_uri.removesuffix("/") + "/"

    @property
    def takes_subfolders(self) -> bool:
        """Whether the job includes files in subfolders of the landing folder."""
        if "/" in self.name_pattern:
            return True
        if self.source_subfolders is not None:
            return self.source_subfolders
        return self._on_object_store or "**" in self.source_pattern

    @property
    def name_pattern(self) -> str:
        """The glob matched against the file name, or against the relative path if it contains slashes."""
        matches_all = (
            self.source_subfolders is None
            and not self._on_object_store
            and "**" in self.source_pattern
        )
        return "*" if matches_all else self.source_pattern.removeprefix("**/")

    @property
    def _on_object_store(self) -> bool:
        return self.source_uri.startswith(
            tuple(f"{scheme}:" for scheme in OBJECT_STORE_SCHEMES)
        )

    def reading_from(self, source_uri: str) -> "Job":
        """Return a copy of the job that reads from ``source_uri`` with the same effective glob and recursion."""
        return replace(
            self,
            source_uri=source_uri,
            source_pattern=self.name_pattern,
            source_subfolders=self.takes_subfolders,
        )

    def problems(self) -> list[str]:
        """Return the validation errors, or an empty list if the configuration is valid."""
        type_errors = [
            f"{field.name} cannot be {getattr(self, field.name)!r}"
            for field in fields(self)
            if not isinstance(getattr(self, field.name), field.type)
        ]
        return type_errors or list(self._broken_rules())

    def _broken_rules(self) -> Iterator[str]:
        for name in ("job_id", "dataset", "source_uri", "table_location"):
            if not getattr(self, name).strip():
                yield f"{name} is blank"
        if self.forced_format not in (None, *FORMATS):
            yield f"source_format {self.source_format!r} is none of {', '.join(FORMATS)}"
        if not self.table_name.startswith(TABLE_PREFIX):
            yield f"table_name {self.table_name!r} lacks the prefix {TABLE_PREFIX!r}"
        if not self.table_name.endswith(self.dataset.lower()):
            yield f"table_name {self.table_name!r} lacks the ending {self.dataset.lower()!r}"
        if self.csv_delimiter == "" or set(self.csv_delimiter or "") & set('"\r\n'):
            yield f"csv_delimiter {self.csv_delimiter!r} is empty or holds a quote or line end"
        if self.instalment_bytes is not None and self.instalment_bytes < 1:
            yield f"instalment_bytes {self.instalment_bytes} is not positive"
        try:
            codecs.lookup(self.csv_encoding)
        except LookupError:
            yield f"csv_encoding {self.csv_encoding!r} is unknown"
