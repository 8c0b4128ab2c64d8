"""A table backed by a plain folder of Parquet files."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    struct,
)

from landfall.functions.text import column, quoted
from landfall.functions.times import from_utc_ntz, to_utc_ntz
from landfall.operators.joins import lookup_join
from landfall.runtime import create_empty_df
from landfall.storage.filesystem import FileSystem, literal_path, plain_address
from landfall.storage.lock import check_lock_leases, holding
from landfall.storage.swap import Swap

# Deletes and compactions process partitions in batches of roughly this many data files.
FILES_PER_STEP = 20_000

_ROW_INDEX_COLUMN = "_landfall_row_index"
_DATA_FILE_GLOB = "[^._]*"


@dataclass(frozen=True)
class DeleteCounts:
    """The number of ``rows`` that matched a set of keys, and the number of ``keys`` with at least one match."""

    rows: int = 0
    keys: int = 0


@dataclass(frozen=True)
class KeyMatches(DeleteCounts):
    """Match counts plus the data ``files`` with matching rows. ``shared_files`` also contain non-matching rows."""

    files: list[str] = field(default_factory=list)
    shared_files: list[str] = field(default_factory=list)


class Table:
    """A Parquet table with appends and copy-on-write updates that rewrite only the affected files.

    The table lock serializes writers. Readers do not lock, so they may see missing or duplicate rows
    while a rewrite is renaming files. Readers that need a consistent view must also hold `locked`.

    Args:
        schema: The base columns present in every file. A missing table reads as empty with this schema.
        partition_by: The partition column.
        evolving: Enables schema evolution: files may have extra columns, and reads merge their schemas.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: str | None = None,
        evolving: bool = False,
    ):
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.qualify(location)
        self.schema = schema
        self.partition_by = partition_by
        self.evolving = evolving

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to the given data files or partition folders.

        A missing table reads as empty; an unreadable one raises an error.
        """
        if not self.evolving:
            return self.read_columns(paths=paths)
        df = self._read(paths, self.schema, from_footers=True)
        return df.withColumns(
            {name: to_utc_ntz(column(name)) for name in _get_timestamp_ltz_columns(df)}
        )

    def read_columns(
        self, extra_columns: Sequence[str] = (), paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the base columns plus ``extra_columns``, which are strings and null where a file lacks them.

        Unlike `read`, this does not infer an evolving table's schema from the Parquet footers.
        """
        return self._read(
            paths,
            ", ".join(
                [*(f"{quoted(name)} string" for name in extra_columns), self.schema]
            ),
        )

    def partition_values(self) -> list[str]:
        """Return the sorted values of ``partition_by`` that have a partition folder."""
        prefix = f"{self.partition_by}="
        names = self.files.visible_names(self.location)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def partition_folders(self, *values: object) -> list[str]:
        """Return the existing partition folders for the given values of ``partition_by``."""
        folders = (f"{self.location}/{self.partition_by}={value}" for value in values)
        return list(filter(self.files.exists, folders))

    def partition_groups(self, folders: Sequence[str] | None = None) -> list[list[str]]:
        """Batch partition folders (default: all) into groups of about `FILES_PER_STEP` files, without splitting any."""
        groups, file_count = [], FILES_PER_STEP
        for folder in (
            self.partition_folders(*self.partition_values())
            if folders is None
            else folders
        ):
            if file_count >= FILES_PER_STEP:
                groups.append([])
                file_count = 0
            groups[-1].append(folder)
            file_count += self.files.count_entries(folder)
        return groups

    def last_rewrite(self) -> str:
        """Return the latest rewrite's ID, or an empty string if there is none. Appends do not change it."""
        return max(self.files.visible_names(f"{self.location}/_replaced"), default="")

    def retired_folders(self) -> list[str]:
        """Return the subfolders that contain replaced data files or the output of incomplete writes."""
        entries = (
            self.files.entries([self.location])
            if self.files.exists(self.location)
            else ()
        )
        return [
            entry.address
            for entry in entries
            if entry.name.startswith(("_replaced", "_staged", "_abandoned-"))
        ]

    def data_files(self, paths: Sequence[str] | None = None) -> list[str]:
        """Return the paths of all data files, optionally limited to the given partition folders."""
        return [
            plain_address(uri) for uri in self.read_columns(paths=paths).inputFiles()
        ]

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Hold the table's reentrant write lock, recovering from any interrupted write when it is first acquired."""
        with holding(self.files, f"{self.location}/_locks") as newly_acquired:
            if newly_acquired:
                self._recover()
            yield

    def settle(self) -> None:
        """Complete any interrupted rewrite."""
        if Swap.unfinished(self.files, self.location):
            with self.locked():
                self._recover()

    def append(self, rows: DataFrame | None) -> None:
        """Append ``rows`` to the table. Does nothing if ``rows`` is None."""
        if rows is not None:
            with self.locked():
                check_lock_leases()
                self._write(rows, self.location)

    def replace(
        self,
        keys: DataFrame,
        rows: DataFrame | None,
        paths: Sequence[str] | None = None,
    ) -> DeleteCounts:
        """Delete rows matching the distinct ``keys``, optionally within ``paths``, and insert ``rows`` in one commit."""
        with self.locked():
            matches = self.find(keys, paths)
            if matches.shared_files:
                existing_df = self.read(matches.shared_files)
                existing_df = existing_df.withColumn(
                    _ROW_INDEX_COLUMN,
                    existing_df.metadataColumn("_metadata")["row_index"],
                )
                unmatched_df = lookup_join(
                    existing_df,
                    keys,
                    keys.columns,
                    "left_anti",
                    spread_by=_ROW_INDEX_COLUMN,
                ).drop(_ROW_INDEX_COLUMN)
                rows = (
                    unmatched_df
                    if rows is None
                    else unmatched_df.unionByName(rows, allowMissingColumns=True)
                )
            if matches.files:
                self.rewrite(matches.files, rows)
            elif rows is not None:
                self.append(rows)
            return matches

    def delete(
        self, keys: DataFrame, paths: Sequence[str] | None = None
    ) -> DeleteCounts:
        """Delete rows matching the distinct ``keys``, processing the `partition_groups` sequentially."""
        with self.locked():
            groups = self.partition_groups(paths) if self.partition_by else []
            if len(groups) <= 1:
                return self.replace(keys, None, paths)
            existing_keys_df = (
                self.read_columns(paths=paths).select(*keys.columns).distinct()
            )
            matched_key_count = keys.join(
                existing_keys_df, keys.columns, "left_semi"
            ).count()
            return DeleteCounts(
                sum(self.replace(keys, None, group).rows for group in groups),
                matched_key_count,
            )

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_func: Callable[[DataFrame], DataFrame],
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``updates_df`` into the table.

        ``merge_func`` receives the union of the updates and the affected files' rows, and must return one row per key.

        Only partitions present in the updates are searched, so a key must never change partition. New files
        are range-partitioned by ``cluster_by`` (default: ``keys``) so that related updates affect few files.
        """
        with self.locked():
            affected_files = (
                self._files_with(updates_df, list(keys)) if self.has_data() else []
            )
            sort_columns = [*filter(None, [self.partition_by]), *(cluster_by or keys)]
            merged_df = merge_func(self.read(affected_files).unionByName(updates_df))
            self.rewrite(
                affected_files,
                merged_df.repartitionByRange(*sort_columns).sortWithinPartitions(
                    *sort_columns
                ),
            )

    def overwrite(self, rows: DataFrame, paths: Sequence[str] | None = None) -> None:
        """Overwrite the table or the given partition folders. ``rows`` may be derived from the data being replaced."""
        with self.locked():
            self.rewrite(self.data_files(paths), rows)

    def rewrite(self, data_files: Sequence[str], rows: DataFrame | None) -> None:
        """Replace ``data_files`` with ``rows`` in an all-or-nothing commit. Partitions left empty are removed."""
        depth = 2 if self.partition_by else 1
        with self.locked():
            swap = Swap(self.files, self.location)
            if rows is not None:
                self._write(rows, swap.staged)
            check_lock_leases()
            swap.decide(["/".join(path.split("/")[-depth:]) for path in data_files])
            swap.complete()
            self.files.remove_own(swap.staged)

    def find(self, keys: DataFrame, paths: Sequence[str] | None = None) -> KeyMatches:
        """Locate rows matching the distinct ``keys``, reading only the key columns.

        Rows are pre-aggregated by file and key so that hot keys do not skew the join. Only one row
        per matching data file, plus a grand total, is collected to the driver.
        """
        if not (self.has_data() if paths is None else paths):
            return KeyMatches()
        lookup_df = keys.withColumn("_key", struct(*keys.columns))
        match_stats = (
            self.read_columns(paths=paths)
            .groupBy(col("_metadata.file_path").alias("_file"), *keys.columns)
            .agg(count("*").alias("_rows"))
            .join(lookup_df, keys.columns, "left")
            .rollup("_file")
            .agg(
                expr("sum(_rows) filter (where _key is not null)").alias("matching"),
                expr("bool_or(_key is null)").alias("shared"),
                count_distinct("_key").alias("found"),
            )
            .filter("matching > 0")
            .collect()
        )
        stats_by_file = {stats["_file"]: stats for stats in match_stats}
        if not stats_by_file:
            return KeyMatches()
        totals = stats_by_file.pop(None)
        shared_files = [
            plain_address(uri) for uri, stats in stats_by_file.items() if stats.shared
        ]
        return KeyMatches(
            totals.matching,
            totals.found,
            list(map(plain_address, stats_by_file)),
            shared_files,
        )

    def has_data(self) -> bool:
        """Return whether the table folder contains anything other than hidden files."""
        data_glob = (
            f"{{{_DATA_FILE_GLOB},{self.partition_by}=*}}"
            if self.partition_by
            else _DATA_FILE_GLOB
        )
        return self.files.first_match(self.location, data_glob) is not None

    def _files_with(self, rows: DataFrame, keys: list[str]) -> list[str]:
        """Return the data files containing keys from ``rows``. A range filter on the first key enables row group skipping."""
        partitions_agg = (
            collect_set(self.partition_by) if self.partition_by else lit(None)
        )
        min_key, max_key, partition_values = rows.agg(
            F.min(keys[0]), F.max(keys[0]), partitions_agg
        ).collect()[0]
        paths = self.partition_folders(*partition_values) if self.partition_by else None
        if min_key is None or paths == []:
            return []
        existing_df = self.read_columns(paths=paths).select(
            "_metadata.file_path", *keys
        )
        matched_df = existing_df.filter(col(keys[0]).between(min_key, max_key)).join(
            rows.select(*keys), keys, "left_semi"
        )
        return [
            plain_address(uri)
            for (uri,) in matched_df.select("file_path").distinct().collect()
        ]

    def _read(
        self, paths: Sequence[str] | None, schema: str, from_footers: bool = False
    ) -> DataFrame:
        if paths is None:
            paths = [self.location] if self.has_data() else []
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.options(
            basePath=self.location, ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        reader = (
            reader.option("mergeSchema", True)
            if from_footers
            else reader.schema(schema)
        )
        try:
            return reader.parquet(*map(literal_path, paths))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return create_empty_df(self.spark, schema)

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self.evolving and (sample_file := self._any_data_file()):
            # Schema merging fails on conflicting types, so a table created with TIMESTAMP_LTZ columns keeps that type.
            ltz_columns = _get_timestamp_ltz_columns(
                self.spark.read.parquet(literal_path(sample_file))
            )
            rows = rows.withColumns(
                {name: from_utc_ntz(column(name)) for name in ltz_columns}
            )
        writer = rows.write.mode("append")
        (
            writer.partitionBy(self.partition_by) if self.partition_by else writer
        ).parquet(folder)

    def _any_data_file(self) -> str | None:
        folder = self.location
        if self.partition_by:
            folder = self.files.first_match(folder, f"{self.partition_by}=*")
        return folder and self.files.first_match(folder, _DATA_FILE_GLOB)

    def _recover(self) -> None:
        for swap in Swap.unfinished(self.files, self.location):
            swap.complete()
        # Move aside task output from an append that failed before job commit, or the next append would publish it.
        temp_folder = f"{self.location}/_temporary"
        if self.files.exists(temp_folder):
            self.files.move(
                temp_folder, f"{self.location}/_abandoned-{uuid.uuid4().hex}"
            )


@contextmanager
def locked(*tables: Table) -> Iterator[None]:
    """Lock multiple tables in the given order. To avoid deadlocks, pass raw tables first."""
    with ExitStack() as stack:
        for table in tables:
            stack.enter_context(table.locked())
        yield


def _get_timestamp_ltz_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "timestamp"]
