"""Write documents as flat files of token ids that a training job can memory-map.

A corpus is a directory of *shards* whose names sort in document id order. Each shard has
three files of raw little-endian integers:

- ``.tokens``: the concatenated token ids of its documents; uint16 if the vocabulary fits, else uint32.
- ``.offsets``: each document's start offset in that file, plus the final end offset; uint64.
- ``.documents``: the id of each document; int64.

The Parquet table ``manifest`` lists the shards. Its ``token_base`` and ``document_base`` are prefix
sums over the preceding shards, so tasks can write independently, and base plus offset gives a global
position in the corpus. Each task attempt writes to unique file names, and the manifest is written
last and lists only successful attempts, so executor loss cannot corrupt a corpus.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from landfall.functions.text import column
from landfall.llm.frames import get_shuffle_partitions
from landfall.llm.texts import (
    balanced_slices,
    cut,
    map_batches,
    sorted_distinct,
    sanitize_text,
)
from landfall.llm.tokenizer import ENCODE_BATCH_BYTES, Encoder, SharedTokenizer
from landfall.storage.filesystem import FileSystem, literal_path
from landfall.storage.interim import materialize
from landfall.storage.task_files import TaskFiles

# Represents a null document id on disk.
NULL_ID_SENTINEL = np.iinfo(np.int64).min
READ_BATCH_TOKENS = 2**20

_SHARD_SCHEMA = "name string, token_type string, n_documents long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary_file: str,
    *,
    end_id: int,
    tasks: int | None = None,
    shard_tokens: int = 2**26,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write a new corpus to ``folder`` and return its manifest.

    A null or empty text is written as just ``end_id``. All rows are written, including duplicates; ties
    on id are broken by text hash, and null ids sort first. Other columns are ignored. Empty input
    produces an empty manifest. Sorting the texts requires one shuffle.

    Args:
        tasks: Number of write tasks. Defaults to the number of shuffle partitions.
        shard_tokens: Approximate number of tokens after which a task rolls over to a new shard.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, vocabulary_file)
    if not 0 <= end_id < 2**32:
        raise ValueError(f"the end id {end_id} is no unsigned 32-bit number")
    token_dtype = (
        "<u2" if max(tokenizer.encoder().vocabulary_size - 1, end_id) < 2**16 else "<u4"
    )
    filesystem = FileSystem(spark, folder)
    folder = filesystem.qualify(folder)
    if filesystem.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a corpus already")
    filesystem.make_folder(folder)
    storage = TaskFiles.of(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = _encode(batches, tokenizer.encoder(), end_id, token_dtype)
        for shard_index, shard_batches in groupby(
            encoded, lambda batch: batch.tokens_before // shard_tokens
        ):
            name = f"shard-{partition_id:08d}-{shard_index:08d}-{uuid.uuid4().hex[:12]}"
            shard_counts = _write_shard(storage, f"{folder}/{name}", shard_batches)
            yield pa.RecordBatch.from_pylist(
                [{"name": name, "token_type": token_dtype} | shard_counts]
            )

    df = documents.select(
        column(id_column).cast("long").alias("id"), column(text_column).alias("text")
    )
    # Identical rows can go in any order, so salt with the source partition id to spread heavy duplicates across tasks.
    df = df.withColumn("origin", spark_partition_id())
    sort_keys = ["id", xxhash64("text"), "origin"]
    sorted_df = df.repartitionByRange(
        tasks or get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards_df = map_batches(
        sorted_df.select("id", sanitize_text(col("text")).alias("text")),
        write_partition,
        _SHARD_SCHEMA,
    )
    cumulative_window = Window.orderBy("name")
    counts = {"token_base": col("n_tokens"), "document_base": col("n_documents")}
    base_offsets = {
        name: F.sum(count).over(cumulative_window) - count
        for name, count in counts.items()
    }
    return materialize(shards_df.withColumns(base_offsets), f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is packed as little-endian uint32, regardless of the dtype on disk.
    """
    folder, storage = FileSystem(spark, folder).qualify(folder), TaskFiles.of(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from Shard(storage, folder, entry).batches()

    manifest_df = spark.read.parquet(literal_path(f"{folder}/manifest"))
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


class Shard:
    """The files of one manifest ``entry`` as arrays, memory-mapped if local or fetched from an object store."""

    def __init__(self, storage: TaskFiles, folder: str, entry: dict):
        path_prefix = f"{folder}/{entry['name']}"
        self.base = entry["token_base"]
        self.tokens = _open_array(
            storage, f"{path_prefix}.tokens", entry["token_type"], entry["n_tokens"]
        )
        self.offsets = _open_array(
            storage, f"{path_prefix}.offsets", "<i8", entry["n_documents"] + 1
        )
        self.ids = _open_array(
            storage, f"{path_prefix}.documents", "<i8", entry["n_documents"]
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the shard's documents as record batches with the `read_token_files` schema."""
        starts = self.offsets.searchsorted(
            np.arange(0, len(self.tokens), READ_BATCH_TOKENS)
        )
        for start, end in pairwise(sorted_distinct(np.append(starts, len(self.ids)))):
            doc_ids = self.ids[start:end]
            offsets = self.offsets[start : end + 1]
            tokens = self.tokens[offsets[0] : offsets[-1]].astype("<u4")
            columns = {
                "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID_SENTINEL),
                "start": self.base + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": cut(tokens, 4 * (offsets - offsets[0])).cast(pa.binary()),
            }
            yield pa.record_batch(columns)


class TokenCorpus:
    """Random-access corpus reader for training processes that have no Spark session."""

    def __init__(self, folder: str, storage: TaskFiles | None = None):
        self._folder = folder
        self._storage = storage or TaskFiles()
        filesystem, path = self._storage.locate(f"{folder}/manifest")
        self._manifest = pq.read_table(path, filesystem=filesystem).sort_by("name")

    def __len__(self) -> int:
        return int(self._manifest["n_documents"].to_numpy().sum())

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index``."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard_index = (
            self._manifest["document_base"].to_numpy().searchsorted(index, "right") - 1
        )
        entry = self._manifest.slice(shard_index, 1).to_pylist()[0]
        shard = Shard(self._storage, self._folder, entry)
        local_index = index - entry["document_base"]
        return shard.tokens[shard.offsets[local_index] : shard.offsets[local_index + 1]]


class _EncodedBatch(NamedTuple):
    """A batch of consecutive tokenized documents and its starting token offset within the task."""

    ids: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    tokens_before: int


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, kind: str
) -> Iterator[_EncodedBatch]:
    token_offset = 0
    for batch in batches:
        for row_slice in balanced_slices(batch["text"], ENCODE_BATCH_BYTES):
            tokens, lengths = encoder.encode(batch["text"][row_slice])
            tokens = np.insert(tokens.astype(kind), np.cumsum(lengths), end_id)
            yield _EncodedBatch(
                pc.fill_null(batch["id"][row_slice], NULL_ID_SENTINEL).to_numpy(),
                tokens,
                lengths + 1,
                token_offset,
            )
            token_offset += len(tokens)


def _write_shard(
    storage: TaskFiles, path_prefix: str, runs: Iterable[_EncodedBatch]
) -> dict[str, int]:
    filesystem, path = storage.locate(path_prefix)
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, ids_file = (
            stack.enter_context(filesystem.open_output_stream(f"{path}.{extension}"))
            for extension in ("tokens", "offsets", "documents")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in runs:
            tokens_file.write(batch.tokens)
            offsets_file.write((n_tokens + np.cumsum(batch.lengths)).astype("<u8"))
            ids_file.write(batch.ids.astype("<i8"))
            n_documents += len(batch.ids)
            n_tokens += len(batch.tokens)
    return {"n_documents": n_documents, "n_tokens": n_tokens}


def _open_array(storage: TaskFiles, uri: str, kind: str, length: int) -> np.ndarray:
    filesystem, path = storage.locate(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        buffer = file.read_buffer()
    if buffer.size != length * np.dtype(kind).itemsize:
        raise OSError(f"{uri} does not have the size that the manifest states")
    return np.frombuffer(buffer, kind)
