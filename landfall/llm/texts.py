"""Text batches stored as flat byte buffers for vectorized word splitting and hashing."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Sizes of the Arrow batches Spark sends to Python, and of the slices they are processed in.
TRANSFER_BYTES = 3 * 2**20
BATCH_BYTES = 2**20

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def byte_class(predicate: Callable[[str], bool]) -> bytes:
    """Build a lookup table for `Texts.marks` by applying ``predicate`` to each byte's Latin-1 character."""
    return bytes(predicate(chr(byte)) for byte in range(256))


NOT_SPACE = byte_class(lambda char: char not in string.whitespace)
WORD_BYTES = byte_class(lambda char: char.isalnum() or not char.isascii())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to a group index per element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def cut(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Texts:
    """A batch of texts concatenated into one buffer. Text ``i`` is ``data[edges[i]:edges[i + 1]]``."""

    data: bytes
    edges: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        """Build a batch from a string or binary array, treating nulls as empty."""
        values = pc.fill_null(values.cast(pa.large_binary()), b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    @classmethod
    def lower_case(cls, values: pa.Array) -> "Texts":
        """Build a batch with Unicode lowercasing. Code point offsets are preserved."""
        return cls.of(pc.utf8_lower(values))

    @classmethod
    def lower_case_ascii(cls, values: pa.Array) -> "Texts":
        """Build a batch with only ASCII letters lowercased."""
        texts = cls.of(values)
        return cls(texts.data.lower(), texts.edges)

    @property
    def octets(self) -> np.ndarray:
        """A uint8 view of ``data``."""
        return np.frombuffer(self.data, np.uint8)

    def marks(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(bytearray(self.data.translate(lookup_table)), bool)

    def runs(self, mask: np.ndarray) -> "Spans":
        """Find the maximal runs of bytes selected by ``mask`` within each text."""
        starts, ends = find_true_runs(mask, self.edges)
        return Spans(self, starts, ends, np.searchsorted(starts, self.edges))

    def words(self) -> "Spans":
        """Find alphanumeric runs. Non-ASCII characters count as letters, except for common punctuation blocks."""
        octets, mask = self.octets, self.marks(WORD_BYTES)
        latin_punct = np.flatnonzero(octets[:-1] == 0xC2)
        general_or_cjk_punct = np.flatnonzero(
            ((octets[:-2] | 1) == 0xE3) & (octets[1:-1] == 0x80)
        )
        mask[latin_punct[:, None] + np.arange(2)] = False
        mask[general_or_cjk_punct[:, None] + np.arange(3)] = False
        return self.runs(mask)

    def code_points(self, row_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte ``offsets`` in ``data`` to code point offsets within the texts at ``row_indices``."""
        if not len(offsets):
            return np.zeros(0, np.int32)
        continuations = np.flatnonzero((self.octets & 0xC0) == 0x80)
        starts = self.edges[row_indices]
        return (
            offsets
            - starts
            - continuations.searchsorted(offsets)
            + continuations.searchsorted(starts)
        ).astype(np.int32)


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values in ``mask``, split at ``boundaries``."""
    previous = np.concatenate([[False], mask])
    current = np.concatenate([mask, [False]])
    is_boundary = previous != current
    is_boundary[boundaries] = True
    return np.flatnonzero(current & is_boundary), np.flatnonzero(previous & is_boundary)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in ``texts``. The spans of text ``i`` have indices ``edges[i]:edges[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.edges)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each span."""
        return sizes_to_group_ids(self.counts)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the spans at ``indices``."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.texts.data)
        )
        return cut(self.texts.data, offsets).take(2 * indices)

    def heads(self) -> np.ndarray:
        """Return up to eight leading bytes of each span as a little-endian integer."""
        return self._eight_bytes(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads() + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_blocks)
        tail_hashes = mix64(
            self._eight_bytes(self.starts[span_ids] + offsets, self.ends[span_ids])
        )
        np.add.at(hashes, span_ids, mix64(tail_hashes + offsets.astype(np.uint64)))
        return hashes

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(
            len(self.texts.data) + 1, "<u8", self.texts.data + bytes(8), strides=1
        )
        return uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


class WindowHasher:
    """Polynomial rolling hash over word hashes. Uses prefix sums to hash any word n-gram in constant time."""

    def __init__(self, words: Spans):
        n_words = len(words.starts)
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            words.hashes() * np.cumprod(np.full(n_words, GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(np.full(n_words, _GOLDEN_RATIO_64_INVERSE))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )


def balanced_slices(
    values: pa.Array, batch_bytes: int = BATCH_BYTES, row_bytes: int = 16
) -> Iterator[slice]:
    """Split a text array into slices of similar byte size. A slice exceeds ``batch_bytes`` by at most one text.

    Args:
        row_bytes: Per-row overhead in bytes, added to the text length.
    """
    offsets = sizes_to_offsets(
        pc.fill_null(pc.binary_length(values), 0).to_numpy() + row_bytes
    )
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // batch_bytes) + 1)
    for start, end in pairwise(
        sorted_distinct(offsets.searchsorted(split_points)).tolist()
    ):
        yield slice(start, end)


def sanitize_text(text: Column) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    **batch_limits: int
) -> Column:
    """Apply ``func`` to `balanced_slices` of a text column in an Arrow UDF. It must return one value per text."""

    @arrow_udf(return_type)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in balanced_slices(texts, **batch_limits)
            ]
        )

    _limit_arrow_batch_bytes(SparkSession.active())
    return map_texts_udf(sanitize_text(text))


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with the batch size capped for document-sized rows."""
    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `TRANSFER_BYTES`.

    With Spark's 64 MB default, copies of a batch use a few hundred megabytes of off-heap memory per core.
    """
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > TRANSFER_BYTES
    ):
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TRANSFER_BYTES)
