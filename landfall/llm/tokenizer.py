"""Cached batch tokenization that exactly matches the output of the underlying tokenizer library.

Texts are split into segments at *safe boundaries*, which the tokenizer is known never to cross, so
concatenating the segments' token ids gives the ids of the full text. This avoids encoding a very long
text in one call. Segments also repeat, so each worker sends only cache misses to the library, which
makes encoding several times faster. Texts are left unsplit if the vocabulary's boundaries are unknown.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from landfall.llm.texts import (
    NOT_SPACE,
    Spans,
    Texts,
    balanced_slices,
    sizes_to_offsets,
    byte_class,
    cut,
    concat_ranges,
)

# Size limits for each batch of texts to split, each library call, and the per-worker cache.
ENCODE_BATCH_BYTES = 2**20
MAX_BYTES_PER_CALL = 2**16
MEMORY_BYTES = 36 * 2**20
CACHE_SLOTS = 3 * 2**20

_ALPHANUMERIC = byte_class(lambda char: char.isascii() and char.isalnum())
_PUNCTUATION = byte_class(lambda char: char in ".,;:!?")
# The last two UTF-8 bytes of each non-ASCII whitespace character. U+180E was whitespace in older Unicode versions.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char == "\u180e"
]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class _JsonTokenizer:
    """Backend for Hugging Face ``tokenizers`` JSON files."""

    def __init__(self, content: bytes):
        # Disable library parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = max(self._library.get_vocab().values(), default=0) + 1
        self.can_cut = self._is_plain_byte_level(json.loads(content))

    def encode(self, segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]

    def split(self, values: pa.Array) -> tuple[Texts, np.ndarray]:
        """Mark where the byte-level pre-tokenizer splits: at the start of whitespace or punctuation after a word."""
        texts = Texts.of(values)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self.can_cut:
            octets = texts.octets
            is_non_space = texts.marks(NOT_SPACE)
            is_boundary[1:-1] = is_non_space[:-1] & ~is_non_space[1:]
            multibyte = np.flatnonzero(is_boundary[2:] & (octets[1:] > 127))
            is_boundary[
                2
                + multibyte[
                    np.isin(
                        256 * octets[multibyte].astype(int) + octets[multibyte + 1],
                        _UNICODE_SPACE_SUFFIXES,
                    )
                ]
            ] = False
            is_boundary[1:-1] |= (
                texts.marks(_ALPHANUMERIC)[:-1] & texts.marks(_PUNCTUATION)[1:]
            )
        return texts, is_boundary

    @staticmethod
    def _is_plain_byte_level(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space", True)
            and all(
                re.fullmatch(r"[\w<|>/\[\]]+", token["content"])
                and not any(
                    token.get(option) for option in ("lstrip", "rstrip", "single_word")
                )
                for token in config.get("added_tokens", ())
            )
        )


class _SentencePieceModel:
    """Backend for ``sentencepiece`` model files."""

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._library.get_piece_size()
        pieces = self._library.id_to_piece(list(range(self.size)))
        adds_prefix_space = self._library.normalize("a") == "▁a"
        self.can_cut = adds_prefix_space and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )

    def encode(self, segments: list[str]) -> list[list[int]]:
        return self._library.encode(segments, num_threads=1)

    def split(self, values: pa.Array) -> tuple[Texts, np.ndarray]:
        """Split on single spaces between ASCII words, dropping them because the model prepends one to each segment."""
        texts = Texts.of(values)
        is_alnum = texts.marks(_ALPHANUMERIC)
        can_end_word = is_alnum | texts.marks(_PUNCTUATION)
        is_separator = np.zeros(len(texts.data) + 1, bool)
        is_separator[1:-2] = (
            self.can_cut
            & can_end_word[:-2]
            & (texts.octets[1:-1] == ord(" "))
            & is_alnum[2:]
        )
        is_separator[texts.edges] = is_separator[texts.edges - 1] = False
        separators = np.flatnonzero(is_separator)
        is_boundary = np.zeros(len(is_separator) - len(separators), bool)
        is_boundary[separators - np.arange(len(separators))] = True
        return (
            Texts(
                texts.octets[~is_separator[:-1]].tobytes(),
                texts.edges - separators.searchsorted(texts.edges),
            ),
            is_boundary,
        )


_BACKENDS_BY_EXTENSION = {".json": _JsonTokenizer, ".model": _SentencePieceModel}


class _TokenCache:
    """Cache of segments and their token ids, stored in flat append-only arrays. Entry 0 is the empty segment.

    Each hash slot points to the latest entry that hashed to it, so a collision only evicts a segment.
    """

    def __init__(self, vocabulary_size: int):
        self._slots = np.zeros(CACHE_SLOTS, np.int32)
        self._pieces = bytearray()
        self._ids = array("H" if vocabulary_size <= 2**16 else "I")
        self._piece_edges = array("q", [0, 0])
        self._id_edges = array("q", [0, 0])

    @property
    def is_full(self) -> bool:
        return (
            len(self._pieces)
            + len(self._ids) * self._ids.itemsize
            + 16 * len(self._id_edges)
            > MEMORY_BYTES
        )

    def ids_of(
        self, segments: pa.Array, encode: Callable[[list[str]], list[list[int]]]
    ) -> pa.Array:
        """Return the token ids for each of the distinct ``segments``, encoding and caching any misses."""
        packed = Texts.of(segments)
        slots = (
            Spans(
                packed,
                packed.edges[:-1],
                packed.edges[1:],
                np.arange(len(packed.edges)),
            ).hashes()
            % CACHE_SLOTS
        )
        entries = self._slots[slots]
        is_miss = pc.not_equal(
            cut(self._pieces, np.asarray(self._piece_edges)).take(entries), segments
        )
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        new_segments = segments.filter(is_miss)
        entries[miss_indices] = self._slots[slots[miss_indices]] = (
            len(self._id_edges) - 1 + np.arange(len(miss_indices))
        )
        for row_slice in balanced_slices(new_segments, MAX_BYTES_PER_CALL):
            texts = (
                new_segments[row_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            self._append(Texts.of(new_segments[row_slice]), encode(texts))
        starts, ends = (np.asarray(self._id_edges)[entries + shift] for shift in (0, 1))
        ids = np.asarray(self._ids)[concat_ranges(starts, ends - starts)]
        return pa.LargeListArray.from_arrays(sizes_to_offsets(ends - starts), ids)

    def _append(self, segments: Texts, ids: list[list[int]]) -> None:
        self._piece_edges.frombytes((len(self._pieces) + segments.edges[1:]).tobytes())
        self._id_edges.frombytes(
            (len(self._ids) + np.fromiter(map(len, ids), np.int64).cumsum()).tobytes()
        )
        self._pieces += segments.data
        self._ids.extend(chain.from_iterable(ids))


class Encoder:
    """A tokenizer with a bounded cache of encoded segments. No special tokens are added."""

    def __init__(self, suffix: str, content: bytes):
        self._tokenizer = _BACKENDS_BY_EXTENSION[suffix](content)
        self.vocabulary_size = self._tokenizer.size
        self._memory = None

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return self._look_up(texts)[2]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        ids, segment_indices, lengths = self._look_up(texts)
        return ids.take(segment_indices).flatten().to_numpy(), lengths

    def _look_up(self, values: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the token ids per distinct segment, the texts as segment indices, and the token count per text."""
        texts, is_boundary = self._tokenizer.split(values)
        is_boundary[texts.edges] = True
        offsets = np.flatnonzero(is_boundary)
        segments = cut(texts.data, offsets).dictionary_encode()
        # Detach the cache and restore it only on success, so a failed task cannot leave it partially updated.
        cache, self._memory = self._memory or _TokenCache(self.vocabulary_size), None
        ids = cache.ids_of(segments.dictionary, self._tokenizer.encode)
        segment_indices = segments.indices.to_numpy()
        self._memory = None if cache.is_full else cache
        token_offsets = sizes_to_offsets(
            pc.list_value_length(ids).to_numpy()[segment_indices]
        )
        return (
            ids,
            segment_indices,
            np.diff(token_offsets[offsets.searchsorted(texts.edges)]),
        )


class SharedTokenizer:
    """A ``.json`` or ``.model`` vocabulary file, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._suffix = Path(path).suffix
        if self._suffix not in _BACKENDS_BY_EXTENSION:
            raise ValueError(
                f"{path} must end in {' or '.join(_BACKENDS_BY_EXTENSION)}"
            )
        self._shared = spark.sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )

    def encoder(self) -> Encoder:
        """Return the per-process encoder. It is stored on the broadcast value so its cache is reused across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(self._suffix, state["content"])
        return state["encoder"]
