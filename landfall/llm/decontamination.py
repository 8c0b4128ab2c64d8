"""Detect and remove benchmark contamination in training documents by n-gram overlap.

Texts are tokenized into words: A to Z are lowercased, and non-alphanumeric ASCII characters are
delimiters. A *window* is an n-gram of ``width`` words from a benchmark item, or the whole item if it is
shorter. The window hashes are broadcast. Tasks hash every n-gram of a document, look it up, and verify
each match word by word, so hash collisions cannot cause false positives.

The size of the windows is estimated first. If it exceeds ``max_broadcast_bytes``, they are broadcast in
chunks, with one scan of the documents per chunk. Merging the matches gives the same result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    transform,
    translate,
    xxhash64,
)

from landfall.functions.text import column
from landfall.llm.spans import replace_spans
from landfall.llm.texts import (
    WORD_BYTES,
    Spans,
    Texts,
    WindowHasher,
    balanced_slices,
    sizes_to_offsets,
    to_list_array,
    map_texts,
    find_true_runs,
    concat_ranges,
    sorted_distinct,
    to_struct_array,
    sanitize_text,
)
from landfall.operators.union import union_all
from landfall.storage.interim import interim_tables, materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 * 2**20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_BYTES_PER_WINDOW = 64


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, ``n_words``, ``n_hit``, and the matched ``items`` and ``spans``.

    ``n_hit`` counts the words covered by a matching window. ``spans`` are the maximal runs of those words,
    as word and code point offsets. ``items`` holds the ids of the matched items as sorted strings.

    Null and empty texts have no words in either input, so an empty benchmark matches nothing. Texts are
    not truncated. Items that share an id count as one, and a null item id becomes the empty string. Null
    document ids and duplicate rows are preserved, and other columns are ignored.

    Args:
        benchmark: A DataFrame with the columns ``item_id`` and ``text``.
    """
    projected = documents.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    return _scan_documents(
        projected, "text", benchmark, width, max_broadcast_bytes
    ).select(
        col("row.id").alias(id_column),
        "n_words",
        expr(
            "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
        ).alias("n_hit"),
        array_sort("items").alias("items"),
        "spans",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, keeping all columns."""
    return (
        _scan_documents(documents, text_column, benchmark, width, max_broadcast_bytes)
        .filter("size(spans) = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span found by `find_contamination` with a newline, preserving all rows, columns and nulls."""
    scanned = _scan_documents(
        documents, text_column, benchmark, width, max_broadcast_bytes
    )
    scanned = scanned.withColumn("text", col("row")[text_column])
    cleaned = expr(replace_spans("make_valid_utf8(text)", "spans", r"'\n'"))
    fields = [
        (cleaned if name == text_column else col("row")[name]).alias(name)
        for name in documents.columns
    ]
    return scanned.select(*fields)


def _find_word_spans(texts: pa.Array) -> Spans:
    batch = Texts.lower_case_ascii(texts)
    return batch.runs(batch.marks(WORD_BYTES))


@dataclass(frozen=True)
class _WindowSet:
    """An index of windows sorted by ``hashes``. ``sieve`` is a bitmap prefilter that rejects most other hashes."""

    sieve: np.ndarray
    hashes: np.ndarray
    phrases: pa.Array
    items: pa.ListArray
    lengths: list[int]

    @classmethod
    def of(cls, windows: pa.Table) -> "_WindowSet":
        phrases = windows["phrase"].combine_chunks()
        hashes = np.zeros(len(windows), np.uint64)
        lengths = set()
        for rows in balanced_slices(phrases):
            words = _find_word_spans(phrases[rows])
            hashes[rows] = WindowHasher(words)(words.edges[:-1], words.counts)
            lengths.update(words.counts.tolist())
        prefilter = np.zeros(16 << len(hashes).bit_length(), bool)
        prefilter[hashes & np.uint64(len(prefilter) - 1)] = True
        order = np.argsort(hashes)
        items = windows["items"].combine_chunks().take(order)
        return cls(
            prefilter,
            hashes[order],
            phrases.take(order).cast(pa.large_binary()),
            items,
            sorted(lengths),
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched items and matched spans of each text."""
        words = _find_word_spans(texts)
        hasher, rows = WindowHasher(words), words.rows
        coverage_deltas = np.zeros(len(rows) + 1, np.int32)
        match_keys = [np.zeros(0, np.int64)]
        for length in self.lengths:
            positions, window_ids = self._occurrences(words, hasher, length)
            coverage_deltas[positions] += 1
            coverage_deltas[positions + length] -= 1
            match_keys.append(rows[positions] * len(self.hashes) + window_ids)
        matched_rows, window_ids = np.divmod(
            sorted_distinct(np.concatenate(match_keys)), max(len(self.hashes), 1)
        )
        items = self.items.take(window_ids)
        matched_rows = np.repeat(matched_rows, pc.list_value_length(items).to_numpy())
        starts, ends = find_true_runs(np.cumsum(coverage_deltas[:-1]) > 0, words.edges)
        rows = rows[starts]
        spans = to_struct_array(
            first_word=(starts - words.edges[rows]).astype(np.int32),
            end_word=(ends - words.edges[rows]).astype(np.int32),
            start=words.texts.code_points(rows, words.starts[starts]),
            end=words.texts.code_points(rows, words.ends[ends - 1]),
        )
        return to_struct_array(
            n_words=words.counts,
            items=to_list_array(items.flatten(), matched_rows, len(texts)),
            spans=to_list_array(spans, rows, len(texts)),
        )

    def _occurrences(
        self, words: Spans, hasher: WindowHasher, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window index of each verified match of ``length`` words."""
        positions = concat_ranges(
            words.edges[:-1], np.maximum(words.counts - length + 1, 0)
        )
        hashes = hasher(positions, length)
        is_candidate = self.sieve[
            (hashes & np.uint64(len(self.sieve) - 1)).view(np.int64)
        ]
        lower_bounds = self.hashes.searchsorted(hashes[is_candidate])
        match_counts = (
            self.hashes.searchsorted(hashes[is_candidate], "right") - lower_bounds
        )
        positions = np.repeat(positions[is_candidate], match_counts)
        window_ids = concat_ranges(lower_bounds, match_counts)
        if not len(positions):
            return positions, window_ids
        lengths = np.full(len(positions), length)
        ngrams = pa.LargeListArray.from_arrays(
            sizes_to_offsets(lengths), words.take(concat_ranges(positions, lengths))
        )
        phrases = pc.binary_join(ngrams, pa.scalar(b" ", pa.large_binary()))
        is_match = pc.equal(phrases, self.phrases.take(window_ids)).to_numpy(
            zero_copy_only=False
        )
        return positions[is_match], window_ids[is_match]


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct window as a space-separated ``phrase``, with the ``items`` that contain it."""
    lowercased = translate(
        sanitize_text(col("text")),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item"),
        regexp_extract_all(lowercased, lit(_WORD), 0).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start, width), " ")
    )
    windows = items.select("item", explode(phrases).alias("phrase")).filter(
        "phrase != ''"
    )
    return windows.groupBy("phrase").agg(collect_set("item").alias("items"))


def _search_windows(windows: DataFrame, text: Column) -> Column:
    broadcast_index = windows.sparkSession.sparkContext.broadcast(
        vars(_WindowSet.of(windows.toArrow()))
    )
    result_type = f"struct<n_words: long, items: array<string>, spans: {_SPANS_TYPE}>"
    return map_texts(
        lambda texts: _WindowSet(**broadcast_index.value).search(texts),
        text,
        result_type,
    )


def _scan_documents(
    documents: DataFrame,
    text_column: str,
    benchmark: DataFrame,
    width: int,
    max_bytes: int,
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``n_words`` and matched ``items`` and ``spans``."""
    rows = documents.select(struct("*").alias("row"), column(text_column).alias("text"))
    with interim_tables(documents.sparkSession) as store:
        windows = store(_build_benchmark_windows(benchmark, width))
        window_bytes = (
            octet_length("phrase") + octet_length(to_json("items")) + _BYTES_PER_WINDOW
        )
        num_chunks = math.ceil(
            (windows.agg(F.sum(window_bytes)).first()[0] or 1) / max_bytes
        )
        first_chunk, *other_chunks = (
            windows.filter(pmod(xxhash64("phrase"), lit(num_chunks)) == chunk)
            for chunk in range(num_chunks)
        )
        matches = [materialize(_find_matches(rows, chunk)) for chunk in other_chunks]
        scanned = rows.select(
            "row", _search_windows(first_chunk, col("text")).alias("found")
        ).select("row", "found.*")
    if matches:
        scanned = _merge_matches(scanned, union_all(matches))
    return scanned.withColumn("items", array_distinct("items"))


def _row_key() -> Column:
    """Hash all columns into a join key, so that duplicate texts with different ids do not create a hot key."""
    return sha2(to_json("row"), 256)


def _find_matches(rows: DataFrame, windows: DataFrame) -> DataFrame:
    searched = rows.select(
        _row_key().alias("key"), _search_windows(windows, col("text")).alias("found")
    )
    return (
        searched.select("key", "found.items", "found.spans")
        .filter("size(spans) > 0")
        .distinct()
    )


def _merge_matches(scanned: DataFrame, matches: DataFrame) -> DataFrame:
    aggregations = [
        flatten(collect_list(name)).alias(f"more_{name}") for name in ("items", "spans")
    ]
    matches_by_key = matches.groupBy("key").agg(*aggregations)
    last_span = "try_element_at(done, -1)"
    merged_span = (
        f"struct({last_span}.first_word as first_word, greatest({last_span}.end_word, span.end_word) as end_word, "
        f"{last_span}.start as start, greatest({last_span}.end, span.end) as end)"
    )
    return scanned.join(matches_by_key, _row_key() == col("key"), "left").selectExpr(
        "row",
        "n_words",
        "concat(items, coalesce(more_items, array())) as items",
        f"""aggregate(array_sort(concat(spans, coalesce(more_spans, array()))), cast(array() as {_SPANS_TYPE}),
            (done, span) -> if(span.first_word <= {last_span}.end_word,
                array_append(slice(done, 1, size(done) - 1), {merged_span}),
                array_append(done, span))) as spans""",
    )
