"""Group near-duplicate documents by an exact Jaccard join of their word shingles.

The join uses the parity sketches of `landfall.llm.parity_sketch` and, unlike MinHash, has no false negatives:

1. Build the sketches in one pass over the texts, and deduplicate identical shingle sets.
2. Count all keys. A sketch with too many unshared keys cannot match any other, which prunes
   most documents.
3. Apply prefix filtering: each remaining sketch drops its ``spare`` most frequent keys, so that boilerplate
   does not generate candidates. Sketches that still share a key are assigned to a *neighbourhood*, whose
   *centre* is the sketch with that key that has the highest fraction of shared keys.
4. Split neighbourhoods into tiles of bounded size. A task compares the folded sketches of a tile, verifies
   the remaining pairs on their sets, and returns only the edges that merge two components.
5. Compare the tiles of each neighbourhood pairwise, unless both are already connected to its centre.

A large group of duplicates therefore takes linear time. Only documents that fall just below the
similarity threshold against many others have to be compared with all of them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from landfall.functions.text import column
from landfall.llm.frames import get_shuffle_partitions, semi_join_ids, anti_join_ids
from landfall.llm.parity_sketch import FREE_KEY_BITS, Similarity, set_digest
from landfall.llm.texts import (
    BATCH_BYTES,
    Texts,
    balanced_slices,
    cut,
    map_batches,
    sanitize_text,
)
from landfall.operators.components import find_component_roots
from landfall.operators.joins import salted_join
from landfall.storage.interim import Materializer, interim_tables, materialize

KEYS_PER_BUCKET = 2**21

# A tile's weight is its shingle count plus this fixed overhead per document.
DOCUMENT_WEIGHT = 256
MIN_TILE_WEIGHT, MAX_TILE_WEIGHT = 2**15, 2**21

_TILE_PAIR_TASK_EXPR = (
    "struct(centre.sketch, least(tile, other), greatest(tile, other)) as task"
)
_SKETCH_FIELDS = (
    "id long",
    "size long",
    "digest binary",
    "band long",
    "n_keys long",
    "spare long",
    "keys binary",
)


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    max_tile_weight: int = MAX_TILE_WEIGHT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id with ``n_shingles`` and ``component_id``, the minimum id of its connected component.

    The whole text is tokenized on ASCII whitespace, and A to Z are lowercased. Shingles are compared
    by 64-bit hashes, and the similarity threshold is inclusive. A null text, or one without words, has
    no shingles and no matches. Rows that share an id are treated as one document, with the union of
    their matches and their maximum shingle count. Rows with a null id are dropped, and other columns
    are ignored. Empty input returns an empty DataFrame.

    Args:
        max_tile_weight: Approximate maximum number of shingles per tile. It affects only speed and memory.
    """
    with interim_tables(documents.sparkSession) as store:
        sketches, duplicates, tiling = _prepare_candidates(
            documents, id_column, text_column, similarity, max_tile_weight, store
        )
        roots = tiling.roots(duplicates.select("id", "original"))
        shingle_counts = sketches.groupBy("id").agg(F.max("size").alias("n_shingles"))
        with_roots = shingle_counts.join(
            roots.withColumnRenamed("node", "id"), "id", "left"
        )
        component_id = coalesce("root", "id").alias("component_id")
        return materialize(
            with_roots.select(col("id").alias(id_column), "n_shingles", component_id)
        )


def find_similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    max_tile_weight: int = MAX_TILE_WEIGHT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return pairs of similar documents as ``low``, ``high`` and ``jaccard``.

    Documents with identical shingle sets are paired only with the minimum id among them, which represents
    them in pairs between distinct sets. All such pairs are returned, so the output can be much larger
    than the input. See `find_near_duplicate_groups` for the handling of nulls and duplicate ids.
    """
    with interim_tables(documents.sparkSession) as store:
        _, duplicates, tiling = _prepare_candidates(
            documents, id_column, text_column, similarity, max_tile_weight, store
        )
        edges = (
            tiling.all_links()
            .union(duplicates.select("original", "id", lit(1.0)))
            .filter("one != other")
        )
        pair_key = least("one", "other").alias("low"), greatest("one", "other").alias(
            "high"
        )
        return materialize(
            edges.groupBy(*pair_key).agg(F.max("jaccard").alias("jaccard"))
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows with the minimum id in each group from `find_near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are deduplicated deterministically. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(
        documents, similarity, id_column=id_column, text_column=text_column
    )
    ids_to_drop = materialize(
        groups.toDF("id", "n_shingles", "component_id")
        .filter("id != component_id")
        .select("id")
    )
    id_counts = documents.groupBy(column(id_column).cast("long").alias("id")).count()
    duplicate_ids = materialize(
        id_counts.filter("count > 1 and id is not null")
        .select("id")
        .join(ids_to_drop, "id", "left_anti")
    )
    if duplicate_ids.isEmpty():
        return anti_join_ids(documents, id_column, ids_to_drop)
    unique_rows = anti_join_ids(documents, id_column, ids_to_drop.union(duplicate_ids))
    return unique_rows.union(
        _deduplicate_rows(
            semi_join_ids(documents, id_column, duplicate_ids), id_column, text_column
        )
    )


def _deduplicate_rows(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one row per id and text. With partial aggregation, each task shuffles only one row per key."""
    dedup_key = struct(column(id_column), sha2(sanitize_text(column(text_column)), 256))
    keyed_rows = df.select(dedup_key.alias("key"), struct("*").alias("row"))
    return (
        keyed_rows.groupBy("key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        .select("row.*")
    )


def _prepare_candidates(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    similarity: Similarity,
    max_tile_weight: int,
    store: Materializer,
) -> tuple[DataFrame, DataFrame, "_Tiling"]:
    """Return all sketches, the exact duplicates among them, and the candidates tiled for comparison."""
    texts = documents.select(
        column(id_column).cast("long").alias("id"), column(text_column).alias("text")
    )
    texts = texts.filter("id is not null")
    sketches = store(_build_sketches(texts, similarity))
    duplicates = store(_find_duplicate_sketches(sketches, store))
    members = store(
        _build_neighbourhoods(
            store(_find_candidate_sketches(sketches, duplicates)), store
        )
    )
    return (
        sketches,
        duplicates,
        _Tiling(members, texts, similarity, max_tile_weight, store),
    )


def _build_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document and band, with a unique ``sketch`` id. An empty set gets one row without keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in balanced_slices(batch["text"], 4 * BATCH_BYTES):
                records = []
                ids = batch["id"][row_slice].to_pylist()
                for doc_id, shingles in zip(
                    ids, similarity.shingle_sets(batch["text"][row_slice])
                ):
                    doc_fields = doc_id, len(shingles), set_digest(shingles)
                    by_band = enumerate(
                        similarity.sketches(shingles)
                        if len(shingles)
                        else [(shingles, 0)]
                    )
                    records += [
                        (*doc_fields, band, len(keys), n_spare, keys.tobytes())
                        for band, (keys, n_spare) in by_band
                    ]
                yield pa.record_batch(
                    list(zip(*records)), [field.split()[0] for field in _SKETCH_FIELDS]
                )

    sketches = map_batches(
        texts.withColumn("text", sanitize_text(col("text"))),
        sketch_batches,
        ", ".join(_SKETCH_FIELDS),
    )
    return sketches.withColumn("sketch", monotonically_increasing_id())


def _find_duplicate_sketches(sketches: DataFrame, store: Materializer) -> DataFrame:
    """Return all but one sketch per digest and band. The omitted one has the minimum id, given as ``original``."""
    dedup_keys = ["digest", "band"]
    non_empty = sketches.filter("size > 0").select("sketch", "id", *dedup_keys)
    canonical_aggs = F.min("id").alias("original"), min_by("sketch", "id").alias("kept")
    duplicate_groups = store(
        non_empty.groupBy(*dedup_keys)
        .agg(*canonical_aggs, count("*").alias("times"))
        .filter("times > 1")
    )
    joined = salted_join(
        non_empty, duplicate_groups, dedup_keys, "inner", spread_by="sketch"
    )
    return joined.filter("sketch != kept").select("sketch", "id", "original")


def _find_candidate_sketches(sketches: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the deduplicated sketches whose number of ``shared`` keys exceeds ``spare``."""
    total_keys = sketches.agg(F.sum("n_keys")).first()[0] or 0
    n_buckets = max(
        total_keys // KEYS_PER_BUCKET, 4 * get_shuffle_partitions(sketches.sparkSession)
    )
    distinct_sketches = anti_join_ids(
        sketches.select("sketch", "keys"),
        "sketch",
        duplicates.select(col("sketch").alias("id")),
    )
    # An entry's bucket depends on its batch, so sort to give a retried task the same batches.
    sorted_sketches = distinct_sketches.sortWithinPartitions("sketch")
    bucketed_keys = map_batches(
        sorted_sketches,
        partial(_bucket_keys, buckets=n_buckets),
        "bucket long, block long, entries binary",
    )
    shared_keys = bucketed_keys.groupBy("bucket").applyInArrow(
        _find_shared_keys, "sketch long, key long"
    )
    shared_by_sketch = shared_keys.groupBy("sketch").agg(
        collect_set("key").alias("shared")
    )
    return shared_by_sketch.join(sketches.drop("digest", "keys"), "sketch").filter(
        "size(shared) > spare"
    )


def _flag_first_and_duplicate_keys(
    sorted_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first occurrence of each key, and all occurrences of duplicated keys."""
    is_boundary = np.ones(len(sorted_keys) + 1, bool)
    is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
    return is_boundary[:-1], ~(is_boundary[:-1] & is_boundary[1:])


def _bucket_keys(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket keys for the shuffle, packing each key and its sketch's offset within a ``block`` into eight bytes.

    To avoid hot keys, a batch sends each key to its hash bucket only once. Keys duplicated within the
    batch are already known to be shared, and all their entries go to a batch-specific bucket.
    """
    for batch in batches:
        sketch_ids = batch["sketch"].to_numpy()
        for block in np.unique(sketch_ids >> FREE_KEY_BITS):
            row_indices = np.flatnonzero(sketch_ids >> FREE_KEY_BITS == block)
            packed = Texts.of(batch["keys"].take(row_indices))
            offsets = np.repeat(
                (sketch_ids[row_indices] % 2**FREE_KEY_BITS).astype(np.uint64),
                np.diff(packed.edges) // 8,
            )
            entries = np.sort(np.frombuffer(packed.data, np.uint64) | offsets)
            is_first, is_duplicate = _flag_first_and_duplicate_keys(
                entries >> FREE_KEY_BITS
            )
            hash_buckets = ((entries[is_first] >> 32) * np.uint64(buckets) >> 32).view(
                np.int64
            )
            bucket_ids = np.append(
                hash_buckets,
                np.full(is_duplicate.sum(), -1 - sketch_ids[row_indices[0]]),
            )
            starts = np.flatnonzero(_flag_first_and_duplicate_keys(bucket_ids)[0])
            payloads = cut(
                np.append(entries[is_first], entries[is_duplicate]),
                8 * np.append(starts, len(bucket_ids)),
            )
            columns = [
                bucket_ids[starts],
                np.full(len(starts), block),
                payloads.cast(pa.binary()),
            ]
            yield pa.record_batch(columns, ["bucket", "block", "entries"])


def _find_shared_keys(bucket: pa.Table) -> pa.Table:
    packed = Texts.of(bucket["entries"].combine_chunks())
    entries = np.frombuffer(packed.data, np.uint64)
    order = np.argsort(entries, kind="stable")
    order = order[_flag_first_and_duplicate_keys(entries[order] >> FREE_KEY_BITS)[1]]
    blocks = bucket["block"].to_numpy()[
        packed.edges.searchsorted(8 * order, "right") - 1
    ]
    keys, offsets = np.divmod(entries[order], np.uint64(2**FREE_KEY_BITS))
    return pa.table(
        {
            "sketch": (blocks << FREE_KEY_BITS) + offsets.view(np.int64),
            "key": keys.view(np.int64),
        }
    )


def _build_neighbourhoods(candidates: DataFrame, store: Materializer) -> DataFrame:
    """Return each document's ``id`` and ``size`` once per ``centre`` (a sketch and its id) of its rarest keys."""
    # Compute the rank before the explode, or every key would carry the whole array of its sketch.
    centre_rank = struct(-size("shared") / col("n_keys"), "id", "sketch")
    sketch_keys = candidates.withColumn("rank", centre_rank).select(
        "sketch", "rank", explode("shared").alias("key")
    )
    key_stats = sketch_keys.groupBy("key").agg(
        count("*").alias("holders"), F.min("rank").alias("centre")
    )
    key_stats = store(
        key_stats.filter("holders > 1").withColumn(
            "centre", struct("centre.sketch", "centre.id")
        )
    )
    with_stats = salted_join(
        sketch_keys.select("sketch", "key"),
        key_stats,
        ["key"],
        "inner",
        spread_by="sketch",
    )
    centres_by_frequency = sort_array(collect_list(struct("holders", "key", "centre")))[
        "centre"
    ]
    ranked = (
        with_stats.groupBy("sketch")
        .agg(centres_by_frequency.alias("centres"))
        .join(candidates.drop("shared"), "sketch")
    )
    prefix_centres = F.slice(
        "centres", 1, greatest(size("centres") - col("spare"), lit(0)).cast("int")
    )
    return ranked.select(
        explode(array_distinct(prefix_centres)).alias("centre"), "id", "size"
    )


class _Tiling:
    """Compares the ``members`` of all neighbourhoods in tasks of bounded size."""

    def __init__(
        self,
        members: DataFrame,
        texts: DataFrame,
        similarity: Similarity,
        max_weight: int,
        store: Materializer,
    ):
        self._similarity, self._store = similarity, store
        self._members = members.select(
            "centre", "id", (col("size") + DOCUMENT_WEIGHT).alias("weight")
        )
        candidate_texts = semi_join_ids(
            texts,
            "id",
            store(members.select("id").union(members.select("centre.id")).distinct()),
        )
        self._texts = store(
            candidate_texts.distinct().withColumn("text", sanitize_text(col("text")))
        )
        weight_per_partition = (
            self._members.agg(F.sum("weight")).first()[0] or 0
        ) // get_shuffle_partitions(texts.sparkSession)
        self._tile_weight = min(max(weight_per_partition, MIN_TILE_WEIGHT), max_weight)
        count_aggs = [
            self._tiles(lit(True)).alias("tiles"),
            count("*").alias("members"),
        ]
        self._sizes = store(
            self._members.groupBy("centre")
            .agg(*count_aggs)
            .filter("members > 1")
            .drop("members")
        )

    def roots(self, known_edges: DataFrame) -> DataFrame:
        """Map each non-root ``node`` to its ``root``, the minimum id of its connected component."""
        roots = find_component_roots(
            self._links(self._within_tiles(), spanning=True)
            .drop("jaccard")
            .union(known_edges)
        )
        multi_tile_centres = self._sizes.filter("tiles > 1")
        if multi_tile_centres.isEmpty():
            return roots
        cross_tile_edges = self._store(
            self._links(
                self._across_tiles(multi_tile_centres, roots), spanning=True
            ).drop("jaccard")
        )
        return (
            roots
            if cross_tile_edges.isEmpty()
            else find_component_roots(cross_tile_edges.union(roots))
        )

    def all_links(self) -> DataFrame:
        """Return every similar pair at least once, as ``one``, ``other`` and ``jaccard``.

        All pairs of tiles in a neighbourhood are compared.
        """
        tile_pairs = self._seated().selectExpr(
            "*", "explode(sequence(0, tiles - 1)) as other"
        )
        return self._links(
            tile_pairs.selectExpr(
                _TILE_PAIR_TASK_EXPR, "id", "if(tile = other, id, tile) as root"
            ),
            spanning=False,
        )

    def _tiles(self, condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) / self._tile_weight
        )

    def _seated(self) -> DataFrame:
        members = salted_join(
            self._members, self._sizes, ["centre"], "inner", spread_by="id"
        )
        return members.select(
            "centre", pmod(xxhash64("id"), "tiles").alias("tile"), "id", "tiles"
        )

    def _within_tiles(self) -> DataFrame:
        """Assign each member to one tile of its neighbourhood, and replicate the centre to every tile."""
        multi_tile_centres = self._sizes.filter("tiles > 1")
        centres = multi_tile_centres.selectExpr(
            "centre", "explode(sequence(0, tiles - 1)) as tile", "centre.id", "tiles"
        )
        return (
            self._seated()
            .union(centres)
            .selectExpr("struct(centre.sketch, tile) as task", "id", "id as root")
        )

    def _across_tiles(
        self, multi_tile_centres: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Assign members outside the centre's component to separate tiles, and pair each of those with every tile."""
        members = salted_join(
            self._members, multi_tile_centres, ["centre"], "left_semi", spread_by="id"
        )
        members = members.join(roots.toDF("id", "root"), "id", "left").withColumn(
            "root", coalesce("root", "id")
        )
        centres = multi_tile_centres.join(
            roots, col("centre.id") == col("node"), "left"
        )
        centres = self._store(
            centres.select("centre", coalesce("root", "centre.id").alias("main"))
        )
        members = salted_join(
            self._store(members), centres, ["centre"], "inner", spread_by="id"
        )
        members = self._store(
            members.withColumn("is_loose", col("root") != col("main"))
        )
        tile_counts = [
            self._tiles(col("is_loose")).alias("loose"),
            self._tiles(~col("is_loose")).alias("settled"),
        ]
        tile_counts = self._store(
            members.groupBy("centre").agg(*tile_counts).filter("loose > 0")
        )
        tile_pairs = salted_join(
            members, tile_counts, ["centre"], "inner", spread_by="id"
        ).selectExpr(
            "*",
            "if(is_loose, pmod(xxhash64(id), loose), loose + pmod(xxhash64(id), settled)) as tile",
            "explode(sequence(0, loose + if(is_loose, settled, 0) - 1)) as other",
        )
        return tile_pairs.selectExpr(_TILE_PAIR_TASK_EXPR, "id", "root")

    def _links(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Within each ``task``, find the edges between similar documents that have a different ``root``."""
        similarity = self._similarity

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("root")
            ids = tile["root" if spanning else "id"].to_pylist()
            shingle_sets = list(similarity.shingle_sets(tile["text"].combine_chunks()))
            edges = similarity.links(shingle_sets, tile["root"].to_numpy(), spanning)
            rows = [
                {"one": ids[i], "other": ids[j], "jaccard": jaccard}
                for i, j, jaccard in edges
            ]
            return pa.Table.from_pylist(
                rows, pa.schema({"one": "int64", "other": "int64", "jaccard": "double"})
            )

        task_inputs = assignments.join(self._texts, "id").select(
            "task", "id", "root", "text"
        )
        return task_inputs.groupBy("task").applyInArrow(
            find_tile_edges, "one long, other long, jaccard double"
        )
