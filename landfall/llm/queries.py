"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Each query does a full scan of its tables.
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from landfall.llm.decontamination import find_contamination
from landfall.llm.language import fit_language_model, identify_languages
from landfall.llm.masked_lm import fit_masked_model, score_documents
from landfall.llm.mixing import plan_mix
from landfall.llm.near_duplicates import find_near_duplicate_groups
from landfall.llm.neighbours import find_nearest_neighbours
from landfall.llm.personal_data import find_personal_data, fit_personal_data_model
from landfall.llm.personal_data_examples import generate_synthetic_annotations
from landfall.llm.personal_data_rules import ENTITY_TYPES
from landfall.llm.token_counts import count_tokens
from landfall.llm.token_files import read_token_files, write_token_files
from landfall.llm.tokenizer import vocabulary_path
from landfall.llm.toxicity import fit_toxicity, score_toxicity
from landfall.runtime import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
EOS_TOKEN_ID = 2
NEIGHBOURS, QUERY_STRIDE = 20, 20
MIX_SETTINGS = {"budget_share": 1.5, "max_passes": 2}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag documents in the 20% holdout split. Documents with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True)).alias(
        "held_out"
    )


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 3, 1, 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. Training excludes the held-out labels."""
    documents = table(spark, sf_dir, "documents")
    model = fit_toxicity(
        documents, table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out(),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(col("offending"), "start", "end").alias("offending_sentences"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    pii_df = find_personal_data(
        table(spark, sf_dir, "documents"),
        fit_personal_data_model(generate_synthetic_annotations(spark)),
    )
    pii_df = pii_df.withColumn("base", F.filter("spans", lambda span: span["by_rule"]))
    return pii_df.select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) as n_{kind}"
            )
            for kind in ENTITY_TYPES
        ),
        sha2(_format_spans(col("base"), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def pseudo_likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and pseudo-perplexity under a masked LM fit on all documents."""
    documents = table(spark, sf_dir, "documents")
    return score_documents(documents, fit_masked_model(documents))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than `CONTEXT_TOKENS`."""
    counts_df = count_tokens(
        table(spark, sf_dir, "documents"), vocabulary_path(VOCABULARY_FILE)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the `NEIGHBOURS` nearest embeddings for each vector whose id is divisible by `QUERY_STRIDE`."""
    embeddings = table(spark, sf_dir, "embeddings")
    neighbours_df = find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes the held-out documents."""
    documents = table(spark, sf_dir, "documents")
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out(), col("language").alias("lang_pred"), "score"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.8 on 5-word shingles."""
    return find_near_duplicate_groups(table(spark, sf_dir, "documents"))


def export_tokens(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write documents as token files, then read back each document's offset, length and checksum."""
    write_token_files(
        documents, output_dir, vocabulary_path(VOCABULARY_FILE), end_id=EOS_TOKEN_ID
    )
    tokens_df = read_token_files(documents.sparkSession, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `export_tokens` on all documents, writing to shared scratch space."""
    return export_tokens(
        table(spark, sf_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5x the corpus size, capped at two epochs."""
    return plan_mix(
        table(spark, sf_dir, "documents"), rotating_weights, **MIX_SETTINGS
    ).drop("row")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark, with a digest of the matched item ids."""
    overlap_df = find_contamination(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
