"""Corpus pipeline from raw documents to token files: language ID, deduplication, decontamination, mixing, tokenization.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet on shared
storage, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.llm.decontamination import drop_contaminated
from landfall.llm.language import fit_language_model, filter_by_language
from landfall.llm.mixing import mix_sources
from landfall.llm.near_duplicates import drop_near_duplicates
from landfall.llm.queries import MIX_SETTINGS, export_tokens, rotating_weights, table
from landfall.runtime import new_scratch_path
from landfall.storage.interim import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot classify confidently.

    Texts that are null or contain no letters are dropped. If no document is labelled, all rows are dropped.
    A null label only excludes a row from training. Long texts are not truncated, documents tied between two
    languages are kept, and duplicate rows are kept or dropped together. All other columns pass through
    unchanged. Empty input produces empty output.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate cluster and one copy of duplicate rows.

    Long texts are not truncated, and the similarity threshold is inclusive. Null and empty texts are kept
    without being clustered, and all rows with a null id are kept. All other columns pass through unchanged.
    Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a passage from the ``benchmark`` table.

    Long texts are not truncated, null and empty texts are kept, and duplicate rows are kept or dropped
    together. All other columns pass through unchanged. Empty input produces empty output.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents, regardless of length, to match the target source weights.

    Null and empty texts are dropped, a null source is treated as its own source, and quotient ties go to the
    earlier source. Duplicate rows and null ids get no special handling. All other columns pass through
    unchanged. Empty input produces empty output.
    """
    return mix_sources(docs, rotating_weights, **MIX_SETTINGS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to token files and return its ``folder``, position, length and checksum.

    Long texts are not truncated, and a null or empty text is encoded as just the end token. Rows are ordered
    by id, nulls first, then by text hash. Other columns are ignored. Empty input produces an empty corpus.
    """
    output_dir = new_scratch_path(spark, "tokens")
    return export_tokens(docs, output_dir).withColumn("folder", lit(output_dir))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `PIPELINE_STAGES` on the ``documents`` table. Extra columns pass through; empty input gives empty output."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "pipeline")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
