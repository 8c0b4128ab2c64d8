"""Train a classifier on each job's file layouts and suggest a job for files that landed in the wrong folder."""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from landfall.config import Job
from landfall.functions.files import format_by_magic
from landfall.functions.jobs import matching_job_ids
from landfall.functions.text import decode
from landfall.runtime import checkpoint
from landfall.sources import visible_files

NUM_HASH_FEATURES = 2**14
SMOOTHING = 0.01

# Files whose hash starts with one of these digits are held out of training to evaluate the model.
HELD_OUT_DIGITS = ("0", "1", "2")


def suggest_jobs(files: DataFrame, jobs: Sequence[Job]) -> DataFrame:
    """Predict ``suggested_job`` for unmatched files, and alongside ``actual_job`` for held-out matched files.

    The model is naive Bayes on `extract_layout_tokens`: it trains in one pass and its size depends only on
    the number of jobs. Splitting by hash prevents duplicates of a test file from leaking into the training set.
    """
    tokens_df = checkpoint(
        visible_files(files)
        .filter("size_bytes > 0")
        .select(
            "uri",
            array_min(matching_job_ids(jobs, "uri")).alias("actual_job"),
            substring("content_hash", 1, 1).isin(*HELD_OUT_DIGITS).alias("held_out"),
            extract_layout_tokens(col("content")).alias("tokens"),
        )
    )
    features_df = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(tokens_df)
    is_training = expr("actual_job is not null and not held_out")
    training_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)
    known_jobs = sorted(
        row.actual_job for row in training_df.select("actual_job").distinct().collect()
    )
    if not known_jobs:
        return scoring_df.select(
            "uri", "actual_job", lit(None).cast("string").alias("suggested_job")
        )
    labels = lit(known_jobs)
    labeled_df = training_df.withColumn(
        "label", array_position(labels, col("actual_job")) - 1
    )
    # Each task emits one count vector per job, so cap the partition count at the number of cores.
    labeled_df = labeled_df.coalesce(files.sparkSession.sparkContext.defaultParallelism)
    model = NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol="").fit(
        labeled_df
    )
    suggested_job = get(labels, col("prediction").cast("int"))
    return model.transform(scoring_df).select(
        "uri", "actual_job", suggested_job.alias("suggested_job")
    )


def extract_layout_tokens(content: Column) -> Column:
    """Extract tokens that describe a file's layout, regardless of format, encoding or record count.

    Tokens include the words of the first line (a CSV header), JSON keys, snake_case names such as ``paid_at``
    anywhere in the file (a Parquet footer), and each line's delimiter pattern with the values masked.
    """
    file_format = format_by_magic(content)
    text = replace(decode(content, "iso-8859-1"), lit("\0"))
    first_line = when(file_format == "csv", substring_index(text, "\n", 1)).otherwise(
        ""
    )
    masked_text = regexp_replace(
        when(file_format == "csv", text).otherwise(""), r"[^,;|\t\n]+", "x"
    )
    return array_distinct(
        concat(
            array(file_format),
            regexp_extract_all(first_line, lit(r"[A-Za-z_]++"), 0),
            regexp_extract_all(
                text, lit(r'(?<![a-z])[a-z]++(?:(?:_[a-z]++)++|(?="\s*:))'), 0
            ),
            split(masked_text, "\n"),
        )
    )
