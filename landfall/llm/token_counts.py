"""Count tokens per document without sending token ids back to Spark."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from landfall.functions.text import column
from landfall.llm.texts import map_texts
from landfall.llm.tokenizer import ENCODE_BATCH_BYTES, SharedTokenizer


def token_count(
    text: Column, tokenizer: SharedTokenizer, batch_bytes: int = ENCODE_BATCH_BYTES
) -> Column:
    """Count the tokens in each text with an Arrow UDF that encodes batches of about ``batch_bytes``."""
    return map_texts(
        lambda texts: pa.array(tokenizer.encoder().lengths(texts)),
        text,
        "long",
        batch_bytes=batch_bytes,
    )


def count_tokens(
    documents: DataFrame,
    vocabulary_file: str,
    *,
    batch_bytes: int = ENCODE_BATCH_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Counts match the tokenizer library's output for the full text, regardless of length, with no added
    special tokens, truncation or padding. Null and empty texts count as 0. No shuffle is required.
    Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    text = column(text_column)
    tokenizer = SharedTokenizer(documents.sparkSession, vocabulary_file)
    return documents.select(
        column(id_column),
        coalesce(octet_length(text), lit(0)).cast("long").alias("n_bytes"),
        token_count(text, tokenizer, batch_bytes).alias("n_tokens"),
    )
