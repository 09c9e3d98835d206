"""Count tokens per document without a shuffle, returning only the counts from the Python workers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darlake.llm.batches import make_text_udf
from darlake.llm.corpus import with_join_key
from darlake.llm.tokens import TEXT_BATCH_BYTES, Encoder, Vocabulary


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for each row.

    Counts match what the vocabulary's tokenizer library produces for the full text, including its
    handling of special tokens within the text. No BOS, EOS or padding tokens are added. Long texts are
    split only at boundaries that do not affect tokenization.

    Null and empty texts have 0 bytes and 0 tokens. Every row is counted regardless of its id. Empty
    input returns no rows, and other columns are ignored.
    """

    def make_token_counter():
        encoder = Encoder(vocabulary)
        return lambda texts: pa.array(encoder.count(texts))

    count_udf = make_text_udf(make_token_counter, "bigint", TEXT_BATCH_BYTES)
    n_bytes = F.octet_length("text").cast("bigint")
    return with_join_key(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), count_udf("text").alias("n_tokens")
    )
