"""Per-document token counts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyframe.columns import ColumnOrName
from tallyframe.llm.bpe import CHUNK_BYTES, BytePairEncoder
from tallyframe.llm.corpus import to_valid_utf8
from tallyframe.llm.models import broadcast_model
from tallyframe.llm.ragged import iter_chunk_slices


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, text: ColumnOrName = "text"
) -> DataFrame:
    """Add or replace `n_tokens`, by the byte-level BPE in the file `tokenizer`, with no shuffle.

    Null and empty texts have 0 tokens, and every row is counted on its own.
    """
    encoder = broadcast_model(docs.sparkSession, BytePairEncoder(tokenizer_path))

    @arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        encoded = (
            encoder.value.encode(texts[chunk])
            for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
        )
        return pa.concat_arrays([token_ids.value_lengths() for token_ids in encoded])

    return docs.withColumn("n_tokens", count_tokens(to_valid_utf8(text)))
