"""Token counts of whole texts without making their token ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pretokens import blocks, vocabulary


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Tokens of every text, without begin, end or added special tokens.

    Every distinct pre-token is encoded once per worker; a text's count is the sum
    over its pre-tokens of the remembered counts. The join stays inside the tasks: the
    pre-tokens of all documents are about as large as the texts, so shuffling them
    would move the corpus. Special strings inside a text count as one token each.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``. A null text counts as empty.
    Every input row gives one row, repeated ones too; other columns are not read.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer_file)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for first, end in blocks(texts):
                n = pa.array(known.count(texts[first:end]))
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), n], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
