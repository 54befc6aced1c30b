"""Token counts of whole documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from sendlane.llm.batches import map_batches, texts_of
from sendlane.llm.byte_bpe import byte_bpe, read_tokenizer


def count_tokens(documents: DataFrame, limit: int = 512, tokenizer_path: str | None = None) -> DataFrame:
    """Count each text's UTF-8 bytes and tokens and flag texts of more than ``limit`` tokens.

    Words that are one vocabulary token are counted without encoding them.
    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row for each input
    row, repeated ids included. Null and empty texts have 0 tokens.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def count(batch: pa.RecordBatch) -> dict:
        count_one = byte_bpe(tokenizer).count
        texts = texts_of(batch)
        n_tokens = [count_one(text) for text in texts]
        return {
            "doc_id": batch.column("doc_id"),
            "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
            "n_tokens": pa.array(n_tokens, pa.int64()),
            "over_limit": pa.array([n > limit for n in n_tokens], pa.bool_()),
        }

    return map_batches(
        documents.select("doc_id", "text"), count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
