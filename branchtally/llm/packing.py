"""Packing of documents into training sequences, splitting only those that exceed the sequence length.

Based on Ding et al., "Fewer truncations improve language modeling", 2024. Token ids are stored as binary values of
little-endian unsigned 32-bit integers, the layout that a data loader memory-maps.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.llm import arrays
from branchtally.llm.best_fit import best_fit
from branchtally.llm.corpus import text_or_empty, row_struct
from branchtally.llm.tokens import SharedTokenizer
from branchtally.sources.scratch import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2


def tokenize_into_chunks(
    documents: DataFrame,
    capacity: int = CAPACITY,
    eos_token_id: int = END_OF_DOCUMENT,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based index ``piece``, the ``start`` offset in the document, ``length`` and ``ids`` per
    chunk. Only a document's first chunk can be shorter than ``capacity``. A null or empty text yields only the EOS
    token. Every row is tokenized, including duplicates and rows with a null id; other columns are ignored.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.split_into_blocks(batches):
            token_ids, offsets = tokenizer.encoder().encode(block["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            doc_index = np.repeat(np.arange(len(block)), chunk_counts)
            chunk_index = arrays.concat_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            end = (
                token_counts[doc_index]
                - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": arrays.to_binary(
                        token_ids, arrays.counts_to_offsets(length)
                    ),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows by ``length``, adding or overwriting their ``sequence_id`` and ``offset``.

    ``best_fit`` fills sequences contiguously from offset 0. Duplicate rows are packed separately. A length
    that is null or not between 1 and ``capacity`` is rejected. The supersteps process only the lengths; the
    other columns are materialized once and joined to their assignments at the end.
    """
    indexed = chunks.select(
        row_struct(chunks), F.monotonically_increasing_id().alias("id")
    )
    # Token ids have too little repetition for Snappy, but compress well with entropy coding.
    indexed = materialize(indexed, "pieces", compression="zstd")
    packed = indexed.join(
        best_fit(indexed.select("id", F.col("row.length").alias("size")), capacity),
        "id",
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return packed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
